"""Jobs that report on prices.

Given a ``warehouse_dir``, a job answers from the warehouse there. Otherwise it answers straight from
``staged_listings``, or first loads a new warehouse with them if it needs stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from staymart.functions import literal, named_exprs
from staymart.operators.joins import union_by_name
from staymart.operators.parallel import run_concurrently
from staymart.plans.cleaning import master
from staymart.plans.inputs import (
    open_or_migrate_warehouse,
    open_or_build_warehouse,
    load_master_sources,
    read_staged_facts,
)
from staymart.plans.reports import (
    countries,
    locations,
    moments,
    prices,
    slices,
    standard,
)
from staymart.plans.warehouse import integrity, layout, loading, staging
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import Folder
from staymart.sources.tables import Outputs, Table, read_table


def price_by_city_day_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank city names by their average price on each day type."""
    return standard.price_by_city_day_type(_facts(spark, data_dir, warehouse_dir))


def price_by_room_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank room types by their average price."""
    return standard.price_by_room_type(_facts(spark, data_dir, warehouse_dir))


def superhost_comparison(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show whether superhosts charge more and are rated better than other hosts."""
    return standard.superhost_comparison(_facts(spark, data_dir, warehouse_dir))


def country_price_vs_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank countries by average price, with their cost of living, happiness and GDP alongside."""
    return standard.country_price_vs_indicators(_facts(spark, data_dir, warehouse_dir))


def price_per_guest_by_city(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank city names by what one guest pays on average."""
    return standard.price_per_guest_by_city(_facts(spark, data_dir, warehouse_dir))


def distance_price_correlation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate price with distance from the centre in each city; below zero, central listings cost more."""
    return standard.distance_price_correlation(_facts(spark, data_dir, warehouse_dir))


def warehouse_row_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the rows of the loaded warehouse's six tables."""
    return standard.warehouse_row_counts(
        open_or_build_warehouse(spark, data_dir, output_dir, warehouse_dir)
    )


def publish_analysis_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the seven standard reports from one loaded warehouse; return a summary of each."""
    outputs = Outputs(spark, output_dir)
    warehouse = open_or_build_warehouse(
        spark, data_dir, outputs.folder.path, warehouse_dir
    )

    def publish(report: Callable[[Warehouse], DataFrame], measure: str) -> DataFrame:
        return outputs.publish(report.__name__, report(warehouse)).select(
            *named_exprs(
                report_name=literal(report.__name__),
                row_count="count(*)",
                null_count=f"count_if({measure} IS NULL)",
                min_measure=f"double(min({measure}))",
                max_measure=f"double(max({measure}))",
            )
        )

    return union_by_name(
        run_concurrently(
            spark, *[partial(publish, *entry) for entry in standard.REPORTS.items()]
        )
    )


def refresh_filtered_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    city: str = "Orrowmere",
) -> DataFrame:
    """Add the waiting batches to a clustered warehouse, and publish its prices under four typical filters.

    If there is no warehouse yet, the tables named ``stored_...`` are taken over first.
    """
    outputs = Outputs(spark, output_dir)
    warehouse = open_or_migrate_warehouse(
        outputs, data_dir, warehouse_dir, clustered=True
    )
    layout.cluster_facts(warehouse)
    last_old_key = warehouse.last_fact_key
    loading.load_new_batches(warehouse, read_table(spark, data_dir, "staged_listings"))
    report = slices.aggregate_prices_by_filter(
        warehouse, layout.build_typical_filters(city), last_old_key
    )
    return outputs.publish("filtered_prices", report)


def files_to_price_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_dir: str | None = None,
    indicator_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Do everything: raw CSV files, master dataset, staging table, star schema, and the city price report.

    ``listing_dir`` and ``indicator_dir`` name folders of CSV files to read in place of the archived ones. In
    ``tree_dir``, geocoding keeps its search tree for later runs.
    """
    outputs = Outputs(spark, output_dir)
    listings = master.build_master(
        load_master_sources(spark, data_dir, listing_dir, indicator_dir, tree_dir),
        outputs,
    )
    staged = outputs.publish(
        "staging", staging.add_ingestion_columns(listings, batch_no="1")
    )
    warehouse = Warehouse(outputs / "warehouse")
    loading.rebuild_warehouse(warehouse, staged)
    report, _ = run_concurrently(
        spark,
        lambda: outputs.publish(
            "price_by_city_day_type", standard.price_by_city_day_type(warehouse)
        ),
        lambda: outputs.publish(
            "reconciliation", integrity.reconcile_counts(warehouse, staged)
        ),
    )
    return report.orderBy(desc("avg_price"), "city", "day_type")


def city_price_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store per-city sums of distance and price for the earlier batches, then merge in the newest one."""
    summary = Table(Outputs(spark, output_dir) / "city_price_moments")
    staged = read_table(spark, data_dir, "staged_listings")
    facts = staging.select_loadable_facts(staged)
    moments.start(
        summary, facts.filter(col("batch_no") < staging.get_latest_batch_no(staged))
    )
    moments.refresh(summary, facts)
    return summary.read().drop("last_batch")


def country_indicator_correlations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show whether countries with dearer listings are also costlier, richer or happier."""
    return countries.compute_indicator_correlations(
        _facts(spark, data_dir, warehouse_dir)
    )


def cost_adjusted_city_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank cities by how cheap their listings are for their country's cost of living."""
    return countries.compute_cost_adjusted_prices(
        _facts(spark, data_dir, warehouse_dir)
    )


def weekend_premium_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much more each city's listings cost at weekends."""
    return prices.compute_weekend_premium(read_staged_facts(spark, data_dir))


def pair_weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each home's weekend price beside its own weekday price."""
    return prices.pair_homes_by_day_type(read_staged_facts(spark, data_dir))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's slices by geography, room type and day type."""
    return prices.build_price_cube(read_staged_facts(spark, data_dir))


def approx_city_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and high prices per city and day type; unlike averages, they ignore wild prices."""
    return prices.estimate_price_quantiles(read_staged_facts(spark, data_dir))


def best_value_listings(
    spark: SparkSession, data_dir: str, listings: int = 10
) -> DataFrame:
    """List each city's cheapest listings per guest, for each day type."""
    return prices.find_best_value_listings(read_staged_facts(spark, data_dir), listings)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices far outside the usual range of their city and room type, which distort averages."""
    return prices.find_price_outliers(read_staged_facts(spark, data_dir))


def price_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per country how size, ratings and location go with price, by ranks, so wild prices don't matter."""
    return prices.compute_rank_correlations(read_staged_facts(spark, data_dir))


def price_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each city's prices kilometre by kilometre from its centre."""
    return locations.aggregate_by_distance_band(read_staged_facts(spark, data_dir))


def nearest_comparables(
    spark: SparkSession, data_dir: str, listings: int = 5, degrees: float = 0.01
) -> DataFrame:
    """Compare every listing's price with that of the nearest similar listings."""
    return locations.find_comparables(
        read_staged_facts(spark, data_dir), listings, degrees
    )


def listing_hotspots(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 200, dense_from: int = 4
) -> DataFrame:
    """Find the contiguous areas dense with listings: the real markets, which geocoding splits by name."""
    return locations.find_hotspots(
        read_staged_facts(spark, data_dir), cells_per_degree, dense_from
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many different locations the facts stand for, since listings carry no id."""
    return locations.estimate_distinct_locations(read_staged_facts(spark, data_dir))


def _facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> standard.Facts:
    if warehouse_dir:
        return Warehouse(Folder(spark, warehouse_dir))
    return standard.StagedFactSource(read_table(spark, data_dir, "staged_listings"))
