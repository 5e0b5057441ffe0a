"""Jobs that validate staged rows and audit the cleaning stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.operators.constraints import count_orphans
from staymart.operators.parallel import run_concurrently
from staymart.plans.inputs import build_geocoder, open_or_build_warehouse
from staymart.plans.quality import audits, checks, drift
from staymart.plans.rankings.extraction import extract_page_values
from staymart.plans.warehouse import integrity, staging
from staymart.plans.warehouse.schema import CITY, COUNTRY, DAY_TYPE, HOST, ROOM_TYPE
from staymart.sources.tables import Outputs, read_table, read_tables


def quarantine_staged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the staged rows into clean and quarantine tables, and return each quarantined row's rejection reasons."""
    outputs = Outputs(spark, output_dir)
    staged = read_table(spark, data_dir, "staged_listings")
    rejected = staged.filter(f"NOT {staging.IS_LOADABLE}").hint("rebalance")
    quarantined, _ = run_concurrently(
        spark,
        lambda: outputs.publish("quarantine", staging.add_rejection_reasons(rejected)),
        lambda: outputs.publish("clean_listings", staged.filter(staging.IS_LOADABLE)),
    )
    return quarantined.select(
        "stage_id", "batch_no", "verdict", "null_columns", "overflow_columns"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per batch in the columns that the warehouse requires."""
    return checks.count_required_nulls(read_table(spark, data_dir, "staged_listings"))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged string and numeric values that overflow their warehouse column types."""
    return checks.find_overflow_values(read_table(spark, data_dir, "staged_listings"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stage IDs, duplicate countries in a ranking, and countries staged with conflicting indicators."""
    return checks.repeats(
        *read_tables(spark, data_dir, "staged_listings", "cost_of_living", "happiness")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows that would result from loading facts without refreshing the dimensions.

    Countries and cities come from the stored tables; the other dimensions are derived from the first batch.
    """
    staged, countries, cities = read_tables(
        spark, data_dir, "staged_listings", "stored_countries", "stored_cities"
    )
    label_counts, first_batch_no = run_concurrently(
        spark,
        lambda: checks.count_label_combinations(staged),
        lambda: staged.selectExpr("min(batch_no)").collect()[0][0],
    )
    members_by_dimension = {CITY: cities.join(countries, COUNTRY.key)}
    members_by_dimension |= dict.fromkeys(
        (ROOM_TYPE, HOST, DAY_TYPE),
        label_counts.filter(col("batch_no") == first_batch_no),
    )
    city_orphans = count_orphans(cities, countries, [COUNTRY.key]).selectExpr(
        "'city_country' AS relationship", "*"
    )
    return city_orphans.unionByName(
        checks.count_fact_orphans(label_counts, members_by_dimension)
    )


def reconcile_row_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Account for every staged row missing from the fact table of an existing or newly built warehouse."""
    warehouse = open_or_build_warehouse(spark, data_dir, output_dir, warehouse_dir)
    return integrity.reconcile_counts(
        warehouse, read_table(spark, data_dir, "staged_listings")
    )


def check_warehouse_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the violations of each key and not-null constraint in an existing or newly built warehouse."""
    return integrity.check_all_constraints(
        open_or_build_warehouse(spark, data_dir, None, warehouse_dir)
    )


def check_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country drift between each pending batch's measures and the stored facts, before loading."""
    table_names = (
        "staged_listings",
        "stored_batches",
        "stored_facts",
        "stored_cities",
        "stored_countries",
    )
    staged, batch_log, facts, cities, countries = read_tables(
        spark, data_dir, *table_names
    )
    loaded_batches = batch_log.selectExpr("collect_set(batch_no)").first()[0]
    pending_facts = staging.select_loadable_facts(
        staged.filter(~col("batch_no").isin(loaded_batches))
    )
    return drift.compute_batch_drift(
        pending_facts,
        facts,
        cities.join(countries, COUNTRY.key).select(CITY.key, "country"),
    )


def audit_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose path-derived day type is probably wrong, such as those named ``Weekdays``."""
    return audits.find_suspect_day_types(read_table(spark, data_dir, "raw_listings"))


def audit_coordinates(
    spark: SparkSession, data_dir: str, degrees: float = 0.5
) -> DataFrame:
    """Find listings far from any known place and classify their coordinates as zero, swapped or remote."""
    return audits.find_misplaced_listings(
        *read_tables(spark, data_dir, "raw_listings", "places"), degrees
    )


def audit_indicator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the batches in which a country's indicators changed, leaving the country dimension stale."""
    return audits.detect_indicator_changes(
        staging.select_valid_rows(read_table(spark, data_dir, "staged_listings"))
    )


def audit_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize geocoding results per source file. Outliers indicate enclaves or bad coordinates."""
    points = read_table(spark, data_dir, "raw_listings").select(
        "source_path", "lat", "lng"
    )
    return audits.summarize_geocoding_by_file(
        build_geocoder(spark, data_dir).geocode(points)
    )


def audit_scraped_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scraped indicators with the published rankings before they are used to fill missing values."""
    pages, cost, happiness = read_tables(
        spark, data_dir, "ranking_pages", "cost_of_living", "happiness"
    )
    return audits.compare_scraped_to_published(
        extract_page_values(pages), cost, happiness
    )


def audit_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that are distinct dimension members here but would be duplicates in a case-insensitive database."""
    return audits.find_city_spelling_variants(
        read_table(spark, data_dir, "staged_listings")
    )
