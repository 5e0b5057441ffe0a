"""Jobs that run a streaming query over all available data and return its output.

With ``inbox_dir``, a job processes the files that have arrived since its last run with the same ``output_dir``,
which no other job should write to. Without it, the job resets its output and replays its input table.
A later run with an inbox then processes that entire inbox on top of the replayed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions import named_exprs
from staymart.model import INDICATORS, PAGE_COLUMNS, RAW_COLUMNS, STAGED_COLUMNS
from staymart.operators.joins import LookupTable
from staymart.plans.cleaning.indicators import merge_indicators
from staymart.plans.cleaning.listings import OVERLONG_COLUMNS, STACKED_COLUMNS
from staymart.plans.inputs import build_geocoder, read_stored_members
from staymart.plans.warehouse.dimensions import flag_new_members
from staymart.plans.warehouse.schema import CITY, COUNTRY, FACT_TABLE
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import checkpoint
from staymart.sources.tables import read_tables
from staymart.streaming import flows
from staymart.streaming.feeds import StreamJob


def stream_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Ingest each new listing file exactly once and return per-file summary statistics."""
    job = StreamJob("listing_files", spark, data_dir, output_dir, inbox_dir)
    target = job.table("stacked_listings", STACKED_COLUMNS)
    quarantine = job.table("overlong_records", OVERLONG_COLUMNS)
    job.feed(target).files(
        lambda lines_df, landing: flows.stack_files(
            lines_df, landing, target, quarantine
        )
    )
    per_file = target.read().groupBy("file_path", "day_type")
    return per_file.agg(
        *named_exprs(
            listing_count="count(*)",
            priced_count="count(real_sum)",
            max_price="max(real_sum)",
        )
    )


def stream_geocode_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Geocode incoming raw listings, join their indicators and return the enriched table.

    If ``tree_dir`` is given, the geocoder caches its search tree there for later runs.
    """
    job = StreamJob("raw_listings", spark, data_dir, output_dir, inbox_dir)
    geocoder = build_geocoder(spark, data_dir, tree_dir)
    indicators = LookupTable(
        checkpoint(
            merge_indicators(
                *read_tables(spark, data_dir, "cost_of_living", "happiness")
            )
        )
    )
    columns = {
        "row_id": "bigint",
        "day_type": "string",
        "city": "string",
        "country": "string",
    }
    target = job.table(
        "enriched_listings", columns | dict.fromkeys(INDICATORS, "double")
    )
    job.feed(target).rows(
        RAW_COLUMNS,
        lambda raw_df: flows.enrich_listings(raw_df, geocoder, indicators, target),
    )
    return target.read()


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Load incoming staged rows into the star schema and return each city's listing count and total price."""
    job = StreamJob("staged_listings", spark, data_dir, output_dir, inbox_dir)
    warehouse = Warehouse(job.outputs / "warehouse")
    members = read_stored_members(spark, data_dir, COUNTRY, CITY)

    def run_load(target: Warehouse) -> None:
        job.feed(target.tables[FACT_TABLE]).rows(
            STAGED_COLUMNS, lambda staged_df: flows.load_warehouse(staged_df, target)
        )

    if job.continues:
        run_load(warehouse if warehouse.exists() else warehouse.create(members))
    else:
        with warehouse.replacement() as new_warehouse:
            new_warehouse.seed(members)
            run_load(new_warehouse)
    totals_df = (
        warehouse.read(FACT_TABLE)
        .groupBy(CITY.key)
        .agg(*named_exprs(n="count(*)", total="sum(price)"))
    )
    cities_df = flag_new_members(warehouse, CITY, members[CITY]).join(
        totals_df, CITY.key, "left"
    )
    measures = named_exprs(
        listing_count="coalesce(n, 0)", total_price="coalesce(total, 0)"
    )
    return cities_df.select(CITY.key, *CITY.labels, "is_new", *measures)


def stream_drop_resent_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Deduplicate staged rows so that each produces a single fact, no matter how late a duplicate arrives."""
    job = StreamJob("staged_listings", spark, data_dir, output_dir, inbox_dir)
    target = job.table("unique_listings", STAGED_COLUMNS)
    job.feed(target).rows(
        STAGED_COLUMNS,
        lambda staged_df: flows.deduplicate_staged_rows(staged_df, target),
    )
    return target.read().select(
        "stage_id", "batch_no", "city", "country", "day_type", "real_sum"
    )


def stream_price_by_city_day_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the report of average prices per city and day type from incoming staged rows."""
    job = StreamJob("staged_listings", spark, data_dir, output_dir, inbox_dir)
    report = job.table(
        "price_by_city_day_type",
        {"city": "string", "day_type": "string"} | flows.PRICE_COLUMNS,
    )
    job.feed(report).rows(
        STAGED_COLUMNS, lambda staged_df: flows.update_city_prices(staged_df, report)
    )
    return report.read().select("city", "day_type", "avg_price", "listing_count")


def stream_weekly_country_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally update listing counts and average prices per country and week, including late-arriving rows."""
    job = StreamJob("staged_listings", spark, data_dir, output_dir, inbox_dir)
    report = job.table(
        "weekly_country_prices",
        {"week_start": "date", "country": "string"} | flows.PRICE_COLUMNS,
    )
    job.feed(report).rows(
        STAGED_COLUMNS, lambda staged_df: flows.update_weekly_prices(staged_df, report)
    )
    return report.read().drop("total_price")


def stream_latest_page_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest scraped indicators for each country, handling pages that arrive out of order."""
    job = StreamJob("ranking_pages", spark, data_dir, output_dir, inbox_dir)
    columns = {
        "country": "string",
        "indicator_name": "string",
        "latest_value": "double",
        "page_id": "bigint",
    }
    target = job.table("latest_indicators", columns | {"fetched_at": "timestamp_ntz"})
    job.feed(target).rows(
        PAGE_COLUMNS, lambda pages_df: flows.upsert_latest_indicators(pages_df, target)
    )
    return target.read().select(*columns)
