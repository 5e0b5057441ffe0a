"""Streaming query definitions. The caller sets the checkpoint location and trigger.

Each flow keeps its state in its output tables rather than in its checkpoint, so a live query can resume from the
output of a replay.

Spark may retry a micro-batch after a failure, so all writes are idempotent. Appends and running totals are keyed by
query ID and batch ID and applied exactly once; upserts keep the latest row per key. No flow uses a watermark,
because late rows must always be counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions import sum_exprs
from staymart.operators.joins import LookupTable
from staymart.plans.cleaning import listings
from staymart.plans.cleaning.geocoding import Geocoder, enrich
from staymart.plans.rankings.extraction import extract_page_values
from staymart.plans.reports.standard import AVG_PRICE, PRICE_SUMS
from staymart.plans.warehouse import loading, staging
from staymart.plans.warehouse.deliveries import checked
from staymart.plans.warehouse.receipts import STREAM, part_name
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.landing import LandingZone
from staymart.sources.tables import Table

# Measures of a running price report. Each micro-batch adds to the count and total; the average is derived from them.
PRICE_COLUMNS = {
    "listing_count": "bigint",
    "total_price": "decimal(30,2)",
    "avg_price": "decimal(10,2)",
}


def stack_files(
    lines_df: DataFrame, landing: LandingZone, target: Table, quarantine: Table
) -> DataStreamWriter:
    """Append records from incoming listing files to ``target``, routing oversized records to ``quarantine``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings.ingest_listing_files(
            landing.pieces(batch_df),
            target,
            quarantine,
            part_name(_get_query_id(batch_df), batch_id),
        )

    return lines_df.writeStream.foreachBatch(append_batch)


def enrich_listings(
    raw_df: DataFrame, geocoder: Geocoder, indicators: LookupTable, target: Table
) -> DataStreamWriter:
    """Geocode and enrich incoming raw listings, and append them to ``target``."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.append(
            enrich(batch_df, geocoder, indicators),
            part_name(_get_query_id(batch_df), batch_id),
        )

    return raw_df.select(
        "row_id", "source_path", "lat", "lng"
    ).writeStream.foreachBatch(append_batch)


def load_warehouse(staged_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each micro-batch of staged rows into the warehouse as one delivery."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checked(batch_df, _get_query_id(batch_df), batch_id) as delivery:
            loading.load(warehouse, delivery)

    return staged_df.writeStream.foreachBatch(load_batch)


def deduplicate_staged_rows(staged_df: DataFrame, target: Table) -> DataStreamWriter:
    """Append staged rows to ``target``, deduplicating by ``stage_id`` within and across micro-batches."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.selectExpr("min(stage_id)", "max(stage_id)").first()
        # IDs mostly increase over time, so Parquet min/max statistics let this filter skip nearly all existing data.
        existing_ids = (
            target.read()
            .filter(col("stage_id").between(min_id, max_id))
            .select("stage_id")
        )
        # Duplicates are identical in every column. Each task drops its own before the shuffle, which limits skew.
        new_df = batch_df.dropDuplicates(["stage_id"]).join(
            existing_ids, "stage_id", "left_anti"
        )
        target.append(new_df, part_name(_get_query_id(batch_df), batch_id))

    return staged_df.writeStream.foreachBatch(append_batch)


def update_city_prices(staged_df: DataFrame, report: Table) -> DataStreamWriter:
    """Incrementally update the average price per city name and day type."""
    return _update_average_prices(
        staging.select_loadable_facts(staged_df), ["city", "day_type"], report
    )


def update_weekly_prices(staged_df: DataFrame, report: Table) -> DataStreamWriter:
    """Incrementally update the average price per country and scrape week. Late rows update their original week."""
    dated_df = staging.select_loadable_facts(staged_df).filter("scraped_at IS NOT NULL")
    weekly_df = dated_df.selectExpr(
        "trunc(date(scraped_at), 'week') AS week_start", "country", "price"
    )
    return _update_average_prices(weekly_df, ["week_start", "country"], report)


def upsert_latest_indicators(pages_df: DataFrame, target: Table) -> DataStreamWriter:
    """Upsert each country's indicators, keeping the value from the most recently fetched page that has one."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        values_df = extract_page_values(batch_df).selectExpr(
            "country", "indicator_name", "value AS latest_value", "page_id.*"
        )
        target.upsert(
            values_df,
            ["country", "indicator_name"],
            newest_by=["fetched_at", "page_id"],
        )

    # Pack fetched_at into the page_id struct so that it is preserved through extraction.
    return pages_df.selectExpr(
        "struct(page_id, fetched_at) AS page_id", "html"
    ).writeStream.foreachBatch(upsert_batch)


def _update_average_prices(
    facts_df: DataFrame, group_cols: Sequence[str], report: Table
) -> DataStreamWriter:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if report.is_marked(marker := part_name(_get_query_id(batch_df), batch_id)):
            return
        combined_df = (
            batch_df.groupBy(*group_cols)
            .agg(*sum_exprs(PRICE_SUMS))
            .union(report.read().select(*group_cols, *PRICE_SUMS))
        )
        totals_df = combined_df.groupBy(*group_cols).agg(*sum_exprs(list(PRICE_SUMS)))
        totals_df = totals_df.withColumn(
            "total_price", col("total_price").cast(PRICE_COLUMNS["total_price"])
        )
        report.replace(totals_df.withColumn("avg_price", expr(AVG_PRICE)), marker)

    return facts_df.select(*group_cols, "price").writeStream.foreachBatch(merge_batch)


def _get_query_id(batch_df: DataFrame) -> str:
    """Return the running query's prefixed ID. Like the batch ID sequence, it lasts as long as the checkpoint."""
    return f"{STREAM}{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
