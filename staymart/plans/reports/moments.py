"""Exact per-city sums of distance and price, used to compute their correlation.

The sums are additive, so a stored summary can be updated incrementally without rereading old facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.functions.numbers import pearson
from staymart.plans.warehouse.schema import CITY
from staymart.sources.tables import Table

MOMENT_SUMS = {
    "listing_count": "1",
    "sum_price": "price",
    "sum_price_sq": "price * price",
    "sum_dist": "dist",
    "sum_dist_sq": "dist * dist",
    "sum_dist_price": "dist * price",
}
_DECIMAL_PLACES = {
    "sum_price": 2,
    "sum_price_sq": 4,
    "sum_dist": 4,
    "sum_dist_sq": 8,
    "sum_dist_price": 6,
}


def compute_pearson_correlations(sums_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per city, sorted ascending. All facts are included; null distances count as 0."""
    scaled_sums = {
        name: f"coalesce({name}, 0) * {10**scale}"
        for name, scale in _DECIMAL_PLACES.items()
    }
    correlation_expr = pearson(
        "listing_count",
        "sum_dist",
        "sum_price",
        "sum_dist_price",
        "sum_dist_sq",
        "sum_price_sq",
    )
    return (
        sums_df.select(*CITY.labels, "listing_count", *named_exprs(**scaled_sums))
        .selectExpr(
            *CITY.labels, f"round({correlation_expr}, 3) AS dist_price_correlation"
        )
        .orderBy("dist_price_correlation", *CITY.labels)
    )


def start(summary_table: Table, facts_df: DataFrame) -> None:
    """Overwrite the summary table with the per-city sums of ``facts_df``."""
    summary_table.replace(_sum_by_city(facts_df, MOMENT_SUMS, "batch_no"))


def refresh(summary_table: Table, facts_df: DataFrame) -> None:
    """Merge in the batches of ``facts_df`` above the summary's high-water mark. This is idempotent."""
    stored_df = summary_table.read()
    last_merged_batch = stored_df.selectExpr("max(last_batch)").collect()[0][0]
    new_facts_df = (
        facts_df
        if last_merged_batch is None
        else facts_df.filter(f"batch_no > {last_merged_batch}")
    )
    combined_df = stored_df.unionByName(
        _sum_by_city(new_facts_df, MOMENT_SUMS, "batch_no")
    )
    summary_table.replace(
        _sum_by_city(combined_df, {name: name for name in MOMENT_SUMS}, "last_batch")
    )


def _sum_by_city(df: DataFrame, terms: dict[str, str], batch_col: str) -> DataFrame:
    decimal_types = {
        name: f"decimal(38,{scale})" for name, scale in _DECIMAL_PLACES.items()
    }
    agg_exprs = {
        name: f"CAST(sum({term}) AS {decimal_types.get(name, 'bigint')})"
        for name, term in terms.items()
    }
    return df.groupBy(*CITY.labels).agg(
        *named_exprs(**agg_exprs, last_batch=f"max({batch_col})")
    )
