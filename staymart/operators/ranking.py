"""Ranking and top-k operators that avoid shuffling a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from staymart.functions import sum_exprs


def window_clause(by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def sum_before(weight: str, by: Sequence[str], order_by: str) -> str:
    """Return SQL for the cumulative sum of ``weight`` over a window, excluding the current row."""
    return f"(sum({weight}) {window_clause(by, order_by, 'ROWS UNBOUNDED PRECEDING')} - {weight})"


def running_totals(
    df: DataFrame, by: Sequence[str], value_col: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the total weight of the group's smaller values, and the group's ``<weight>_total``.

    ``df`` has one row per group and non-null decimal ``value_col``. Values are bucketed by their leading digits:
    one window runs within each bucket and another over the bucket totals. For a decimal of precision p, neither
    window has more than 2 * 10^(p/2) rows, regardless of group size.

    ``df`` is read twice. Spark reuses its shuffle if it has no aggregates besides the weights.
    """
    decimal_type = df.schema[value_col].dataType
    bucket_width = 10.0 ** (decimal_type.precision // 2 - decimal_type.scale)
    bucketed_df = df.selectExpr(
        "*", f"floor(double({value_col}) / {bucket_width!r}D) AS _bucket"
    )
    # Each bucket gets an offset row with a null value, which sorts first and holds the weight of all earlier buckets.
    offsets_df = (
        bucketed_df.groupBy(*by, "_bucket")
        .agg(*sum_exprs(weights))
        .selectExpr(
            *by,
            "_bucket",
            *[f"{sum_before(weight, by, '_bucket')} AS {weight}" for weight in weights],
            *[
                f"sum({weight}) {window_clause(by)} AS _all_{weight}"
                for weight in weights
            ],
        )
    )
    bucket_cols = [*by, "_bucket"]
    order_by = f"{value_col} NULLS FIRST"
    cumulative_window = window_clause(bucket_cols, order_by, "ROWS UNBOUNDED PRECEDING")
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            *[
                f"{sum_before(weight, bucket_cols, order_by)} AS {weight}_before"
                for weight in weights
            ],
            *[
                f"max(_all_{weight}) {cumulative_window} AS {weight}_total"
                for weight in weights
            ],
        )
        .filter(f"{value_col} IS NOT NULL")
    )


def top_k_distinct(
    df: DataFrame, by: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` distinct rows per group, ranked in ``rank_col``. Only duplicates may tie in ``order_by``.

    Spark computes a local top-k for each input partition before the shuffle. Only these candidates are
    deduplicated, which avoids shuffling the whole table.
    """
    candidates_df = (
        df.withColumn("_source", spark_partition_id())
        .withColumn(
            rank_col, expr(f"dense_rank() {window_clause([*by, '_source'], order_by)}")
        )
        .filter(f"{rank_col} <= {k}")
        .drop("_source", rank_col)
        .distinct()
    )
    return candidates_df.withColumn(
        rank_col, expr(f"row_number() {window_clause(by, order_by)}")
    ).filter(f"{rank_col} <= {k}")
