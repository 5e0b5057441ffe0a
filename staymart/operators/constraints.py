"""Uniqueness and foreign key checks, implemented as queries because Parquet tables don't enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions import named_exprs


class ConstraintViolation(Exception):
    """Raised when stored data violates an integrity constraint."""


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their count in ``copies``. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(*named_exprs(copies="count(*)"))
    )
    return counts.filter("copies > 1")


def count_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return a single row with ``surplus``, the number of rows that duplicate an earlier row's integer id.

    Ids are shuffled as bitmaps, so consecutive ids take one bit each.
    """
    bitmap = f"bitmap_construct_agg(bitmap_bit_position({id_col}))"
    buckets = df.groupBy(*named_exprs(bucket=f"bitmap_bucket_number({id_col})"))
    counts = buckets.agg(
        *named_exprs(surplus=f"count({id_col}) - bitmap_count({bitmap})")
    )
    return counts.select(*named_exprs(surplus="coalesce(sum(surplus), 0)"))


def count_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key_cols: Sequence[str],
    weight_expr: str = "1",
) -> DataFrame:
    """Return a single row with the number of child rows checked, orphan rows and distinct orphan keys.

    Both sides are reduced to distinct keys first, so hot keys don't skew the join. ``weight_expr`` is a SQL
    expression for the number of rows that each row of ``child_df`` represents.
    """
    child_counts = child_df.groupBy(*key_cols).agg(
        *named_exprs(n=f"sum({weight_expr})")
    )
    parent_keys = (
        parent_df.select(*key_cols).distinct().selectExpr("*", "true AS known")
    )
    return child_counts.join(parent_keys, list(key_cols), "left").select(
        *named_exprs(
            checked_rows="coalesce(sum(n), 0)",
            orphan_rows="coalesce(sum(n) FILTER (WHERE known IS NULL), 0)",
            orphan_keys="count_if(known IS NULL)",
        )
    )
