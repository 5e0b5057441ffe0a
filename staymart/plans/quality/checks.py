"""Checks that validate staged rows against the warehouse constraints before loading."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs
from staymart.model import INDICATORS, MAX_LABEL_LENGTHS
from staymart.operators.constraints import count_orphans, find_duplicate_keys
from staymart.operators.joins import union_by_name
from staymart.operators.profiling import aggregate_per_column
from staymart.plans.warehouse import staging
from staymart.plans.warehouse.schema import LABEL_COLUMNS, Dimension
from staymart.sources.storage import checkpoint


def count_required_nulls(staged: DataFrame) -> DataFrame:
    """Count nulls per batch and required column.

    A null in a value column fails the load, while a null in a label column only drops the row.
    """
    count_exprs = {"row_count": "count(*)", "null_count": "count(*) - count({0})"}
    is_value_column = (
        f"column_name IN ({', '.join(map(literal, staging.REQUIRED_VALUES))})"
    )
    null_counts = aggregate_per_column(
        staged,
        staging.REQUIRED_VALUES + staging.REQUIRED_LABELS,
        count_exprs,
        by=["batch_no"],
    )
    return null_counts.selectExpr(
        "*", f"null_count > 0 AND {is_value_column} AS breaks_load"
    )


def find_overflow_values(staged: DataFrame) -> DataFrame:
    """Find values that overflow their warehouse data type, reporting the numeric value or the string length."""
    violation_exprs = ", ".join(
        f"IF({condition}, struct('{name}' AS column_name,"
        f" double({f'length({name})' if name in MAX_LABEL_LENGTHS else name}) AS found_value), NULL)"
        for name, condition in staging.OVERFLOW_CONDITIONS.items()
    )
    overflow_rows = staged.filter(staging.HAS_OVERFLOW)
    return overflow_rows.selectExpr(
        "stage_id", f"inline(array_compact(array({violation_exprs})))"
    ).distinct()


def repeats(staged: DataFrame, cost: DataFrame, happiness: DataFrame) -> DataFrame:
    """Find duplicate keys that would duplicate facts, fan out listings or give a country multiple dimension rows."""
    keys_by_rule = {
        "stage_id": staged.select("stage_id"),
        "cost_country": cost.select("country"),
        "happiness_country": happiness.select("country"),
        "dim_country": staged.select("country", *INDICATORS)
        .distinct()
        .select("country"),
    }
    return union_by_name(
        find_duplicate_keys(key_values.toDF("key"), ["key"]).selectExpr(
            f"'{rule}' AS rule_name", "string(key) AS key_value", "copies"
        )
        for rule, key_values in keys_by_rule.items()
    )


def count_label_combinations(staged: DataFrame) -> DataFrame:
    """Count valid rows per batch and label combination. The result is checkpointed for reuse across checks."""
    return checkpoint(
        staging.select_valid_rows(staged)
        .groupBy("batch_no", *LABEL_COLUMNS)
        .agg(*named_exprs(row_count="count(*)"))
    )


def count_fact_orphans(
    label_counts: DataFrame, members_by_dimension: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count, per dimension, the loadable rows from :func:`count_label_combinations` with no matching member."""
    loadable = label_counts.filter(f"NOT {staging.HAS_NULL_LABEL}")
    return union_by_name(
        count_orphans(loadable, members, dimension.labels, "row_count").selectExpr(
            f"'fact_{dimension.subject}' AS relationship", "*"
        )
        for dimension, members in members_by_dimension.items()
    )
