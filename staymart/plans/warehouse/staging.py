"""Validation rules for staged rows, and the transformations that conform them to the warehouse schema.

A row is *valid* if every value fits its warehouse type and no required value is null; valid rows add
dimension members. It is *loadable* if it also has all four labels; each loadable row becomes one fact.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.functions.numbers import overflows, to_decimal, to_decimal_quickly
from staymart.model import INDICATORS, MAX_LABEL_LENGTHS, MASTER_COLUMNS, MEASURE_TYPES
from staymart.plans.warehouse.schema import LABEL_COLUMNS, MEASURES, get_staged_column

REQUIRED_VALUES = ("real_sum", "room_shared", "room_private", "host_is_superhost")
REQUIRED_LABELS = ("country", "city", "room_type", "day_type")

# For each staged column, a predicate that is true when the value overflows its warehouse type.
OVERFLOW_CONDITIONS = {
    **{
        name: overflows(name, dtype)
        for name, dtype in (MEASURE_TYPES | INDICATORS).items()
    },
    # The byte length check is cheap and short-circuits the character count for nearly every label.
    **{
        name: f"({name} IS NOT NULL AND octet_length({name}) > {max_length} AND length({name}) > {max_length})"
        for name, max_length in MAX_LABEL_LENGTHS.items()
    },
}
HAS_OVERFLOW = "(" + " OR ".join(OVERFLOW_CONDITIONS.values()) + ")"
HAS_NULL_VALUE = "(" + " OR ".join(f"{name} IS NULL" for name in REQUIRED_VALUES) + ")"
HAS_NULL_LABEL = "(" + " OR ".join(f"{name} IS NULL" for name in REQUIRED_LABELS) + ")"

IS_VALID = f"NOT ({HAS_NULL_VALUE} OR {HAS_OVERFLOW})"
IS_LOADABLE = f"NOT ({HAS_NULL_LABEL} OR {HAS_NULL_VALUE} OR {HAS_OVERFLOW})"

_HOST_FLAGS = {"is_multi_listing": "multi <=> 1", "is_business_listing": "biz <=> 1"}

# Measures that arrive with full double precision (17 digits), which makes them slow to round.
LONG_MEASURES = (
    "price",
    "dist",
    "metro_dist",
    "attr_index",
    "attr_index_norm",
    "rest_index",
    "rest_index_norm",
)


def build_conformed_exprs(quickly: Collection[str] = ("price",)) -> list[str]:
    """Return SQL expressions that derive a fact's labels and rounded measures from a staged row."""

    def build_measure_expr(measure: str) -> str:
        source = get_staged_column(measure)
        convert = to_decimal_quickly if measure in quickly else to_decimal
        return (
            f"{convert(source, MEASURE_TYPES[source])} AS {measure}"
            if source in MEASURE_TYPES
            else measure
        )

    label_exprs = [
        f"{_HOST_FLAGS[label]} AS {label}" if label in _HOST_FLAGS else label
        for label in LABEL_COLUMNS
    ]
    return [*label_exprs, *map(build_measure_expr, MEASURES)]


def add_ingestion_columns(master_df: DataFrame, batch_no: str) -> DataFrame:
    """Add ``stage_id``, ``batch_no`` (given as a SQL expression) and ``scraped_at`` to master rows.

    The generated ids are nondeterministic, so write the result to storage to keep them stable.
    """
    ingestion_cols = named_exprs(
        stage_id="monotonically_increasing_id()",
        batch_no=batch_no,
        scraped_at="localtimestamp()",
    )
    return master_df.select(*ingestion_cols, *MASTER_COLUMNS)


def get_latest_batch_no(staged: DataFrame) -> int:
    """Return the highest ``batch_no``, or 0 if there are no rows."""
    return staged.selectExpr("coalesce(max(batch_no), 0)").collect()[0][0]


def select_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the valid rows with their ingestion columns, labels, rounded measures and unrounded indicators."""
    return _select_conformed(staged.filter(IS_VALID))


def select_loadable_facts(staged: DataFrame) -> DataFrame:
    """Return the loadable subset of :func:`select_valid_rows`: the facts to load, with labels instead of keys."""
    return _select_conformed(staged.filter(IS_LOADABLE))


def add_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Add ``null_columns``, ``overflow_columns`` and ``verdict`` to rows that aren't loadable."""

    def build_failed_columns_expr(conditions: Mapping[str, str]) -> str:
        return (
            "concat_ws(',', "
            + ", ".join(
                f"IF({conditions[name]}, '{name}', NULL)" for name in sorted(conditions)
            )
            + ")"
        )

    null_conditions = {
        name: f"{name} IS NULL" for name in REQUIRED_VALUES + REQUIRED_LABELS
    }
    with_reasons = rejected.select(
        "*",
        *named_exprs(
            null_columns=build_failed_columns_expr(null_conditions),
            overflow_columns=build_failed_columns_expr(OVERFLOW_CONDITIONS),
        ),
    )
    return with_reasons.selectExpr(
        "*",
        f"IF({HAS_NULL_VALUE} OR overflow_columns != '', 'unsound', 'unlabelled') AS verdict",
    )


def get_earliest_indicators(valid_df: DataFrame) -> DataFrame:
    """Return the rounded indicators of each country's earliest row, which are the ones an insert-only load keeps."""
    earliest_expr = f"min(struct(batch_no, first_id, {', '.join(INDICATORS)}))"
    return _aggregate_indicators(
        valid_df, {name: f"{earliest_expr}.{name}" for name in INDICATORS}
    )


def get_latest_indicators(valid_df: DataFrame) -> DataFrame:
    """Return the latest non-null value of each indicator per country, rounded."""
    latest_template = (
        "max_by({0}, struct(batch_no, last_id)) FILTER (WHERE {0} IS NOT NULL)"
    )
    return _aggregate_indicators(
        valid_df, {name: latest_template.format(name) for name in INDICATORS}
    )


def _aggregate_indicators(
    valid_df: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    # Aggregate in two stages so that the pass over all rows stays a plain hash aggregation.
    indicator_versions = valid_df.filter("country IS NOT NULL").groupBy(
        "country", *INDICATORS, "batch_no"
    )
    return (
        indicator_versions.agg(
            *named_exprs(first_id="min(stage_id)", last_id="max(stage_id)")
        )
        .groupBy("country")
        .agg(
            *named_exprs(
                **{
                    name: to_decimal(agg_exprs[name], dtype)
                    for name, dtype in INDICATORS.items()
                }
            )
        )
    )


def _select_conformed(staged: DataFrame) -> DataFrame:
    return staged.selectExpr(
        "stage_id", "batch_no", "scraped_at", *build_conformed_exprs(), *INDICATORS
    )
