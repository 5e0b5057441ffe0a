"""Constraint checks for a stored warehouse, and row count reconciliation against its staged input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.operators.constraints import (
    ConstraintViolation,
    count_orphans,
    find_duplicate_keys,
    count_duplicate_ids,
)
from staymart.operators.joins import cross_join_single_rows, union_by_name
from staymart.plans.warehouse.schema import (
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    Dimension,
)
from staymart.plans.warehouse.staging import REQUIRED_LABELS
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import checkpoint


def check_dimension_constraints(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Return ``table_name``, ``rule_name`` and ``violations`` for each constraint of one dimension."""
    dim_df = warehouse.read(dimension.name)
    violation_counts = {
        "not_null": dim_df.filter(
            _any_null([dimension.key, *dimension.natural_key])
        ).selectExpr("count(*)"),
        "unique_key": count_duplicate_ids(dim_df, dimension.key),
        "unique_member": find_duplicate_keys(dim_df, dimension.natural_key).selectExpr(
            "count(*)"
        ),
    }
    if parent := dimension.parent:
        violation_counts[f"refers_to_{parent.name}"] = _count_orphans(
            dim_df, warehouse, parent
        )
    return _union_violation_counts(dimension.name, violation_counts)


def check_all_constraints(warehouse: Warehouse) -> DataFrame:
    """Run :func:`check_dimension_constraints` on every dimension, and equivalent checks on the fact table.

    The fact table is scanned twice.
    """
    facts = warehouse.read(FACT_TABLE)
    foreign_keys = [dimension.key for dimension in FACT_DIMENSIONS]
    agg_exprs = named_exprs(
        n="count(*)",
        incomplete=f"count_if({_any_null([FACT_KEY, *foreign_keys, 'price'])})",
    )
    key_counts = checkpoint(facts.groupBy(*foreign_keys).agg(*agg_exprs))
    violation_counts = {
        "not_null": key_counts.selectExpr("coalesce(sum(incomplete), 0)"),
        "unique_key": count_duplicate_ids(facts, FACT_KEY),
        **{
            f"refers_to_{parent.name}": _count_orphans(
                key_counts, warehouse, parent, "n"
            )
            for parent in FACT_DIMENSIONS
        },
    }
    return union_by_name(
        [
            *[
                check_dimension_constraints(warehouse, dimension)
                for dimension in DIMENSIONS
            ],
            _union_violation_counts(FACT_TABLE, violation_counts),
        ]
    )


def require_no_violations(check_results: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any check found a violation."""
    if failed_checks := check_results.filter("violations > 0").collect():
        raise ConstraintViolation(
            "; ".join(
                f"{table} {rule}: {count}" for table, rule, count in failed_checks
            )
        )


def reconcile_counts(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return one row counting staged rows, stored facts, and quarantined rows by first matching rejection reason."""
    null_label_cases = " ".join(
        f"WHEN {label} IS NULL THEN 'no_{label}'" for label in REQUIRED_LABELS
    )
    reasons = ["unsound", *[f"no_{label}" for label in REQUIRED_LABELS]]
    reason_expr = f"CASE WHEN verdict = 'unsound' THEN verdict {null_label_cases} END"
    rejected = warehouse.quarantine.read().select(*named_exprs(reason=reason_expr))
    return cross_join_single_rows(
        staged.selectExpr("count(*) AS silver_row_count"),
        warehouse.read(FACT_TABLE).selectExpr("count(*) AS gold_row_count"),
        rejected.selectExpr(
            *[f"count_if(reason = '{reason}') AS {reason}_rows" for reason in reasons]
        ),
    )


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _count_orphans(
    child_df: DataFrame, warehouse: Warehouse, parent: Dimension, weight: str = "1"
) -> DataFrame:
    non_null_df = child_df.dropna(subset=[parent.key])
    return count_orphans(
        non_null_df, warehouse.read(parent.name), [parent.key], weight
    ).select("orphan_rows")


def _union_violation_counts(
    table: str, violation_counts: dict[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        count_df.toDF("violations").selectExpr(
            f"'{table}' AS table_name", f"'{rule}' AS rule_name", "violations"
        )
        for rule, count_df in violation_counts.items()
    )
