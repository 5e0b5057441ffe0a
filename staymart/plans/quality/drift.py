"""Distribution drift between pending batches and the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staymart.functions import named_exprs, sum_exprs
from staymart.operators.joins import LookupTable
from staymart.operators.ranking import running_totals
from staymart.sources.storage import checkpoint

DRIFT_MEASURES = ("price", "person_capacity", "guest_satisfaction_overall", "dist")

_BASELINE_KEYS = ["country", "measure_name"]
_BATCH_KEYS = ["batch_no", *_BASELINE_KEYS]


def compute_batch_drift(
    pending_facts: DataFrame, stored_facts: DataFrame, city_countries: DataFrame
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between pending and stored facts per batch, country and measure.

    Between consecutive batch values, the batch CDF is constant and the baseline CDF is non-decreasing, so the maximum
    difference occurs at or just below a batch value. The baseline's cumulative counts are therefore computed once and
    looked up at those values, instead of joining the full baseline to every batch. No step sorts an entire country in
    a single task.
    """
    batch_counts = checkpoint(
        _value_counts(pending_facts, ["batch_no", "country"], "new")
    )
    relevant_cities = city_countries.join(
        batch_counts.select("country").distinct(), "country"
    )
    stored_counts = _value_counts(
        LookupTable(checkpoint(relevant_cities)).join(
            stored_facts, ["city_key"], "inner"
        ),
        ["country"],
        "old",
    )
    eval_points = batch_counts.selectExpr(*_BASELINE_KEYS, "value", "0L AS old")
    baseline = checkpoint(
        stored_counts.unionByName(eval_points)
        .dropna()
        .groupBy(*_BASELINE_KEYS, "value")
        .agg(*sum_exprs(["old"]))
    )

    cumulative_counts = running_totals(
        batch_counts.dropna(), _BATCH_KEYS, "value", ["new"]
    ).join(
        running_totals(baseline, _BASELINE_KEYS, "value", ["old"]),
        [*_BASELINE_KEYS, "value"],
    )
    max_cdf_diff = f"max(greatest({_scaled_cdf_diff('new_before', 'old_before')}, {_scaled_cdf_diff('new_before + new', 'old_before + old')}))"
    return (
        batch_counts.groupBy(*_BATCH_KEYS)
        .agg(*named_exprs(new_count="sum(IF(value IS NULL, 0, new))"))
        .join(
            baseline.groupBy(*_BASELINE_KEYS).agg(
                *named_exprs(stored_count="sum(old)")
            ),
            _BASELINE_KEYS,
            "left",
        )
        .fillna({"stored_count": 0})
        .join(
            cumulative_counts.groupBy(*_BATCH_KEYS).agg(*named_exprs(gap=max_cdf_diff)),
            _BATCH_KEYS,
            "left",
        )
        .withColumn("drift", expr("try_divide(gap, double(new_count) * stored_count)"))
        .select(*_BATCH_KEYS, "new_count", "stored_count", "drift")
    )


def _value_counts(facts: DataFrame, group_cols: list[str], count_col: str) -> DataFrame:
    measure_exprs = [
        f"CAST({measure} AS decimal(12,4)) AS {measure}" for measure in DRIFT_MEASURES
    ]
    unpivoted = facts.selectExpr(*group_cols, *measure_exprs).unpivot(
        group_cols, list(DRIFT_MEASURES), "measure_name", "value"
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(
        *named_exprs(**{count_col: "count(*)"})
    )


def _scaled_cdf_diff(batch_cumulative: str, baseline_cumulative: str) -> str:
    """Build the SQL for the absolute CDF difference, multiplied by both totals so that it is an exact integer."""
    return f"abs(CAST({batch_cumulative} AS decimal(18,0)) * old_total - CAST({baseline_cumulative} AS decimal(18,0)) * new_total)"
