"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Both operators here locate the
target positions with cumulative counts instead. A quantile is the value at position ``probability * (n - 1)`` of
the sorted non-null values, interpolated linearly. Groups with no non-null values are omitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import window_clause, running_totals, sum_before
from staymart.sources.storage import checkpoint

MAX_SORT_ROWS = 1_000_000
_NUM_BINS = 4096
_ROUNDING_FUNCTIONS = ("floor", "ceil")
_BIN_AGGS = {"n": "count(*)", "_low": "min(_value)", "_high": "max(_value)"}


def decimal_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute quantiles of a decimal column in one scan, shuffling only the count of each distinct value.

    ``extra_aggs`` are additional aggregates over the distinct values and their counts ``n``.
    """
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(*named_exprs(n="count(*)"))
    )
    cumulative_df = running_totals(counts_df, by, value_col, ["n"])
    return cumulative_df.groupBy(*by).agg(
        *named_exprs(
            **(extra_aggs or {}), **_interpolate_quantiles(value_col, probabilities)
        )
    )


def describe_doubles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quantiles of a double column.

    A log-scale histogram provides the moments and identifies the bins that contain the target positions. Further
    scans split those bins until each has one distinct value or at most ``max_sort_rows`` rows, and only these are
    sorted. The values may all be distinct but must not be NaN, and the ``by`` columns must not contain nulls.
    """
    values_df = df.selectExpr(*by, f"{value_col} AS _value").filter(
        "_value IS NOT NULL"
    )
    # 32 buckets per power of two; the offset keeps the smallest positive double's bucket above the zero bucket.
    bucket_expr = "IF(_value = 0, 0, IF(_value < 0, -1, 1) * floor(32 * (log2(abs(_value)) + 1100)))"
    histogram_df = checkpoint(
        values_df.groupBy(*by, *named_exprs(_bucket=bucket_expr))
        .agg(
            *named_exprs(**_BIN_AGGS, _mean="avg(_value)", _variance="var_pop(_value)")
        )
        .select(
            "*",
            *named_exprs(
                n_before=sum_before("n", by, "_low"),
                n_total=f"sum(n) {window_clause(by)}",
            ),
            *named_exprs(
                _overall=f"sum(n * _mean) {window_clause(by)} / sum(n) {window_clause(by)}"
            ),
        )
    )
    moments_df = histogram_df.groupBy(*by).agg(
        *named_exprs(
            value_count="sum(n)",
            mean_value="max(_overall)",
            std_value="sqrt(try_divide(sum(n * (_variance + pow(_mean - _overall, 2))), sum(n) - 1))",
            min_value="min(_low)",
            max_value="max(_high)",
        )
    )

    is_target_bin = " OR ".join(
        _contains_quantile(rounding, p)
        for p in probabilities.values()
        for rounding in _ROUNDING_FUNCTIONS
    )
    bins_df = histogram_df.filter(is_target_bin).select(
        *by, *_BIN_AGGS, "n_before", "n_total"
    )
    while bins_df.filter(f"_low < _high AND n > {max_sort_rows}").count():
        bins_df = checkpoint(
            _refine_bins(bins_df, values_df, by, max_sort_rows).filter(is_target_bin)
        )
    quantiles_df = (
        _refine_bins(bins_df, values_df, by, max_sort_rows)
        .groupBy(*by)
        .agg(*named_exprs(**_interpolate_quantiles("_low", probabilities)))
    )
    return moments_df.join(quantiles_df, list(by))


def _refine_bins(
    bins_df: DataFrame, values_df: DataFrame, by: Sequence[str], max_sort_rows: int
) -> DataFrame:
    """Split each multi-value bin into its distinct values if it is small enough, otherwise into equal-width bins."""
    sub_bin_expr = f"IF(n <= {max_sort_rows}, _value, floor((_value - _low) / (_high - _low) * {_NUM_BINS}))"
    sub_bins_df = (
        lookup_join(values_df, bins_df.filter("_low < _high"), by, "inner")
        .filter("_value >= _low AND _value <= _high")
        .groupBy(*by, "n_total", *named_exprs(_start="n_before", _piece=sub_bin_expr))
        .agg(*named_exprs(**_BIN_AGGS))
        .selectExpr(
            "* EXCEPT (_start, _piece)",
            f"_start + {sum_before('n', [*by, '_start'], '_low')} AS n_before",
        )
    )
    return bins_df.filter("_low = _high").unionByName(sub_bins_df)


def _quantile_position(p: float) -> str:
    return f"({p}D * (n_total - 1))"


def _contains_quantile(rounding: str, p: float) -> str:
    return f"{rounding}({_quantile_position(p)}) BETWEEN n_before AND n_before + n - 1"


def _interpolate_quantiles(
    value_col: str, probabilities: Mapping[str, float]
) -> dict[str, str]:
    """Return SQL aggregates that interpolate quantiles from a cumulative frequency table.

    Each row has a value's count ``n``, the count of smaller values ``n_before`` and the group size ``n_total``.
    """
    quantile_exprs = {}
    for name, p in probabilities.items():
        lower, upper = (
            f"max(IF({_contains_quantile(rounding, p)}, {value_col}, NULL))"
            for rounding in _ROUNDING_FUNCTIONS
        )
        weight = f"CAST(max({_quantile_position(p)}) % 1 AS decimal(16,15))"
        quantile_exprs[name] = (
            f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {weight})"
        )
    return quantile_exprs
