"""Least-squares fits from sufficient statistics, so input rows are aggregated once and never collected."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pandas_udf

from staymart.functions import named_exprs
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import window_clause
from staymart.sources.storage import checkpoint
from staymart.sources.tables import from_records

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DIRECT_SOLVE_LEVELS = 1024
_TOLERANCE = 1e-11


def grouped_regression(
    df: DataFrame,
    by: Sequence[str],
    target: str,
    features: Mapping[str, str],
    min_rows: int,
) -> DataFrame:
    """Fit ordinary least squares for each group with at least ``min_rows`` rows. The input must have no nulls.

    ``features`` maps each coefficient name to its decimal column. The result has ``n``, ``intercept``, the
    coefficients and ``r_squared``. The feature sums are exact, so the coefficients are null if and only if
    the solution is not unique.
    """
    scales = [10 ** df.schema[column].dataType.scale for column in features.values()]
    x_cols = [f"_x{i}" for i in range(len(features))]
    scaled_exprs = [
        f"floor(double({name}) * {scale} + 0.5D) AS {x}"
        for name, scale, x in zip(features.values(), scales, x_cols)
    ]
    terms = ["1L", *x_cols]
    gram_exprs = [
        f"sum(CAST({min(a, b)} * {max(a, b)} AS decimal(28,0)))"
        for a in terms
        for b in terms
    ]
    stats_df = (
        df.selectExpr(*by, f"{target} AS _y", *scaled_exprs)
        .groupBy(*by)
        .agg(
            *named_exprs(
                n="count(*)",
                gram=f"array({', '.join(gram_exprs)})",
                covariances=f"array({', '.join(f'covar_pop({x}, _y)' for x in x_cols)})",
                mean="avg(_y)",
                variance="IF(min(_y) < max(_y), var_pop(_y), NULL)",
            )
        )
        .where(f"n >= {min_rows}")
    )
    slopes_df = stats_df.withColumn(
        "slopes", pandas_udf(_solve_slopes, "array<double>")("gram", "covariances")
    )
    mean_contribution = " + ".join(
        f"slopes[{i}] * double(gram[{i + 1}]) / n" for i in range(len(x_cols))
    )
    explained_variance = " + ".join(
        f"slopes[{i}] * covariances[{i}]" for i in range(len(x_cols))
    )
    return slopes_df.selectExpr(
        *by,
        "n",
        f"mean - ({mean_contribution}) AS intercept",
        *[
            f"slopes[{i}] * {scale} AS {name}"
            for i, (name, scale) in enumerate(zip(features, scales))
        ],
        f"try_divide({explained_variance}, variance) AS r_squared",
    )


def _solve_slopes(grams: pd.Series, covariances: pd.Series) -> pd.Series:
    return pd.Series(
        [_gauss_jordan_solve(*group) for group in zip(grams, covariances)], dtype=object
    )


def _gauss_jordan_solve(
    gram: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Solve for the slopes by Gauss-Jordan elimination in exact rational arithmetic.

    Return None on a zero pivot, which occurs if and only if the Gram matrix is singular.
    """
    matrix = np.array([Fraction(int(total)) for total in gram]).reshape(
        len(covariances) + 1, -1
    )
    system = np.column_stack(
        [matrix, [Fraction(value) * matrix[0, 0] for value in (0.0, *covariances)]]
    )
    for i in range(len(system)):
        if system[i, i] == 0:
            return None
        pivot_row = system[i] / system[i, i]
        system -= np.outer(system[:, i], pivot_row)
        system[i] = pivot_row
    return [float(slope) for slope in system[1:, -1]]


def fit_two_way_fixed_effects(
    df: DataFrame,
    many: Sequence[str],
    few: Sequence[str],
    target: str,
    max_direct_levels: int = MAX_DIRECT_SOLVE_LEVELS,
) -> DataFrame:
    """Fit ``target`` with fixed effects for the high-cardinality factor ``many`` and the low-cardinality ``few``.

    The result has one row per observed pair of levels, with its count ``n`` and the ``fitted`` sum of effects.
    The effects of ``many`` are absorbed by demeaning, which leaves one equation per level of ``few``. Systems of
    up to ``max_direct_levels`` equations are solved directly, larger ones by conjugate gradients over DataFrames.
    """
    cells = checkpoint(
        df.groupBy(*many, *few).agg(*named_exprs(n="count(*)", y=f"avg({target})"))
    )
    levels = checkpoint(cells.groupBy(*few).agg(*named_exprs(weight="sum(n)")))
    level_count = levels.count()
    solve = _solve_directly if level_count <= max_direct_levels else _solve_iteratively
    effects_df = lookup_join(
        cells, solve(cells, levels, level_count, many, few), few, "inner"
    )
    return _demean_within_groups(effects_df, many, "y - effect").selectExpr(
        *many, *few, "n", "y - deviation AS fitted"
    )


def _demean_within_groups(
    cells: DataFrame, many: Sequence[str], value_expr: str
) -> DataFrame:
    """Add ``deviation``: ``value_expr`` minus its weighted mean within each level of ``many``."""
    means_df = checkpoint(
        cells.groupBy(*many).agg(
            *named_exprs(_mean=f"sum(n * ({value_expr})) / sum(n)")
        )
    )
    return lookup_join(cells, means_df, many, "inner").withColumn(
        "deviation", expr(f"{value_expr} - _mean")
    )


def _solve_directly(
    cells: DataFrame,
    levels: DataFrame,
    size: int,
    many: Sequence[str],
    few: Sequence[str],
) -> DataFrame:
    """Solve the normal equations on the driver.

    Assumes few levels, so that the level table, each group's cells and the aggregated system all fit in memory.
    """
    level_index_df = levels.selectExpr(
        *few, f"row_number() {window_clause([], ', '.join(few))} - 1 AS level"
    )
    groups_df = (
        cells.join(broadcast(level_index_df), list(few))
        .groupBy(*many)
        .agg(*named_exprs(cells="collect_list(struct(level, n, y))"))
        .select("cells.level", "cells.n", "cells.y")
    )
    entries_df = groups_df.mapInPandas(
        partial(_partial_normal_equations, size), "entry bigint, amount double"
    )
    entry_totals = (
        entries_df.groupBy("entry").agg(*named_exprs(amount="sum(amount)")).toArrow()
    )
    system = np.zeros((size, size + 1))
    system.flat[entry_totals["entry"].to_numpy()] = entry_totals["amount"].to_numpy()
    scale = 1 / np.sqrt(np.maximum(system.diagonal(), 0.5))
    effects = (
        scale
        * np.linalg.lstsq(
            system[:, :size] * np.outer(scale, scale), system[:, size] * scale, 1e-13
        )[0]
    )
    solution = [
        {"level": level, "effect": effect} for level, effect in enumerate(effects)
    ]
    return level_index_df.join(
        from_records(cells.sparkSession, solution, "level int, effect double"), "level"
    )


def _partial_normal_equations(
    size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one partition's contribution to the normal equations, with the right-hand side as the last column."""
    system = np.zeros((size, size + 1))
    for batch in batches:
        for levels, counts, means in batch.itertuples(index=False):
            weights = counts / counts.sum()
            system[np.ix_(levels, levels)] += np.diag(counts) - np.outer(
                counts, weights
            )
            system[levels, size] += counts * (means - weights @ means)
    nonzero_indices = np.flatnonzero(system)
    yield pd.DataFrame(
        {"entry": nonzero_indices, "amount": system.flat[nonzero_indices]}
    )


def _solve_iteratively(
    cells: DataFrame,
    levels: DataFrame,
    size: int,
    many: Sequence[str],
    few: Sequence[str],
) -> DataFrame:
    """Solve by conjugate gradients, preconditioned by the row count of each level.

    Stops once every level's mean residual is within the tolerance.
    """

    def sum_deviations(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        return (
            _demean_within_groups(df, many, value_expr)
            .groupBy(*few)
            .agg(*named_exprs(**{output_col: "sum(n * deviation)"}))
        )

    state_df = levels.join(sum_deviations(cells, "y", "residual"), list(few))
    state_df = checkpoint(state_df.selectExpr("*", "0D AS effect", "0D AS direction"))
    previous_norm = float("inf")
    for _ in range(10 * size + 100):
        convergence_df = state_df.selectExpr(
            "sum(residual * residual / weight)", "max(abs(residual) / weight)"
        )
        norm, max_error = convergence_df.collect()[0]
        if max_error <= _TOLERANCE:
            return state_df.select(*few, "effect")
        state_df = state_df.withColumn(
            "direction",
            expr(f"residual / weight + {norm / previous_norm!r}D * direction"),
        )
        change_df = sum_deviations(
            lookup_join(cells, state_df.select(*few, "direction"), few, "inner"),
            "direction",
            "change",
        )
        state_df = checkpoint(state_df.join(change_df, list(few)))
        step_size = (
            norm / state_df.selectExpr("sum(direction * change)").collect()[0][0]
        )
        updates = named_exprs(
            effect=f"effect + {step_size!r}D * direction",
            residual=f"residual - {step_size!r}D * change",
        )
        state_df = state_df.select(*few, "weight", "direction", *updates)
        previous_norm = norm
    raise ArithmeticError("the two-way fit did not converge")
