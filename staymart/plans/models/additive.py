"""Additive models with one term per numeric feature and one per categorical grouping.

Spark ML fits the coefficients. Scoring uses a plain SQL expression plus one lookup join per grouping. Each term
is a separate column, so a prediction can be broken down into feature contributions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions import named_exprs
from staymart.operators.joins import LookupTable
from staymart.sources.storage import checkpoint

# Shrink each group effect toward zero by adding this many pseudo-observations with a zero residual.
PRIOR_ROWS = 2
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for one double column of the training data."""

    column: str
    count: int = 0
    mean: float = 0.0
    deviation: float = 0.0
    low: float = 0.0
    high: float = 0.0

    def clamped(self, expr: str) -> str:
        """Return SQL that clamps the non-null expression ``expr`` to the training range."""
        return f"least(greatest({expr}, {_double_literal(self.low)}), {_double_literal(self.high)})"

    @property
    def standardized(self) -> str:
        """SQL that scales the column to mean 0 and variance 1. Nulls and constant columns map to 0."""
        if self.low == self.high:
            return "0D"
        imputed = self.clamped(f"coalesce({self.column}, {_double_literal(self.mean)})")
        return f"({imputed} - {_double_literal(self.mean)}) * {_double_literal(1 / self.deviation)}"


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> list[ColumnStats]:
    """Compute summary statistics for each column in a single scan."""
    values = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (at, value)"
    ).filter("value IS NOT NULL")
    agg_exprs = [
        F.expr(f"{name}(value)")
        for name in ("count", "avg", "stddev_pop", "min", "max")
    ]
    stats_by_index = {
        row[0]: row[1:] for row in values.groupBy("at").agg(*agg_exprs).collect()
    }
    return [
        ColumnStats(column, *stats_by_index.get(index, ()))
        for index, column in enumerate(columns)
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Null features and unseen groups contribute zero, so every row gets a finite score."""

    target: ColumnStats
    intercept: float
    feature_terms: Mapping[str, str]
    group_terms: Mapping[str, tuple[Sequence[str], LookupTable]] = field(
        default_factory=dict
    )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``<name>_term`` column per feature and grouping, and ``score``, their sum plus the intercept."""
        scored = df.selectExpr(
            "*",
            *[f"{term} AS {name}_term" for name, term in self.feature_terms.items()],
        )
        for name, (keys, effects) in self.group_terms.items():
            scored = effects.join(scored, keys).selectExpr(
                "* EXCEPT (effect)", f"coalesce(effect, 0) AS {name}_term"
            )
        term_cols = [
            f"{name}_term" for name in (*self.feature_terms, *self.group_terms)
        ]
        return scored.selectExpr(
            "*", f"{' + '.join([_double_literal(self.intercept), *term_cols])} AS score"
        )

    def with_groups(
        self, train_df: DataFrame, groups: Mapping[str, Sequence[str]]
    ) -> AdditiveModel:
        """Return a copy with group effects, fitted one grouping at a time as each group's shrunken mean residual."""
        all_keys = dict.fromkeys(key for keys in groups.values() for key in keys)
        agg_exprs = named_exprs(
            n="count(*)", error=f"sum({self.target.column} - score)"
        )
        residuals = checkpoint(self.score(train_df).groupBy(*all_keys).agg(*agg_exprs))
        terms = {}
        for name, keys in groups.items():
            effects = residuals.groupBy(*keys).agg(
                *named_exprs(effect=f"sum(error) / (sum(n) + {PRIOR_ROWS})")
            )
            terms[name] = keys, (effect_lookup := LookupTable(checkpoint(effects)))
            residuals = effect_lookup.join(residuals, keys).selectExpr(
                *all_keys, "n", "error - n * effect AS error"
            )
        return replace(self, group_terms={**self.group_terms, **terms})


def fit_linear(
    train_df: DataFrame, target: str, features: Sequence[str]
) -> AdditiveModel:
    """Fit a linear regression using the single-pass normal equation solver."""
    return _fit(
        train_df,
        target,
        features,
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
    )


def fit_logistic(
    train_df: DataFrame, target: str, features: Sequence[str]
) -> AdditiveModel:
    """Fit a logistic regression for a binary target. Scores are log-odds."""
    return _fit(
        train_df,
        target,
        features,
        LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4),
    )


def _fit(
    train_df: DataFrame,
    target: str,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
) -> AdditiveModel:
    target_stats, *feature_stats = compute_column_stats(train_df, [target, *features])
    feature_exprs = [stats.standardized for stats in feature_stats]
    if target_stats.low == target_stats.high:
        intercept, coefficients = target_stats.mean, [0.0] * len(feature_exprs)
    else:
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        model = estimator.fit(
            train_df.select(vector.alias("features"), *named_exprs(label=target))
        )
        intercept, coefficients = model.intercept, model.coefficients.toArray().tolist()
    terms = {
        name: f"{_double_literal(weight)} * {expr}"
        for name, weight, expr in zip(features, coefficients, feature_exprs)
    }
    return AdditiveModel(target_stats, intercept, terms)


def _double_literal(value: float) -> str:
    return f"({value!r}D)"
