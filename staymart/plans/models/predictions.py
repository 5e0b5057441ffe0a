"""Predictive models trained on earlier batches and evaluated on the latest one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.model import INDICATORS
from staymart.operators.joins import lookup_join
from staymart.plans.models.additive import AdditiveModel, fit_linear, fit_logistic
from staymart.plans.warehouse import staging
from staymart.sources.storage import checkpoint, materialize

RATING = "guest_satisfaction_overall"


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and features as SQL expressions over facts, plus the passthrough columns in ``kept``."""

    target: str
    features: Mapping[str, str]
    kept: Sequence[str]

    def split(self, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split deduplicated loadable listings into training rows (earlier batches, non-null ``target``) and the rest."""
        cast_exprs = {
            name: f"double({expr})"
            for name, expr in {"target": self.target, **self.features}.items()
        }
        examples = staging.select_loadable_facts(staged).select(
            "stage_id", "batch_no", *self.kept, *named_exprs(**cast_exprs)
        )
        listings = materialize(examples.distinct())
        train_filter = (
            f"batch_no < {staging.get_latest_batch_no(staged)} AND target IS NOT NULL"
        )
        return listings.filter(train_filter), listings.filter(f"NOT ({train_filter})")


def _log_features(*measures: str) -> dict[str, str]:
    """Return log-transformed feature expressions for long-tailed measures."""
    return {f"log_{measure}": f"log1p({measure})" for measure in measures}


_ROOM_FEATURES = _log_features("person_capacity", "bedrooms") | {
    "shared": "room_shared",
    "private": "room_private",
}
_HOST_FEATURES = {
    "multi": "is_multi_listing",
    "business": "is_business_listing",
    "cleanliness": "cleanliness_rating",
}

# The price model's features and groupings, keyed by feature category.
PRICE_FEATURES = {
    "location": _log_features("dist", "metro_dist", "attr_index", "rest_index"),
    "room": _ROOM_FEATURES,
    "host": _HOST_FEATURES | {"superhost": "host_is_superhost", "rating": RATING},
    "indicators": _log_features(*INDICATORS),
    "day_type": {"weekend": "day_type = 'weekend'"},
}
PRICE_GROUPS = {
    "location": {"country": ["country"], "city": ["country", "city"]},
    "room": {"room_type": ["room_type"]},
}

# The log of a non-positive price is null, so those listings are excluded from training.
PRICE_SPEC = ModelSpec(
    target="ln(price)",
    features={
        name: expr
        for category in PRICE_FEATURES.values()
        for name, expr in category.items()
    },
    kept=["price", "country", "city", "room_type"],
)
# Differences near the top of a rating scale matter most, so include the log gap to the maximum rating.
SUPERHOST_SPEC = ModelSpec(
    target="host_is_superhost",
    features=_HOST_FEATURES
    | {"rating": RATING, "rating_gap": f"log1p(100 - {RATING})"},
    kept=["host_is_superhost"],
)
RATING_SPEC = ModelSpec(
    target=RATING,
    features=_HOST_FEATURES
    | _log_features("price")
    | {"superhost": "host_is_superhost", "gap": "log1p(10 - cleanliness_rating)"},
    kept=[RATING],
)


def fit_price_model(train_df: DataFrame) -> AdditiveModel:
    """Fit a linear model of log price, then fit country, city and room type effects to its residuals."""
    groups = {
        name: keys
        for category in PRICE_GROUPS.values()
        for name, keys in category.items()
    }
    return fit_linear(train_df, "target", list(PRICE_SPEC.features)).with_groups(
        train_df, groups
    )


def explain_prices(model: AdditiveModel, listings: DataFrame) -> DataFrame:
    """Predict each positively priced listing's price as a base price times one factor per feature category."""
    factors = {
        f"{category}_factor": f"exp({' + '.join(f'{name}_term' for name in (*features, *PRICE_GROUPS.get(category, ())))})"
        for category, features in PRICE_FEATURES.items()
    }
    explanation_cols = named_exprs(
        predicted_price="exp(score)", base_price=f"exp({model.intercept!r}D)", **factors
    )
    return model.score(listings.filter("price > 0")).select(
        "stage_id", "price", *explanation_cols
    )


def evaluate_price_model(
    model: AdditiveModel, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute log price RMSE for the model and for a baseline that predicts the mean per country and room type."""
    keys = ["country", "room_type"]
    baseline_means = checkpoint(
        train_df.groupBy(*keys).agg(*named_exprs(usual="avg(target)"))
    )
    return compute_rmse(
        lookup_join(model.score(test_df), baseline_means, keys),
        "target",
        "score",
        f"coalesce(usual, {model.target.mean!r}D)",
    )


def fit_superhost_model(train_df: DataFrame) -> AdditiveModel:
    """Fit a logistic regression of superhost status."""
    return fit_logistic(train_df, "target", list(SUPERHOST_SPEC.features))


def predict_superhost_probabilities(
    model: AdditiveModel, listings: DataFrame
) -> DataFrame:
    """Return each listing's actual status and predicted probability, or the base rate if training lacked a class."""
    has_both_classes = model.target.low < model.target.high
    probability = (
        "1 / (1 + exp(-score))" if has_both_classes else f"{model.target.mean!r}D"
    )
    return model.score(listings).select(
        "stage_id", "host_is_superhost", *named_exprs(superhost_probability=probability)
    )


def fit_rating_model(train_df: DataFrame) -> AdditiveModel:
    """Fit a linear model of guest satisfaction."""
    return fit_linear(train_df, "target", list(RATING_SPEC.features))


def predict_ratings(model: AdditiveModel, listings: DataFrame) -> DataFrame:
    """Return each listing's actual rating, if any, and a prediction clamped to the training range."""
    rating_cols = named_exprs(
        known_satisfaction=RATING, estimated_satisfaction=model.target.clamped("score")
    )
    return model.score(listings).select("stage_id", *rating_cols)


def compute_rmse(
    df: DataFrame, actual: str, prediction: str, baseline: str
) -> DataFrame:
    """Return one row with the RMSE of ``prediction`` and ``baseline`` over rows where ``actual`` is not null."""
    return df.select(
        *named_exprs(
            test_rows=f"count({actual})",
            model_error=f"sqrt(avg(pow({prediction} - {actual}, 2)))",
            baseline_error=f"sqrt(avg(pow({baseline} - {actual}, 2)))",
        )
    )
