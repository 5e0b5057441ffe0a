"""Descriptive market models. Each function takes facts that include their dimensions' natural keys."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staymart.operators.least_squares import (
    grouped_regression,
    fit_two_way_fixed_effects,
)
from staymart.plans.models.additive import compute_column_stats
from staymart.plans.warehouse.schema import CITY
from staymart.sources.storage import materialize

CITY_EFFECTS = {
    "dist_effect": "dist",
    "capacity_effect": "person_capacity",
    "satisfaction_effect": "guest_satisfaction_overall",
}
SEGMENT_FEATURES = {
    "log_price": "ln(price)",
    "log_dist": "log1p(dist)",
    "capacity": "double(person_capacity)",
    "rating": "double(guest_satisfaction_overall)",
}


def fit_city_regressions(facts: DataFrame, min_listings: int) -> DataFrame:
    """Fit a multiple regression of log price on distance, capacity and satisfaction for each city."""
    valid_facts = facts.filter("price > 0").dropna(subset=list(CITY_EFFECTS.values()))
    fitted = grouped_regression(
        valid_facts, CITY.labels, "ln(price)", CITY_EFFECTS, min_listings
    )
    return fitted.withColumnRenamed("n", "listing_count")


def estimate_city_room_prices(facts: DataFrame) -> DataFrame:
    """Estimate the price per city, room type and capacity as the product of a city effect and a room effect."""
    room_keys = ["room_type", "person_capacity"]
    fitted = fit_two_way_fixed_effects(
        facts.filter("price > 0 AND person_capacity > 0"),
        CITY.labels,
        room_keys,
        "ln(price)",
    )
    return fitted.selectExpr(
        *CITY.labels, *room_keys, "n AS listing_count", "exp(fitted) AS fitted_price"
    )


def segment_listings(facts: DataFrame, num_segments: int, seed: int = 7) -> DataFrame:
    """Assign each listing a k-means segment based on standardized price, distance, capacity and satisfaction."""
    valid_facts = facts.filter("price > 0 AND dist >= 0").dropna(
        subset=["person_capacity", "guest_satisfaction_overall"]
    )
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in SEGMENT_FEATURES.items()
    ]
    listings = materialize(
        valid_facts.selectExpr("stage_id", *feature_exprs).distinct()
    )
    feature_stats = compute_column_stats(listings, list(SEGMENT_FEATURES))
    if not feature_stats[0].count:
        return listings.selectExpr("stage_id", "0 AS segment")
    vector = array_to_vector(
        expr(f"array({', '.join(stats.standardized for stats in feature_stats)})")
    )
    features_df = listings.select("stage_id", vector.alias("features"))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select("stage_id", "segment")
