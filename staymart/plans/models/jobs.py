"""Jobs that fit models to ``staged_listings``. Prediction jobs also publish model and baseline error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.plans.inputs import read_staged_facts
from staymart.plans.models import markets, predictions
from staymart.sources.tables import Outputs, read_table


def fit_city_room_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices by city, room type and capacity, so cities can be compared regardless of their room mix."""
    return markets.estimate_city_room_prices(read_staged_facts(spark, data_dir))


def city_price_regression(
    spark: SparkSession, data_dir: str, min_listings: int = 30
) -> DataFrame:
    """Estimate the price effect of an additional kilometre, guest and rating point in each city."""
    return markets.fit_city_regressions(
        read_staged_facts(spark, data_dir), min_listings
    )


def listing_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster listings into market segments by price, capacity, rating and distance."""
    return markets.segment_listings(read_staged_facts(spark, data_dir), segments)


def predict_listing_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict listing prices for the latest batch with a model trained on earlier batches."""
    train_df, test_df = predictions.PRICE_SPEC.split(
        read_table(spark, data_dir, "staged_listings")
    )
    model = predictions.fit_price_model(train_df)
    Outputs(spark, output_dir).publish(
        "price_model_errors", predictions.evaluate_price_model(model, train_df, test_df)
    )
    return predictions.explain_prices(model, test_df).select(
        "stage_id", "price", "predicted_price"
    )


def explain_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each predicted price into factors for location, room, host, country indicators and day type."""
    train_df, test_df = predictions.PRICE_SPEC.split(
        read_table(spark, data_dir, "staged_listings")
    )
    return predictions.explain_prices(predictions.fit_price_model(train_df), test_df)


def predict_superhost(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each listing in the latest batch belongs to a superhost."""
    train_df, test_df = predictions.SUPERHOST_SPEC.split(
        read_table(spark, data_dir, "staged_listings")
    )
    model = predictions.fit_superhost_model(train_df)
    scored = predictions.predict_superhost_probabilities(model, test_df)
    metrics = predictions.compute_rmse(
        scored,
        "int(host_is_superhost)",
        "superhost_probability",
        f"{model.target.mean!r}D",
    )
    Outputs(spark, output_dir).publish("superhost_model_errors", metrics)
    return scored


def impute_satisfaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ratings for unrated listings and for the latest batch, whose known ratings serve as the test set."""
    train_df, scoring_df = predictions.RATING_SPEC.split(
        read_table(spark, data_dir, "staged_listings")
    )
    model = predictions.fit_rating_model(train_df)
    scored = predictions.predict_ratings(model, scoring_df)
    metrics = predictions.compute_rmse(
        scored,
        "known_satisfaction",
        "estimated_satisfaction",
        f"{model.target.mean!r}D",
    )
    Outputs(spark, output_dir).publish("satisfaction_model_errors", metrics)
    return scored
