"""Compare model fits with NumPy and evaluate predictions on held-out batches."""

import numpy as np
import pandas as pd
import pytest

from staymart.operators.least_squares import fit_two_way_fixed_effects
from staymart.plans.models import jobs
from staymart.sources.tables import Table
from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset

RATING_COLUMN = "guest_satisfaction_overall"


def get_filtered_facts(dataset: Dataset, condition: str = "true") -> pd.DataFrame:
    return dataset.defined("facts").filter(condition).df()


def split(
    dataset: Dataset, condition: str = "true"
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split deduplicated listings into a training set (earlier batches) and a test set (latest batch)."""
    listings = (
        get_filtered_facts(dataset, condition)
        .drop_duplicates("stage_id")
        .set_index("stage_id")
        .sort_index()
    )
    is_latest_batch = listings.batch_no == listings.batch_no.max()
    return listings[~is_latest_batch], listings[is_latest_batch]


def run_job_to_pandas(dataset: Dataset, job, *args) -> pd.DataFrame:
    return (
        dataset.run(job, *args)
        .toPandas()
        .set_index("stage_id")
        .sort_index()
        .astype(float)
    )


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_city_regressions_match_numpy(dataset):
    expected = []
    valid_df = get_filtered_facts(
        dataset, f"price > 0 AND dist + person_capacity + {RATING_COLUMN} IS NOT NULL"
    )
    for city_key, city_df in valid_df.groupby(["city", "country"]):
        x = city_df.assign(one=1)[
            ["one", "dist", "person_capacity", RATING_COLUMN]
        ].to_numpy()
        y = np.log(city_df.price)
        coefs, _, rank, _ = np.linalg.lstsq(x, y)
        fit = (
            [*coefs, 1 - np.var(y - x @ coefs) / np.var(y)]
            if rank == 4 and len(city_df) >= 30
            else [None] * 5
        )
        expected += [(*city_key, len(city_df), *fit)] if len(city_df) >= 30 else []
    assert_same_rows(dataset.run(jobs.city_price_regression), expected)


def test_city_room_prices_match_numpy(dataset):
    keys = ["city", "country", "room_type", "person_capacity"]
    valid_df = get_filtered_facts(dataset, "price > 0 AND person_capacity > 0").assign(
        y=lambda df: np.log(df.price)
    )
    cells = valid_df.groupby(keys, as_index=False).agg(n=("y", "size"), y=("y", "mean"))
    x = np.hstack(
        [
            pd.get_dummies(cells.groupby(factor).ngroup(), dtype=float)
            for factor in (keys[:2], keys[2:])
        ]
    )
    weights = np.sqrt(cells.n.to_numpy())
    cells["y"] = np.exp(x @ np.linalg.lstsq(x * weights[:, None], cells.y * weights)[0])
    result_df = dataset.run(jobs.fit_city_room_prices)
    assert_same_rows(
        result_df.withColumn(keys[3], result_df[keys[3]].cast("double")),
        cells.to_numpy().tolist(),
    )


@pytest.mark.parametrize("direct_levels", [0, 100])
def test_two_way_fixed_effects_match_across_solvers(frame, direct_levels):
    # The levels form a cycle with no exact additive fit, plus a disconnected pair.
    rows = [
        ("a", "x", 0.0),
        ("a", "y", 0.0),
        ("b", "x", 0.0),
        ("b", "y", 4.0),
        ("b", "z", 7.0),
        ("c", "w", 5.0),
    ]
    fitted_df = fit_two_way_fixed_effects(
        frame("i string, j string, v double", rows), ["i"], ["j"], "v", direct_levels
    )
    assert_same_rows(
        fitted_df,
        [
            (i, j, 1, fit)
            for (i, j, _), fit in zip(rows, (-1.0, 1.0, 1.0, 3.0, 7.0, 5.0))
        ],
    )


def test_price_model_beats_country_room_type_mean_baseline(sample, folder):
    train_df, test_df = split(sample, "price > 0")
    predictions = run_job_to_pandas(sample, jobs.predict_listing_price, folder.path)
    assert predictions.price.to_dict() == test_df.price.to_dict()

    group_means = (
        np.log(train_df.price)
        .groupby([train_df.country, train_df.room_type])
        .mean()
        .rename("usual")
    )
    baseline = test_df.join(group_means, on=["country", "room_type"]).usual.fillna(
        np.log(train_df.price).mean()
    )
    errors = rmse(np.log(predictions.predicted_price / test_df.price)), rmse(
        baseline - np.log(test_df.price)
    )
    assert errors[0] <= 0.8 * errors[1]
    assert_same_rows(
        Table(folder / "price_model_errors").read(), [(len(test_df), *errors)]
    )


def test_price_factors_multiply_to_the_prediction(sample):
    explanations = run_job_to_pandas(sample, jobs.explain_price_model)
    factors = explanations.filter(like="_factor")
    assert np.allclose(
        explanations.base_price * factors.prod(axis=1), explanations.predicted_price
    )
    median_by_room = factors.room_factor.groupby(split(sample)[1].room_type).median()
    assert (
        median_by_room["Entire home"]
        > median_by_room["Private room"]
        > median_by_room["Shared room"]
    )


def test_superhost_model_beats_base_rate_baseline(sample, folder):
    train_df, test_df = split(sample)
    predictions = run_job_to_pandas(sample, jobs.predict_superhost, folder.path)
    assert (
        predictions.host_is_superhost.to_dict() == test_df.host_is_superhost.to_dict()
    )
    model_rmse = rmse(predictions.superhost_probability - predictions.host_is_superhost)
    baseline_rmse = rmse(
        train_df.host_is_superhost.mean() - predictions.host_is_superhost
    )
    assert model_rmse**2 <= 0.92 * baseline_rmse**2
    assert_same_rows(
        Table(folder / "superhost_model_errors").read(),
        [(len(test_df), model_rmse, baseline_rmse)],
    )


def test_rating_model_beats_mean_baseline(sample, folder):
    train_df, test_df = split(sample)
    predictions = run_job_to_pandas(sample, jobs.impute_satisfaction, folder.path)
    assert set(predictions.index) == {
        *test_df.index,
        *train_df.index[train_df[RATING_COLUMN].isna()],
    }
    assert predictions.estimated_satisfaction.between(
        train_df[RATING_COLUMN].min(), train_df[RATING_COLUMN].max()
    ).all()
    labels = predictions.known_satisfaction
    model_rmse = rmse(predictions.estimated_satisfaction - labels)
    baseline_rmse = rmse(train_df[RATING_COLUMN].mean() - labels)
    assert model_rmse <= 0.85 * baseline_rmse
    assert_same_rows(
        Table(folder / "satisfaction_model_errors").read(),
        [(labels.count(), model_rmse, baseline_rmse)],
    )


@pytest.mark.parametrize(
    "job, column, other_value",
    [
        (jobs.predict_listing_price, "real_sum", 7.0),
        (jobs.predict_superhost, "host_is_superhost", True),
        (jobs.impute_satisfaction, RATING_COLUMN, 55.0),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, column, other_value
):
    rows = [
        row | ({column: other_value} if row["batch_no"] == 10 else {})
        for row in awkward.table("staged_listings")
    ]
    relabeled = Dataset(
        spark,
        made_up.write_tables(tmp_path, {"staged_listings": rows}, like=awkward.folder),
    )
    before, after = (
        run_job_to_pandas(dataset, job).iloc[:, -1] for dataset in (awkward, relabeled)
    )
    assert np.isfinite(before).all() and before.index.is_unique
    assert np.allclose(before, after[before.index])


def test_segments_have_low_within_cluster_variance(sample):
    valid_df = get_filtered_facts(
        sample,
        f"price > 0 AND dist >= 0 AND person_capacity + {RATING_COLUMN} IS NOT NULL",
    )
    valid_df = valid_df.drop_duplicates("stage_id").set_index("stage_id").sort_index()
    features = valid_df[["person_capacity", RATING_COLUMN]].assign(
        price=np.log(valid_df.price), dist=np.log1p(valid_df.dist)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    segments = run_job_to_pandas(sample, jobs.listing_segments).segment.astype(int)
    assert segments.index.equals(features.index) and set(segments) == set(range(6))

    sq_distances = (
        (features.to_numpy()[:, None] - features.groupby(segments).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert sq_distances[np.arange(len(segments)), segments].sum() <= 0.5 * features.size


@pytest.mark.parametrize(
    "job",
    [
        jobs.predict_listing_price,
        jobs.predict_superhost,
        jobs.impute_satisfaction,
        jobs.listing_segments,
    ],
)
def test_empty_input_returns_no_rows(empty, job):
    assert empty.run(job).collect() == []
