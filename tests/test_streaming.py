"""Check that streaming jobs match the batch results regardless of arrival order and restarts."""

import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from staymart.operators.constraints import ConstraintViolation
from staymart.plans.warehouse import loading
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.tables import Table
from staymart.streaming import feeds, jobs
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset

SQL_DEFINITION_BY_JOB = {
    jobs.stream_geocode_enrich: "enrich_listings",
    jobs.stream_drop_resent_rows: "unique_staged_rows",
    jobs.stream_price_by_city_day_type: "price_by_city_day_type",
    jobs.stream_weekly_country_prices: "weekly_country_prices",
}


def compute_file_summaries(files: list[dict]) -> list[tuple]:
    prices = defaultdict(list)
    for path, price, *_, day_type in brute_force.stack_listings(files):
        prices[path, day_type].append(price)
    non_null = {
        key: [price for price in values if price is not None]
        for key, values in prices.items()
    }
    return [
        (*key, len(prices[key]), len(non_null[key]), max(non_null[key], default=None))
        for key in prices
    ]


def get_latest_values(dataset: Dataset) -> list[tuple]:
    pages = sorted(
        dataset.table("ranking_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    values = brute_force.extract_page_values(pages)
    latest = {
        (country, name): (value, page["page_id"])
        for page, country, name, value in values
    }
    return [key + record for key, record in latest.items()]


@pytest.mark.parametrize("job, definition", SQL_DEFINITION_BY_JOB.items())
def test_stream_matches_sql_definition(dataset, job, definition):
    result_df = dataset.run(job)
    expected = dataset.defined(definition)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_warehouse_stream(dataset):
    cities = dataset.run(jobs.stream_warehouse_load).collect()
    assert_same_rows(
        [row[1:] for row in cities], dataset.defined("city_totals").fetchall()
    )
    assert len({row.city_key for row in cities}) == len(cities)
    stored_cities = {
        (row["city_key"], row["city"]) for row in dataset.table("stored_cities")
    }
    assert {
        (row.city_key, row.city) for row in cities if not row.is_new
    } == stored_cities


def test_file_stream(dataset):
    assert_same_rows(
        dataset.run(jobs.stream_listing_files),
        compute_file_summaries(dataset.table("listing_files")),
    )


def test_page_stream(dataset):
    assert_same_rows(
        dataset.run(jobs.stream_latest_page_indicators), get_latest_values(dataset)
    )


@pytest.mark.parametrize(
    "job, source",
    [
        (jobs.stream_geocode_enrich, "raw_listings"),
        (jobs.stream_drop_resent_rows, "staged_listings"),
        (jobs.stream_price_by_city_day_type, "staged_listings"),
        (jobs.stream_weekly_country_prices, "staged_listings"),
        (jobs.stream_warehouse_load, "staged_listings"),
        (jobs.stream_latest_page_indicators, "ranking_pages"),
    ],
)
def test_replay_then_inbox_matches_result_for_combined_input(
    awkward, inputs, folder, job, source
):
    tables = {
        path.stem: awkward.table(path.stem) for path in awkward.folder.glob("*.parquet")
    }
    # The rows are unordered, so the inbox receives new rows, late rows and duplicates of replayed rows.
    split_index = len(tables[source]) // 3
    replayed = inputs(**tables | {source: tables[source][split_index:]})
    inbox = inputs(**{source: tables[source][:split_index]})
    replayed.run(job, folder.path)
    result_df = replayed.run(job, folder.path, str(inbox.folder))
    if job is jobs.stream_latest_page_indicators:
        assert_same_rows(result_df, get_latest_values(awkward))
    else:
        assert_same_rows(
            result_df.drop("city_key"),
            awkward.defined(SQL_DEFINITION_BY_JOB.get(job, "city_totals")).fetchall(),
        )


def test_totals_count_rows_exactly_once_across_backlogs_failures_and_replays(
    empty, staged, folder, monkeypatch
):
    inbox = (folder / "inbox").path
    original_replace = Table.replace
    job = jobs.stream_price_by_city_day_type
    staged(*[{"real_sum": price} for price in (1.0, 2.0, 3.0, 6.0)]).write.option(
        "maxRecordsPerFile", 1
    ).parquet(inbox)
    monkeypatch.setattr(feeds, "INCREMENT_BYTES", 1)

    def replace_then_fail(*args) -> None:
        original_replace(*args)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="before the checkpoint"
    ):
        patched.setattr(Table, "replace", replace_then_fail)
        empty.run(job, folder.path, inbox)
    assert_same_rows(
        empty.run(job, folder.path, inbox), [("Orrowmere", "weekday", 3, 4)]
    )
    versions = [
        name
        for name in (folder / "price_by_city_day_type").names()
        if name.startswith("v")
    ]
    assert versions == ["v000001", "v000002", "v000004", "v000005"]

    monkeypatch.undo()
    assert empty.run(job, folder.path).collect() == []
    assert_same_rows(
        empty.run(job, folder.path, inbox), [("Orrowmere", "weekday", 3, 4)]
    )


def test_file_is_processed_once_regardless_of_modification_time(
    empty, folder, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, mtime in (("new.csv", 1_700_000_000), ("old.csv", 1_000_000_000)):
        (inbox / name).write_text("realSum\n5\n6,7\n")
        os.utime(inbox / name, (mtime, mtime))
        summary_df = empty.run(jobs.stream_listing_files, folder.path, str(inbox))
    assert_same_rows(
        summary_df,
        [("new.csv", "weekend", 1, 1, 5.0), ("old.csv", "weekend", 1, 1, 5.0)],
    )
    assert_same_rows(
        Table(folder / "overlong_records").read(),
        [("new.csv", "6,7"), ("old.csv", "6,7")],
    )


def test_micro_batch_retry_is_idempotent(empty, staged, folder, monkeypatch):
    inbox = (folder / "inbox").path
    original_load = loading.load
    staged({}, {"real_sum": None}).write.parquet(inbox)

    def load_then_fail(*args) -> None:
        original_load(*args)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="before the checkpoint"
    ):
        patched.setattr(loading, "load", load_then_fail)
        empty.run(jobs.stream_warehouse_load, folder.path, inbox)
    (city,) = empty.run(jobs.stream_warehouse_load, folder.path, inbox).collect()
    assert (
        city.listing_count
        == Warehouse(folder / "warehouse").quarantine.read().count()
        == 1
    )

    with pytest.raises(ConstraintViolation, match="both a stream and batch loads"):
        loading.load_new_batches(Warehouse(folder / "warehouse"), staged({}))


def test_stream_rejects_batch_loaded_warehouse(empty, staged, folder):
    staged({}).write.parquet((folder / "inbox").path)
    loading.rebuild_warehouse(Warehouse(folder / "warehouse"), staged({}))
    with pytest.raises(StreamingQueryException, match="both a stream and batch loads"):
        empty.run(jobs.stream_warehouse_load, folder.path, (folder / "inbox").path)


def test_live_stream_appends_to_replayed_table(awkward, folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "live.csv").write_text("realSum\n5\n")
    replayed_rows = awkward.run(jobs.stream_listing_files, folder.path).collect()
    result_df = awkward.run(
        jobs.stream_listing_files, folder.path, str(tmp_path / "inbox")
    )
    assert_same_rows(result_df, [*replayed_rows, ("live.csv", "weekend", 1, 1, 5.0)])
