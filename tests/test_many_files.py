"""Check that jobs group many small files into few directories and tasks. The listings are synthetic."""

from pathlib import Path

import pytest

from staymart.catalog import JOBS
from staymart.sources.landing import LandingZone
from tests.support.compare import assert_same_rows

CSV_HEADER = "realSum,room_type,room_shared,room_private,host_is_superhost,lat,lng\n"
LISTING_CSV_ROW = "Loft,false,true,false,2.558,40.958\n"
OTHER_TABLES = (
    "indicator_files",
    "places",
    "country_codes",
    "ranking_pages",
    "country_proxies",
)


@pytest.fixture
def prices(spark) -> dict[str, int]:
    """Map each file path to the price of its single listing."""
    return {
        f"drop{i % 7}/{i}.csv": i
        for i in range(130 * spark.sparkContext.defaultParallelism)
    }


@pytest.fixture
def run(spark, awkward, inputs, prices, monkeypatch):
    """Return a job runner that asserts the landing zone has few subdirectories and at most one read task per core."""
    files = [
        {"file_path": path, "csv_text": f"{CSV_HEADER}{price},{LISTING_CSV_ROW}"}
        for path, price in prices.items()
    ]
    dataset = inputs(
        listing_files=files, **{name: awkward.table(name) for name in OTHER_TABLES}
    )
    num_cores = spark.sparkContext.defaultParallelism
    original_pieces = LandingZone.pieces
    subdir_counts = []
    task_counts = []

    def spy_on_pieces(landing: LandingZone, *args):
        chunks_df = original_pieces(landing, *args)
        subdir_counts.append(
            sum(entry.is_dir() for entry in Path(landing.folder.location).iterdir())
        )
        task_counts.append(chunks_df.rdd.getNumPartitions())
        return chunks_df

    def run_job(name: str):
        result_df = dataset.run(JOBS[name])
        assert max(subdir_counts) < len(prices) / 10 and max(task_counts) <= num_cores
        return result_df

    monkeypatch.setattr(LandingZone, "pieces", spy_on_pieces)
    return run_job


def test_ingests_many_files(run, prices):
    assert_same_rows(
        run("ingest_listing_files").select("file_path", "real_sum"),
        list(prices.items()),
    )


def test_profiles_many_files_at_each_stage(run, prices):
    counts_df = (
        run("profile_cleaning_stages")
        .filter("column_name = 'real_sum'")
        .select("stage_name", "non_null_count")
    )
    assert_same_rows(
        counts_df,
        [
            (stage, len(prices))
            for stage in ("stacked", "geocoded", "enriched", "master")
        ],
    )


def test_infers_schemas_for_many_files(run, prices):
    types_df = (
        run("infer_csv_schemas")
        .filter("ordinal = 1")
        .select("file_path", "value_count", "inferred_type")
    )
    assert_same_rows(types_df, [(path, 1, "bigint") for path in prices])


def test_builds_master_dataset_from_many_files(run, prices):
    assert_same_rows(
        run("build_master_dataset").select("real_sum"),
        [(price,) for price in prices.values()],
    )


def test_scans_many_files_without_schema(run, prices):
    assert_same_rows(
        run("csv_scan").select("file_path", "real_sum"), list(prices.items())
    )


def test_builds_price_report_from_many_files(run, prices):
    report_df = run("files_to_price_report").selectExpr(
        "day_type", "double(avg_price)", "listing_count"
    )
    assert_same_rows(
        report_df, [("weekend", sum(prices.values()) / len(prices), len(prices))]
    )


def test_streams_many_files(spark, run, prices, monkeypatch):
    original_pieces = LandingZone.pieces
    task_counts = []

    def spy_on_pieces(landing: LandingZone, batch_df):
        task_counts.append(batch_df.rdd.getNumPartitions())
        return original_pieces(landing, batch_df)

    monkeypatch.setattr(LandingZone, "pieces", spy_on_pieces)
    file_stats_df = run("stream_listing_files").select(
        "file_path", "listing_count", "max_price"
    )
    assert_same_rows(
        file_stats_df, [(path, 1, price) for path, price in prices.items()]
    )
    assert (
        len(task_counts) > 1
        and max(task_counts) <= spark.sparkContext.defaultParallelism + 1
    )
