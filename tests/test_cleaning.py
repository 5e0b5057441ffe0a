"""Tests for the cleaning pipeline, from landing files to the master dataset. All files written here are synthetic."""

import csv
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error

from staymart.model import INDICATORS, MASTER_COLUMNS
from staymart.plans.cleaning import indicators, jobs, proxies
from staymart.plans.profiles.jobs import infer_csv_schemas, profile_cleaning_stages
from staymart.plans.reports.jobs import files_to_price_report
from staymart.sources.csv_scan import scan_files
from staymart.sources.landing import LandingZone
from staymart.sources.storage import Folder
from staymart.sources.tables import Table, read_tables
from tests.support import brute_force, made_up
from tests.support.compare import assert_same_rows
from tests.support.datasets import Dataset


def test_ingest(dataset):
    expected = brute_force.stack_listings(dataset.table("listing_files"))
    assert_same_rows(dataset.run(jobs.ingest_listing_files), expected)


def test_inferred_schemas(dataset):
    assert_same_rows(
        dataset.run(infer_csv_schemas),
        brute_force.infer_schemas(dataset.table("listing_files")),
    )


def test_schemaless_scan_keeps_every_record(dataset):
    scanned_rows = dataset.run(jobs.csv_scan).collect()
    expected = brute_force.stack_listings(dataset.table("listing_files"))
    assert_same_rows(
        [(row.file_path, row.room_type) for row in scanned_rows],
        [(row[0], row[2]) for row in expected],
    )


def test_schemaless_scan_widens_types_and_normalizes_column_names(inputs, tmp_path):
    files = {
        "a.csv": ",realSum,Rent Index,ok\n0,1,n/a,TRUE\n",
        "b.csv": "real_sum,realSum,Rent Index,ok\n,2.5,3,4\n",
    }
    scanned_df = inputs().run(
        jobs.csv_scan, listing_dir=made_up.write_files(tmp_path, files)
    )
    assert scanned_df.schema.simpleString() == (
        "struct<file_path:string,unnamed:bigint,real_sum:string,real_sum_:double,rent_index:bigint,ok:string>"
    )
    assert_same_rows(
        scanned_df,
        [("a.csv", 0, None, 1.0, None, "TRUE"), ("b.csv", None, None, 2.5, 3, "4")],
    )


def test_schemaless_scan_preserves_values_and_quarantines_malformed_input(
    inputs, folder, tmp_path
):
    over_bigint_max = "12345678901234567890"
    over_double_precision = str(2**53 + 1)
    headerless_files = {
        f"{idx}.csv": ",".join(f"{idx}.{column}" for column in range(20)) + ",Loft\n"
        for idx in range(110)
    }
    files = headerless_files | {
        "a.csv": f"x,x,id,note,mixed\n1,a,{over_bigint_max},NA,{over_double_precision}\n2,b,7,fine,0.5\n3,c,8,too,many,fields\n"
    }
    scanned_df = inputs().run(
        jobs.csv_scan, folder.path, made_up.write_files(tmp_path / "landing", files)
    )
    assert scanned_df.schema.simpleString() == (
        "struct<file_path:string,x:bigint,x_:string,id:decimal(38,0),note:string,mixed:string>"
    )
    assert_same_rows(
        scanned_df,
        [
            ("a.csv", 1, "a", Decimal(over_bigint_max), None, over_double_precision),
            ("a.csv", 2, "b", 7, "fine", "0.5"),
        ],
    )
    assert_same_rows(
        Table(folder / "overlong_records").read(), [("a.csv", "3,c,8,too,many,fields")]
    )
    expected_unread = [
        (path, "no_header", text) for path, text in headerless_files.items()
    ]
    assert_same_rows(Table(folder / "unread_files").read(), expected_unread)


def test_scan_quarantines_file_exceeding_column_limit(spark, tmp_path):
    files = {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n3,4\n", "wide.csv": "x,p,q\n5,6,7\n"}
    scan = scan_files(
        LandingZone(Folder(spark, made_up.write_files(tmp_path, files))).read(),
        most_columns=2,
    )
    assert_same_rows(scan.records, [("a.csv", 1, 2), ("b.csv", 4, 3)])
    assert_same_rows(
        scan.unread_files, [("wide.csv", "rare_columns", files["wide.csv"])]
    )


def test_prepare_country_indicators(dataset):
    expected = brute_force.join_downloaded_indicators(dataset.table("indicator_files"))
    assert_same_rows(dataset.run(jobs.prepare_country_indicators), expected)


def test_missing_indicator_file_or_header_raises(inputs, tmp_path):
    indicator_dir = made_up.write_files(
        tmp_path, {"cost_of_living.csv": ",".join(indicators.COST_HEADERS.values())}
    )
    with pytest.raises(FileNotFoundError, match="happiness.csv"):
        inputs().run(jobs.prepare_country_indicators, indicator_dir=indicator_dir)
    made_up.write_files(
        tmp_path, {"happiness.csv": "Country,Score,Economy (GDP per Capita)\n"}
    )
    with pytest.raises(ValueError, match="Happiness Score"):
        inputs().run(jobs.prepare_country_indicators, indicator_dir=indicator_dir)


def test_backfill(dataset):
    backfilled_rows = brute_force.backfilled(
        *map(dataset.table, ("staged_listings", "country_proxies", "ranking_pages"))
    )
    expected = [
        [row[name] for name in ("stage_id", "country", *INDICATORS)]
        for row in backfilled_rows
    ]
    assert_same_rows(dataset.run(jobs.backfill_proxy_countries), expected)


def test_backfill_is_idempotent_and_ignores_missing_columns(spark, awkward):
    staged_df, proxies_df, pages_df = read_tables(
        spark, awkward.folder, "staged_listings", "country_proxies", "ranking_pages"
    )
    listings_df = staged_df.select("country", "rent_index")
    indicators_df = proxies.donor_values(listings_df, proxies_df, pages_df)
    backfilled_df = proxies.backfill_indicators(listings_df, indicators_df)
    assert (
        backfilled_df.columns == listings_df.columns
        and backfilled_df.dropna().count() > listings_df.dropna().count()
    )
    assert_same_rows(
        proxies.backfill_indicators(backfilled_df, indicators_df),
        backfilled_df.collect(),
    )


def test_pages_are_not_read_when_no_listing_needs_a_proxy(spark, frame, staged):
    failing_pages_df = spark.range(1).select(
        col("id").alias("page_id"), raise_error("read").cast("string").alias("html")
    )
    proxies_df = frame(
        "target_country string, donor_country string", [("Enclavia", "Veldrovia")]
    )
    assert (
        proxies.donor_values(staged({}), proxies_df, failing_pages_df).collect() == []
    )


def test_master_dataset(dataset, folder):
    expected = brute_force.build_master_rows(dataset.table)
    assert_same_rows(dataset.run(jobs.build_master_dataset, folder.path), expected)
    null_counts = [
        (name, sum(row[idx] is None for row in expected))
        for idx, name in enumerate(MASTER_COLUMNS)
    ]
    assert_same_rows(Table(folder / "null_counts").read(), null_counts)
    stacked = [
        row[1:] for row in brute_force.stack_listings(dataset.table("listing_files"))
    ]
    assert_same_rows(
        Table(folder / "duplicate_rows").read(),
        [(len(stacked), len(stacked) - len(set(stacked)))],
    )


def test_profile_cleaning_stages(dataset):
    column_names = list(MASTER_COLUMNS)
    columns_by_stage = {
        "stacked": column_names[:20],
        "geocoded": column_names[:22],
        "indicators": column_names[21:],
    }
    expected = [
        (
            stage,
            name,
            position,
            MASTER_COLUMNS[name],
            len(rows),
            sum(row[name] is not None for row in rows),
        )
        for stage, rows in brute_force.run_cleaning_stages(dataset.table).items()
        for position, name in enumerate(columns_by_stage.get(stage, column_names), 1)
    ]
    assert len(expected) == 105
    assert_same_rows(dataset.run(profile_cleaning_stages), expected)


def test_export_round_trips_and_is_replaced_on_rerun(dataset, tmp_path):
    staged_rows = dataset.table("staged_listings")
    expected = [
        [None if row[name] == "" else row[name] for name in MASTER_COLUMNS]
        for row in staged_rows
    ]
    for _ in range(2):
        result_df = dataset.run(jobs.export_and_stage_master, str(tmp_path))
    assert sorted(map(repr, map(list, result_df.collect()))) == sorted(
        map(repr, expected)
    )

    records = []
    for path in (tmp_path / "master_csv" / "v000002").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (record["room_type"], bool(record["realSum"]))
                for record in csv.DictReader(csv_file)
            ]
    assert_same_rows(records, [(row[1] or "", row[0] is not None) for row in expected])


def test_files_to_price_report(spark, dataset, tmp_path):
    master_rows = brute_force.build_master_rows(dataset.table)
    rows = [
        dict(zip(MASTER_COLUMNS, row), stage_id=idx, batch_no=1)
        for idx, row in enumerate(master_rows)
    ]
    staged_dataset = Dataset(
        spark,
        made_up.write_tables(tmp_path, {"staged_listings": rows}, like=dataset.folder),
    )
    expected = staged_dataset.defined("price_by_city_day_type").fetchall()
    assert list(map(tuple, dataset.run(files_to_price_report).collect())) == expected
