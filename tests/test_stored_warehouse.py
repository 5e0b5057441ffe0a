"""Tests for incremental loads, corrections and repairs on a warehouse loaded by another system."""

from decimal import Decimal

import pytest

from staymart.plans.inputs import open_or_migrate_warehouse
from staymart.plans.quality.jobs import check_delivery_drift
from staymart.plans.warehouse import jobs, loading
from staymart.plans.warehouse.schema import CITY, FACT_COLUMNS, FACT_TABLE
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import Folder
from staymart.sources.tables import Outputs, Table
from tests.support import brute_force, made_up
from tests.support.compare import assert_same_rows

CSV_HEADER = "realSum,room_type,room_shared,room_private,host_is_superhost,lat,lng\n"


def top_folder(path: str) -> str:
    return path.split("/")[0] if "/" in path else ""


def test_archived_folder_load_matches_staged_batch_load(dataset, inputs):
    stored_facts = dataset.table("stored_facts")
    first_batch_no = (
        max(
            (row["batch_no"] for row in stored_facts + dataset.table("stored_batches")),
            default=0,
        )
        + 1
    )
    paths = [
        file["file_path"]
        for file in dataset.table("listing_files")
        if file["file_path"].endswith(".csv")
    ]
    batch_by_folder = {
        name: batch_no
        for batch_no, name in enumerate(
            sorted(set(map(top_folder, paths))), first_batch_no
        )
    }
    staged_rows = [
        row | {"stage_id": i, "batch_no": batch_by_folder[top_folder(row["file_path"])]}
        for i, row in enumerate(
            brute_force.run_cleaning_stages(dataset.table)["master"]
        )
    ]
    dimension_tables = {
        name: dataset.table(name) for name in ("stored_countries", "stored_cities")
    }
    staged_dataset = inputs(staged_listings=staged_rows, **dimension_tables)
    load_counts = {
        row[0]: (*row[1:5], row[8])
        for row in staged_dataset.defined("append_warehouse_batches").fetchall()
    }
    price_totals = dict(
        staged_dataset.defined("facts").aggregate("batch_no, sum(price)").fetchall()
    )
    expected, total_facts = [], len(stored_facts)
    for name, batch_no in batch_by_folder.items():
        counts = load_counts.get(batch_no, [0] * 5)
        expected.append(
            (
                name,
                batch_no,
                *counts,
                price_totals.get(batch_no, 0),
                total_facts := total_facts + counts[-1],
            )
        )
    assert_same_rows(dataset.run(jobs.append_files_to_warehouse), expected)


def test_landing_folders_load_once_and_preserve_existing_keys(
    awkward, folder, tmp_path
):
    warehouse = Warehouse(folder / "elsewhere").create()

    def ingest_files(files: dict[str, str]) -> list[tuple]:
        landing_dir = made_up.write_files(tmp_path / "landing", files)
        return awkward.run(
            jobs.append_files_to_warehouse,
            folder.path,
            warehouse.folder.path,
            landing_dir,
        ).collect()

    listing_fields = "Loft,false,true,false,2.558,40.958\n"
    initial_files = {
        "monday/a.csv": f"{CSV_HEADER}10.005,{listing_fields},{listing_fields}",
        "notes/read.me": "no listings",
    }
    assert ingest_files(initial_files) == [
        ("monday", 1, 2, 1, 1, 1, 1, Decimal("10.01"), 1)
    ]
    initial_facts = warehouse.read(FACT_TABLE).collect()
    new_files = {
        "friday/b.csv": f"{CSV_HEADER}20,{listing_fields}20,{listing_fields}1,2,{listing_fields}",
        "sunday/empty.csv": "",
    }
    assert ingest_files(new_files) == [
        ("friday", 2, 2, 0, 0, 0, 2, 40, 3),
        ("sunday", 3, 0, 0, 0, 0, 0, 0, 3),
    ]
    assert ingest_files({}) == []

    facts = sorted(warehouse.read(FACT_TABLE).collect())
    assert facts[:1] == initial_facts and [
        (fact.listing_key, fact.city_key) for fact in facts
    ] == [(1, 1), (2, 1), (3, 1)]
    assert_same_rows(
        Table(folder / "overlong_records").read(),
        [("friday/b.csv", f"1,2,{listing_fields.strip()}")],
    )
    assert (
        warehouse.quarantine.read().count() == 1
        and Table(folder / "master_csv").exists()
    )


def test_migration_preserves_rows_and_keys(awkward, staged, folder):
    open_or_migrate_warehouse(
        Outputs(awkward.spark, folder.path), str(awkward.folder), None
    )
    warehouse = Warehouse(folder / "warehouse")
    for target, source, columns in (
        (FACT_TABLE, "stored_facts", FACT_COLUMNS),
        (CITY.name, "stored_cities", CITY.columns),
    ):
        assert_same_rows(
            warehouse.read(target),
            [map(row.get, columns) for row in awkward.table(source)],
        )
    assert (warehouse.finished_batches, warehouse.last_fact_key) == ([0, 2, 7], 5000)

    loading.load_new_batches(warehouse, staged({"city": "New"}))
    assert_same_rows(
        warehouse.read(FACT_TABLE)
        .filter("listing_key > 5000")
        .select("listing_key", CITY.key),
        [(5001, 100)],
    )


def test_correction_is_atomic_per_batch_on_failure(
    spark, staged, tmp_path, monkeypatch
):
    warehouse = Warehouse(Folder(spark, tmp_path), "corrected")
    original_rename = Folder.rename
    loading.rebuild_warehouse(
        warehouse, staged({}, {}, {"real_sum": None}, {"batch_no": 2}, {"batch_no": 3})
    )
    corrections_df = staged(
        {"real_sum": 5.0}, {"batch_no": 2, "real_sum": 1e9}, {"batch_no": 4}
    )

    def fail_on_replaced_rename(source: Folder, target: Folder) -> None:
        if "_replaced" in target.path:
            raise OSError("storage is gone")
        original_rename(source, target)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="storage is gone"
    ):
        patched.setattr(Folder, "rename", fail_on_replaced_rename)
        loading.correct_batches(warehouse, corrections_df)
    restarted = Warehouse(warehouse.folder, "corrected")
    assert_same_rows(
        restarted.read(FACT_TABLE).select("listing_key", "price"),
        [(3, 1), (4, 1), (5, 5)],
    )

    commits = loading.correct_batches(restarted, corrections_df)
    assert [
        (commit.number, commit.facts_added, commit.facts_total) for commit in commits
    ] == [(1, 1, 3), (2, 0, 2)]
    for facts_df in (
        restarted.read(FACT_TABLE),
        spark.table(restarted.qualified(FACT_TABLE)),
    ):
        assert_same_rows(facts_df.select("listing_key", "price"), [(4, 1), (6, 5)])
    assert_same_rows(
        restarted.quarantine.read().select("batch_no", "real_sum"), [(2, 1e9)]
    )


def test_repaired_and_removed_facts_reconcile_with_input(
    awkward, folder, no_broadcasts
):
    removed_keys = {
        row.listing_key
        for row in awkward.run(jobs.remove_doubled_facts, folder.path).collect()
    }
    assert removed_keys == {
        row[0] for row in awkward.defined("remove_doubled_facts").fetchall()
    }
    facts = [tuple(row.values()) for row in awkward.table("stored_facts")]
    removed_df = Table(folder / "removed_facts").read().drop("kept_key")
    assert_same_rows(removed_df, [fact for fact in facts if fact[0] in removed_keys])
    assert_same_rows(
        Table(folder / "repaired_facts").read(),
        [fact for fact in facts if fact[0] not in removed_keys],
    )
    assert_same_rows(
        Table(folder / "reconciliation").read(),
        [(600, len(removed_keys), 600 - len(removed_keys))],
    )


def test_drift_matches_hand_computed_values(awkward, inputs):
    pending_rows = [
        made_up.listing(batch_no=5, real_sum=price, dist=None) for price in (2.004, 4.0)
    ]
    stored_rows = [
        {"city_key": 5, "price": Decimal(price), "dist": Decimal(1)}
        for price in (1, 2, 3, 3, 3)
    ]
    dataset = inputs(
        staged_listings=[*pending_rows, made_up.listing(batch_no=2)],
        stored_facts=[
            *stored_rows[:4],
            stored_rows[4] | {"person_capacity": Decimal(1)},
        ],
        **{
            name: awkward.table(name)
            for name in ("stored_batches", "stored_cities", "stored_countries")
        },
    )
    assert_same_rows(
        dataset.run(check_delivery_drift),
        [
            (5, "Veldrovia", "price", 2, 5, 0.5),
            (5, "Veldrovia", "person_capacity", 2, 1, 0.0),
            (5, "Veldrovia", "guest_satisfaction_overall", 2, 0, None),
            (5, "Veldrovia", "dist", 0, 5, None),
        ],
    )
