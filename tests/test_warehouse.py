"""Tests for the star schema's surrogate keys, failure recovery and constraints."""

from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from staymart.model import STAGED_COLUMNS, to_ddl
from staymart.operators.constraints import ConstraintViolation
from staymart.plans.quality.jobs import check_warehouse_integrity
from staymart.plans.reports import standard
from staymart.plans.reports.jobs import price_by_room_type, warehouse_row_counts
from staymart.plans.warehouse import (
    dimensions,
    integrity,
    jobs,
    layout,
    loading,
    staging,
)
from staymart.plans.warehouse.deliveries import checked
from staymart.plans.warehouse.receipts import Receipt
from staymart.plans.warehouse.schema import (
    CITY,
    COUNTRY,
    DAY_TYPE,
    DIMENSIONS,
    FACT_TABLE,
    TABLE_SCHEMAS,
)
from staymart.plans.warehouse.store import Warehouse
from staymart.session import with_settings
from staymart.sources.storage import Folder
from staymart.sources.tables import read_table
from tests.support import made_up
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.datasets import Dataset


@pytest.fixture
def warehouse(folder) -> Warehouse:
    return Warehouse(folder).create()


def load(warehouse: Warehouse, staged_df, series: str = "batch") -> list[Receipt]:
    with checked(staged_df, series) as deliveries:
        return loading.load(warehouse, deliveries)


def content(warehouse: Warehouse) -> dict[str, list]:
    return {name: sorted(warehouse.read(name).collect()) for name in TABLE_SCHEMAS}


def test_create_star_schema_creates_empty_tables_idempotently(sample, tmp_path):
    expected = [
        (table, column, i, dtype, 0)
        for table in TABLE_SCHEMAS
        for i, (column, dtype) in enumerate(TABLE_SCHEMAS[table].items(), 1)
    ]
    assert ("fact_listings", "price", 6, "decimal(10,2)", 0) in expected and len(
        expected
    ) == 39
    for _ in range(2):
        assert_same_rows(
            sample.run(jobs.create_star_schema, str(tmp_path), "created_twice"),
            expected,
        )


def test_catalog_tables_reflect_each_load(spark, staged, tmp_path):
    warehouse = Warehouse(Folder(spark, tmp_path), "for_sql").create()
    for batch_no in (1, 2):
        load(warehouse, staged({"batch_no": batch_no, "city": f"City {batch_no}"}))
        assert (
            spark.sql(
                "FROM for_sql.fact_listings JOIN for_sql.dim_city USING (city_key)"
            ).count()
            == batch_no
        )


def test_create_does_not_overwrite_managed_table(spark, folder):
    spark.sql("CREATE SCHEMA taken")
    spark.range(1).write.saveAsTable("taken.dim_host")
    with pytest.raises(ValueError, match="isn't an external table"):
        Warehouse(folder, "taken").create()
    assert spark.table("taken.dim_host").count() == 1


def test_facts_match_loadable_rows_and_have_contiguous_keys(dataset):
    result_df = dataset.run(jobs.load_fact_listings)
    facts = result_df.collect()
    assert sorted(fact.listing_key for fact in facts) == list(range(1, len(facts) + 1))
    expected = (
        dataset.defined("facts").select(", ".join(result_df.columns[1:])).fetchall()
    )
    assert_same_rows([fact[1:] for fact in facts], expected)


def test_stored_warehouse_returns_standard_reports_in_order(spark, awkward, warehouse):
    for _ in range(2):
        loading.rebuild_warehouse(
            warehouse,
            read_table(spark, awkward.folder, "staged_listings").repartition(5),
        )
    for report in standard.REPORTS:
        actual = report(warehouse).collect()
        expected = awkward.defined(report.__name__).fetchall()
        assert_same_rows(actual, expected)
        assert (
            report is standard.superhost_comparison
            or list(map(tuple, actual)) == expected
        )


@pytest.mark.parametrize("one_task_members", [0, dimensions.ONE_TASK_MEMBERS])
def test_multi_batch_load_matches_sequential_loads(
    staged, folder, monkeypatch, one_task_members
):
    monkeypatch.setattr(dimensions, "ONE_TASK_MEMBERS", one_task_members)
    staged_df = staged(
        {"batch_no": 1, "country": "B", "city": None, "rent_index": 1.005},
        {"batch_no": 2, "country": "B", "city": "Z", "rent_index": 2.0},
        {"batch_no": 2, "country": "A", "city": "Z", "day_type": None},
    )
    combined = Warehouse(folder / "together").create()
    sequential = Warehouse(folder / "one by one").create()
    commits = [
        load(sequential, staged_df.filter(staged_df.batch_no == batch_no))[0]
        for batch_no in (1, 2)
    ]
    assert load(combined, staged_df) == commits and content(combined) == content(
        sequential
    )
    countries_df = combined.countries().select(COUNTRY.key, "country", "rent_index")
    assert_same_rows(
        countries_df, [(1, "B", Decimal("1.01")), (2, "A", Decimal("1.00"))]
    )


def test_incremental_load_adds_only_new_batches(spark, awkward, tmp_path):
    initial_rows = [
        row for row in awkward.table("staged_listings") if row["batch_no"] < 10
    ]
    initial_dataset = Dataset(
        spark,
        made_up.write_tables(
            tmp_path, {"staged_listings": initial_rows}, like=awkward.folder
        ),
    )
    output_dir = str(tmp_path / "out")
    warehouse_dir = str(tmp_path / "out" / "warehouse")
    for dataset, new_batches in (
        (initial_dataset, [-1, 2]),
        (awkward, [10]),
        (awkward, []),
    ):
        assert [
            row.batch_no
            for row in dataset.run(jobs.load_new_batches, output_dir).collect()
        ] == new_batches
    assert_same_rows(
        initial_dataset.run(price_by_room_type, warehouse_dir),
        awkward.defined("price_by_room_type").fetchall(),
    )
    upserted_df = awkward.run(
        jobs.upsert_country_indicators, warehouse_dir=warehouse_dir
    )
    assert {row.merge_action for row in upserted_df.collect()} == {
        "updated",
        "unchanged",
    }
    counts_df = initial_dataset.run(warehouse_row_counts, warehouse_dir=warehouse_dir)
    assert_same_rows(counts_df, awkward.defined("warehouse_row_counts").fetchall())
    checks = initial_dataset.run(check_warehouse_integrity, warehouse_dir).collect()
    assert len(checks) == 22 and not any(check.violations for check in checks)


def test_incremental_load_skips_rebuilt_batches(staged, warehouse):
    loading.rebuild_warehouse(warehouse, staged({}))
    (commit,) = loading.load_new_batches(
        Warehouse(warehouse.folder), staged({}, {"batch_no": 2})
    )
    assert (commit.number, commit.facts_total, warehouse.read(FACT_TABLE).count()) == (
        2,
        2,
        2,
    )


def test_insert_new_members_is_idempotent(staged, warehouse):
    valid_df = staging.select_valid_rows(
        staged({}, {"batch_no": 3, "country": "Elsewhere"}, {"batch_no": 4})
    )
    for batches_with_members in ([1, 3], []):
        assert (
            dimensions.insert_new_members(warehouse, valid_df, COUNTRY, CITY).deliveries
            == batches_with_members
        )
        assert_same_rows(
            warehouse.read(CITY.name), [(1, "Orrowmere", 1), (2, "Orrowmere", 2)]
        )


def test_reload_under_new_series_adds_facts_but_no_dimension_members(staged, warehouse):
    load(warehouse, staged({}, {}))
    before = content(warehouse)
    (commit,) = load(warehouse, staged({}, {}), "again")
    after = content(warehouse)
    assert not any(commit.new_members.values()) and all(
        after[dim.name] == before[dim.name] for dim in DIMENSIONS
    )
    assert [fact.listing_key for fact in after[FACT_TABLE]] == [1, 2, 3, 4]


@pytest.mark.parametrize("renames_before_failure", [0, 2, 6, 8])
def test_load_can_be_retried_after_commit_failure(
    staged, warehouse, monkeypatch, renames_before_failure
):
    original_rename = Folder.rename
    completed_renames = []

    def failing_rename(source: Folder, target: Folder) -> None:
        if len(completed_renames) == renames_before_failure:
            raise OSError("storage is gone")
        completed_renames.append(original_rename(source, target))

    with checked(
        staged({}, {"real_sum": None}, {"batch_no": 2, "city": "Later"})
    ) as deliveries:
        with monkeypatch.context() as patched, pytest.raises(
            OSError, match="storage is gone"
        ):
            patched.setattr(Folder, "rename", failing_rename)
            loading.load(warehouse, deliveries)
        restarted = Warehouse(warehouse.folder)
        loading.load(restarted, deliveries)
    assert_same_rows(restarted.read(CITY.name), [(1, "Orrowmere", 1), (2, "Later", 1)])
    assert_same_rows(
        restarted.labelled_facts().select("listing_key", "city"),
        [(1, "Orrowmere"), (2, "Later")],
    )
    assert restarted.quarantine.read().count() == 1


def test_task_retries_with_reordered_rows_cause_no_loss_or_duplicates(
    staged, warehouse
):
    def fail_then_reverse_on_retry(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch[::-1] if context.attemptNumber() else batch
        if context.partitionId() % 2 and not context.attemptNumber():
            raise OSError("executor lost")

    staged_df = staged(
        *[{"bedrooms": i, "batch_no": i % 2} for i in range(400)]
    ).repartition(4)
    load(warehouse, staged_df.mapInArrow(fail_then_reverse_on_retry, staged_df.schema))
    keys, bedrooms = zip(
        *warehouse.read(FACT_TABLE).select("listing_key", "bedrooms").collect()
    )
    assert sorted(keys) == list(range(1, 401)) and sorted(bedrooms) == list(range(400))


def test_batches_spread_across_partitions_keep_collect_size_and_file_count_bounded(
    spark, staged, folder, warehouse, monkeypatch
):
    staged_df = staged(
        *[
            {"bedrooms": i, "batch_no": i % 7, "dist": None if i % 9 else 1e9}
            for i in range(1800)
        ]
    )
    stored_df = (folder / "staged").store(staged_df.repartition(24))
    original_collect = type(stored_df).collect
    collect_sizes = []
    monkeypatch.setattr(
        type(stored_df),
        "collect",
        lambda df: collect_sizes.append(len(rows := original_collect(df))) or rows,
    )
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "24"}):
        assert stored_df.rdd.getNumPartitions() == 24
        load(warehouse, stored_df.filter("batch_no = 3"))
        load(warehouse, stored_df)
    assert (
        max(collect_sizes) <= 7
        and len(warehouse.read(FACT_TABLE).inputFiles()) <= 24 + 6
    )
    keys, bedrooms = zip(
        *sorted(warehouse.read(FACT_TABLE).select("listing_key", "bedrooms").collect())
    )
    assert keys == tuple(range(1, 1601)) and sorted(bedrooms) == [
        i for i in range(1800) if i % 9
    ]
    assert [batch_no for batch_no, _ in groupby(i % 7 for i in bedrooms)] == [
        3,
        0,
        1,
        2,
        4,
        5,
        6,
    ]


def test_readers_see_previous_snapshot_until_rebuild_commits(
    staged, warehouse, monkeypatch
):
    load(warehouse, staged({}))
    original_content = content(warehouse)
    original_rename = Folder.rename
    snapshots = []

    def fail_validation(rebuilt: Warehouse) -> None:
        assert rebuilt.read(FACT_TABLE).count() == 2
        raise ConstraintViolation("refused")

    def snapshot_then_rename(source: Folder, target: Folder) -> None:
        reader = Warehouse(warehouse.folder)
        snapshots.append(
            [(table.location.path, table.parts()) for table in reader.tables.values()]
        )
        original_rename(source, target)

    new_df = staged({"city": "New"}, {"city": "Newer", "batch_no": 2})
    with pytest.raises(ConstraintViolation, match="refused"):
        loading.rebuild_warehouse(warehouse, new_df, fail_validation)
    assert content(Warehouse(warehouse.folder)) == original_content

    original_snapshot = [
        (table.location.path, table.parts()) for table in warehouse.tables.values()
    ]
    monkeypatch.setattr(Folder, "rename", snapshot_then_rename)
    loading.rebuild_warehouse(warehouse, new_df)
    assert len(snapshots) > 8 and all(
        snapshot == original_snapshot for snapshot in snapshots
    )
    assert_same_rows(
        warehouse.labelled_facts().select("listing_key", "city"),
        [(1, "New"), (2, "Newer")],
    )


def test_repeated_append_adds_facts_but_no_dimension_members(awkward, folder):
    first_run, second_run = (
        awkward.run(jobs.append_warehouse_batches, folder.path).collect()
        for _ in range(2)
    )
    assert [row.facts_added for row in second_run] == [
        row.facts_added for row in first_run
    ]
    assert (
        second_run[-1].facts_total
        == 2 * first_run[-1].facts_total
        == Warehouse(folder / "warehouse").read(FACT_TABLE).count()
    )
    assert not any(
        row[name]
        for row in second_run
        for name in row.asDict()
        if name.startswith("new_")
    )


def test_quarantine_preserves_original_rows(staged, warehouse):
    staged_df = staged(
        {"real_sum": 1e9, "room_shared": None, "day_type": "public holiday"},
        {"city": None, "dist": 1 / 3},
    )
    load(warehouse, staged_df)
    quarantined_df = warehouse.quarantine.read()
    assert_same_rows(quarantined_df.select(*STAGED_COLUMNS), staged_df.collect())
    expected_reasons = [
        ("unsound", "room_shared", "day_type,real_sum"),
        ("unlabelled", "city", ""),
    ]
    assert_same_rows(
        quarantined_df.select("verdict", "null_columns", "overflow_columns"),
        expected_reasons,
    )


def test_country_conflict_is_reported_until_accepted_batch_inserts_country(
    staged, warehouse
):
    conflicting_rows = [
        {"batch_no": batch_no, "rent_index": value}
        for batch_no in (1, 3, 5)
        for value in (None, 2.0)
    ]
    with checked(
        staged(*conflicting_rows, {"batch_no": 2, "real_sum": None}, {"batch_no": 4})
    ) as deliveries:
        violations_by_batch = loading.find_constraint_violations(warehouse, deliveries)
    assert [
        violations.conflicting_countries for violations in violations_by_batch.values()
    ] == [1, 0, 1, 0, 0]
    assert [
        batch_no
        for batch_no, violations in violations_by_batch.items()
        if not violations
    ] == [4, 5]
    assert not any(content(warehouse).values())


def test_upsert_countries_is_idempotent(staged, warehouse):
    load(warehouse, staged({}))
    updates_df = staged(
        {"rent_index": 5.0, "happiness_score": None}, {"country": "New"}
    )
    for expected_actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        members_df = dimensions.upsert_countries(
            warehouse,
            staging.get_latest_indicators(staging.select_valid_rows(updates_df)),
        )
        actual = sorted(
            members_df.select(
                COUNTRY.key, "rent_index", "happiness_score", "merge_action"
            ).collect()
        )
        assert actual == [
            (1, 5, 1, expected_actions[0]),
            (2, 1, 1, expected_actions[1]),
        ]


def test_integrity_checks_detect_corrupted_tables(frame, staged, warehouse):
    load(warehouse, staged({}))
    corrupted_df = warehouse.read(FACT_TABLE).selectExpr(
        "listing_key", "99L AS city_key", "room_type_key", "host_key"
    )
    warehouse.tables[FACT_TABLE].append(corrupted_df, "damage")
    warehouse.tables[DAY_TYPE.name].append(
        frame(to_ddl(DAY_TYPE.columns), [(2, "weekday")]), "damage"
    )
    checks_df = integrity.check_all_constraints(warehouse)
    assert get_physical_plan(checks_df).count(
        "listing_key:bigint"
    ) == 1 and "price" not in get_physical_plan(checks_df)
    expected = [
        (FACT_TABLE, rule, 1)
        for rule in ("not_null", "unique_key", "refers_to_dim_city")
    ]
    assert_same_rows(
        checks_df.filter("violations > 0"),
        [*expected, (DAY_TYPE.name, "unique_member", 1)],
    )
    with pytest.raises(ConstraintViolation, match="dim_day_type unique_member: 1"):
        integrity.require_no_violations(checks_df)


def test_duplicate_dimension_member_does_not_duplicate_facts(
    frame, staged, warehouse, caplog
):
    warehouse.create(
        {DAY_TYPE: frame(to_ddl(DAY_TYPE.columns), [(1, "weekday"), (2, "weekday")])}
    )
    load(warehouse, staged({}))
    assert_same_rows(warehouse.read(FACT_TABLE).select(DAY_TYPE.key), [(2,)])
    assert "dim_day_type" in caplog.text


def test_clustering_enables_file_skipping_for_existing_and_new_facts(
    spark, staged, tmp_path, monkeypatch
):
    warehouse = Warehouse(Folder(spark, tmp_path)).create()
    staged_df = staged(
        *[{"city": "Hot" if i % 3 == 0 else f"Town {i % 50}"} for i in range(1500)]
    )
    load(warehouse, staged_df)
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout.cluster_facts(warehouse)
        load(Warehouse(warehouse.folder), staged_df, "later")
    for part in ("batch_1", "later_1"):
        keys_per_file = [
            pq.read_table(path)[CITY.key].to_pylist()
            for path in tmp_path.glob(f"**/v000002/{part}/*.parquet")
        ]
        assert len(keys_per_file) == 8 and max(map(len, keys_per_file)) < 300
        assert sum(min(keys) <= 30 <= max(keys) for keys in keys_per_file) <= 2

    facts_df = warehouse.read(FACT_TABLE)
    filtered_df = layout.facts_where(facts_df, warehouse, CITY, "city = 'Town 7'")
    assert (
        "EqualTo(city_key" in get_physical_plan(filtered_df)
        and filtered_df.count() == 2 * 20
    )
    monkeypatch.setattr(layout, "MOST_PUSHED_KEYS", 3)
    assert (
        layout.facts_where(facts_df, warehouse, CITY, "city != 'Hot'").count()
        == 2 * 1000
    )
