"""Check that the load cost per delivery does not grow with the number of deliveries."""

from unittest.mock import Mock

from staymart.plans.warehouse import loading, receipts
from staymart.plans.warehouse.deliveries import checked
from staymart.plans.warehouse.receipts import BATCHES, UNFINISHED, CommitLog, Receipt
from staymart.plans.warehouse.schema import FACT_TABLE
from staymart.plans.warehouse.store import Warehouse
from tests.support.compare import assert_same_rows

DELIVERY_NUMBERS = range(1, 61)


def test_commit_does_not_rescan_commit_log(staged, folder, monkeypatch):
    warehouse = Warehouse(folder).create()
    part_name_spy = Mock(wraps=receipts.part_name)
    monkeypatch.setattr(receipts, "part_name", part_name_spy)
    commits = loading.load_new_batches(
        warehouse,
        staged(*[{"batch_no": n, "real_sum": float(n)} for n in DELIVERY_NUMBERS]),
    )
    assert part_name_spy.call_count <= 2 * len(DELIVERY_NUMBERS)
    assert [(commit.facts_total, commit.last_key) for commit in commits] == [
        (n, n) for n in DELIVERY_NUMBERS
    ]
    assert_same_rows(
        warehouse.read(FACT_TABLE).select("listing_key", "price"),
        [(n, n) for n in DELIVERY_NUMBERS],
    )
    assert Warehouse(folder).loaded(BATCHES) == dict(zip(DELIVERY_NUMBERS, commits))


def test_quarantined_rows_are_partitioned_across_all_cores(spark, staged):
    with checked(
        staged(*[{"batch_no": n, "real_sum": None} for n in DELIVERY_NUMBERS])
    ) as batches:
        assert batches.rejected.rdd.getNumPartitions() >= min(
            spark.sparkContext.defaultParallelism, len(DELIVERY_NUMBERS)
        )
        assert_same_rows(
            batches.rejected.select("delivery", "null_columns"),
            [(n, "real_sum") for n in DELIVERY_NUMBERS],
        )


def test_surrogate_keys_are_assigned_only_to_selected_deliveries(staged):
    with checked(staged(*[{"batch_no": n} for n in range(1, 6)])) as batches:
        for selected in ([], [2, 3], [2, 4]):
            facts_df = batches.only(selected).numbered_facts(10)
            assert_same_rows(
                facts_df.select("listing_key", "delivery"),
                list(enumerate(selected, 10)),
            )


def test_revision_supersedes_all_earlier_commits_of_same_delivery():
    unrelated = Receipt(BATCHES, 2, 4, "0", 7, 90)
    revised = Receipt(BATCHES, 1, 8, "0", 12, 98, revision=1)
    commit_log = CommitLog(
        [
            Receipt(UNFINISHED, 1, 1, "0", 1, 5),
            unrelated,
            Receipt(BATCHES, 1, 2, "0", 3, 7),
        ]
    )
    assert (
        commit_log.facts_staying(1, 0),
        commit_log.facts_staying(1, 1),
        commit_log.last_key,
    ) == (7, 4, 90)
    commit_log.add(revised)
    assert (commit_log.receipts, commit_log.facts_total, commit_log.last_key) == (
        [revised, unrelated],
        12,
        98,
    )
