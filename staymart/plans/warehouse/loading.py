"""Writing and committing load units (batches or stream increments) to the warehouse.

The Spark work runs once for all load units and writes uncommitted files to a temporary folder. The units are
then committed sequentially: quarantine and dimensions first, facts last. The earlier steps are idempotent and
the facts are committed atomically with their commit record, so the same units can safely be retried after a
failure at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart.functions import named_exprs
from staymart.model import INDICATORS
from staymart.operators.constraints import ConstraintViolation
from staymart.operators.parallel import run_concurrently
from staymart.plans.warehouse import layout
from staymart.plans.warehouse.deliveries import WIDE_ROW_SETTINGS, LoadUnits, checked
from staymart.plans.warehouse.dimensions import DimensionMerge
from staymart.plans.warehouse.receipts import BATCHES, STREAM, Receipt, part_name
from staymart.plans.warehouse.schema import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
)
from staymart.plans.warehouse.store import Warehouse
from staymart.session import with_settings
from staymart.sources.storage import Folder, bulk_listing, checkpoint
from staymart.sources.tables import PendingAppend

log = logging.getLogger(__name__)


class PendingLoad:
    """Load units written to a temporary folder, to be committed in ascending order.

    With ``correcting``, each unit replaces all facts previously loaded under its number.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        deliveries: LoadUnits,
        temp_folder: Folder,
        correcting: bool = False,
    ):
        _require_single_load_mode(warehouse, deliveries.series)
        self._warehouse = warehouse
        self._deliveries = deliveries
        revisions = {record.number: record.revision for record in warehouse.receipts}
        self._revisions = {
            number: revisions.get(number, 0) + correcting
            for number in deliveries.numbers
        }
        self.merge, self._rejected, facts = run_concurrently(
            warehouse.spark,
            lambda: DimensionMerge(warehouse, deliveries.sound, temp_folder),
            lambda: PendingAppend(
                warehouse.quarantine,
                deliveries.rejected,
                "delivery",
                temp_folder / "quarantine",
            ),
            lambda: deliveries.numbered_facts(warehouse.last_fact_key + 1),
        )
        for dimension in FACT_DIMENSIONS:
            facts = self.merge.keys(dimension).join(facts, dimension.labels, "inner")
        facts = facts.select(*FACT_COLUMNS, "delivery")
        sorted_facts = layout.arrange_for_write(
            facts, "delivery", warehouse.is_clustered, deliveries.are_mixed
        )
        with with_settings(warehouse.spark, WIDE_ROW_SETTINGS):
            self._facts = PendingAppend(
                warehouse.tables[FACT_TABLE],
                sorted_facts,
                "delivery",
                temp_folder / FACT_TABLE,
            )
        control_totals = named_exprs(
            n="count(*)",
            keys=f"sum(CAST({FACT_KEY} AS decimal(28,0)))",
            price="string(sum(price))",
        )
        self._written = {
            row[0]: row[1:]
            for row in self._facts.rows.groupBy("delivery")
            .agg(*control_totals)
            .collect()
        }

    def commit(self, number: int) -> Receipt:
        self.commit_members(number)
        return self.commit_facts(number)

    def commit_members(self, number: int) -> None:
        """Commit the load unit's quarantined rows and new dimension members (step 1 of 2)."""
        self._rejected.commit(
            number, part_name(self._deliveries.series, number, self._revisions[number])
        )
        self.merge.commit(number)

    def commit_facts(self, number: int) -> Receipt:
        """Commit the load unit's facts and commit record (step 2 of 2).

        Raises unless every loadable row produced a fact and the surrogate keys continue the existing sequence.
        """
        counts = self._deliveries.counts[number]
        revision = self._revisions[number]
        fact_count, key_sum, total_price = self._written.get(number, (0, 0, "0"))
        last_key = self._warehouse.last_fact_key
        if fact_count != counts["loadable"]:
            raise ConstraintViolation(
                f"delivery {number} gave {fact_count} facts for {counts['loadable']} loadable rows"
            )
        if key_sum != fact_count * last_key + fact_count * (fact_count + 1) // 2:
            raise ConstraintViolation(
                f"the keys of delivery {number} don't continue after {last_key}"
            )
        record = Receipt(
            series=self._deliveries.series,
            number=number,
            facts_added=fact_count,
            total_price=total_price,
            facts_total=self._warehouse.ledger.facts_staying(number, revision)
            + fact_count,
            last_key=last_key + fact_count,
            staged_rows=counts["staged"],
            unsound_rows=counts["unsound"],
            unlabelled_rows=counts["unlabelled"],
            new_members={
                dimension.name: self.merge.added(dimension, number)
                for dimension in DIMENSIONS
            },
            origin=self._deliveries.origins.get(number),
            revision=revision,
        )
        self._warehouse.commit_facts(self._facts, record)
        log.info("loaded %s", record)
        return record


@contextmanager
def prepared(
    warehouse: Warehouse, deliveries: LoadUnits, correcting: bool = False
) -> Iterator[PendingLoad]:
    """Yield a :class:`PendingLoad`, and discard its uncommitted files on exit."""
    with warehouse.folder.temporary("drafts") as temp_folder, bulk_listing(
        warehouse.spark
    ):
        yield PendingLoad(warehouse, deliveries, temp_folder, correcting)
    warehouse.refresh()


def load(warehouse: Warehouse, deliveries: LoadUnits) -> list[Receipt]:
    """Load the units that aren't committed yet, and return the commit records of all given units."""
    if pending_numbers := sorted(
        set(deliveries.numbers) - set(warehouse.loaded(deliveries.series))
    ):
        with prepared(warehouse, deliveries.only(pending_numbers)) as pending_load:
            for number in pending_numbers:
                pending_load.commit(number)
    commit_records = warehouse.loaded(deliveries.series)
    return [commit_records[number] for number in deliveries.numbers]


def load_new_batches(warehouse: Warehouse, staged: DataFrame) -> list[Receipt]:
    """Load new batches and return their commit records. Completed batches are filtered out at scan time."""
    with checked(
        staged.filter(~col("batch_no").isin(warehouse.finished_batches))
    ) as batches:
        return load(warehouse, batches)


def append_batches(
    warehouse: Warehouse, staged: DataFrame, series: str | None = None
) -> list[Receipt]:
    """Append all batches, including those already loaded. Pass the ``series`` of a failed attempt to resume it."""
    series_names = chain([BATCHES], (f"repeat{attempt}" for attempt in count(1)))
    with checked(
        staged,
        series or next(name for name in series_names if not warehouse.loaded(name)),
    ) as batches:
        return load(warehouse, batches)


def correct_batches(warehouse: Warehouse, staged: DataFrame) -> list[Receipt]:
    """Replace the facts of each completed batch that was restaged. Each batch is replaced atomically."""
    restaged = staged.filter(col("batch_no").isin(warehouse.finished_batches))
    with checked(restaged) as batches, prepared(
        warehouse, batches, correcting=True
    ) as pending_load:
        return [pending_load.commit(number) for number in batches.numbers]


def rebuild_warehouse(
    warehouse: Warehouse,
    staged: DataFrame,
    verify: Callable[[Warehouse], None] | None = None,
) -> DataFrame:
    """Rebuild the warehouse from all staged batches, and return the countries with conflicting indicators.

    Readers see the old warehouse until the new one is complete and ``verify`` has passed.
    """
    with warehouse.replacement() as new_warehouse:
        with checked(staged) as batches, prepared(
            new_warehouse, batches
        ) as pending_load:
            for number in batches.numbers:
                pending_load.commit(number)
        if verify:
            verify(new_warehouse)
    return pending_load.merge.conflicting_countries


def _require_single_load_mode(warehouse: Warehouse, series: str) -> None:
    """Raise if streaming and batch loads would be mixed, since neither can tell which rows the other has loaded."""
    if any(
        record.series.startswith(STREAM) != series.startswith(STREAM)
        for record in warehouse.receipts
    ):
        raise ConstraintViolation(
            f"{warehouse.folder.path} can't be fed by both a stream and batch loads"
        )


@dataclass(frozen=True)
class ConstraintViolations:
    """Counts of the violations in a load unit that a database enforcing the warehouse's constraints would reject."""

    null_rows: int
    overflow_rows: int
    conflicting_countries: int

    def __bool__(self) -> bool:
        return bool(self.null_rows or self.overflow_rows or self.conflicting_countries)


def find_constraint_violations(
    warehouse: Warehouse, deliveries: LoadUnits
) -> dict[int, ConstraintViolations]:
    """Strictly validate each load unit as a dry run, assuming that earlier units without violations were loaded."""
    indicator_versions = (
        deliveries.rows.filter("country IS NOT NULL")
        .select("delivery", "country", *INDICATORS)
        .distinct()
    )
    # For each new country, collect the load units that contain it and those in which its indicators conflict.
    new_countries = checkpoint(
        indicator_versions.groupBy("country", "delivery")
        .agg(*named_exprs(editions="count(*)"))
        .groupBy("country")
        .agg(
            *named_exprs(
                named_in="collect_list(delivery)",
                torn_in="collect_list(IF(editions > 1, delivery, NULL))",
            )
        )
        .join(warehouse.countries(), "country", "left_anti")
    )
    conflict_candidates = {
        row[0]
        for row in new_countries.selectExpr("explode(torn_in)").distinct().collect()
    }
    violations: dict[int, ConstraintViolations] = {}
    for number in deliveries.numbers:
        accepted_numbers = ", ".join(
            str(earlier) for earlier in violations if not violations[earlier]
        )
        unloaded_countries = new_countries.filter(
            f"NOT arrays_overlap(named_in, array({accepted_numbers}))"
        )
        conflicts = unloaded_countries.filter(f"array_contains(torn_in, {number})")
        violations[number] = ConstraintViolations(
            null_rows=deliveries.counts[number]["incomplete"],
            overflow_rows=deliveries.counts[number]["overflowing"],
            conflicting_countries=(
                conflicts.count() if number in conflict_candidates else 0
            ),
        )
    return violations
