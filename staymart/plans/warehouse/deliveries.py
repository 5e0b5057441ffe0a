"""Validation and counting of staged rows before loading.

The first scan of the source stores only each row's validation status (``verdict``) and labels, plus full copies of
the few rejected rows. That narrow table feeds the counts, the dimensions and the quarantine. The second scan writes
the measures directly to the fact table, so they are written only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from staymart.functions import named_exprs, sum_exprs
from staymart.model import INDICATORS, STAGED_COLUMNS
from staymart.operators.joins import LookupTable
from staymart.operators.numbering import slots_to_row_numbers, with_slots
from staymart.plans.warehouse import staging
from staymart.plans.warehouse.receipts import BATCHES
from staymart.plans.warehouse.schema import FACT_KEY, LABEL_COLUMNS
from staymart.session import with_settings
from staymart.sources.storage import repeatable, get_scratch_root
from staymart.sources.tables import from_records

# Skip whole-stage codegen for rows this wide: the generated method takes the JVM longer to compile than to run.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": str(len(STAGED_COLUMNS) - 3)}

_FILES_PER_TASK = 32
_REJECTED_PER_TASK = 500_000

# Row counts collected for each load unit, with their SQL predicates.
_COUNT_CONDITIONS = {
    "staged": "true",
    "loadable": "verdict = 'loadable'",
    "unlabelled": "verdict = 'unlabelled'",
    "unsound": "verdict = 'unsound'",
    "incomplete": "incomplete",
    "overflowing": "overflowing",
}


@dataclass(frozen=True)
class LoadUnits:
    """Numbered sets of rows, each loaded as a unit.

    The warehouse identifies a load unit by its series and number. The ``delivery`` column holds the number.
    """

    series: str
    counts: Mapping[int, Counter[str]]
    are_mixed: bool
    """Whether the source partitions mostly contain rows from multiple load units."""
    _judged: DataFrame
    _verdicts: DataFrame
    origins: Mapping[int, str] = field(default_factory=dict)

    @property
    def numbers(self) -> list[int]:
        return sorted(self.counts)

    def only(self, unit_numbers: Collection[int]) -> LoadUnits:
        return replace(
            self, counts={number: self.counts[number] for number in unit_numbers}
        )

    def named_after(self, origins: Mapping[int, str]) -> LoadUnits:
        """Return the load units in ``origins``, including empty ones. Their load receipts will record each origin."""
        return replace(
            self,
            counts={number: self.counts.get(number, Counter()) for number in origins},
            origins=origins,
        )

    @property
    def rows(self) -> DataFrame:
        """Every row's ``delivery``, ``verdict``, ingestion columns, labels and indicators."""
        return self._verdicts.filter(self._is_included())

    @property
    def sound(self) -> DataFrame:
        return self.rows.filter("verdict != 'unsound'")

    @property
    def rejected(self) -> DataFrame:
        """The rows that cannot be loaded as facts, with their original staged values and rejection reasons."""
        rejected_df = self.rows.filter("verdict != 'loadable'")
        parallelism = rejected_df.sparkSession.sparkContext.defaultParallelism
        # Repartition to avoid writing one small file per task.
        if len(self.counts) <= _FILES_PER_TASK:
            repartitioned_df = rejected_df.hint("rebalance", "delivery")
        else:
            # Rebalancing sizes partitions by bytes, so one task would write the small files of all load units.
            rejected_count = sum(
                counts["staged"] - counts["loadable"] for counts in self.counts.values()
            )
            repartitioned_df = rejected_df.repartitionByRange(
                max(parallelism, rejected_count // _REJECTED_PER_TASK),
                "delivery",
                "task",
            )
        return staging.add_rejection_reasons(
            repartitioned_df.select("delivery", "as_staged.*")
        )

    def numbered_facts(self, first_key: int) -> DataFrame:
        """Conform the loadable rows to the warehouse schema and assign consecutive fact keys in load unit order."""
        is_loadable = _COUNT_CONDITIONS["loadable"]
        facts_df = self._judged.withColumn(
            "delivery", expr(f"IF({is_loadable}, delivery, NULL)")
        )
        facts_df = facts_df.selectExpr(
            "delivery", *staging.build_conformed_exprs(quickly=staging.LONG_MEASURES)
        )
        # Filter only after assigning slots, so this scan has the same partitions as the one that was counted.
        slotted_df = with_slots(
            facts_df.sortWithinPartitions(asc_nulls_last("delivery"))
        )
        partition_counts_df = (
            self._verdicts.filter(is_loadable)
            .groupBy(*named_exprs(section="delivery"), "task")
            .count()
        )
        start_keys = accumulate(
            (self.counts[number]["loadable"] for number in self.numbers),
            initial=first_key,
        )
        start_key_records = [
            {"section": number, "first_key": start_key}
            for number, start_key in zip(self.numbers, start_keys)
        ]
        start_keys_df = from_records(
            partition_counts_df.sparkSession,
            start_key_records,
            "section bigint, first_key bigint",
        )
        partition_counts_df = LookupTable(
            start_keys_df, size=16 * len(start_key_records)
        ).join(partition_counts_df, ["section"])
        return slots_to_row_numbers(
            slotted_df.filter(self._is_included()),
            partition_counts_df,
            FACT_KEY,
            "first_key",
            "delivery",
        )

    def _is_included(self) -> Column:
        unit_numbers = self.numbers
        unit_col = col("delivery")
        are_consecutive = unit_numbers and unit_numbers[-1] - unit_numbers[0] < len(
            unit_numbers
        )
        return (
            unit_col.between(unit_numbers[0], unit_numbers[-1])
            if are_consecutive
            else unit_col.isin(unit_numbers)
        )


@contextmanager
def checked(
    staged: DataFrame, series: str = BATCHES, number: int | None = None
) -> Iterator[LoadUnits]:
    """Validate staged rows and yield one load unit per ``batch_no``, or a single unit if ``number`` is given.

    The result is usable only inside the ``with`` block.
    """
    spark = staged.sparkSession
    with repeatable(staged.select(*STAGED_COLUMNS)) as source_df, get_scratch_root(
        spark
    ).temporary("verdicts") as temp_dir:
        flagged_df = _judged(source_df, "batch_no" if number is None else str(number))
        with with_settings(spark, WIDE_ROW_SETTINGS):
            validation_df = temp_dir.store(_drop_measures(flagged_df))
        unit_stats = _tallies(validation_df).collect()
        counts = {
            row.delivery: Counter({name: row[name] for name in _COUNT_CONDITIONS})
            for row in unit_stats
        }
        num_partitions = max((row.last_task + 1 for row in unit_stats), default=0)
        are_mixed = sum(row.tasks for row in unit_stats) > 2 * (
            num_partitions + len(unit_stats)
        )
        yield LoadUnits(series, counts, are_mixed, flagged_df, validation_df)


def _judged(staged: DataFrame, unit_expr: str) -> DataFrame:
    flag_exprs = named_exprs(
        delivery=f"bigint({unit_expr})",
        incomplete=staging.HAS_NULL_VALUE,
        overflowing=staging.HAS_OVERFLOW,
    )
    status_expr = f"IF(incomplete OR overflowing, 'unsound', IF({staging.HAS_NULL_LABEL}, 'unlabelled', 'loadable'))"
    return staged.select("*", *flag_exprs).withColumn("verdict", expr(status_expr))


def _drop_measures(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.selectExpr(
        "spark_partition_id() AS task",
        "delivery",
        "verdict",
        "incomplete",
        "overflowing",
        "stage_id",
        "batch_no",
        *staging.build_conformed_exprs()[: len(LABEL_COLUMNS)],
        *INDICATORS,
        f"IF(verdict = 'loadable', NULL, struct({', '.join(STAGED_COLUMNS)})) AS as_staged",
    )


def _tallies(validation_df: DataFrame) -> DataFrame:
    """Aggregate validation counts to one row per load unit, regardless of how many partitions it spans."""
    count_exprs = named_exprs(
        **{
            name: f"count_if({condition})"
            for name, condition in _COUNT_CONDITIONS.items()
        }
    )
    partition_counts_df = validation_df.groupBy("delivery", "task").agg(*count_exprs)
    return partition_counts_df.groupBy("delivery").agg(
        *sum_exprs(list(_COUNT_CONDITIONS)),
        *named_exprs(tasks="count(*)", last_task="max(task)"),
    )
