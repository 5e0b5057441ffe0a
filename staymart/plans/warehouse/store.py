"""Folder-backed warehouse storage and queries.

The root folder holds numbered versions of the whole warehouse, each with one folder per table. Replacing the
warehouse publishes a new version with a single rename, so readers see either all the old tables or all the new ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs, sum_exprs
from staymart.model import STAGED_COLUMNS, to_ddl
from staymart.operators.joins import LookupTable
from staymart.operators.parallel import run_concurrently
from staymart.plans.warehouse.receipts import (
    PART_NAME_PATTERN,
    COMMIT_RECORD_FILE,
    STREAM,
    UNFINISHED,
    CommitLog,
    Receipt,
    find_superseded_parts,
)
from staymart.plans.warehouse.schema import (
    COUNTRY,
    FACT_COLUMNS,
    FACT_DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    LABEL_COLUMNS,
    MEASURES,
    TABLE_SCHEMAS,
    Dimension,
)
from staymart.sources.storage import Folder
from staymart.sources.tables import (
    PendingAppend,
    Table,
    current_version,
    is_published,
    next_version,
)

# Extracts the name of the part folder that a fact row is stored in.
FACT_PART_EXPR = "split_part(_metadata.file_path, '/', -2)"

_CLUSTERED = "clustered"
_QUARANTINE_COLUMNS = STAGED_COLUMNS | {
    "verdict": "string",
    "null_columns": "string",
    "overflow_columns": "string",
}


class Warehouse:
    """Six Parquet tables plus a quarantine table. With a ``namespace``, the six are also registered in the catalog."""

    def __init__(self, folder: Folder, namespace: str | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.namespace = namespace
        self._open()

    def _open(self) -> None:
        version = (
            current_version(self.folder)
            if is_published(self.folder)
            else next_version(self.folder)
        )
        self.tables = {
            name: Table(version / name, to_ddl(columns))
            for name, columns in TABLE_SCHEMAS.items()
        }
        self.quarantine = Table(version / "quarantine", to_ddl(_QUARANTINE_COLUMNS))
        self._ledger: CommitLog | None = None

    @contextmanager
    def replacement(self) -> Iterator[Warehouse]:
        """Yield an empty temporary warehouse that replaces this one if the block succeeds."""
        with self.folder.temporary("_draft") as temp_dir:
            new_warehouse = Warehouse(temp_dir)
            for table in (*new_warehouse.tables.values(), new_warehouse.quarantine):
                table.start_empty()
            yield new_warehouse
            current_version(temp_dir).rename(next_version(self.folder))
        self._open()
        self.register()

    def create(self, members: Mapping[Dimension, DataFrame] | None = None) -> Warehouse:
        """Replace the warehouse with one that contains only the given dimension ``members``."""
        with self.replacement() as new_warehouse:
            new_warehouse.seed(members or {})
        return self

    def seed(self, members: Mapping[Dimension, DataFrame]) -> None:
        """Overwrite the given dimension tables with the supplied rows, including their surrogate keys."""

        def write_dimension(dimension: Dimension) -> None:
            self.tables[dimension.name].replace(
                members[dimension].select(*dimension.columns)
            )

        run_concurrently(
            self.spark, *[partial(write_dimension, dimension) for dimension in members]
        )

    def exists(self) -> bool:
        return all(table.exists() for table in self.tables.values())

    def register(self) -> None:
        """Register the current files as external tables in the namespace."""
        if not self.namespace:
            return
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION {literal(self.folder.path)}"
        )
        for name, table in self.tables.items():
            qualified_name = self.qualified(name)
            if self.spark.catalog.tableExists(qualified_name):
                if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{qualified_name} isn't an external table; dropping it would delete its files"
                    )
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({table.schema}) USING parquet"
                f" OPTIONS (recursiveFileLookup true) LOCATION {literal(table.location.pattern)}"
            )

    def refresh(self) -> None:
        """Refresh the catalog tables so that SQL queries in this session see appended data."""
        for name in self.tables if self.namespace else ():
            self.spark.catalog.refreshTable(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the table name qualified with the namespace."""
        return f"`{self.namespace}`.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table. The fact table includes only the latest revision of each delivery."""
        return self.tables[name].read(
            self._current_parts() if name == FACT_TABLE else ()
        )

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's rows with their parent's labels, which are null if the parent is missing."""
        dimension_df = self.read(dimension.name)
        if parent := dimension.parent:
            return dimension_df.join(
                self.members(parent).select(parent.key, *parent.labels),
                parent.key,
                "left",
            )
        return dimension_df

    def countries(self) -> DataFrame:
        return self.read(COUNTRY.name)

    def labelled_facts(self) -> DataFrame:
        """Return the facts joined to their dimension labels."""
        label_dfs = [
            self.members(dimension).select(dimension.key, *dimension.labels)
            for dimension in FACT_DIMENSIONS
        ]
        facts_df = self.read(FACT_TABLE)
        for lookup in run_concurrently(
            self.spark, *[partial(LookupTable, label_df) for label_df in label_dfs]
        ):
            facts_df = lookup.join(facts_df, lookup.table.columns[:1], "inner")
        return facts_df.select(FACT_KEY, *LABEL_COLUMNS, *MEASURES)

    def totals(self, by: Sequence[str], **sums: str) -> DataFrame:
        """Sum expressions over the facts, grouped by dimension labels or by ``delivery`` number.

        Facts are pre-aggregated by foreign key before joining the dimensions, so a hot key doesn't skew the
        join. Keys with no matching dimension row get null labels.
        """
        dimensions = [
            dimension
            for dimension in FACT_DIMENSIONS
            if set(dimension.labels) & set(by)
        ]
        part_cols = named_exprs(part=FACT_PART_EXPR) if "delivery" in by else []
        totals_df = (
            self.read(FACT_TABLE)
            .groupBy(*part_cols, *[dimension.key for dimension in dimensions])
            .agg(*sum_exprs(sums))
        )
        if part_cols:
            totals_df = totals_df.selectExpr(
                "*",
                f"bigint(regexp_extract(part, {literal(PART_NAME_PATTERN)})) AS delivery",
            )
        return (
            self.labelled(totals_df, dimensions, "left")
            .groupBy(*by)
            .agg(*sum_exprs(list(sums)))
        )

    def labelled(
        self, totals_df: DataFrame, dimensions: Sequence[Dimension], how: str = "inner"
    ) -> DataFrame:
        """Join aggregated facts to the labels of the given dimensions."""
        for dimension in dimensions:
            totals_df = totals_df.join(
                self.members(dimension).select(dimension.key, *dimension.labels),
                dimension.key,
                how,
            )
        return totals_df

    def totals_with_indicators(self, by: Sequence[str], **sums: str) -> DataFrame:
        """Return :meth:`totals` joined to each country's stored indicators. ``by`` must include the country."""
        return self.totals(by, **sums).join(
            self.countries().drop(COUNTRY.key), "country"
        )

    @property
    def is_clustered(self) -> bool:
        """Whether the fact table is clustered for filtering. Later loads preserve this layout."""
        return self.tables[FACT_TABLE].is_marked(_CLUSTERED)

    @property
    def ledger(self) -> CommitLog:
        """The commit log of the loads that have not been superseded, read from storage on first access."""
        if self._ledger is None:
            facts_dir = self.tables[FACT_TABLE].location
            json_records = [
                facts_dir.read_note(f"{part}/{COMMIT_RECORD_FILE}")
                for part in self._current_parts()
            ]
            self._ledger = CommitLog(map(Receipt.from_json, json_records))
        return self._ledger

    @property
    def receipts(self) -> list[Receipt]:
        return self.ledger.receipts

    def loaded(self, series: str) -> dict[int, Receipt]:
        """Return the commit records of one series, keyed by delivery number."""
        return {
            commit.number: commit for commit in self.receipts if commit.series == series
        }

    @property
    def finished_batches(self) -> list[int]:
        """The numbers of the staged batches that have been loaded, across all series."""
        excluded_prefixes = (UNFINISHED, STREAM)
        return sorted(
            {
                commit.number
                for commit in self.receipts
                if not commit.series.startswith(excluded_prefixes)
            }
        )

    @property
    def last_fact_key(self) -> int:
        """The highest fact key ever assigned, even if that fact has since been superseded."""
        return self.ledger.last_key

    def last_used_key(self, dimension: Dimension) -> int:
        """Return the highest key of this dimension that the committed facts have used.

        New members get keys above it, so that orphaned facts never join to an unrelated member.
        """
        return max(
            (commit.used_keys.get(dimension.key, 0) for commit in self.receipts),
            default=0,
        )

    def commit_facts(self, pending_append: PendingAppend, commit: Receipt) -> None:
        """Atomically publish a delivery's pending facts and commit record, superseding its earlier revisions."""
        commit_log = self.ledger
        pending_append.commit(
            commit.number, commit.part, {COMMIT_RECORD_FILE: commit.to_json()}
        )
        commit_log.add(commit)
        # SQL queries scan the whole table folder, so hide superseded parts with a leading underscore.
        for table in (
            (self.tables[FACT_TABLE], self.quarantine) if commit.revision else ()
        ):
            for part in find_superseded_parts([*table.parts(), commit.part]):
                (table.location / part).rename(table.location / f"_replaced-{part}")

    def replace_facts(
        self, facts_df: DataFrame, commits: Sequence[Receipt], clustered: bool
    ) -> None:
        """Overwrite the fact table with ``facts_df``. Each row's ``part`` must match one of the commit records."""
        with self.tables[FACT_TABLE].replacing(
            _CLUSTERED if clustered else None
        ) as staging_dir:
            facts_df.select(*FACT_COLUMNS, "part").write.parquet(
                staging_dir.path, partitionBy="part"
            )
            for commit in commits:
                partition_dir = staging_dir / f"part={commit.part}"
                partition_dir.write_note(COMMIT_RECORD_FILE, commit.to_json())
                partition_dir.rename(staging_dir / commit.part)
        self._ledger = CommitLog(commits)
        self.register()

    def _current_parts(self) -> list[str]:
        parts = self.tables[FACT_TABLE].parts()
        return sorted(set(parts) - set(find_superseded_parts(parts)))
