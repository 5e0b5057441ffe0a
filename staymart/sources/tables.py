"""Parquet inputs and outputs.

Outputs are written to a hidden staging directory and renamed on completion, so readers never see a partial write.
Replacing an output creates a new numbered version and retains the previous one for in-flight readers.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart.operators.parallel import run_concurrently
from staymart.sources.storage import Folder, get_scratch_root

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def committing(target: Folder) -> Iterator[Folder]:
    """Yield a hidden staging directory that is renamed to ``target`` on success."""
    with (target / "..").temporary("_draft") as staging_dir:
        yield staging_dir / "output"
        (staging_dir / "output").rename(target)


def current_version(folder: Folder) -> Folder:
    """Return the directory of the latest output version in ``folder``."""
    if not (version := _get_latest_version(folder)):
        raise FileNotFoundError(f"nothing has been published in {folder.path}")
    return folder / f"v{version:06d}"


def is_published(folder: Folder) -> bool:
    """Return whether ``folder`` contains at least one output version."""
    return _get_latest_version(folder) > 0


def next_version(folder: Folder) -> Folder:
    """Return the path for the next output version in ``folder``."""
    return folder / f"v{_get_latest_version(folder) + 1:06d}"


def _get_latest_version(folder: Folder) -> int:
    return max(
        (int(name[1:]) for name in folder.names() if re.fullmatch(r"v\d+", name)),
        default=0,
    )


@dataclass
class Table:
    """A Parquet table that can be replaced or appended to."""

    folder: Folder
    schema: StructType | str | None = None
    own_versions_kept: int | None = None
    """If set, retain only this many of the latest versions written by this instance. Other writers' are never deleted."""
    _written: list[Folder] = field(default_factory=list, init=False)

    @property
    def location(self) -> Folder:
        return current_version(self.folder)

    def exists(self) -> bool:
        return is_published(self.folder)

    def read(self, parts: Sequence[str] = ()) -> DataFrame:
        """Read a snapshot of the table, or of the given ``parts``. Later writes don't affect the returned DataFrame."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        location = self.location.pattern
        paths = [f"{location}/{part}" for part in parts] or [location]
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths)

    def parts(self) -> list[str]:
        """Return the names of the appended parts."""
        return [
            name for name in self.location.names() if not name.startswith(("_", "."))
        ]

    def is_marked(self, marker: str) -> bool:
        """Return whether the current version was committed with the given marker file."""
        return (self.location / f"_{marker}").exists()

    def start_empty(self) -> None:
        """Truncate the table by creating a new, empty version."""
        next_version(self.folder).make()

    def replace(self, rows: DataFrame, marker: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from it. Any ``marker`` is committed atomically too."""
        with self.replacing(marker) as staging_dir:
            rows.write.parquet(staging_dir.path)
        self.schema = self.schema or rows.schema

    @contextmanager
    def replacing(self, marker: str | None = None) -> Iterator[Folder]:
        """Yield a hidden staging directory that is committed as the table's next version on success."""
        version_dir = next_version(self.folder)
        with committing(version_dir) as staging_dir:
            yield staging_dir
            if marker:
                staging_dir.write_note(f"_{marker}", "")
        self._written.append(version_dir)
        if self.own_versions_kept and len(self._written) > self.own_versions_kept:
            self._written.pop(0).discard()

    def append(self, rows: DataFrame, part: str) -> None:
        """Append ``rows`` atomically. Idempotent: does nothing if ``part`` already exists."""
        target = self.location / part
        if not target.exists():
            with committing(target) as staging_dir:
                rows.write.parquet(staging_dir.path)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], newest_by: Sequence[str]
    ) -> None:
        """Merge ``rows`` into the table, keeping the latest record per ``key`` as ordered by ``newest_by``."""
        existing_df = self.read()
        value_cols = [
            *newest_by,
            *[name for name in existing_df.columns if name not in (*key, *newest_by)],
        ]
        latest_df = (
            rows.unionByName(existing_df)
            .groupBy(*key)
            .agg(F.max(struct(*value_cols)).alias("newest"))
        )
        self.replace(latest_df.select(*key, "newest.*").select(*existing_df.columns))


class PendingAppend:
    """Rows staged by a single partitioned write, to be committed to a table later, one partition at a time."""

    def __init__(
        self, table: Table, rows: DataFrame, partition_col: str, folder: Folder
    ):
        self._table = table
        self._split_by = partition_col
        self._folder = folder
        self.rows = folder.store(rows, partition_by=[partition_col])

    @cached_property
    def _location(self) -> Folder:
        return self._table.location

    def commit(
        self,
        partition_value: int,
        part: str | None = None,
        sidecar_files: Mapping[str, str] | None = None,
    ) -> None:
        """Append one staged partition along with any small sidecar text files. Idempotent if ``part`` is given."""
        source = self._folder / f"{self._split_by}={partition_value}"
        location = self._location
        for name, text in (sidecar_files or {}).items():
            source.write_note(name, text)
        target = location / part if part else location.unused("part")
        if source.exists() and not target.exists():
            source.rename(target)

    def commit_as_table(self, partition_value: int) -> None:
        """Overwrite the table with one staged partition."""
        (self._folder / f"{self._split_by}={partition_value}").make().rename(
            next_version(self._table.folder)
        )


class Outputs:
    """The directory for a job's output tables. Defaults to a new directory under the checkpoint directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.folder = (
            Folder(spark, output_dir)
            if output_dir
            else get_scratch_root(spark).unused("output")
        )

    def __truediv__(self, name: str) -> Folder:
        return self.folder / name

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and read it back."""
        table = Table(self / name)
        table.replace(rows)
        log.info("published %s", table.folder.path)
        return table.read()
