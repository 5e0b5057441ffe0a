"""Hadoop file system helpers and scratch space under the cluster's checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staymart.session import with_settings


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child._path = self._as_path(f"{self.path}/{name}")
        child.path = child._path.toString()
        return child

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path)

    @property
    def location(self) -> str:
        """The path without its scheme and host."""
        return self._path.toUri().getPath()

    @property
    def is_mounted(self) -> bool:
        """Whether :attr:`location` is accessible through the local file system.

        Prefer local I/O for small files: without its native library, Hadoop spawns subprocesses to create each file.
        """
        return self.path.startswith("file:")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def holds(self, suffix: str) -> bool:
        """Return whether this path is, or recursively contains, a non-hidden file ending in ``suffix``."""
        if self._path.getName().startswith(("_", ".")):
            return False
        if self.is_file():
            return self.path.endswith(suffix)
        return any((self / name).holds(suffix) for name in self.names())

    def make(self) -> Folder:
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_bytes(self, name: str, data: bytes) -> None:
        """Create a small file in the directory, failing if it already exists."""
        stream = self._fs.create(self._as_path(self._path, name), False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_bytes(self, name: str, offset: int = 0, size: int | None = None) -> bytes:
        """Read a small file in the directory, or a small byte range of a large one."""
        stream = self._fs.open(self._as_path(self._path, name))
        try:
            stream.seek(offset)
            return bytes(
                stream.readAllBytes() if size is None else stream.readNBytes(size)
            )
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        if self.is_mounted:
            local_dir = Path(self.location)
            local_dir.mkdir(parents=True, exist_ok=True)
            with open(local_dir / name, "xb") as file:
                file.write(text.encode())
        else:
            self.write_bytes(name, text.encode())

    def read_note(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append ``rows`` to the directory as Parquet and return its full contents."""
        rows.write.parquet(
            self.path, mode="append", partitionBy=list(partition_by) or None
        )
        return self.spark.read.schema(rows.schema).parquet(self.pattern)

    def unused(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.unused(prefix).make()
        try:
            yield temp_dir
        finally:
            temp_dir.discard()

    def discard(self) -> None:
        """Delete the directory recursively. Only use this on directories the caller created in the current run."""
        self._fs.delete(self._path, True)

    def until_exit(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.unused(prefix).make()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return this library's scratch directory under the shared checkpoint directory."""
    return Folder(spark, f"{_get_checkpoint_root(spark)}/staymart")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a large intermediate result as Parquet, kept until the application exits."""
    return get_scratch_root(rows.sparkSession).until_exit("rows").store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow intermediate result to reliable storage so that it survives executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def bulk_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Spark's parallel file listing to one task per core instead of one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with with_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        yield


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the input splits of a file scan. Later filters and projections are no longer pushed down to the files.

    Otherwise, Spark recomputes split sizes for each query based on the selected files and available executors.
    """
    planned_rdd = scan_df._jdf.queryExecution().toRdd()
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            planned_rdd, scan_df._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def repeatable(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with deterministic contents and partitioning across all scans within the context.

    Plain file scans are used as is. Any other DataFrame is first materialized to scratch space.
    """
    spark = rows.sparkSession
    min_partitions_key = "spark.sql.files.minPartitionNum"
    # Pin this setting because, by default, split size varies with the number of executors.
    settings = {
        min_partitions_key: spark.conf.get(min_partitions_key, None)
        or str(spark.sparkContext.defaultParallelism)
    }
    with with_settings(spark, settings), get_scratch_root(spark).temporary(
        "copy"
    ) as temp_dir:
        yield rows if _is_file_scan(rows) else temp_dir.store(rows)


def _is_file_scan(rows: DataFrame) -> bool:
    node = plan = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation"
        and plan.deterministic()
        and len(rows._jdf.inputFiles()) > 0
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            Folder(spark, f"file:{tempfile.gettempdir()}").until_exit("staymart").path
        )
    if not current_dir:
        sc.setCheckpointDir(root)
    return root
