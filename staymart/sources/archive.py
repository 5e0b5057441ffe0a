"""Unpack archive tables, which hold one row per file, into landing zones."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs
from staymart.operators.parallel import ensure_min_parallelism
from staymart.sources.landing import TOP_FOLDER_EXPR, LandingZone

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's escaping can expand each byte of a folder name to three, and file systems limit names to 255 bytes.
_MAX_NAME_LENGTH = 80
# Matches the prefixes and suffixes that either write method adds around the segments of an encoded path.
_PATH_WRAPPER_PATTERN = r"(^|/)(part-[^/]*|at[0-9]+=-)|\.[0-9]+\.txt$"


@dataclass(frozen=True)
class UnpackedLandingZone(LandingZone):
    """A landing zone populated from archives, on any file system that Spark can write to.

    Each file is stored under its URL-encoded path, which prevents hidden files and path traversal. Reads
    return the original paths from the archive.
    """

    suffix: str = ".txt"

    def add(self, archive_df: DataFrame) -> UnpackedLandingZone:
        """Write the ``csv_text`` of each row whose ``file_path`` names a CSV file."""
        files_df = archive_df.filter(
            f"endswith(file_path, {literal(LandingZone.suffix)})"
        )
        files_df = files_df.selectExpr("url_encode(file_path) AS name", "csv_text")
        if self.folder.is_mounted:
            self._write_in_tasks(files_df)
        else:
            self._write_through_sink(files_df)
        return self

    def top_folders(self) -> list[str]:
        spark = self.folder.spark
        with self.listing():
            files_df = spark.read.load(
                self.folder.pattern, "binaryFile", recursiveFileLookup=True
            )
        urls_df = files_df.selectExpr("_metadata.file_path AS path").coalesce(
            spark.sparkContext.defaultParallelism
        )
        paths_df = urls_df.selectExpr(f"{self._file_path()} AS file_path")
        return sorted(
            name
            for (name,) in paths_df.selectExpr(TOP_FOLDER_EXPR).distinct().collect()
        )

    def _write_in_tasks(self, files_df: DataFrame) -> None:
        """Write directly from the tasks, with one rename per task. Spark's sink would move each file separately."""
        write_partition = partial(
            _write_files, self.folder.make().unused("part").location
        )
        contents_df = ensure_min_parallelism(files_df).selectExpr(
            "name", "binary(coalesce(csv_text, '')) AS content"
        )
        contents_df.mapInArrow(write_partition, "folder string").collect()

    def _write_through_sink(self, files_df: DataFrame) -> None:
        """Write with Spark's text sink. Spark chooses the file names, so each path is encoded in partition folders."""
        offsets = range(
            1,
            files_df.selectExpr("coalesce(max(length(name)), 1)").first()[0] + 1,
            _MAX_NAME_LENGTH,
        )
        partition_exprs = {
            f"at{offset}": f"concat('-', substring(name, {offset}, {_MAX_NAME_LENGTH}))"
            for offset in offsets
        }
        writer = (
            ensure_min_parallelism(files_df)
            .select("csv_text", *named_exprs(**partition_exprs))
            .write
        )
        writer.mode("append").partitionBy(*partition_exprs).text(self.folder.path)

    def _file_path(self) -> str:
        encoded_path = f"regexp_replace({super()._file_path()}, {literal(_PATH_WRAPPER_PATTERN)}, '')"
        return f"url_decode(url_decode(replace({encoded_path}, '+', '%2B')))"


def _write_files(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per row to a folder named after the partition. Only the first task attempt to finish commits."""
    target_dir = Path(f"{prefix}-{TaskContext.get().partitionId()}")
    with tempfile.TemporaryDirectory(
        prefix="_draft-", dir=target_dir.parent
    ) as temp_dir:
        staging_dir = Path(temp_dir, "files")
        staging_dir.mkdir()
        for index, (name, content) in enumerate(
            row for batch in batches for row in zip(*batch.columns)
        ):
            *parent_dirs, stem = _levels(name.as_py())
            if parent_dirs:
                staging_dir.joinpath(*parent_dirs).mkdir(parents=True, exist_ok=True)
            # Append a newline, as Spark's sink does, so that empty files aren't skipped on read.
            with open(
                staging_dir.joinpath(*parent_dirs, f"{stem}.{index}.txt"), "xb"
            ) as file:
                file.writelines([content.as_buffer(), b"\n"])
        try:
            staging_dir.rename(target_dir)
        except OSError:
            if not target_dir.is_dir():
                raise
    yield pa.record_batch({"folder": [target_dir.name]})


def _levels(encoded_path: str) -> list[str]:
    """Split an encoded path into segments within the file name limit, formatted like Spark's partition folders."""
    offsets = range(0, len(encoded_path), _MAX_NAME_LENGTH)
    return [
        f"at{offset + 1}=-{quote(encoded_path[offset : offset + _MAX_NAME_LENGTH], safe='+')}"
        for offset in offsets
    ]
