"""Landing zones for incoming CSV files."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from staymart.functions import literal
from staymart.sources.csv_records import (
    MAX_RECORD_BYTES,
    add_split_metadata,
    assemble_chunks,
)
from staymart.sources.storage import Folder, bulk_listing

# The top-level directory of a relative path, or an empty string if the path has no slash.
TOP_FOLDER_EXPR = "regexp_extract(file_path, '^([^/]*)/')"


@dataclass(frozen=True)
class LandingZone:
    """A source that recursively reads the files under ``folder`` whose names end in ``suffix``."""

    folder: Folder
    suffix: str = ".csv"

    def read(
        self, file_filter: Column | None = None, longest_record: int = MAX_RECORD_BYTES
    ) -> DataFrame:
        """Read the files as CSV chunks (see :meth:`pieces`).

        If ``file_filter`` is given, only files whose ``file_path`` satisfies it are opened.
        """
        with self.listing():
            lines_df = self.lines(self.folder.spark.read)
        if file_filter is not None:
            lines_df = lines_df.withColumn("file_path", expr(self._file_path())).filter(
                file_filter
            )
        return self.pieces(lines_df, longest_record)

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the files as batch or streaming text lines. Pass the result, or a micro-batch, to :meth:`pieces`."""
        options = {
            "lineSep": "\n",
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*{self.suffix}",
        }
        return add_split_metadata(reader.text(self.folder.pattern, **options))

    def pieces(
        self, lines_df: DataFrame, longest_record: int = MAX_RECORD_BYTES
    ) -> DataFrame:
        """Assemble lines into chunks with a relative ``file_path`` and ``csv_text``.

        ``csv_text`` holds the file's header and a few megabytes of its records. In rows flagged ``runaway``, it
        instead holds part of a record that exceeds ``longest_record`` bytes.
        """
        return assemble_chunks(lines_df, longest_record).selectExpr(
            f"{self._file_path()} AS file_path", "csv_text", "runaway"
        )

    def top_folders(self) -> list[str]:
        """Return the sorted distinct values of ``TOP_FOLDER_EXPR`` over all files, including empty files."""
        matching_names = [
            name
            for name in self.folder.names()
            if (self.folder / name).holds(self.suffix)
        ]
        return sorted(
            {"" if (self.folder / name).is_file() else name for name in matching_names}
        )

    def listing(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes Spark's file listing for this directory."""
        return bulk_listing(self.folder.spark)

    def _file_path(self) -> str:
        """Build a SQL expression that converts the URL in the ``path`` column to a path relative to ``folder``."""
        absolute_path_expr = f"regexp_replace(url_decode(replace(path, '+', '%2B')), {literal('^[^/]*(//[^/]*)?')}, '')"
        return f"substring({absolute_path_expr}, {len(self.folder.location.rstrip('/')) + 2})"
