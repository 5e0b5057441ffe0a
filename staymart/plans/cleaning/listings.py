"""Ingest listing files, one per market and day type, into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staymart.model import FILE_HEADERS, LISTING_COLUMNS
from staymart.sources.csv_files import parse_typed_records
from staymart.sources.tables import PendingAppend, Table

STACKED_COLUMNS = {"file_path": "string", **LISTING_COLUMNS, "day_type": "string"}
OVERLONG_COLUMNS = {"file_path": "string", "overlong_record": "string"}


def with_day_type(listings: DataFrame, path_col: str) -> DataFrame:
    """Derive ``day_type`` from the file path, its only source: weekday if it contains that word, else weekend."""
    return listings.withColumn(
        "day_type", expr(f"IF(contains({path_col}, 'weekday'), 'weekday', 'weekend')")
    )


def ingest_listing_files(
    files: DataFrame, target: Table, quarantine: Table, part_name: str | None = None
) -> None:
    """Parse the files once, writing well-formed records to ``target`` and overlong ones to ``quarantine``.

    If ``part_name`` is given, append idempotently under that name. Otherwise, overwrite both tables.
    """
    records = with_day_type(
        parse_typed_records(files, LISTING_COLUMNS, FILE_HEADERS), "file_path"
    )
    flagged = records.withColumn("well_formed", expr("int(overlong_record IS NULL)"))
    with target.folder.temporary("_records") as temp_dir:
        pending = PendingAppend(target, flagged, "well_formed", temp_dir / "judged")
        overlong = pending.rows.filter("well_formed = 0").select(*OVERLONG_COLUMNS)
        if part_name:
            quarantine.append(overlong, part_name)
            pending.commit(1, part_name)
        else:
            quarantine.replace(overlong)
            pending.commit_as_table(1)
