"""Read and write CSV files with headers.

Spark's CSV reader matches columns across files by position and can't distinguish a missing field from an empty
one. Each landing file has its own header, so these files are read as text, in the chunks returned by
:meth:`staymart.sources.landing.LandingZone.read`, and split into records and fields with built-in string functions.
Our own exports share one known header and use Spark's reader and writer.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs
from staymart.functions.text import FIELD_PATTERNS, full_match, parse_field
from staymart.model import to_ddl
from staymart.sources.storage import Folder
from staymart.sources.tables import committing, current_version, next_version

# Field values treated as null during type inference.
MISSING_MARKERS = ("", "NA", "NaN", "n/a")

# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)'
_UNQUOTE_PATTERN = r'^"|"("?)'
_OVERLONG_RECORD_EXPR = "IF(runaway OR size(fields) > width, record, NULL)"

_EXPORT_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files aren't splittable, so keep exported files small.
_RECORDS_PER_EXPORT_FILE = 500_000


def parse_typed_records(
    files: DataFrame, columns: Mapping[str, str], headers: Mapping[str, str]
) -> DataFrame:
    """Parse each data record into the declared ``columns``, resolved by name against its file's header.

    ``headers`` maps column names to header names where they differ. Missing columns, missing trailing fields
    and unparseable values are null. See :func:`records` for ``overlong_record``.
    """
    position_exprs = {
        f"position_{index}": f"int(array_position(header, {literal(headers.get(name, name))})) - 1"
        for index, name in enumerate(columns)
    }
    value_exprs = [
        f"{parse_field(f'get(fields, {pos})', columns[name])} AS `{name}`"
        for name, pos in zip(columns, position_exprs)
    ]
    return records(files, **position_exprs).selectExpr(
        "file_path", *value_exprs, "overlong_record"
    )


def records(files: DataFrame, **header_exprs: str) -> DataFrame:
    """Return one row per data record with ``file_path``, ``fields`` and the given expressions over ``header``.

    ``overlong_record`` holds the raw text if the record has more fields than the header or is part of an
    oversized (``runaway``) record. Otherwise it is null.
    """
    # Exploding a plain column would make Spark infer a filter that splits each text into records a second time.
    data_records_expr = "IF(runaway, array(csv_text), slice(records, 2, size(records)))"
    return (
        _split_records_with_header(files)
        .select("*", *named_exprs(width="size(header)", **header_exprs))
        .selectExpr(
            "file_path",
            "runaway",
            "width",
            *header_exprs,
            f"explode({data_records_expr}) AS record",
        )
        .selectExpr("*", f"IF(runaway, NULL, {_split_fields('record')}) AS fields")
        .select(
            "file_path",
            "fields",
            *header_exprs,
            *named_exprs(overlong_record=_OVERLONG_RECORD_EXPR),
        )
    )


def read_file_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and ``header`` fields. The header is null if the file has only blank lines."""
    return (
        _split_records_with_header(files)
        .groupBy("file_path")
        .agg(*named_exprs(header="max(header)"))
    )


def require_headers(
    files: DataFrame, required_headers: Mapping[str, Collection[str]]
) -> None:
    """Raise if any file in ``required_headers`` is missing or lacks one of the headers listed for it."""
    actual_headers = dict(
        read_file_headers(
            files.filter(files.file_path.isin(*required_headers))
        ).collect()
    )
    for path, headers in required_headers.items():
        if path not in actual_headers:
            raise FileNotFoundError(path)
        if missing := [
            header for header in headers if header not in (actual_headers[path] or ())
        ]:
            raise ValueError(f"{path} lacks the headers {missing}")


def field_kind(field: str) -> str:
    """Build a SQL expression for the name of the narrowest type that fits a field, or null for a missing value."""
    when_clauses = " ".join(
        f"WHEN {full_match(field, pattern)} THEN '{dtype}'"
        for dtype, pattern in FIELD_PATTERNS.items()
    )
    return f"CASE WHEN {is_missing(field)} THEN NULL {when_clauses} ELSE 'string' END"


def is_missing(field: str) -> str:
    return f"{field} IN ({', '.join(map(literal, MISSING_MARKERS))})"


def count_field_types(
    files: DataFrame, kind: str, any_digits: bool = False
) -> DataFrame:
    """Count the fields (``n``) of each ``kind`` per file and column position ``at``.

    ``kind`` is a SQL expression over ``field``. The header ``name`` is returned in a separate row, and overlong
    records are skipped. Set ``any_digits`` if ``kind`` treats all digit sequences alike, so that records differing
    only in those sequences are classified once.
    """
    chunks_df = _split_records_with_header(files).selectExpr(
        "file_path", "records", "size(header) AS width"
    )
    if any_digits:
        records_df = _count_record_patterns(chunks_df)
    else:
        records_df = chunks_df.selectExpr(
            "file_path",
            "width",
            "posexplode(records) AS (record_no, record)",
            "1 AS copies",
        )
    fields_df = records_df.selectExpr(
        "*", f"{_split_fields('record')} AS fields"
    ).selectExpr(
        "file_path",
        "record_no",
        "copies",
        "posexplode(IF(size(fields) <= width, fields, NULL)) AS (at, field)",
    )
    group_cols = named_exprs(
        name="IF(record_no = 0, field, NULL)", kind=f"IF(record_no > 0, {kind}, NULL)"
    )
    # Counting first keeps the pass over all fields a plain hash aggregation.
    return fields_df.groupBy("file_path", "at", *group_cols).agg(
        *named_exprs(n="sum(copies)")
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return the value count and the narrowest common type for each column of each file."""
    common_type_expr = (
        "CASE WHEN count(kind) = 0 THEN 'empty' WHEN min(kind) = max(kind) THEN min(kind)"
        " WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END"
    )
    by_column = count_field_types(files, field_kind("field"), any_digits=True).groupBy(
        "file_path", *named_exprs(ordinal="at + 1")
    )
    return by_column.agg(
        *named_exprs(
            header_name="max(name)",
            value_count="sum(IF(kind IS NULL, 0, n))",
            inferred_type=common_type_expr,
        )
    )


def export_csv(rows: DataFrame, folder: Folder, headers: Mapping[str, str]) -> None:
    """Replace the CSV export in ``folder``. Files have a header, doubled quotes and empty fields for nulls."""
    with committing(next_version(folder)) as staging_dir:
        writer = rows.withColumnsRenamed(dict(headers)).write.options(**_EXPORT_DIALECT)
        writer.option("maxRecordsPerFile", _RECORDS_PER_EXPORT_FILE).csv(
            staging_dir.path, emptyValue=""
        )


def import_csv(
    folder: Folder, columns: Mapping[str, str], headers: Mapping[str, str]
) -> DataFrame:
    """Read an export written by :func:`export_csv`. The read fails if a file's header doesn't match."""
    schema = to_ddl({headers.get(name, name): dtype for name, dtype in columns.items()})
    reader = folder.spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_EXPORT_DIALECT
    )
    return reader.csv(current_version(folder).pattern, schema).toDF(*columns)


def _split_records_with_header(files: DataFrame) -> DataFrame:
    """Split each chunk into its non-blank ``records`` and parse the first one into ``header`` fields."""
    non_blank_expr = f"filter(regexp_extract_all(csv_text, {literal(_RECORD_PATTERN)}, 1), record -> trim(record) != '')"
    records_df = files.selectExpr(
        "*", f"IF(runaway, array(), {non_blank_expr}) AS records"
    )
    return records_df.selectExpr("*", f"{_split_fields('get(records, 0)')} AS header")


def _count_record_patterns(pieces: DataFrame) -> DataFrame:
    """Return each chunk's header and distinct records, with digit sequences normalized to 0 and counts in ``copies``."""
    patterns_expr = "sort_array(transform(slice(records, 2, size(records)), record -> regexp_replace(record, '[0-9]+', '0')))"
    run_ends_expr = "array_compact(transform(shapes, (shape, at) -> IF(shape = get(shapes, at + 1), NULL, at + 1)))"
    header_expr = "transform(slice(records, 1, 1), record -> struct(record AS record, 1 AS copies))"
    run_expr = "struct(shapes[stop - 1] AS record, stop - coalesce(get(ends, at - 1), 0) AS copies)"
    explode_expr = f"posexplode(concat({header_expr}, transform(ends, (stop, at) -> {run_expr}))) AS (record_no, shape)"
    return (
        pieces.selectExpr("*", f"{patterns_expr} AS shapes")
        .selectExpr("*", f"{run_ends_expr} AS ends")
        .selectExpr("file_path", "width", explode_expr)
        .select("file_path", "width", "record_no", "shape.*")
    )


def _split_fields(record: str) -> str:
    raw_fields = f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD_PATTERN})')}, 1)"
    unquoted = f"""IF(startswith(field, '"'), regexp_replace(field, {literal(_UNQUOTE_PATTERN)}, '$1'), field)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""
