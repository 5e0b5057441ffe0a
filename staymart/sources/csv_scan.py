"""Read CSV files into one table with an inferred schema. Every field is either loaded or reported as rejected."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from staymart.functions import literal, named_exprs
from staymart.functions.text import FIELD_PATTERNS, full_match, parse_field
from staymart.operators.joins import LookupTable, lookup_join
from staymart.operators.ranking import window_clause
from staymart.sources.csv_files import (
    field_kind,
    is_missing,
    count_field_types,
    records,
)
from staymart.sources.storage import checkpoint, materialize

MAX_COLUMNS = 2000

_WIDEST_INTEGER = "decimal(38,0)"
# The field types that each column type can hold without loss of precision, narrowest first.
_COMPATIBLE_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"bigint", "long bigint"},
    "double": {"bigint", "double"},
    _WIDEST_INTEGER: {"bigint", "long bigint", _WIDEST_INTEGER},
}
_FIELD_TYPE_EXPR = f"""CASE
    WHEN length(field) <= 15 OR NOT {full_match("field", FIELD_PATTERNS["bigint"])} THEN {field_kind("field")}
    WHEN try_cast(field AS bigint) IS NOT NULL THEN 'long bigint'
    WHEN try_cast(field AS {_WIDEST_INTEGER}) IS NOT NULL THEN '{_WIDEST_INTEGER}'
    ELSE 'string' END"""


class ScanResult(NamedTuple):
    """The parsed records and rejected input returned by :func:`scan_files`."""

    records: DataFrame
    overlong_records: DataFrame
    unread_files: DataFrame
    """The chunks of the rejected files, with the rejection ``reason``."""


def scan_files(files_df: DataFrame, most_columns: int = MAX_COLUMNS) -> ScanResult:
    """Read the well-formed records using the merged schema of all files, with types inferred across files.

    Duplicate header names become separate columns, and missing-value markers are read as null for every type.
    A file whose first record is mostly numbers or booleans is rejected as ``no_header``. If the remaining files have
    more than ``most_columns`` columns in total, the files with the rarest columns are rejected as ``rare_columns``.
    """
    profiles_df = checkpoint(_profile_file_columns(files_df))
    with_header_df = profiles_df.filter("has_header")
    column_key = ["header", "occurrence"]
    usage_df = with_header_df.groupBy(*column_key, "kinds").agg(
        *named_exprs(files="count(*)", places="sum(at)")
    )
    agg_exprs = named_exprs(
        files="sum(files)",
        place="sum(places) / sum(files)",
        kinds="flatten(collect_list(kinds))",
    )
    top_columns_df = checkpoint(
        usage_df.groupBy(*column_key)
        .agg(*agg_exprs)
        .orderBy(desc("files"), *column_key)
        .limit(most_columns)
    )

    rare_columns_df = lookup_join(
        with_header_df, top_columns_df.select(*column_key), column_key, "left_anti"
    ).selectExpr("file_path", "'rare_columns' AS reason")
    no_header_df = profiles_df.filter("NOT has_header").selectExpr(
        "file_path", "'no_header' AS reason"
    )
    rejected_files = LookupTable(
        checkpoint(rare_columns_df.union(no_header_df).distinct())
    )

    position_exprs, value_exprs = {}, {}
    for index, column in enumerate(
        top_columns_df.orderBy("place", *column_key).collect()
    ):
        name = column_name(column.header)
        while name in (*value_exprs, "file_path", "overlong_record"):
            name += "_"
        matching_positions = f"filter(sequence(0, size(header) - 1), at -> header[at] = {literal(column.header)})"
        position_exprs[f"position_{index}"], field = (
            f"get({matching_positions}, {column.occurrence - 1})",
            f"get(fields, position_{index})",
        )
        value_exprs[name] = (
            f"IF({is_missing(field)}, NULL, {parse_field(field, _find_common_type(column.kinds))})"
        )
    parsed_df = records(
        rejected_files.join(files_df, ["file_path"], "left_anti"), **position_exprs
    )
    parsed_df = materialize(
        parsed_df.select("file_path", *named_exprs(**value_exprs), "overlong_record")
    )
    return ScanResult(
        records=parsed_df.filter("overlong_record IS NULL").drop("overlong_record"),
        overlong_records=parsed_df.select("file_path", "overlong_record").dropna(),
        unread_files=rejected_files.join(files_df, ["file_path"], "inner").select(
            "file_path", "reason", "csv_text"
        ),
    )


def column_name(header: str) -> str:
    """Convert a header to snake case, e.g. "Rent Index" to rent_index and "realSum" to real_sum."""
    return (
        re.sub(r"\W+|(?<=[a-z])(?=[A-Z])", "_", header).strip("_").lower() or "unnamed"
    )


def _profile_file_columns(files_df: DataFrame) -> DataFrame:
    """Return the ``header``, its ``occurrence`` number and the value types (``kinds``) per file and position ``at``."""
    profiles = count_field_types(files_df, _FIELD_TYPE_EXPR).groupBy("file_path", "at")
    profiles = profiles.agg(
        *named_exprs(header="max(name)", kinds="sort_array(collect_set(kind))")
    )
    header_score_expr = f"CASE {field_kind('header')} = 'string' WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END"
    return profiles.selectExpr(
        "*",
        f"sum({header_score_expr}) {window_clause(['file_path'])} >= 0 AS has_header",
        f"row_number() {window_clause(['file_path', 'header'], 'at')} AS occurrence",
    )


def _find_common_type(field_types: Collection[str]) -> str:
    return next(
        (
            dtype
            for dtype, compatible in _COMPATIBLE_TYPES.items()
            if field_types and compatible.issuperset(field_types)
        ),
        "string",
    )
