"""Detect which tables in a page contain a ranking, and locate their columns.

A table's headers are all of its ``th`` cells in document order, lowercased and indexed from 0. The nth header
maps to the nth ``td`` of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs
from staymart.functions.text import contains_any
from staymart.model import COST_INDICATORS, FILE_HEADERS
from staymart.operators.ranking import window_clause
from staymart.sources.html_tables import extract_page_tables

# Cost rankings are identified by exact header matches.
COUNTRY_HEADER = "country"
COST_HEADERS = {name: FILE_HEADERS[name].lower() for name in COST_INDICATORS}

# Happiness rankings are identified by CSS class and by header keywords, listed in order of precedence.
HAPPINESS_CLASS = "wikitable"
HAPPINESS_HEADER_KEYWORDS = {
    "country_pos": ("country", "nation"),
    "score_pos": ("score",),
    "gdp_pos": ("gdp",),
}


def detect_table_layouts(pages: DataFrame) -> DataFrame:
    """Return the tables that have headers, with their ``cost`` and ``happiness`` layouts as struct columns."""
    headers_expr = "transform(filter(flatten(rows), cell -> cell.tag = 'th'), cell -> lower(cell.text))"
    tables = extract_page_tables(pages).filter(
        "exists(rows, cells -> array_contains(cells.tag, 'th'))"
    )
    return _with_happiness_layout(
        _with_cost_layout(tables.selectExpr("*", f"{headers_expr} AS headers"))
    )


def detect_cost_layouts(pages: DataFrame) -> DataFrame:
    """Match each table that has headers against the cost layout, and flag the first qualifying table per page."""
    first_qualifying_idx = (
        f"min(IF(qualifies, table_idx, NULL)) {window_clause(['page_id'])}"
    )
    return (
        detect_table_layouts(pages)
        .selectExpr(
            "page_id",
            "table_idx",
            "size(headers) AS header_count",
            "cost.country_pos",
            "cost.metric_count",
            "cost.qualifies",
        )
        .selectExpr("*", f"table_idx <=> {first_qualifying_idx} AS chosen")
    )


def detect_happiness_layouts(pages: DataFrame) -> DataFrame:
    """Return the country, score and GDP column positions of each table with headers and the happiness CSS class."""
    position_cols = [f"happiness.{field}" for field in HAPPINESS_HEADER_KEYWORDS]
    candidate_tables = detect_table_layouts(pages).filter("happiness.has_class")
    return candidate_tables.select(
        "page_id", "table_idx", *position_cols, "happiness.qualifies"
    )


def _with_cost_layout(tables: DataFrame) -> DataFrame:
    def build_positions_expr(header: str) -> str:
        return f"array_compact(transform(headers, (text, at) -> IF(text = {literal(header)}, at, NULL)))"

    position_exprs = {
        name: build_positions_expr(header) for name, header in COST_HEADERS.items()
    }
    position_exprs["country_pos"] = f"array_max({build_positions_expr(COUNTRY_HEADER)})"
    metric_count = " + ".join(f"size({name})" for name in COST_HEADERS)
    match_fields = f"{metric_count} AS metric_count, country_pos IS NOT NULL AND {metric_count} > 0 AS qualifies"
    with_positions = tables.select("*", *named_exprs(**position_exprs))
    return with_positions.selectExpr(
        *tables.columns, f"struct({', '.join(position_exprs)}, {match_fields}) AS cost"
    )


def _with_happiness_layout(tables: DataFrame) -> DataFrame:
    """Add the ``happiness`` struct, mapping each field to the first matching header not used by an earlier field."""
    with_positions, is_unassigned = tables, "true"
    for field, keywords in HAPPINESS_HEADER_KEYWORDS.items():
        matches = f"transform(headers, (text, at) -> {contains_any('text', keywords)} AND {is_unassigned})"
        with_positions = with_positions.selectExpr(
            "*", f"int(nullif(array_position({matches}, true), 0)) - 1 AS {field}"
        )
        is_unassigned += f" AND at IS DISTINCT FROM {field}"
    has_class = rf"coalesce(array_contains(split(table_class, r'\s+'), '{HAPPINESS_CLASS}'), false)"
    qualifies = f"{has_class} AND country_pos IS NOT NULL AND score_pos IS NOT NULL"
    layout_expr = f"struct({', '.join(HAPPINESS_HEADER_KEYWORDS)}, {has_class} AS has_class, {qualifies} AS qualifies)"
    return with_positions.selectExpr(*tables.columns, f"{layout_expr} AS happiness")
