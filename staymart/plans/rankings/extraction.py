"""Extract indicator values per page and country. Country names are lowercased because casing varies across pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staymart.functions import named_exprs
from staymart.functions.text import extract_first_number
from staymart.model import COST_INDICATORS, INDICATORS
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import window_clause
from staymart.plans.rankings.headers import detect_table_layouts


@dataclass(frozen=True)
class RankingSpec:
    """Extraction rules for one ranking type, as SQL expressions over a row of :func:`detect_table_layouts`."""

    layout: str
    # Maps each indicator to an array of cell positions; the last cell that contains a number is used.
    positions: Mapping[str, str]
    # Highest required cell position. Rows too short to include it are skipped.
    last_needed: str
    # Whether to fall back to later tables until a happiness score is found for the country.
    falls_back: bool


COST_RANKING = RankingSpec(
    layout="cost",
    positions={name: f"cost.{name}" for name in COST_INDICATORS},
    last_needed="cost.country_pos",
    falls_back=False,
)
HAPPINESS_RANKING = RankingSpec(
    layout="happiness",
    positions={
        "happiness_score": "array(happiness.score_pos)",
        "gdp_per_capita": "array(happiness.gdp_pos)",
    },
    last_needed="greatest(happiness.country_pos, happiness.score_pos, happiness.gdp_pos)",
    falls_back=True,
)


def extract_indicators(
    pages: DataFrame,
    rankings: Sequence[RankingSpec] = (COST_RANKING, HAPPINESS_RANKING),
    countries: DataFrame | None = None,
) -> DataFrame:
    """Return one row per page and listed country with the given rankings' indicators, null where unparseable.

    Pages are parsed once, and only the extracted values are shuffled, in a single repartition by page. If
    ``countries`` is given, rows are filtered to the names in its ``country`` column before that shuffle.
    """
    indicators = [name for ranking in rankings for name in ranking.positions]
    ranking_keys = ["page_id", "layout"]
    country_keys = ["page_id", "layout", "country"]
    has_score = (
        "happiness_score IS NOT NULL" if "happiness_score" in indicators else "false"
    )
    order_by = "table_idx, row_idx"
    preceding_window = window_clause(
        country_keys, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        _table_rows(detect_table_layouts(pages), rankings, indicators, countries)
        .repartition("page_id")
        .selectExpr(
            "*",
            f"min(table_idx) {window_clause(ranking_keys)} AS first_table",
            f"lag(table_idx) {window_clause(country_keys, order_by)} AS last_listed_in",
        )
        .filter("country != '' AND table_idx IS DISTINCT FROM last_listed_in")
        .filter("falls_back OR table_idx = first_table")
        .selectExpr("*", f"count_if({has_score}) {preceding_window} AS earlier_scores")
        .filter("earlier_scores = 0")
        .groupBy("page_id", "country")
        .agg(
            *named_exprs(
                **{
                    name: f"max_by({name}, table_idx) FILTER (WHERE {name} IS NOT NULL)"
                    for name in indicators
                }
            )
        )
    )


def extract_page_values(pages: DataFrame) -> DataFrame:
    """Return the non-null values in long format: ``page_id``, ``country``, ``indicator_name`` and ``value``."""
    unpivoted = extract_indicators(pages).unpivot(
        ["page_id", "country"], list(INDICATORS), "indicator_name", "value"
    )
    return unpivoted.filter("value IS NOT NULL")


def merge_page_indicators(
    pages: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Return one row per country with any value, taking each indicator's first non-null value by page ID."""
    first_non_null = {
        name: f"min_by({name}, page_id) FILTER (WHERE {name} IS NOT NULL)"
        for name in INDICATORS
    }
    merged = (
        extract_indicators(pages, countries=countries)
        .groupBy("country")
        .agg(*named_exprs(**first_non_null))
    )
    return merged.dropna("all", subset=list(INDICATORS))


def _table_rows(
    tables: DataFrame,
    rankings: Sequence[RankingSpec],
    indicators: Sequence[str],
    countries: DataFrame | None,
) -> DataFrame:
    """Explode the qualifying tables into rows and parse their country and indicator values.

    Header rows are retained so that a table with no data rows can still count as the page's first table.
    """

    def build_spec_expr(ranking: RankingSpec) -> str:
        position_exprs = [
            f"{ranking.positions.get(name, 'array(int(NULL))')} AS {name}"
            for name in indicators
        ]
        return (
            f"IF({ranking.layout}.qualifies, struct('{ranking.layout}' AS layout, {ranking.layout}.country_pos,"
            f" {ranking.last_needed} AS last_needed, {ranking.falls_back} AS falls_back, {', '.join(position_exprs)}),"
            " NULL)"
        )

    last_number_reducer = (
        f"(last, at) -> coalesce({extract_first_number('get(cells, at)')}, last)"
    )
    rows = (
        tables.selectExpr(
            "page_id",
            "table_idx",
            "rows",
            f"inline(array_compact(array({', '.join(map(build_spec_expr, rankings))})))",
        )
        .selectExpr("* EXCEPT (rows)", "posexplode(rows) AS (row_idx, all_cells)")
        .selectExpr("*", "filter(all_cells, cell -> cell.tag = 'td').text AS cells")
        .selectExpr(
            "*",
            "IF(size(cells) > last_needed, lower(cells[country_pos]), '') AS country",
        )
    )
    if countries is not None:
        rows = _filter_countries(rows, countries)
    value_exprs = [
        f"aggregate({name}, double(NULL), {last_number_reducer}) AS {name}"
        for name in indicators
    ]
    return rows.selectExpr(
        "page_id",
        "layout",
        "falls_back",
        "table_idx",
        "row_idx",
        "country",
        *value_exprs,
    )


def _filter_countries(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Filter rows to the given countries.

    Each table's first row is always retained, with an empty country if unmatched, so that a table with no matching
    countries can still count as the page's first table.
    """
    flagged = lookup_join(
        rows, countries.selectExpr("country", "true AS wanted").distinct(), ["country"]
    )
    return flagged.filter("wanted OR row_idx = 0").withColumn(
        "country", expr("IF(wanted, country, '')")
    )
