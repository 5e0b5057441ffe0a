"""Jobs that parse the web pages stored in ``ranking_pages``. Malformed pages are parsed on a best-effort basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.text import extract_first_number
from staymart.model import HAPPINESS_INDICATORS
from staymart.plans.rankings import extraction, headers
from staymart.sources.html_tables import extract_table_cells
from staymart.sources.tables import read_table


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per HTML table cell, with its position in the page and its trimmed text."""
    return extract_table_cells(read_table(spark, data_dir, "ranking_pages"))


def parse_cell_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first number in each data cell's text, returning null if there is none."""
    cells = html_table_cells(spark, data_dir).filter("cell_tag = 'td'")
    return cells.selectExpr(
        "page_id",
        "table_idx",
        "row_idx",
        "cell_idx",
        f"{extract_first_number('cell_text')} AS cell_value",
    )


def match_cost_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which table supplies each page's cost ranking, to help detect site layout changes."""
    return headers.detect_cost_layouts(read_table(spark, data_dir, "ranking_pages"))


def match_happiness_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of each happiness table map to country, score and GDP."""
    return headers.detect_happiness_layouts(
        read_table(spark, data_dir, "ranking_pages")
    )


def extract_cost_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four cost indices per page and country, from the country's first row in the first cost table."""
    return extraction.extract_indicators(
        read_table(spark, data_dir, "ranking_pages"), [extraction.COST_RANKING]
    )


def extract_happiness_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract happiness score and GDP per page and country, falling back to later tables until a score is found."""
    extracted = extraction.extract_indicators(
        read_table(spark, data_dir, "ranking_pages"), [extraction.HAPPINESS_RANKING]
    )
    return extracted.dropna("all", subset=list(HAPPINESS_INDICATORS))


def merge_scraped_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six indicators per country across all pages, taking each one's first non-null value by page ID."""
    return extraction.merge_page_indicators(
        read_table(spark, data_dir, "ranking_pages")
    )
