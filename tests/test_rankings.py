"""Test table and indicator extraction from stored HTML pages. The inline pages are synthetic."""

import statistics
from collections import defaultdict

import pyarrow as pa
import pytest

from staymart.functions.text import extract_first_number
from staymart.model import COST_INDICATORS, HAPPINESS_INDICATORS, INDICATORS
from staymart.plans.quality.jobs import audit_scraped_indicators
from staymart.plans.rankings import extraction, jobs
from staymart.sources import html_tables
from staymart.sources.html_tables import extract_table_cells
from tests.support import brute_force
from tests.support.compare import assert_same_rows, get_physical_plan

PAGES_SCHEMA = "page_id bigint, html string"

# Deliberately malformed HTML, mapped to the (table, row, cell, text) tuples a browser would parse from it.
MALFORMED_HTML_CASES = {
    "<table><td>a<td>b<tr><th>c": [(0, 0, 0, "a"), (0, 0, 1, "b"), (0, 1, 0, "c")],
    "<td>outside<table><tr></tr><tr><td></table>after": [(0, 1, 0, "")],
    "<table><td>a</th>b</td>c</table>": [(0, 0, 0, "ab")],
    "<table><td>a</thead>b</tbody><td>c": [(0, 0, 0, "ab"), (0, 1, 0, "c")],
    "<table><td>a<table><td>b</td>stray</table>c</table>": [
        (0, 0, 0, "astraybc"),
        (1, 0, 0, "b"),
    ],
    "<table><td>a</td><table><td>b</table><td>c": [(0, 0, 0, "a"), (1, 0, 0, "b")],
    "<table><caption><table><td>a</table></caption><td>b": [
        (0, 0, 0, "b"),
        (1, 0, 0, "a"),
    ],
    "<table><td>1 < 2 <3 <img alt='</td>' src=\">\">&lt;b&gt;": [
        (0, 0, 0, "1 < 2 <3 <b>")
    ],
    "<table><td>a<!-- <td> -->b<!-->c<!-- <td>cut": [(0, 0, 0, "abc")],
    "<table><td><SCRIPT>'<td>&amp;'</script >a<template><td>b</template>": [
        (0, 0, 0, "'<td>&amp;'a")
    ],
    "<table><td>\u2003&nbsp;a\r\nb&am<b>p;\n<td class='cut": [(0, 0, 0, "a\nb&amp;")],
    "<table><td/>a<track><tdx>b<a href=": [(0, 0, 0, "ab")],
    "<table><td>&#" + "9" * 5000 + ";&#xD800;": [(0, 0, 0, "\ufffd\ufffd")],
}


def table(*rows: str, css_class: str = "wikitable") -> str:
    """Build an HTML table from rows of comma-separated cells, using the first row as the header."""
    tags = ["th", *["td"] * len(rows)]
    body = "".join(
        "<tr>" + "".join(f"<{tag}>{cell}" for cell in row.split(","))
        for tag, row in zip(tags, rows)
    )
    return f"<table class='{css_class}'>{body}</table>"


def test_extracts_cells_and_parses_numbers(dataset):
    expected_cells = brute_force.cells(dataset.table("ranking_pages"))
    assert_same_rows(dataset.run(jobs.html_table_cells), expected_cells)
    expected_numbers = [
        (*cell[:4], brute_force.parse_number(cell[6]))
        for cell in expected_cells
        if cell[4] == "td"
    ]
    assert_same_rows(dataset.run(jobs.parse_cell_numbers), expected_numbers)


def test_header_matching(dataset):
    expected_cost, expected_happiness = [], []
    for page in dataset.table("ranking_pages"):
        seen_match = False
        for i, parsed_table in enumerate(brute_force.extract_page_tables(page)):
            country_col, metric_cols = brute_force.find_cost_columns(parsed_table)
            is_match = country_col is not None and bool(metric_cols)
            if parsed_table.headers:
                expected_cost.append(
                    (
                        page["page_id"],
                        i,
                        len(parsed_table.headers),
                        country_col,
                        len(metric_cols),
                        is_match,
                        is_match and not seen_match,
                    )
                )
            seen_match |= is_match
            if (
                position_by_field := brute_force.find_happiness_columns(parsed_table)
            ) is not None:
                positions = [
                    position_by_field.get(field)
                    for field in ("country", "score", "gdp")
                ]
                expected_happiness.append(
                    (page["page_id"], i, *positions, None not in positions[:2])
                )
    assert_same_rows(dataset.run(jobs.match_cost_headers), expected_cost)
    assert_same_rows(dataset.run(jobs.match_happiness_headers), expected_happiness)


@pytest.mark.parametrize(
    "job, read, indicators",
    [
        (jobs.extract_cost_indices, brute_force.cost_values, COST_INDICATORS),
        (
            jobs.extract_happiness_gdp,
            brute_force.happiness_values,
            HAPPINESS_INDICATORS,
        ),
    ],
)
def test_extracts_indicators(dataset, job, read, indicators):
    expected = [
        (page["page_id"], country, *map(values.get, indicators))
        for page in dataset.table("ranking_pages")
        for country, values in read(page).items()
    ]
    assert_same_rows(dataset.run(job), expected)


def test_merges_scraped_indicators(dataset):
    merged = brute_force.merge_indicators(dataset.table("ranking_pages"))
    expected = [
        (country, *map(values.get, INDICATORS)) for country, values in merged.items()
    ]
    assert_same_rows(dataset.run(jobs.merge_scraped_indicators), expected)


def test_audit_compares_scraped_and_published_indicators(dataset):
    scraped = defaultdict(list)
    published = defaultdict(list)
    for _, country, indicator, value in brute_force.extract_page_values(
        dataset.table("ranking_pages")
    ):
        scraped[country, indicator].append(value)
    for row in dataset.table("cost_of_living") + dataset.table("happiness"):
        for name, value in row.items():
            if row["country"] is not None and value is not None and value == value:
                published[row["country"].lower(), name].append(value)
    expected = [
        (*key, len(values), min(values), statistics.median(values), max(values))
        + (statistics.mean(published[key]) if published[key] else None,)
        for key, values in scraped.items()
    ]
    assert_same_rows(dataset.run(audit_scraped_indicators), expected)


def test_parses_malformed_html_like_a_browser(frame):
    cells_df = extract_table_cells(
        frame(PAGES_SCHEMA, list(enumerate(MALFORMED_HTML_CASES)))
    ).drop("cell_tag", "table_class")
    assert_same_rows(
        cells_df,
        [
            (i, *cell)
            for i, cells in enumerate(MALFORMED_HTML_CASES.values())
            for cell in cells
        ],
    )


def test_extract_first_number(frame):
    cases = {
        "65.1%": 65.1,
        "-5.2": -5.2,
        "-5": 5.0,
        ".5": 0.5,
        "1,234.5": 1.0,
        "1e3": 1.0,
        "[2] 6.3": 2.0,
    }
    cases |= dict.fromkeys(["n/a", "", "٣", None])
    texts_df = frame("text string", [(text,) for text in cases])
    assert_same_rows(
        texts_df.selectExpr("text", extract_first_number("text")), cases.items()
    )


def test_cost_and_happiness_rankings_use_separate_extraction_rules(frame):
    pages = [
        table("Country,Rent Index") + table("Country,Rent Index", "a,1"),
        table("Country,Rent Index,Rent Index", "a,1,n/a", "A,5,5", "b,1,2", "c"),
        table("Nation,Score,GDP", "a,n/a,1", "b,2")
        + table("Nation,Score", "a,3")
        + table("Nation,Score,GDP", "a,4,4"),
        table("Country,GDP score,Score", "a,1,2"),
        table("Country,Score", "a,1", css_class="wikitable-lite"),
    ]
    result_df = extraction.extract_indicators(
        frame(PAGES_SCHEMA, list(enumerate(pages)))
    )
    assert_same_rows(
        result_df.select("page_id", "country", "rent_index", *HAPPINESS_INDICATORS),
        [
            (1, "a", 1.0, None, None),
            (1, "b", 2.0, None, None),
            (1, "c", None, None, None),
            (2, "a", None, 3.0, 1.0),
            (3, "a", None, 1.0, None),
        ],
    )


def test_pages_are_parsed_once_for_both_rankings(sample):
    assert (
        get_physical_plan(sample.run(jobs.merge_scraped_indicators)).count("MapInArrow")
        == 1
    )


def test_deeply_nested_page_is_fully_parsed_in_bounded_batches():
    depth, text = 1500, "x" * 10
    page_batch = pa.record_batch(
        {"page_id": [7], "html": [f"<table><td>{text}" * depth]}
    )
    batches = list(html_tables._parse_pages([page_batch]))
    assert len(batches) > 10 and max(batch.nbytes for batch in batches) < 600_000
    cell_texts = [
        parsed_table["rows"][0][0]["text"]
        for batch in batches
        for parsed_table in batch.to_pylist()
    ]
    assert cell_texts == [text * levels for levels in range(depth, 0, -1)]
