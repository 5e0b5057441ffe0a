"""Pure-Python reference implementations of the CSV and HTML jobs, built on the standard library parsers."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

from staymart.model import COST_INDICATORS, INDICATORS, LISTING_COLUMNS, MASTER_COLUMNS


def parse_csv_records(text: str) -> tuple[list[str], list[list[str]]]:
    """Return the CSV header and records, dropping records with more fields than the header."""
    records = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]
    header = records[0] if records else []
    return header, [record for record in records[1:] if len(record) <= len(header)]


def parse_typed_records(text: str, schema: dict[str, str]) -> list[list]:
    header, records = parse_csv_records(text)
    rows = [
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    ]
    return [
        [_cast_field(row.get(name, ""), dtype) for name, dtype in schema.items()]
        for row in rows
    ]


def _cast_field(text: str, dtype: str) -> object:
    if dtype == "string":
        return text or None
    if dtype == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        number = int(text) if dtype == "int" else float(text)
    except ValueError:
        return None
    return (
        None
        if math.isnan(number) or (dtype == "int" and abs(number) >= 2**31)
        else number
    )


def stack_listings(files: list[dict]) -> list[tuple]:
    schema = {
        "realSum" if name == "real_sum" else name: dtype
        for name, dtype in LISTING_COLUMNS.items()
    }
    return [
        (
            file["file_path"],
            *values,
            "weekday" if "weekday" in file["file_path"] else "weekend",
        )
        for file in files
        if file["file_path"].endswith(".csv")
        for values in parse_typed_records(file["csv_text"], schema)
    ]


def infer_schemas(files: list[dict]) -> list[tuple]:
    patterns = {
        "empty": "(?!)",
        "boolean": "(?i)true|false",
        "bigint": "[+-]?[0-9]+",
        "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        "string": "(?s).*",
    }
    inferred_columns = []
    for file in files:
        header, records = parse_csv_records(
            file["csv_text"] if file["file_path"].endswith(".csv") else ""
        )
        for idx, name in enumerate(header):
            values = [
                record[idx]
                for record in records
                if record[idx:] and record[idx] not in ("", "NA", "NaN", "n/a")
            ]
            dtype = next(
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, v) for v in values)
            )
            inferred_columns.append(
                (file["file_path"], idx + 1, name, len(values), dtype)
            )
    return inferred_columns


def join_downloaded_indicators(files: list[dict]) -> list[tuple]:
    text_by_path = {file["file_path"]: file["csv_text"] for file in files}
    cost, happiness = (
        parse_typed_records(
            text_by_path[path], {"Country": "string"} | dict.fromkeys(headers, "double")
        )
        for path, headers in (
            (
                "cost_of_living.csv",
                [
                    "Cost of Living Index",
                    "Rent Index",
                    "Groceries Index",
                    "Restaurant Price Index",
                ],
            ),
            ("happiness.csv", ["Happiness Score", "Economy (GDP per Capita)"]),
        )
    )
    return [
        (*left, *right[1:])
        for left in cost
        for right in happiness
        if left[0] and left[0] == right[0]
    ]


def find_nearest_places(points: list[tuple], places: list[dict]) -> list[dict | None]:
    """Return the nearest place to each (latitude, longitude) point, using an exhaustive search."""

    def has_coordinates(*coords: float | None) -> bool:
        return all(value is not None and not math.isnan(value) for value in coords)

    candidates = sorted(
        (place for place in places if has_coordinates(place["lat"], place["lng"])),
        key=lambda p: p["place_id"],
    )
    lats, lngs = (
        np.array([place[axis] for place in candidates]) for axis in ("lat", "lng")
    )
    with np.errstate(over="ignore"):
        return [
            (
                candidates[np.argmin((lats - lat) ** 2 + (lngs - lng) ** 2)]
                if candidates and has_coordinates(lat, lng)
                else None
            )
            for lat, lng in points
        ]


def run_cleaning_stages(read_table) -> dict[str, list[dict]]:
    """Return the output rows of each cleaning stage. ``read_table`` loads an input table's rows by name."""
    columns = ["file_path", *LISTING_COLUMNS, "day_type"]
    stacked = [
        dict(zip(columns, row)) for row in stack_listings(read_table("listing_files"))
    ]
    places = find_nearest_places(
        [(row["lat"], row["lng"]) for row in stacked], read_table("places")
    )
    country_names = {
        row["alpha_2"]: row["country_name"] for row in read_table("country_codes")
    }
    geocoded = [
        listing
        | {
            "city": place and place["place_name"],
            "country": place and country_names.get(place["cc"]),
        }
        for listing, place in zip(stacked, places)
    ]
    indicators = [
        dict(zip(["country", *INDICATORS], row))
        for row in join_downloaded_indicators(read_table("indicator_files"))
    ]
    enriched = [
        listing | match
        for listing in geocoded
        for match in [row for row in indicators if row["country"] == listing["country"]]
        or [dict.fromkeys(INDICATORS)]
    ]
    master = backfilled(
        enriched, read_table("country_proxies"), read_table("ranking_pages")
    )
    return {
        "stacked": stacked,
        "geocoded": geocoded,
        "indicators": indicators,
        "enriched": enriched,
        "master": master,
    }


def build_master_rows(read_table) -> list[tuple]:
    return [
        tuple(row[name] for name in MASTER_COLUMNS)
        for row in run_cleaning_stages(read_table)["master"]
    ]


def backfilled(
    listings: list[dict], proxies: list[dict], pages: list[dict]
) -> list[dict]:
    scraped = merge_indicators(pages)
    proxy_indicators = {
        proxy["target_country"]: scraped.get(proxy["donor_country"].lower(), {})
        for proxy in proxies
    }
    return [
        row
        | {
            name: value
            for name, value in proxy_indicators.get(row["country"], {}).items()
            if row[name] is None
        }
        for row in listings
    ]


@dataclass
class PageTable:
    css_class: str | None
    rows: list[list[list[str]]] = field(default_factory=list)
    row_open: bool = False
    cell: list[str] | None = None

    @property
    def headers(self) -> list[str]:
        return [
            text.strip().lower()
            for row in self.rows
            for tag, text in row
            if tag == "th"
        ]

    @property
    def data(self) -> list[list[str]]:
        return [[text.strip() for tag, text in row if tag == "td"] for row in self.rows]


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables, self.nesting = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append(PageTable(dict(attrs).get("class")))
            self.nesting.append(self.tables[-1])
        elif self.nesting and tag in ("tr", "td", "th"):
            table = self.nesting[-1]
            if tag == "tr" or not table.row_open:
                table.rows.append([])
            table.row_open, table.cell = True, None if tag == "tr" else [tag, ""]
            if table.cell:
                table.rows[-1].append(table.cell)
        elif tag in ("thead", "tbody", "tfoot"):
            self.handle_endtag("tr")

    def handle_endtag(self, tag):
        if self.nesting and tag == "table":
            self.nesting.pop()
        elif self.nesting and tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            self.nesting[-1].cell = None
            self.nesting[-1].row_open &= tag in ("td", "th")

    def handle_data(self, data):
        for table in self.nesting:
            if table.cell:
                table.cell[1] += data


def extract_page_tables(page: dict) -> list[PageTable]:
    parser = _TableParser()
    parser.feed(page["html"] or "")
    parser.close()
    return parser.tables


def cells(pages: list[dict]) -> list[tuple]:
    return [
        (
            page["page_id"],
            table_idx,
            row_idx,
            cell_idx,
            tag,
            table.css_class,
            text.strip(),
        )
        for page in pages
        for table_idx, table in enumerate(extract_page_tables(page))
        for row_idx, row in enumerate(table.rows)
        for cell_idx, (tag, text) in enumerate(row)
    ]


def parse_number(text: str) -> float | None:
    for start in range(len(text)):
        for pattern in (r"[+-]?[0-9]*[.][0-9]+", r"[0-9]+"):
            if match := re.match(pattern, text[start:]):
                return float(match[0])
    return None


def find_cost_columns(table: PageTable) -> tuple[int | None, list[tuple[int, str]]]:
    """Return the country column's position and the (position, name) of each cost indicator column."""
    indicator_by_header = {name.replace("_", " "): name for name in COST_INDICATORS}
    indexed_headers = list(enumerate(table.headers))
    country_idx = max(
        (idx for idx, text in indexed_headers if text == "country"), default=None
    )
    return country_idx, [
        (idx, indicator_by_header[text])
        for idx, text in indexed_headers
        if text in indicator_by_header
    ]


def find_happiness_columns(table: PageTable) -> dict[str, int] | None:
    """Map each matched role (country, score, gdp) to its column position.

    Return None if the table lacks the ``wikitable`` class or has no headers.
    """
    if "wikitable" not in (table.css_class or "").split() or not table.headers:
        return None
    unmatched_roles = {"country": "country|nation", "score": "score", "gdp": "gdp"}
    positions = {}
    for idx, text in enumerate(table.headers):
        if role := next(
            (
                role
                for role, pattern in unmatched_roles.items()
                if re.search(pattern, text)
            ),
            None,
        ):
            positions[role] = idx
            del unmatched_roles[role]
    return positions


def cost_values(page: dict) -> dict[str, dict[str, float]]:
    layouts = (
        (table, *find_cost_columns(table)) for table in extract_page_tables(page)
    )
    table, country_idx, metrics = next(
        (x for x in layouts if x[1] is not None and x[2]), (PageTable(None), 0, [])
    )
    first_rows = {
        row[country_idx].lower(): row
        for row in reversed(table.data)
        if row[country_idx:] and row[country_idx]
    }
    return {
        country: {
            metric: parse_number(row[idx])
            for idx, metric in metrics
            if row[idx:] and parse_number(row[idx]) is not None
        }
        for country, row in first_rows.items()
    }


def happiness_values(page: dict) -> dict[str, dict[str, float]]:
    values_by_country = defaultdict(dict)
    for table in extract_page_tables(page):
        positions = find_happiness_columns(table) or {}
        rows = [
            row
            for row in table.data
            if {"country", "score"} <= set(positions) and row[max(positions.values()) :]
        ]
        for country, row in {
            row[positions["country"]].lower(): row for row in reversed(rows)
        }.items():
            if country and "happiness_score" not in values_by_country[country]:
                columns = {
                    "happiness_score": positions["score"],
                    "gdp_per_capita": positions.get("gdp"),
                }
                numbers = {
                    key: parse_number(row[idx])
                    for key, idx in columns.items()
                    if idx is not None
                }
                values_by_country[country] |= {
                    key: number for key, number in numbers.items() if number is not None
                }
    return {country: values for country, values in values_by_country.items() if values}


def extract_page_values(pages: list[dict]) -> list[tuple[dict, str, str, float]]:
    """Return a (page, country, indicator, value) tuple for every value extracted from the pages."""
    return [
        (page, country, indicator, value)
        for page in pages
        for extract in (cost_values, happiness_values)
        for country, values in extract(page).items()
        for indicator, value in values.items()
    ]


def merge_indicators(pages: list[dict]) -> dict[str, dict[str, float]]:
    merged = defaultdict(dict)
    for _, country, indicator, value in extract_page_values(
        sorted(pages, key=lambda page: page["page_id"])
    ):
        merged[country].setdefault(indicator, value)
    return merged
