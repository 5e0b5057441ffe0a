"""Generators for small input tables that cover edge cases. All names, values, files and pages are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staymart.model import INDICATORS, LISTING_COLUMNS

BASE_TIMESTAMP = datetime(2025, 1, 5, 23, 30)
COUNTRIES = {
    "VE": "Veldrovia",
    "ES": "Éskundia",
    "TO": "Tol d'Urrask",
    "EN": "Enclavia",
    "NO": "Nowhere",
}
CITIES = [
    ("Orrowmere", "VE", 33.2, -154.7),
    ("Orrowmere", "ES", -0.004, 0.003),
    ('Port, "Old" Town', "TO", 2.558, 40.958),
    ("Citadel", "EN", 33.24, -154.76),
    ("Звельдорн", "NO", -51.0, 179.99),
]

# Randomly injected in place of normal values: rounding ties, warehouse type limits and unusual labels.
EDGE_CASE_VALUES = {
    "real_sum": [
        0.0,
        -0.0,
        -1.005,
        1.005,
        2.675,
        99999999.994,
        99999999.995,
        1e-7,
        math.nan,
    ],
    "room_type": [
        "",
        "Entire home ",
        "private room",
        'Loft, "open"\r\nplan',
        "😀" * 50,
        "x" * 51,
    ],
    "person_capacity": [0.0, 0.04, -2.0, 2.25, 999.95],
    "multi": [2, -1],
    "biz": [2, -1],
    "cleanliness_rating": [99.994, 99.995],
    "dist": [0.0, -0.5, 0.99995, 9999.99994, 9999.99996, math.nan],
    "lat": [0.0, -154.7, 1234.5, math.nan],
    "lng": [0.0, 33.2, -999.999999, math.nan],
}
EDGE_CASE_STAGED_VALUES = {
    "day_type": ["Weekend", "holiday", "", "public holiday"],
    "city": [
        "",
        "orrowmere",
        "Orrowmere  ",
        " Orrowmere",
        "E\u0301ze",
        "Éze",
        "ÉZE",
        "#1\\",
        "c" * 101,
    ],
    "country": ["", "veldrovia", "Veldrovia ", "Ｚ", "😀"],
    "attr_index": [math.inf, -math.inf],
    "gdp_per_capita": [41250.0, 1.0005, math.nan],
}
EDGE_CASE_CSV_FIELDS = [
    "n/a",
    "NA",
    "NaN",
    "1,250.00",
    "3f",
    "studio",
    "TRUE",
    "yes",
    "1e3",
    ".5",
    "99999999999",
]
FILE_PATHS = [
    "a_weekdays.csv",
    "drop/a_weekends.csv",
    "drop/b_Weekdays (100% done).csv",
    "weekday=rerun/c+d %41 [1]*.csv",
    "_late/.é:1.csv",
    "../outside.csv",
    "drop/notes.csv.bak",
]


def listing(**overrides: object) -> dict:
    """Build a valid staged listing row, then apply any column overrides."""
    row = {"stage_id": 1, "batch_no": 1, "scraped_at": BASE_TIMESTAMP}
    row |= {
        name: {"double": 1.0, "int": 0, "boolean": False}.get(dtype)
        for name, dtype in LISTING_COLUMNS.items()
    }
    row |= {
        "room_type": "Entire home",
        "day_type": "weekday",
        "city": "Orrowmere",
        "country": "Veldrovia",
    }
    return row | dict.fromkeys(INDICATORS, 1.0) | overrides


def write_tables(folder: Path, tables: dict[str, list[dict]], like: Path) -> Path:
    """Write each table as Parquet in small row groups, using the schema of the same-named table in ``like``."""
    for name, rows in tables.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return folder


def make_empty_tables() -> dict[str, list[dict]]:
    """Return empty input tables, except for ``indicator_files``, which holds header-only CSV files."""
    tables = generate_edge_case_tables()
    headers_only = [
        file | {"csv_text": file["csv_text"].splitlines()[0]}
        for file in tables["indicator_files"]
    ]
    return dict.fromkeys(tables, []) | {"indicator_files": headers_only}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    ranked_countries = [
        "Veldrovia",
        "Éskundia",
        "Éskundia",
        "Tol d'Urrask",
        "veldrovia",
        None,
    ]
    values = [1.5, 6.25, 60.5, None, math.nan]
    cost, happiness = (
        [
            {"country": name} | {key: rng.choice(values) for key in INDICATORS}
            for name in names
        ]
        for names in ([*ranked_countries, "Nowhere"], ranked_countries)
    )
    places = [
        (name, cc, lat + rng.gauss(0, 0.02), lng) for name, cc, lat, lng in CITIES * 3
    ]
    places += [("Twin", "ve", 0.0, 0.0), ("Twin", "VE", 0.0, -0.0)]
    places += [(None, None, -60.0, 30.0), ("Lost", "VE", None, 1.0)]
    return {
        "staged_listings": _generate_staged_rows(rng),
        "raw_listings": _generate_raw_rows(rng),
        "listing_files": _generate_listing_files(rng),
        "ranking_pages": _generate_ranking_pages(rng),
        "places": [
            dict(zip(("place_id", "place_name", "cc", "lat", "lng"), (-idx, *p)))
            for idx, p in enumerate(places)
        ],
        "country_codes": [
            {"alpha_2": code, "country_name": name} for code, name in COUNTRIES.items()
        ],
        "cost_of_living": cost,
        "happiness": happiness,
        "indicator_files": _make_indicator_files(cost, happiness),
        "country_proxies": [
            dict(
                zip(
                    ("target_country", "donor_country", "target_city", "donor_city"),
                    proxy,
                )
            )
            for proxy in [
                ("Enclavia", "Éskundia", "Citadel", "Orrowmere"),
                ("Nowhere", "Enclavia", "Citadel", "Звельдорн"),
                ("Éskundia", "Éskundia", "Orrowmere", None),
                ("Unused", "Veldrovia", None, "Éze"),
            ]
        ],
        "stored_countries": [
            {"country_key": 3, "country": "Veldrovia", "rent_index": Decimal("9.99")},
            {"country_key": 70, "country": "Unused"},
        ],
        "stored_cities": [
            {"city_key": 5, "city": "Orrowmere", "country_key": 3},
            {"city_key": 9, "city": "Ghost", "country_key": 70},
            {"city_key": 11, "city": "Orphan", "country_key": 4},
        ],
        "stored_room_types": [
            {
                "room_type_key": 2,
                "room_type": "Entire home",
                "room_shared": False,
                "room_private": False,
            },
            {
                "room_type_key": 8,
                "room_type": "Shared room",
                "room_shared": True,
                "room_private": False,
            },
        ],
        "stored_hosts": [
            {
                "host_key": key,
                "host_is_superhost": key > 1,
                "is_multi_listing": False,
                "is_business_listing": False,
            }
            for key in (1, 4)
        ],
        "stored_facts": _generate_stored_facts(rng),
        # Batch 2 has two load receipts, batch 7 has a receipt but no facts, and batch 10 has facts but no receipt.
        "stored_batches": [
            {"receipt_id": idx, "batch_no": batch_no}
            for idx, batch_no in enumerate([0, 2, 2, 7])
        ],
    }


def write_files(folder: Path, text_by_path: dict[str, str]) -> str:
    """Write each text to its relative path under ``folder`` and return the folder path."""
    for path, text in text_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def _generate_stored_facts(rng: random.Random) -> list[dict]:
    """Generate low-cardinality fact rows so that many are duplicates. Foreign key 99 matches no dimension row."""
    choices = {
        "batch_no": [0, 2, 10],
        "city_key": [5] * 6 + [9, 11, 99],
        "room_type_key": [2] * 6 + [8, 8, 99],
        "host_key": [1] * 6 + [4, 4, 99],
        "day_type_key": [1, 3] * 4 + [6, 99],
        "price": [
            Decimal(price) for price in ("100.00", "100.00", "0.00", "-3.50", "251.37")
        ],
        "person_capacity": [None, Decimal(2), Decimal("3.5")],
        "dist": [None, Decimal("2.1")],
    }
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(400)
    ]
    rows += rows[:1] * 200
    rng.shuffle(rows)
    return [row | {"listing_key": 5000 - 3 * idx} for idx, row in enumerate(rows)]


def _inject_edge_cases(
    rng: random.Random, row: dict, edge_cases: dict[str, list], columns: list[str]
) -> dict:
    return row | {
        name: rng.choice([None, *edge_cases.get(name, [])])
        for name in columns
        if rng.random() < 0.03
    }


def _generate_listing(rng: random.Random) -> dict:
    city, code, lat, lng = rng.choice(CITIES[:1] * 3 + CITIES)
    double_columns = [
        name for name, dtype in LISTING_COLUMNS.items() if dtype == "double"
    ]
    measures = {
        name: round(rng.uniform(0, 9), rng.choice([0, 5])) for name in double_columns
    }
    return listing(**measures) | {
        "real_sum": rng.choice([100.0, rng.lognormvariate(5, 0.6)]),
        "room_type": rng.choice(["Entire home", "Shared room"]),
        "room_shared": rng.random() < 0.3,
        "host_is_superhost": rng.random() < 0.3,
        "multi": rng.randrange(2),
        "biz": rng.randrange(2),
        "bedrooms": rng.randrange(3),
        "person_capacity": float(rng.randrange(1, 4)),
        "dist": 2.1 if city == "Citadel" else measures["dist"],
        "lat": round(lat + rng.gauss(0, 0.004), rng.choice([2, 3, 7])),
        "lng": round(lng + rng.gauss(0, 0.004), rng.choice([2, 3, 7])),
        "day_type": rng.choice(["weekday", "weekend"]),
        "city": city,
        "country": COUNTRIES[code],
        **dict.fromkeys(
            INDICATORS, None if code == "EN" else abs(lat) * (code != "NO")
        ),
    }


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    rows = []
    for stage_id in range(900):
        row = _generate_listing(rng) | {
            "stage_id": 450 - stage_id,
            "batch_no": rng.choice([-1, 2, 10]),
        }
        row["scraped_at"] = BASE_TIMESTAMP + timedelta(
            minutes=rng.choice([0, 30, rng.randrange(30_000)])
        )
        dirty_row = _inject_edge_cases(
            rng, row, EDGE_CASE_VALUES | EDGE_CASE_STAGED_VALUES, list(row)[2:]
        )
        # Keep batch 2 clean so that a strict load accepts it.
        rows.append(row if row["batch_no"] == 2 else dirty_row)
    rows += rng.sample(rows, 40) + [listing(stage_id=1000, batch_no=10)] * 450
    rng.shuffle(rows)
    return rows


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    rows = [
        _inject_edge_cases(
            rng, _generate_listing(rng), EDGE_CASE_VALUES, list(LISTING_COLUMNS)
        )
        for _ in range(400)
    ]
    rows += rng.choices(rows, k=100) + [listing(lat=0.0, lng=0.0)] * 250
    return [
        row
        | {
            "row_id": 3 * idx,
            "source_path": rng.choice(FILE_PATHS),
            "row_no": rng.choice([None, 1, 2, idx]),
        }
        for idx, row in enumerate(rows)
    ][::-1]


def _format_csv(
    records: list[list], line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue()


def _generate_listing_files(rng: random.Random) -> list[dict]:
    text_by_path = {
        "empty.csv": "",
        "blank.csv": "\ufeff\r\n\n",
        "header_only.csv": ",realSum",
    }
    for path in FILE_PATHS:
        columns = ["", *rng.sample([*LISTING_COLUMNS, "city", "dist"], 20)]
        records = [[], ["realSum" if name == "real_sum" else name for name in columns]]
        for _ in range(40):
            row = _inject_edge_cases(
                rng,
                _generate_listing(rng),
                {
                    name: EDGE_CASE_VALUES.get(name, []) + EDGE_CASE_CSV_FIELDS
                    for name in columns
                },
                columns,
            )
            fields = [row.get(name) for name in columns]
            records.append(
                rng.choice(
                    [fields] * 12 + [[], fields[:7], [*fields, ""], [*fields, "a", "b"]]
                )
            )
        dialect = rng.choice(["\n", "\r\n"]), rng.choice(
            [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        )
        text_by_path[path] = rng.choice(["", "\ufeff"]) + _format_csv(
            records, *dialect
        ).removesuffix(rng.choice(["", dialect[0]]))
    return [
        {"file_path": path, "modified_at": BASE_TIMESTAMP, "csv_text": text}
        for path, text in text_by_path.items()
    ]


def _make_indicator_files(cost: list[dict], happiness: list[dict]) -> list[dict]:
    header = [
        "Country",
        "Cost of Living Index",
        "Rent Index",
        "Groceries Index",
        "Restaurant Price Index",
    ]
    header += ["Happiness Score", "Economy (GDP per Capita)"]
    return [
        {
            "file_path": path,
            "csv_text": _format_csv([header, *[list(row.values()) for row in rows]]),
        }
        for path, rows in (
            ("cost_of_living.csv", cost),
            ("happiness.csv", happiness),
            ("old/happiness.csv", cost),
        )
    ]


def _generate_ranking_pages(rng: random.Random) -> list[dict]:
    headers = [
        "Country",
        "COUNTRY&nbsp;",
        "Nation",
        "Rent Index",
        "Groceries Index",
        "Cost of Living Index",
    ]
    headers += [
        "Restaurant Price Index",
        "Plus Rent Index",
        "Score",
        "GDP score",
        "Log GDP",
        "National score",
    ]
    country_cells = [
        "Veldrovia",
        "&#201;skundia",
        " ÉSKUNDIA\n",
        "<a href='>'>Enclavia</a>",
        "Enclavia<sup>[a]</sup>",
        "",
    ]
    value_cells = [
        "65.1%",
        "-5.2",
        "-5",
        ".5",
        "1,234.5",
        "[2] 6.3",
        "n/a",
        "",
        "7<!-- 9 -->.25",
        "&minus;1.5",
        "٣",
    ]

    def generate_table(depth: int) -> str:
        columns = rng.choices(headers[:3], k=rng.randrange(3)) + rng.choices(
            headers, k=rng.randrange(5)
        )
        rng.shuffle(columns)
        html = rng.choice(
            [
                "<table>",
                "<TABLE class=wikitable>",
                '<table class="a\twikitable">',
                "<table class=x>",
            ]
        )
        html += (
            "<thead><tr>"
            + "".join(f"<th>{header}</th>" for header in columns)
            + "<tbody>"
        )
        for _ in range(rng.randrange(6)):
            row = [
                rng.choice(country_cells if header in headers[:3] else value_cells)
                for header in columns
            ]
            row = rng.choice(
                [row] * 5
                + [row[:-1], [*row, generate_table(depth + 1) if depth < 2 else ""]]
            )
            html += "\n<tr>" + "".join(
                f"<td>{cell}{rng.choice(['', '</TD>'])}" for cell in row
            )
        return html + "</table>"

    pages = [
        None,
        "",
        "<p>no table</p>",
        "<script>'<table><td>1'</script><!-- <table><td>2 -->",
        "<table><td>cut",
    ]
    pages += [
        "".join(generate_table(0) for _ in range(rng.randrange(1, 5)))
        for _ in range(120)
    ]
    return [
        {
            "page_id": 60 - idx,
            "url": "made-up",
            "fetched_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(4)),
            "html": html,
        }
        for idx, html in enumerate(pages)
    ]
