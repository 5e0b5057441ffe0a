"""Test jobs on small synthetic datasets against hand-computed results and published reports.

Each input folder contains only the tables required by the job under test.
"""

from decimal import Decimal

import pytest

from staymart.catalog import JOBS
from staymart.sources.storage import Folder
from staymart.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.made_up import BASE_TIMESTAMP, listing

GAZETTEER_TABLES = {
    "places": [
        {
            "place_id": 1,
            "place_name": "Orrowmere",
            "cc": "VE",
            "lat": 10.0,
            "lng": 50.0,
        },
        {"place_id": 2, "place_name": "Citadel", "cc": "EN", "lat": 20.0, "lng": 50.0},
        {"place_id": 3, "place_name": "Outpost", "cc": "ZZ", "lat": 3.0, "lng": 4.0},
    ],
    "country_codes": [
        {"alpha_2": "VE", "country_name": "Veldrovia"},
        {"alpha_2": "EN", "country_name": "Enclavia"},
    ],
}
ENCLAVE_PROXY_TABLES = {
    "country_proxies": [
        {"target_country": name, "donor_country": "Veldrovia"}
        for name in ("Enclavia", "Unused")
    ],
    "ranking_pages": [
        {
            "page_id": 1,
            "fetched_at": BASE_TIMESTAMP,
            "html": "<table><th>Country<th>Rent Index<tr><td>Veldrovia<td>41.5",
        }
    ],
}


def make_numbered_listings(*row_overrides: dict) -> list[dict]:
    return [
        listing(stage_id=index, row_id=index, **overrides)
        for index, overrides in enumerate(row_overrides)
    ]


def read_published_rows(folder: Folder, table_name: str) -> list[tuple]:
    return sorted(map(tuple, Table(folder / table_name).read().collect()))


def test_geocoding_reports_unnamed_country_codes(inputs, folder):
    rows = make_numbered_listings(
        {"lat": 3.1, "lng": 4.0},
        {"lat": 0.0, "lng": 0.0},
        {"lat": 10.0, "lng": 50.0},
        {"lat": None},
    )
    inputs(raw_listings=rows, **GAZETTEER_TABLES).run(
        JOBS["geocode_listings"], folder.path
    )
    assert read_published_rows(folder, "unnamed_country_codes") == [("ZZ", 2)]


def test_backfill_reports_proxy_indicators(inputs, folder):
    rows = make_numbered_listings(
        {"country": "Enclavia", "rent_index": None},
        {"country": "Enclavia"},
        {"rent_index": None},
    )
    backfilled_df = inputs(staged_listings=rows, **ENCLAVE_PROXY_TABLES).run(
        JOBS["backfill_proxy_countries"], folder.path
    )
    assert_same_rows(
        backfilled_df.select("stage_id", "rent_index"), [(0, 41.5), (1, 1.0), (2, None)]
    )
    assert read_published_rows(folder, "donor_values") == [
        ("Enclavia", "Veldrovia", None, 41.5, None, None, None, None)
    ]


def test_master_dataset_reports_countries_without_happiness_score(inputs, folder):
    cost_of_living_csv = "Country,Cost of Living Index,Rent Index,Groceries Index,Restaurant Price Index\nVeldrovia,1,2,3,4\n"
    happiness_csv = "Country,Happiness Score,Economy (GDP per Capita)\nVeldrovia,5,6\n"
    csv_by_path = {
        "cost_of_living.csv": cost_of_living_csv,
        "happiness.csv": happiness_csv,
    }
    job_inputs = inputs(
        listing_files=[
            {"file_path": "a.csv", "csv_text": "lat,lng\n10,50\n20,50\n21,50\n"}
        ],
        indicator_files=[
            {"file_path": path, "csv_text": text} for path, text in csv_by_path.items()
        ],
        **GAZETTEER_TABLES | ENCLAVE_PROXY_TABLES,
    )
    master_df = job_inputs.run(JOBS["build_master_dataset"], folder.path).select(
        "city", "rent_index", "happiness_score"
    )
    assert_same_rows(
        master_df,
        [("Orrowmere", 2.0, 5.0), ("Citadel", 41.5, None), ("Citadel", 41.5, None)],
    )
    assert read_published_rows(folder, "countries_without_score") == [("Enclavia", 2)]
    assert [row[:4] for row in read_published_rows(folder, "donor_values")] == [
        ("Enclavia", "Veldrovia", None, 41.5)
    ]


def test_quarantine_excludes_invalid_rows_from_clean_listings(inputs, folder):
    rows = make_numbered_listings(
        {}, {"real_sum": None}, {"city": None}, {"real_sum": 2.005}
    )
    inputs(staged_listings=rows).run(JOBS["quarantine_staged_rows"], folder.path)
    assert [
        (row[0], row[3]) for row in read_published_rows(folder, "clean_listings")
    ] == [(0, 1.0), (3, 2.005)]


def test_country_load_reports_new_countries_with_conflicting_indicators(inputs, folder):
    rows = make_numbered_listings(
        *[
            {"country": name, "rent_index": rent}
            for name in ("Old", "Torn")
            for rent in (1.0, 2.0)
        ],
        {},
    )
    job_inputs = inputs(
        staged_listings=rows, stored_countries=[{"country_key": 7, "country": "Old"}]
    )
    dim_country_df = job_inputs.run(JOBS["load_dim_country"], folder.path).select(
        "country_key", "country", "has_conflict"
    )
    assert_same_rows(
        dim_country_df, [(7, "Old", False), (8, "Torn", True), (9, "Veldrovia", False)]
    )
    assert read_published_rows(folder, "conflicting_countries") == [("Torn",)]
    upserted_df = job_inputs.run(JOBS["upsert_country_indicators"]).select(
        "country", "rent_index", "merge_action"
    )
    assert_same_rows(
        upserted_df,
        [("Old", 2, "updated"), ("Torn", 2, "inserted"), ("Veldrovia", 1, "inserted")],
    )


def test_city_load_reports_cities_without_country(inputs, folder):
    orphan_city = {"city_key": 4, "city": "Orphan", "country_key": 9}
    job_inputs = inputs(
        staged_listings=make_numbered_listings({}),
        stored_countries=[],
        stored_cities=[orphan_city],
    )
    job_inputs.run(JOBS["load_dim_city"], folder.path)
    assert read_published_rows(folder, "cities_without_country") == [
        (4, "Orphan", 9, None, False)
    ]


def test_warehouse_rebuild_reconciles_all_staged_rows(inputs, folder):
    rows = make_numbered_listings(
        {},
        {"rent_index": 2.0},
        {"real_sum": None},
        {"country": None, "city": None},
        {"day_type": None},
    )
    inputs(staged_listings=rows).run(JOBS["build_warehouse"], folder.path)
    assert read_published_rows(folder, "reconciliation") == [(5, 2, 1, 1, 0, 0, 1)]
    assert read_published_rows(folder, "conflicting_countries") == [("Veldrovia",)]


def test_day_type_audit_flags_file_name_mismatches(inputs):
    paths = [
        "a_weekdays.csv",
        "a_weekends.csv",
        "b_Weekdays.csv",
        "b_Weekdays.csv",
        "weekday/c_weekends.csv",
        "d.csv",
    ]
    result_df = inputs(
        raw_listings=make_numbered_listings(*[{"source_path": path} for path in paths])
    ).run(JOBS["audit_day_types"])
    assert_same_rows(
        result_df,
        [
            ("b_Weekdays.csv", 2, "weekend", "weekday"),
            ("weekday/c_weekends.csv", 1, "weekday", "weekend"),
            ("d.csv", 1, "weekend", None),
        ],
    )


def test_coordinate_audit_flags_outliers_with_likely_cause(inputs):
    coordinates = [(10.1, 50.0), (0.0, 0.0), (50.0, 10.0), (23.0, 54.0), (None, 1.0)]
    job_inputs = inputs(
        raw_listings=make_numbered_listings(
            *[{"lat": lat, "lng": lng} for lat, lng in coordinates]
        ),
        places=GAZETTEER_TABLES["places"],
    )
    result_df = job_inputs.run(JOBS["audit_coordinates"]).selectExpr(
        "row_id", "round(distance, 1)", "likely_cause"
    )
    assert_same_rows(
        result_df, [(1, 5.0, "zero"), (2, 47.4, "swapped"), (3, 5.0, "remote")]
    )


def test_indicator_audit_reports_changes_between_batches(inputs):
    batch_rents = [
        (1, 5.0),
        (2, 5.0),
        (2, 5.0),
        (2, 9.0),
        (3, None),
        (4, 7.0),
        (4, 6.0),
    ]
    job_inputs = inputs(
        staged_listings=make_numbered_listings(
            *[{"batch_no": batch, "rent_index": rent} for batch, rent in batch_rents]
        )
    )
    assert_same_rows(
        job_inputs.run(JOBS["audit_indicator_changes"]),
        [("Veldrovia", "rent_index", 4, 5.0, 6.0)],
    )


def test_suggests_matches_for_unmatched_country_names(inputs):
    job_inputs = inputs(
        raw_listings=make_numbered_listings(
            {"lat": 10.0, "lng": 50.0},
            {"lat": 20.0, "lng": 50.0},
            {"lat": 21.0, "lng": 50.0},
        ),
        cost_of_living=[{"country": "Veldrovia"}, {"country": "Enklavia, Republic of"}],
        happiness=[{"country": "veldrovia "}, {"country": "Enclavialand"}],
        **GAZETTEER_TABLES,
    )
    assert_same_rows(
        job_inputs.run(JOBS["suggest_country_matches"]),
        [
            ("Veldrovia", "happiness", 1, "veldrovia "),
            ("Enclavia", "cost_of_living", 2, "Enklavia, Republic of"),
            ("Enclavia", "happiness", 2, None),
        ],
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "price_by_city_day_type",
            [("Orrowmere", "weekend", "40", 1), ("Orrowmere", "weekday", "15.01", 2)],
        ),
        ("price_by_room_type", [("Loft", "40", 1), ("Entire home", "15.01", 2)]),
        ("superhost_comparison", [(False, "25.01", "1", 2), (True, "20", "90", 1)]),
        ("price_per_guest_by_city", [("Orrowmere", "7.51")]),
    ],
)
def test_standard_reports_return_expected_aggregates(inputs, name, expected):
    rows = make_numbered_listings(
        {"real_sum": 10.005},
        {
            "real_sum": 20.0,
            "person_capacity": 4.0,
            "host_is_superhost": True,
            "guest_satisfaction_overall": 90.0,
        },
        {
            "real_sum": 40.0,
            "person_capacity": 0.0,
            "room_type": "Loft",
            "day_type": "weekend",
            "country": "Namesake",
        },
        {"real_sum": 80.0, "room_type": None},
    )
    result_rows = inputs(staged_listings=rows).run(JOBS[name]).collect()
    formatted_rows = [
        [
            f"{value.normalize():f}" if isinstance(value, Decimal) else value
            for value in row
        ]
        for row in result_rows
    ]
    assert_same_rows(formatted_rows, expected)
