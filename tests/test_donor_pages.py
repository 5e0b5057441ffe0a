"""Tests for extracting donor-country indicators from pages that list many other countries. All pages are synthetic."""

import pytest

from staymart.plans.cleaning import proxies
from staymart.plans.rankings import extraction
from tests.support.compare import assert_same_rows


def make_rent_table_html(**rent_by_country: int) -> str:
    rows = "".join(
        f"<tr><td>{country}<td>{rent}" for country, rent in rent_by_country.items()
    )
    return f"<table><tr><th>Country<th>Rent Index{rows}</table>"


@pytest.mark.parametrize("broadcasts", [True, False])
def test_non_donor_rows_are_filtered_before_shuffle(
    frame, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    original_table_rows = extraction._table_rows
    shuffled_dfs = []

    def spy_table_rows(*args):
        shuffled_dfs.append(original_table_rows(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(extraction, "_table_rows", spy_table_rows)
    other_rents = {f"Land{idx}": idx for idx in range(200)}
    # Only the first ranking table on a page is used, even if it lists no donor country.
    pages = [
        make_rent_table_html(**other_rents) + make_rent_table_html(Veldrovia=1),
        make_rent_table_html(**other_rents, VELDROVIA=2),
        make_rent_table_html(Veldrovia=3),
    ]
    proxy_rows = [
        ("A", "Veldrovia"),
        ("B", "veldrovia"),
        ("C", "Unlisted"),
        ("D", None),
        ("E", "Land7"),
    ]
    indicators_df = proxies.donor_values(
        frame("country string", [(country,) for country in "ABCD"]),
        frame("target_country string, donor_country string", proxy_rows),
        frame("page_id bigint, html string", list(enumerate(pages))),
    )
    assert_same_rows(
        indicators_df.select("country", "rent_index"),
        [("A", 2.0), ("B", 2.0), ("C", None), ("D", None)],
    )
    assert [df.count() for df in shuffled_dfs] == [4 + 3]
