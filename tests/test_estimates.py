"""Check that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

from staymart.operators.profiling import frequent_values
from staymart.plans.profiles.jobs import approx_describe_numeric, approx_frequent_cities
from staymart.plans.reports.jobs import (
    approx_city_price_quantiles,
    approx_distinct_locations,
)


def assert_quantile_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    n = len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    assert (
        sorted(values)[max(min_rank, 1) - 1]
        <= estimate
        <= sorted(values)[min(max_rank, n) - 1]
    )


def assert_distinct_count_close(estimate: int, values: list) -> None:
    assert abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_approx_numeric_profile(dataset):
    values_by_column = defaultdict(list)
    for name, value in dataset.defined("raw_numbers").fetchall():
        values_by_column[name] += [] if value is None else [value]
    profile = dataset.run(approx_describe_numeric).collect()
    assert {row.column_name: row.value_count for row in profile} == {
        name: len(v) for name, v in values_by_column.items()
    }
    for name, count, *quartiles, distinct_count in profile:
        assert_distinct_count_close(distinct_count, values_by_column[name])
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            if count:
                assert_quantile_within_rank_error(
                    estimate, values_by_column[name], quantile, 0.001
                )
            else:
                assert (estimate, distinct_count) == (None, 0)


def test_approx_price_quantiles(dataset):
    prices_by_group = defaultdict(list)
    for *group, price in (
        dataset.defined("facts").select("city, country, day_type, price").fetchall()
    ):
        prices_by_group[tuple(group)].append(float(price))
    estimates = dataset.run(approx_city_price_quantiles).collect()
    assert {row[:3]: row.listing_count for row in estimates} == {
        group: len(p) for group, p in prices_by_group.items()
    }
    for row in estimates:
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            assert_quantile_within_rank_error(
                estimate, prices_by_group[row[:3]], quantile, 0.005
            )


def test_approx_distinct_locations(dataset):
    rows = (
        dataset.defined("facts")
        .filter("lat + lng IS NOT NULL")
        .select("country, (lat, lng)")
        .fetchall()
    )
    locations_by_country = defaultdict(list, {None: [location for _, location in rows]})
    for country, location in rows:
        locations_by_country[country].append(location)
    estimates = dataset.run(approx_distinct_locations).collect()
    assert {row.country: row.listing_count for row in estimates} == {
        name: len(v) for name, v in locations_by_country.items()
    }
    for row in estimates:
        assert_distinct_count_close(
            row.location_estimate, locations_by_country[row.country]
        )


def test_approx_frequent_cities(dataset):
    counts = Counter(
        row["city"]
        for row in dataset.table("staged_listings")
        if row["city"] is not None
    )
    estimates = dataset.run(approx_frequent_cities).collect()
    assert {row.city for row in estimates} >= {
        city for city, n in counts.items() if n >= 0.005 * counts.total()
    }
    for city, estimate, total in estimates:
        assert total == counts.total() and counts[city] >= 0.004 * total
        assert abs(estimate - counts[city]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 260 = 1 THEN 'too few' ELSE string(id) END AS value"
    (row,) = frequent_values(
        spark.range(520_000).selectExpr(value_expr), "value", 0.005, 0.001
    ).collect()
    assert row.value == "enough" and abs(row.count_estimate - 2600) <= 520
