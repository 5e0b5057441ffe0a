"""Compare distributed operators with brute-force results on inputs with hot keys, ties and outliers."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from staymart.operators import constraints, quantiles
from staymart.operators.areas import label_areas
from staymart.operators.joins import lookup_join
from staymart.operators.nearest_place import PlaceTree
from staymart.operators.neighbours import summarize_neighbours
from staymart.operators.numbering import number_rows
from staymart.session import with_settings
from tests.support import brute_force
from tests.support.compare import assert_same_rows

QUANTILES = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "greatest": 1.0}


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcasts")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of its keys 0, a third null) and a lookup table with two rows per even key."""
    df = spark.range(0, 3000, numPartitions=80).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return df, spark.range(3000).selectExpr("int(id - id % 2) AS key", "id AS found")


def test_lookup_join_broadcasts_only_within_threshold(spark, skewed):
    df, lookup_df = skewed
    for threshold, expect_broadcast in (("47k", True), ("46k", False)):
        with with_settings(
            spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": threshold}
        ):
            joined_df = lookup_join(df, lookup_df, ["key"])
        assert (
            "strategy=broadcast"
            in joined_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, no_broadcasts, how):
    df, lookup_df = skewed
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_join_spreads_hot_keys_across_partitions(
    spark, skewed, no_broadcasts
):
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row[1]
            for row in lookup_join(*skewed, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_row_numbers_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 0, -id) AS key", "id"
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(df, "number", ["key", "id"], start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df, [(*row, i) for i, row in enumerate(sorted(df.collect()), 10)]
    )


def test_decimal_quantiles(frame):
    rng = random.Random(1)
    groups = {
        None: [
            rng.choice([0, rng.randrange(-(10**9), 10**9), rng.randrange(10**6)])
            for _ in range(2001)
        ],
        "one": [7],
        "two": [-1, 9_999_999_999],
    }
    rows = [
        (name, Decimal(cents) / 100)
        for name, values in groups.items()
        for cents in values
    ] + [("none", None)]
    result_df = quantiles.decimal_quantiles(
        frame("name string, v decimal(10,2)", rows), ["name"], "v", QUANTILES
    )
    expected = [
        (name, *np.quantile(values, list(QUANTILES.values())) / 100)
        for name, values in groups.items()
    ]
    assert_same_rows(
        [(name, *map(float, values)) for name, *values in result_df.collect()], expected
    )


@pytest.mark.parametrize("sortable_rows", [3, quantiles.MAX_SORT_ROWS])
def test_describe_doubles(frame, sortable_rows):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice(
                [0.0, -0.0, 5e-324, rng.gauss(0, 1) * 10 ** rng.randint(-90, 90)]
            )
            for _ in range(900)
        ],
        "narrow": [
            1000 + rng.choice([0, rng.random(), rng.random() * 1e-8])
            for _ in range(3000)
        ],
        "two": [-1.0, 4.0],
    }
    df = frame(
        "name string, v double",
        [(name, v) for name, values in groups.items() for v in (*values, None)],
    )
    expected = [
        (
            name,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            min(v),
            max(v),
            *np.quantile(v, list(QUANTILES.values())),
        )
        for name, v in groups.items()
    ]
    actual = quantiles.describe_doubles(
        df, ["name"], "v", QUANTILES, sortable_rows
    ).collect()
    assert_same_rows(actual, expected)
    assert {row.name: row.p50 for row in actual}["narrow"] == pytest.approx(
        np.median(groups["narrow"]), rel=1e-15
    )


def test_count_duplicate_ids(frame):
    ids_df = frame(
        "id bigint",
        [
            (value,)
            for value in (-1, 0, 0, 1, 32768, 32769, 32769, 32769, 2**40, None, None)
        ],
    )
    assert_same_rows(constraints.count_duplicate_ids(ids_df, "id"), [(3,)])


def test_nearest_place(frame, either_join):
    rng = random.Random(4)

    def generate_points(
        count: int, lat: float, lng: float, stddev: float
    ) -> list[tuple]:
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    # Cover a dense cluster within one cell, a regular grid that causes ties, duplicates and invalid coordinates.
    coords = (
        generate_points(300, 10, 10, 0.002)
        + generate_points(200, 0, 0, 60)
        + [(5.0, 5.0)] * 3
        + [(900.0, 0.0)]
    )
    coords += [(float(y), float(x)) for y in range(3) for x in range(3)] + [
        (None, 1.0),
        (math.nan, 1.0),
    ]
    rng.shuffle(coords)
    places_df = frame(
        "place_id bigint, lat double, lng double",
        [(i, *coord) for i, coord in enumerate(coords)],
    )
    points = (
        generate_points(200, 10, 10, 0.01)
        + generate_points(300, 0, 0, 150)
        + [(0.5, 0.5), (1.5, 1.0)] * 150
    )
    points += [
        (5.0, 5.0),
        (None, 0.0),
        (0.0, math.nan),
        (1e12, -1e12),
        (1e200, 0.0),
        (math.inf, 0.0),
        (-0.0, 0.0),
    ]

    points_df = frame(
        "at int, lat double, lng double",
        [(i, *point) for i, point in enumerate(points)],
    )
    expected = brute_force.find_nearest_places(
        points, [row.asDict() for row in places_df.collect()]
    )
    result_df = PlaceTree(places_df).nearest(points_df).select("at", "place_id")
    assert_same_rows(
        result_df,
        [(i, place and place["place_id"]) for i, place in enumerate(expected)],
    )


def test_persisted_tree_is_reused_until_places_change(frame, folder):
    point_df = frame("lat double, lng double", [(1.0, 1.0)])

    def get_nearest_id_and_tree_count(*places: tuple) -> tuple:
        tree = PlaceTree(
            frame("place_id bigint, lat double, lng double", list(places)),
            kept_in=folder,
        )
        return tree.nearest(point_df).first().place_id, len(folder.names())

    assert get_nearest_id_and_tree_count((1, 0.0, 0.0), (2, 5.0, 5.0)) == (1, 1)
    assert get_nearest_id_and_tree_count(
        (2, 5.0, 5.0), (1, 0.0, 0.0), (3, None, 1.0)
    ) == (1, 1)
    assert get_nearest_id_and_tree_count((1, 5.0, 5.0), (2, 0.0, 0.0)) == (2, 2)
    assert get_nearest_id_and_tree_count() == (None, 3)


def test_nearest_neighbours(frame, either_join):
    rng = random.Random(5)
    coords = [
        (round(rng.gauss(0, stddev)), round(rng.gauss(0, stddev)))
        for stddev in (2, 40, 900)
        for _ in range(200)
    ]
    coords += [(7, -7)] * 300 + [
        (10**9, 10**9),
        (10**9 - 60, 10**9 - 80),
        (10**9, 10**9 + 101),
        (-(10**9), 0),
    ]
    rng.shuffle(coords)
    points = [
        (i, rng.choice("aab") if abs(y) < 10**6 else "a", y, x, i**2)
        for i, (y, x) in enumerate(coords)
    ]

    expected = []
    for point_id, group, y, x, value in points:
        sq_distances = sorted(
            ((y - p[2]) ** 2 + (x - p[3]) ** 2, p[0])
            for p in points
            if p[1] == group and p[0] != point_id
        )
        neighbours = [
            other_id
            for sq_distance, other_id in sq_distances[:3]
            if sq_distance <= 100**2
        ]
        expected.append(
            (
                point_id,
                value,
                neighbours[0] if neighbours else None,
                sum(i**2 for i in neighbours) if neighbours else None,
            )
        )

    points_df = frame(
        "id bigint, kind string, y int, x int, value bigint", points + points[:50]
    )
    aggregations = {
        "nearest": "min_by(neighbour_id, neighbour_rank)",
        "total": "sum(neighbour_value)",
    }
    assert_same_rows(
        summarize_neighbours(points_df, ["kind"], 3, 100, aggregations), expected
    )


def test_label_areas_finds_connected_components(frame):
    rng = random.Random(6)
    # Cover a cluster at the origin, where tiles of every size meet, and a U-shaped path that spans many tiles.
    cells = {(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(700)}
    cells |= {(y, x) for y in (100, 102) for x in range(-9000, 9000)} | {
        (101, 9000),
        (-200_000, 200_000),
    }

    area_by_cell = {}
    for seed_cell in sorted(cells):
        stack = [seed_cell]
        while stack:
            if (cell := stack.pop()) in cells and cell not in area_by_cell:
                area_by_cell[cell] = seed_cell
                stack += [
                    (cell[0] + dy, cell[1] + dx)
                    for dy in (-1, 0, 1)
                    for dx in (-1, 0, 1)
                ]
    result_df = label_areas(frame("y int, x int", list(cells)), "y", "x")
    assert_same_rows(result_df, [cell + area for cell, area in area_by_cell.items()])
