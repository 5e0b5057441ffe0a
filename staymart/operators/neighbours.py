"""Exact k-nearest-neighbour search whose cost stays linear regardless of point density.

A grid with cells as wide as the search radius would degenerate into a cross join in dense areas. Instead, each
point bounds its search radius by the k-th smallest distance to its adjacent points in Z-order, then probes a
grid whose cells are about that size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from staymart.functions import named_exprs
from staymart.functions.grid import cell_key, z_order
from staymart.operators.joins import lookup_join, salted_join
from staymart.operators.ranking import window_clause
from staymart.sources.storage import materialize


def summarize_neighbours(
    points_df: DataFrame,
    by: Sequence[str],
    k: int,
    radius: int,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Aggregate each point's ``k`` nearest neighbours in the same group and within ``radius``.

    ``points_df`` has an ``id``, integer ``y`` and ``x`` of magnitude below 2^30, a ``value`` and the non-null
    grouping columns ``by``. Rows sharing an id must be exact duplicates and count once; ties go to the lower id.
    ``aggregations`` are expressions over ``neighbour_id``, ``neighbour_value`` and ``neighbour_rank`` that must
    ignore nulls. The result has one row per id, with its ``value`` and the aggregates.
    """
    location_cols = ["y", "x", *by]
    # Among co-located points, only the k + 1 lowest ids can be neighbours of any point.
    candidates_df = points_df.distinct().withColumn(
        "seat", F.expr(f"row_number() {window_clause(location_cols, 'id')}")
    )
    candidates_df = materialize(
        _with_search_radius(candidates_df.filter(f"seat <= {k + 1}"), by, k, radius)
    )

    # Each point's self-match ranks first, so points without neighbours still get a row.
    neighbour_exprs = {
        "neighbour_id": "other_id",
        "neighbour_value": "other_value",
        "neighbour_rank": "place - 1",
    }
    summary_df = materialize(
        _pairs_within_radius(candidates_df, by)
        .withColumn(
            "place",
            F.expr(f"row_number() {window_clause(['id'], 'distance, other_id')}"),
        )
        .filter(f"place <= {k + 1}")
        .select(
            "*",
            *named_exprs(
                **{
                    name: f"IF(place > 1, {expr}, NULL)"
                    for name, expr in neighbour_exprs.items()
                }
            ),
        )
        .groupBy("id")
        .agg(
            *named_exprs(value="max(IF(place = 1, other_value, NULL))", **aggregations)
        )
    )

    # Co-located points beyond the first k + 1 have the same neighbours as the last candidate, so reuse its aggregates.
    last_candidates_df = (
        candidates_df.filter(f"seat = {k + 1}")
        .select("id", *location_cols)
        .join(summary_df.drop("value"), "id")
    )
    dense_locations_df = materialize(
        last_candidates_df.withColumnRenamed("id", "last_seated")
    )
    overflow_df = lookup_join(
        points_df, dense_locations_df, location_cols, "inner"
    ).filter("id > last_seated")
    return summary_df.unionByName(overflow_df.select(*summary_df.columns).distinct())


def _with_search_radius(
    points_df: DataFrame, by: Sequence[str], k: int, radius: int
) -> DataFrame:
    """Add ``reach``, a squared search radius that covers all neighbours, and the matching grid ``level``."""
    z_order_df = points_df.withColumn(
        "z", F.expr(z_order(f"y + {2**30}", f"x + {2**30}"))
    )
    # Range-partitioning the Z-order curve is safe: it only loosens the bounds at partition boundaries.
    partitioned_df = z_order_df.repartitionByRange(*by, "z").withColumn(
        "stretch", spark_partition_id()
    )
    window = window_clause(["stretch", *by], "z")
    shifts = [(func, offset) for func in ("lag", "lead") for offset in range(1, k + 1)]
    delta_exprs = [
        f"{func}({axis}, {offset}) {window} - {axis} AS {axis}_{func}{offset}"
        for func, offset in shifts
        for axis in "yx"
    ]
    distance_exprs = [
        f"least({_squared_distance(f'y_{func}{offset}', f'x_{func}{offset}')}, {radius**2}L)"
        for func, offset in shifts
    ]
    return (
        partitioned_df.selectExpr("*", *delta_exprs)
        .selectExpr(
            *points_df.columns,
            f"sort_array(array({', '.join(distance_exprs)}))[{k - 1}] AS reach",
        )
        .withColumn("level", F.expr("2 * int(ceil(log2(greatest(reach, 1)) / 4))"))
    )


def _pairs_within_radius(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    levels = points_df.selectExpr("collect_set(level)").collect()[0][0] or [0]
    cell_range_template = "sequence(shiftright({0} - ceil(sqrt(reach)), level), shiftright({0} + ceil(sqrt(reach)), level))"
    probes_df = (
        points_df.selectExpr(
            "*", f"explode({cell_range_template.format('y')}) AS cell_y"
        )
        .selectExpr("*", f"explode({cell_range_template.format('x')}) AS cell_x")
        .selectExpr(
            *by,
            "id",
            "y",
            "x",
            "reach",
            "level",
            f"{cell_key('cell_y', 'cell_x')} AS cell",
        )
    )
    indexed_df = points_df.selectExpr(
        *by,
        *[f"{name} AS other_{name}" for name in ("id", "value", "y", "x")],
        f"explode(array({', '.join(map(str, levels))})) AS level",
    ).withColumn(
        "cell",
        F.expr(cell_key("shiftright(other_y, level)", "shiftright(other_x, level)")),
    )
    # Salt the join to handle skew: each cell has few probes, but a coarse cell may contain a whole city's points.
    return (
        salted_join(indexed_df, probes_df, ["cell", "level", *by], "inner")
        .withColumn("distance", F.expr(_squared_distance("other_y - y", "other_x - x")))
        .filter("distance <= reach")
        .selectExpr(
            "id",
            "other_id",
            "other_value",
            "IF(id = other_id, -1, distance) AS distance",
        )
    )


def _squared_distance(dy: str, dx: str) -> str:
    return f"bigint({dy}) * ({dy}) + bigint({dx}) * ({dx})"
