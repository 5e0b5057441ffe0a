"""An exact nearest-place join that doesn't shuffle the points.

Places are indexed in a bounding-box tree with up to 64 children per node. Points are aggregated into grid
cells, and each cell traverses the tree with one equi-join per level, pruning nodes that cannot contain the
nearest place of any of its points (Roussopoulos, Kelley and Vincent, 1995). This typically leaves one or two
candidates per cell, from which each point selects the nearest.

Distance is squared Euclidean in degrees, with no longitude wraparound or maximum distance; ties go to the lowest
``place_id``. The bounds use the same floating-point operations as the distance, so pruning needs no tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from staymart.functions import named_exprs
from staymart.functions.grid import cell_key, z_order
from staymart.operators.joins import LookupTable, lookup_join, row_size_expr
from staymart.operators.parallel import shuffle_partitions
from staymart.operators.ranking import window_clause
from staymart.sources.storage import Folder, checkpoint
from staymart.sources.tables import Table

CELLS_PER_DEGREE = 64
MAX_CANDIDATES = 32

_MAX_TREE_DEPTH = 10
_MAX_PLACES_PER_LEAF = 64
_ROOT_NODE = 1
_BOXES_PER_TASK = 1_000
_HAS_COORDINATES = (
    "lat IS NOT NULL AND lng IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)"
)
_BOUNDING_BOX_AGGS = {
    "south": "min(lat)",
    "north": "max(lat)",
    "west": "min(lng)",
    "east": "max(lng)",
}


class PlaceTree:
    """A spatial index over places with ``place_id``, ``lat`` and ``lng``, built once and reused across joins.

    If ``kept_in`` is given, the index is persisted in that folder for later runs. It is rebuilt when a place is
    added, moved or removed.
    """

    def __init__(self, places: DataFrame, kept_in: Folder | None = None):
        nodes_df = (
            _load_or_build_nodes(places, Table(kept_in))
            if kept_in
            else checkpoint(_build_nodes(places))
        )
        self._levels, size_bytes = nodes_df.selectExpr(
            "nvl(max(level), 1)", f"nvl(sum({row_size_expr(nodes_df)}), 0)"
        ).collect()[0]
        self._children = LookupTable(nodes_df.drop("level"), size_bytes)

    def nearest(self, points_df: DataFrame) -> DataFrame:
        """Add the ``place_id`` nearest to each row's ``lat`` and ``lng``; null if either is missing.

        ``points_df`` is scanned twice, the first time for its coordinates only.
        """
        y, x = (
            f"floor({_clamp_degrees(axis, 10**6)} * {CELLS_PER_DEGREE})"
            for axis in ("lat", "lng")
        )
        keyed_df = points_df.withColumn(
            "_cell", F.expr(f"IF({_HAS_COORDINATES}, {cell_key(y, x)}, NULL)")
        )
        cells_df = checkpoint(
            keyed_df.filter(_HAS_COORDINATES)
            .groupBy("_cell")
            .agg(*named_exprs(**_BOUNDING_BOX_AGGS))
        )
        cell_count = cells_df.count()
        candidates_df = checkpoint(self._shortlists(cells_df, cell_count))
        covered_cell_count, size_bytes = candidates_df.selectExpr(
            "count(*)", f"sum({row_size_expr(candidates_df)})"
        ).collect()[0]

        distance_expr = f"{_squared('lat - place.lat')} + {_squared('lng - place.lng')}"
        nearest_id_expr = f"array_min(transform(_shortlist, place -> struct({distance_expr}, place.id AS id))).id"
        matched_df = (
            LookupTable(candidates_df, size_bytes)
            .join(keyed_df, ["_cell"])
            .withColumn(
                "place_id",
                F.expr(
                    f"IF(size(_shortlist) = 1, _shortlist[0].id, {nearest_id_expr})"
                ),
            )
        )
        if covered_cell_count < cell_count:
            matched_df = self._place_one_by_one(matched_df)
        return matched_df.select(*points_df.columns, "place_id")

    def _shortlists(self, cells_df: DataFrame, cell_count: int) -> DataFrame:
        """Return each cell's candidate places as an array, omitting cells with too many candidates."""
        return (
            self._descend(
                cells_df,
                ["_cell"],
                cell_count,
                most_children=MAX_CANDIDATES * _MAX_PLACES_PER_LEAF,
            )
            .withColumn("candidates", F.expr(f"count(*) {window_clause(['_cell'])}"))
            .filter(f"candidates <= {MAX_CANDIDATES}")
            .groupBy("_cell")
            .agg(
                *named_exprs(
                    _shortlist="collect_list(struct(node AS id, south AS lat, west AS lng))"
                )
            )
        )

    def _place_one_by_one(self, matched_df: DataFrame) -> DataFrame:
        """Fall back to one tree search per distinct point for cells without a candidate list."""
        unmatched_df = checkpoint(
            matched_df.filter(f"{_HAS_COORDINATES} AND _shortlist IS NULL")
            .select("lat", "lng")
            .distinct()
        )
        boxes_df = unmatched_df.select(
            "*", *named_exprs(south="lat", north="lat", west="lng", east="lng")
        )
        candidates_df = self._descend(boxes_df, ["lat", "lng"], unmatched_df.count())
        nearest_df = checkpoint(
            candidates_df.groupBy("lat", "lng").agg(*named_exprs(_found="min(node)"))
        )
        return lookup_join(matched_df, nearest_df, ["lat", "lng"]).withColumn(
            "place_id", coalesce("place_id", "_found")
        )

    def _descend(
        self,
        boxes_df: DataFrame,
        key_cols: Sequence[str],
        box_count: int,
        most_children: int | None = None,
    ) -> DataFrame:
        """Return one row per query box and place (``node``) that may be the nearest to a point in that box."""
        # Partition by row count: each box fans out to about a hundred rows, which byte-based sizing would miss.
        num_partitions = min(
            1 + box_count // _BOXES_PER_TASK, shuffle_partitions(boxes_df.sparkSession)
        )
        candidates_df = boxes_df.repartition(num_partitions, *key_cols).selectExpr(
            *key_cols,
            *[f"{side} AS own_{side}" for side in _BOUNDING_BOX_AGGS],
            f"{_ROOT_NODE}L AS node",
        )
        for _ in range(self._levels):
            parents_df = candidates_df.selectExpr(
                *key_cols,
                *[f"own_{side}" for side in _BOUNDING_BOX_AGGS],
                "node AS parent",
            )
            candidates_df = (
                self._children.join(parents_df, ["parent"], "inner")
                .selectExpr(
                    "*",
                    f"min({_nearest_distance_upper_bound()}) {window_clause(key_cols)} AS reach",
                    f"count(*) {window_clause(key_cols)} AS children",
                )
                .filter(
                    f"{_min_box_distance()} <= reach"
                    + (f" AND children <= {most_children}" if most_children else "")
                )
            )
        return candidates_df


def _build_nodes(places: DataFrame) -> DataFrame:
    """Build the tree nodes, each with its ``parent`` and bounding box. The last ``level`` holds the places."""
    # A node ID is a prefix of its places' Z-order codes; the leading bit keeps IDs unique across levels.
    y, x = (
        f"floor(({_clamp_degrees(axis, 180)} + 256) * {2**21})"
        for axis in ("lat", "lng")
    )
    locations_df = (
        places.filter(_HAS_COORDINATES)
        .groupBy("lat", "lng")
        .agg(*named_exprs(place_id="min(place_id)"))
    )
    locations_df = checkpoint(
        locations_df.withColumn(
            "code", F.expr(f"{_ROOT_NODE << 6 * _MAX_TREE_DEPTH} + {z_order(y, x)}")
        )
    )
    depth = _choose_depth(locations_df)
    boxes_df = (
        _expand_to_levels(locations_df, depth)
        .groupBy("level", "node")
        .agg(*named_exprs(parent="shiftright(node, 6)", **_BOUNDING_BOX_AGGS))
    )
    leaves_df = locations_df.select(
        *named_exprs(
            level=str(depth + 1),
            node="place_id",
            parent=f"shiftright(code, {6 * (_MAX_TREE_DEPTH - depth)})",
        ),
        *named_exprs(south="lat", north="lat", west="lng", east="lng"),
    )
    return boxes_df.unionByName(leaves_df)


def _load_or_build_nodes(places: DataFrame, table: Table) -> DataFrame:
    """Read the nodes from ``table``, rebuilding it first if it is missing or its checksum doesn't match ``places``."""
    checksum_expr = "nvl(sum(CAST(xxhash64(place_id, lat, lng) AS decimal(28,0))), 0)"
    marker = f"places_{places.filter(_HAS_COORDINATES).selectExpr(checksum_expr).collect()[0][0]}"
    if not (table.exists() and table.is_marked(marker)):
        table.replace(_build_nodes(places), marker)
    return table.read()


def _choose_depth(locations_df: DataFrame) -> int:
    """Return the first level at which no node exceeds ``_MAX_PLACES_PER_LEAF``, capped at ``_MAX_TREE_DEPTH``."""
    counts_df = (
        _expand_to_levels(locations_df, _MAX_TREE_DEPTH - 1)
        .groupBy("level", "node")
        .count()
    )
    return (
        counts_df.filter(f"count > {_MAX_PLACES_PER_LEAF}")
        .selectExpr("coalesce(max(level), 0) + 1")
        .collect()[0][0]
    )


def _expand_to_levels(locations_df: DataFrame, depth: int) -> DataFrame:
    levels_df = locations_df.selectExpr("*", f"explode(sequence(1, {depth})) AS level")
    return levels_df.withColumn(
        "node", F.expr(f"shiftright(code, 6 * ({_MAX_TREE_DEPTH} - level))")
    )


def _min_box_distance() -> str:
    """Return SQL for the minimum squared distance between the query box and a node's bounding box."""
    lat = _squared("greatest(south - own_north, own_south - north, 0D)")
    lng = _squared("greatest(west - own_east, own_west - east, 0D)")
    return f"{lat} + {lng}"


def _nearest_distance_upper_bound() -> str:
    """Return SQL for an upper bound on the squared distance from any point in the query box to its nearest place.

    The bound holds because every edge of a node's bounding box touches a place.
    """
    south, north = (
        _squared(f"greatest(own_north - {edge}, {edge} - own_south)")
        for edge in ("south", "north")
    )
    west, east = (
        _squared(f"greatest(own_east - {edge}, {edge} - own_west)")
        for edge in ("west", "east")
    )
    return (
        f"least(least({south}, {north}) + greatest({west}, {east}),"
        f" greatest({south}, {north}) + least({west}, {east}))"
    )


def _squared(expr: str) -> str:
    return f"({expr}) * ({expr})"


def _clamp_degrees(degrees: str, limit: int) -> str:
    """Clamp out-of-range coordinates to the outermost cells. Boxes keep the original values, so results stay exact."""
    return f"least(greatest({degrees}, -{limit}D), {limit}D)"
