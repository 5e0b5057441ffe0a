"""Connected-component labelling of grid cells.

Cells are first merged within square tiles, then across tile boundaries using progressively larger tiles. For each
tile, a task processes only the edges that fit in no smaller tile, so their number is bounded by the tile's
geometry. The number of passes depends on the size of the grid, not on the diameter of the components.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from staymart.functions import named_exprs
from staymart.functions.grid import cell_key, cell_x, cell_y
from staymart.operators.joins import LookupTable
from staymart.sources.storage import checkpoint

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Log2 of the tile side length at each level. The largest tile covers the entire 32-bit coordinate space.
_TILE_BITS = (9, 13, 16, 19, 22, 25, 28, 32)
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_areas(cells: DataFrame, y_col: str, x_col: str) -> DataFrame:
    """Add ``area_y`` and ``area_x``, the smallest cell in each cell's 8-connected component. Cells must be distinct."""
    labelled = checkpoint(cells.withColumn("area", expr(cell_key(y_col, x_col))))
    edges = checkpoint(_adjacency_edges(labelled, y_col, x_col))
    for bits in sorted(edges.selectExpr("collect_set(bits)").collect()[0][0]):
        edges_by_tile = edges.where(f"bits = {bits}").groupBy("tile")
        label_mapping = LookupTable(
            checkpoint(
                edges_by_tile.applyInPandas(_merge_areas, "old bigint, new bigint")
            )
        )
        labelled = _relabel(labelled, "area", label_mapping)
        edges = _relabel(
            _relabel(edges.where(f"bits > {bits}"), "area", label_mapping),
            "other",
            label_mapping,
        ).distinct()
    return labelled.select(
        *cells.columns, *named_exprs(area_y=cell_y("area"), area_x=cell_x("area"))
    )


def _adjacency_edges(cells: DataFrame, y_col: str, x_col: str) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the smallest tile that contains both."""
    neighbour_offsets = ", ".join(
        f"struct({dy}L AS dy, {dx}L AS dx)" for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    )
    unsigned_y = f"({y_col} + {2**31})"
    unsigned_x = f"({x_col} + {2**31})"
    differing_bits = (
        f"({unsigned_y} ^ ({unsigned_y} + dy)) | ({unsigned_x} ^ ({unsigned_x} + dx))"
    )
    tile_bits_cases = " ".join(
        f"WHEN shiftright({differing_bits}, {bits}) = 0 THEN {bits}"
        for bits in _TILE_BITS
    )
    tile = f"struct(shiftright({unsigned_y}, bits) AS y, shiftright({unsigned_x}, bits) AS x)"
    return (
        cells.selectExpr("area", y_col, x_col, f"inline(array({neighbour_offsets}))")
        .select(
            "*",
            *named_exprs(
                other=cell_key(f"{y_col} + dy", f"{x_col} + dx"),
                bits=f"CASE {tile_bits_cases} END",
            ),
        )
        .join(cells.selectExpr("area AS other"), "other", "left_semi")
        .selectExpr("area", "other", "bits", f"xxhash64({tile}) AS tile")
    )


def _relabel(df: DataFrame, column: str, label_mapping: LookupTable) -> DataFrame:
    joined = label_mapping.join(df.withColumn("old", col(column)), ["old"])
    return joined.withColumn(column, coalesce("new", "old")).drop("old", "new")


def _merge_areas(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges and map each merged area to the smallest label in its component."""
    parent: dict[int, int] = {}

    def find_root(area: int) -> int:
        while (parent_area := parent.get(area, area)) != area:
            parent[area] = parent.get(parent_area, parent_area)
            area = parent[area]
        return area

    for area, neighbour in zip(links["area"].tolist(), links["other"].tolist()):
        min_root, max_root = sorted((find_root(area), find_root(neighbour)))
        if min_root != max_root:
            parent[max_root] = min_root
    return pd.DataFrame(
        [(area, find_root(area)) for area in parent],
        columns=["old", "new"],
        dtype="int64",
    )
