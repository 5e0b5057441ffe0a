"""Geospatial reports on listing locations and nearby prices. Each function takes facts with their dimension labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.operators.areas import label_areas
from staymart.operators.joins import lookup_join
from staymart.operators.neighbours import summarize_neighbours
from staymart.operators.quantiles import decimal_quantiles
from staymart.plans.warehouse.schema import CITY
from staymart.sources.storage import checkpoint

_UNITS_PER_DEGREE = 1_000_000


def aggregate_by_distance_band(facts_df: DataFrame) -> DataFrame:
    """Compute the count, mean price and exact median price per city and 1 km distance band from the centre."""
    group_cols = [*CITY.labels, "band_km"]
    banded_df = facts_df.selectExpr(
        *CITY.labels, "int(floor(dist)) AS band_km", "price"
    )
    agg_exprs = {
        "listing_count": "sum(n)",
        "avg_price": "double(sum(n * price)) / sum(n)",
    }
    band_stats_df = decimal_quantiles(
        banded_df, group_cols, "price", {"median_price": 0.5}, agg_exprs
    )
    return band_stats_df.selectExpr(*group_cols, *agg_exprs, "double(median_price)")


def find_comparables(facts_df: DataFrame, k: int, radius_degrees: float) -> DataFrame:
    """Summarize the ``k`` nearest neighbours of each listing that has coordinates.

    Neighbours must have the same room type and day type, and lie within ``radius_degrees``.
    """
    match_cols = ["room_type", "day_type"]
    points_df = facts_df.dropna(subset=["lat", "lng"]).select(
        *match_cols,
        *named_exprs(
            id="stage_id",
            y=f"int(lat * {_UNITS_PER_DEGREE})",
            x=f"int(lng * {_UNITS_PER_DEGREE})",
        ),
        *named_exprs(value="price"),
    )
    agg_exprs = {
        "comparable_count": "int(count(neighbour_id))",
        "nearest_stage_id": "min_by(neighbour_id, neighbour_rank)",
        "comparable_price": "try_divide(double(sum(neighbour_value)), count(neighbour_id))",
    }
    comparables_df = summarize_neighbours(
        points_df, match_cols, k, round(radius_degrees * _UNITS_PER_DEGREE), agg_exprs
    )
    return comparables_df.withColumnsRenamed({"id": "stage_id", "value": "price"})


def find_hotspots(
    facts_df: DataFrame, cells_per_degree: int, min_listings: int
) -> DataFrame:
    """Return the grid cells with at least ``min_listings`` facts, each labelled with its connected component."""
    cell_cols = named_exprs(
        cell_y=f"int(floor(lat * {cells_per_degree}))",
        cell_x=f"int(floor(lng * {cells_per_degree}))",
    )
    cell_counts_df = (
        facts_df.dropna(subset=["lat", "lng"])
        .groupBy(*cell_cols)
        .agg(*named_exprs(listing_count="count(*)"))
    )
    dense_cells_df = label_areas(
        cell_counts_df.filter(f"listing_count >= {min_listings}"), "cell_y", "cell_x"
    )
    hotspot_sizes_df = dense_cells_df.groupBy("area_y", "area_x").agg(
        *named_exprs(hotspot_listings="sum(listing_count)")
    )
    return lookup_join(
        dense_cells_df, checkpoint(hotspot_sizes_df), ["area_y", "area_x"]
    ).selectExpr(
        *cell_counts_df.columns,
        "area_y AS hotspot_y",
        "area_x AS hotspot_x",
        "hotspot_listings",
    )


def estimate_distinct_locations(facts_df: DataFrame) -> DataFrame:
    """Estimate distinct coordinates per country with HyperLogLog, plus a grand total row with a null country."""
    sketches_df = checkpoint(
        facts_df.dropna(subset=["lat", "lng"])
        .groupBy("country")
        .agg(
            *named_exprs(
                listing_count="count(*)",
                sketch="hll_sketch_agg(xxhash64(lat, lng), 14)",
            )
        )
    )
    grand_total_df = sketches_df.select(
        *named_exprs(
            country="string(NULL)",
            listing_count="coalesce(sum(listing_count), 0)",
            sketch="hll_union_agg(sketch)",
        )
    )
    return sketches_df.unionByName(grand_total_df).selectExpr(
        "country", "listing_count", "hll_sketch_estimate(sketch) AS location_estimate"
    )
