"""Reverse geocoding of coordinates to city and country."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.model import INDICATORS
from staymart.operators.joins import LookupTable
from staymart.operators.nearest_place import PlaceTree
from staymart.operators.parallel import run_concurrently
from staymart.plans.cleaning.listings import with_day_type
from staymart.sources.storage import Folder


class Geocoder:
    """A reverse geocoder built once from a gazetteer and country names, and reused across listing tables.

    If ``tree_dir`` is given, the spatial index is persisted in that folder between runs.
    """

    def __init__(
        self, places: DataFrame, country_codes: DataFrame, tree_dir: str | None = None
    ):
        spark = places.sparkSession
        tree_folder = Folder(spark, tree_dir) if tree_dir else None
        countries_df = country_codes.selectExpr(
            "alpha_2 AS cc", "country_name AS country"
        )
        names_df = places.selectExpr("place_id", "place_name AS city", "cc").join(
            countries_df, "cc", "left"
        )
        self._tree, self._names = run_concurrently(
            spark, lambda: PlaceTree(places, tree_folder), lambda: LookupTable(names_df)
        )

    def geocode(self, listings_df: DataFrame) -> DataFrame:
        """Add the nearest place's ``place_id``, ``city``, ``cc`` and ``country``; null if coordinates are missing."""
        geocoded_df = self._names.join(self._tree.nearest(listings_df), ["place_id"])
        return geocoded_df.select(
            *listings_df.columns, "place_id", "city", "cc", "country"
        )


def enrich(
    raw_listings_df: DataFrame, geocoder: Geocoder, indicators: LookupTable
) -> DataFrame:
    """Return each raw listing's ``row_id`` with its day type, city, country and any available country indicators."""
    geocoded_df = geocoder.geocode(
        with_day_type(raw_listings_df, "source_path").select(
            "row_id", "day_type", "lat", "lng"
        )
    )
    return indicators.join(geocoded_df, ["country"]).select(
        "row_id", "day_type", "city", "country", *INDICATORS
    )


def find_unmapped_country_codes(geocoded_df: DataFrame) -> DataFrame:
    """Return the listing count for each matched country code that has no country name."""
    unmapped_df = geocoded_df.filter("cc IS NOT NULL AND country IS NULL")
    return unmapped_df.groupBy("cc").agg(*named_exprs(listing_count="count(*)"))
