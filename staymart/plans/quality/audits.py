"""Audits for data that satisfies every constraint but may still be incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.functions.numbers import nan_to_null
from staymart.functions.text import normalize_name
from staymart.model import COST_INDICATORS, HAPPINESS_INDICATORS, INDICATORS
from staymart.operators.joins import LookupTable, union_by_name
from staymart.operators.nearest_place import PlaceTree
from staymart.operators.quantiles import describe_doubles
from staymart.operators.ranking import window_clause
from staymart.plans.cleaning.listings import with_day_type
from staymart.sources.storage import materialize


def summarize_geocoding_by_file(geocoded: DataFrame) -> DataFrame:
    """Summarize each source file's listings by city and country. A file is expected to cover a single market."""
    # Unpivot each listing into a city row and a country row, so that one aggregation counts both.
    unpivoted = geocoded.selectExpr(
        "source_path",
        "place_id",
        "stack(2, true, country, false, city) AS (is_country, name)",
    )
    counts = unpivoted.groupBy("source_path", "is_country", "name").agg(
        *named_exprs(n="count(*)", unplaced="count_if(place_id IS NULL)")
    )
    country_listing_count = "IF(is_country AND name IS NOT NULL, n, 0)"
    return counts.groupBy("source_path").agg(
        *named_exprs(
            listing_count="sum(IF(is_country, n, 0))",
            unplaced_count="sum(IF(is_country, unplaced, 0))",
            city_count="count(IF(is_country, NULL, name))",
            country_count="count(IF(is_country, name, NULL))",
            main_country=f"min(IF({country_listing_count} > 0, struct(-n, name), NULL)).name",
            foreign_count=f"sum({country_listing_count}) - max({country_listing_count})",
        )
    )


def find_misplaced_listings(
    listings: DataFrame, places: DataFrame, max_degrees: float
) -> DataFrame:
    """Find listings more than ``max_degrees`` from the nearest place and classify the likely cause.

    Geocoding assigns these listings a place regardless of the distance.
    """
    tree = PlaceTree(places)
    place_lookup = LookupTable(
        places.selectExpr("place_id", "lat AS place_lat", "lng AS place_lng")
    )

    def with_distance(points: DataFrame, output_col: str) -> DataFrame:
        matched = place_lookup.join(tree.nearest(points), ["place_id"], "inner")
        return matched.selectExpr(
            *points.columns, f"hypot(lat - place_lat, lng - place_lng) AS {output_col}"
        )

    outliers = materialize(
        with_distance(listings.select("row_id", "lat", "lng"), "distance").filter(
            f"distance > {max_degrees}"
        )
    )
    swapped = with_distance(
        outliers.selectExpr("row_id", "lng AS lat", "lat AS lng", "distance"),
        "if_swapped",
    )
    cause_expr = f"CASE WHEN lat = 0 AND lng = 0 THEN 'zero' WHEN if_swapped <= {max_degrees} THEN 'swapped' ELSE 'remote' END"
    return swapped.selectExpr(
        "row_id",
        "lng AS lat",
        "lat AS lng",
        "distance",
        f"{cause_expr} AS likely_cause",
    )


def find_suspect_day_types(listings: DataFrame) -> DataFrame:
    """Find source files whose assigned day type differs from a case-insensitive match on the file name."""
    file_name = "lower(substring_index(source_path, '/', -1))"
    file_counts = listings.groupBy("source_path").agg(
        *named_exprs(listing_count="count(*)")
    )
    return (
        with_day_type(file_counts, "source_path")
        .selectExpr(
            "*", f"regexp_substr({file_name}, 'weekday|weekend') AS named_day_type"
        )
        .filter("day_type IS DISTINCT FROM named_day_type")
    )


def detect_indicator_changes(valid_rows: DataFrame) -> DataFrame:
    """Find batches in which the mode of a country's indicator differs from the previous batch.

    The mode excludes nulls, and ties resolve to the smallest value. Insert-only loads ignore all of these changes.
    """
    keys = ["country", "indicator_name"]
    version_counts = (
        valid_rows.dropna(subset="country")
        .groupBy("country", "batch_no", *INDICATORS)
        .agg(*named_exprs(n="count(*)"))
    )
    return (
        version_counts.unpivot(
            ["country", "batch_no", "n"], list(INDICATORS), "indicator_name", "value"
        )
        .dropna()
        .groupBy(*keys, "batch_no", "value")
        .agg(*named_exprs(n="sum(n)"))
        .groupBy(*keys, "batch_no")
        .agg(*named_exprs(new_value="min(struct(-n, value)).value"))
        .selectExpr(
            *keys,
            "batch_no",
            f"lag(new_value) {window_clause(keys, 'batch_no')} AS old_value",
            "new_value",
        )
        .filter("old_value != new_value")
    )


def find_city_spelling_variants(listings: DataFrame) -> DataFrame:
    """Find cities with spellings that differ only in case or trailing spaces, and report the most frequent one."""
    spelling_counts = (
        listings.dropna(subset=["city", "country"])
        .groupBy("city", "country")
        .agg(*named_exprs(n="count(*)"))
    )
    most_frequent = "min(struct(-n, city, country))"
    return (
        spelling_counts.groupBy(
            *named_exprs(
                folded_city=normalize_name("city"),
                folded_country=normalize_name("country"),
            )
        )
        .agg(
            *named_exprs(
                spelling_count="count(*)",
                listing_count="sum(n)",
                main_city=f"{most_frequent}.city",
                main_country=f"{most_frequent}.country",
                stray_count="sum(n) - max(n)",
            )
        )
        .filter("spelling_count > 1")
    )


def compare_scraped_to_published(
    page_values: DataFrame, cost: DataFrame, happiness: DataFrame
) -> DataFrame:
    """Compare the min, median and max scraped values with the published value, per country and indicator."""
    keys = ["country", "indicator_name"]
    scraped_stats = describe_doubles(
        materialize(page_values.select(*keys, "value")),
        keys,
        "value",
        {"median_value": 0.5},
    )
    published_values = union_by_name(
        ranking.unpivot(
            named_exprs(country="lower(country)"),
            list(indicators),
            "indicator_name",
            "value",
        )
        for ranking, indicators in (
            (cost, COST_INDICATORS),
            (happiness, HAPPINESS_INDICATORS),
        )
    )
    published_means = published_values.groupBy(*keys).agg(
        *named_exprs(published_value=f"avg({nan_to_null('value')})")
    )
    return scraped_stats.join(published_means, keys, "left").selectExpr(
        *keys,
        "value_count AS page_count",
        "min_value",
        "median_value",
        "max_value",
        "published_value",
    )
