"""Merge the downloaded cost-of-living and happiness rankings into one table of country indicators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staymart.functions import literal, named_exprs
from staymart.model import COST_INDICATORS, FILE_HEADERS, HAPPINESS_INDICATORS
from staymart.operators.joins import union_by_name
from staymart.sources.csv_files import require_headers, parse_typed_records
from staymart.sources.landing import LandingZone
from staymart.sources.storage import checkpoint

COST_FILE = "cost_of_living.csv"
HAPPINESS_FILE = "happiness.csv"

# The columns selected from each file, mapped to their CSV headers.
COST_HEADERS = {"country": "Country"} | {
    name: FILE_HEADERS[name] for name in COST_INDICATORS
}
HAPPINESS_HEADERS = {
    "country": "Country",
    "happiness_score": "Happiness Score",
    "gdp_per_capita": "Economy (GDP per Capita)",
}


def read_indicators(
    landing_zone: LandingZone,
    cost_file: str = COST_FILE,
    happiness_file: str = HAPPINESS_FILE,
) -> DataFrame:
    """Read and merge the two ranking files. Raises if a file or a required header is missing."""
    files = checkpoint(
        landing_zone.read(col("file_path").isin(cost_file, happiness_file))
    )
    require_headers(
        files,
        {cost_file: COST_HEADERS.values(), happiness_file: HAPPINESS_HEADERS.values()},
    )
    return merge_indicators(
        _read_ranking(files, cost_file, COST_HEADERS),
        _read_ranking(files, happiness_file, HAPPINESS_HEADERS),
    )


def merge_indicators(cost: DataFrame, happiness: DataFrame) -> DataFrame:
    """Inner join the rankings on exact country name. Duplicate countries in either one produce multiple rows."""
    return cost.select("country", *COST_INDICATORS).join(
        happiness.select("country", *HAPPINESS_INDICATORS), "country"
    )


def countries_without_score(
    listing_counts: DataFrame, cost: DataFrame, happiness: DataFrame, proxies: DataFrame
) -> DataFrame:
    """Return the countries in ``listing_counts`` that have no happiness score after enrichment, one row each.

    Flag columns show which rankings contain the country and whether a proxy is available for backfilling.
    """
    combined = union_by_name(
        [
            listing_counts,
            cost.selectExpr("country", "country IS NOT NULL AS in_cost"),
            happiness.select(
                "country",
                *named_exprs(
                    in_happiness="country IS NOT NULL",
                    unscored="happiness_score IS NULL",
                ),
            ),
            proxies.selectExpr(
                "target_country AS country", "target_country IS NOT NULL AS has_proxy"
            ),
        ]
    )
    flags = {
        flag: f"count_if({flag}) > 0"
        for flag in ("in_cost", "in_happiness", "has_proxy", "unscored")
    }
    return (
        combined.groupBy("country")
        .agg(*named_exprs(listing_count="sum(listing_count)", **flags))
        .filter("listing_count > 0 AND (unscored OR NOT (in_cost AND in_happiness))")
        .drop("unscored")
    )


def suggest_country_names(
    listing_counts: DataFrame, rankings: Mapping[str, DataFrame]
) -> DataFrame:
    """Suggest the closest name, if any, for each country in ``listing_counts`` and each ranking missing it.

    Names are lowercased, trimmed and stripped of suffixes such as ", Republic of", then matched within a
    Levenshtein distance of 1. Matching names become equal after deleting at most one character from each, so
    candidates can be found with an equi-join on these deletion variants.
    """

    def with_deletion_variants(df: DataFrame, name_col: str) -> DataFrame:
        normalized_col = f"{name_col}_core"
        variants_expr = f"transform(sequence(1, length({normalized_col}) + 1), at -> overlay({normalized_col} PLACING '' FROM at FOR 1))"
        normalized = df.selectExpr(
            "*", f"lower(trim(split({name_col}, '[,(]')[0])) AS {normalized_col}"
        )
        return normalized.selectExpr(
            "*", f"explode(array_distinct({variants_expr})) AS variant"
        )

    ranked_countries = union_by_name(
        df.selectExpr(f"{literal(name)} AS ranking", "country")
        for name, df in rankings.items()
    )
    expected = listing_counts.dropna().selectExpr(
        "*", f"explode(array({', '.join(map(literal, rankings))})) AS ranking"
    )
    unmatched = with_deletion_variants(
        expected.join(ranked_countries, ["country", "ranking"], "left_anti"), "country"
    )
    candidates = with_deletion_variants(
        ranked_countries.distinct().withColumnRenamed("country", "offer"), "offer"
    )
    edit_distance = "levenshtein(country_core, offer_core)"
    return (
        unmatched.join(candidates, ["ranking", "variant"], "left")
        .groupBy("country", "ranking", "listing_count")
        .agg(
            *named_exprs(
                suggested_name=f"min(IF({edit_distance} <= 1, struct({edit_distance}, offer), NULL)).offer"
            )
        )
    )


def _read_ranking(files: DataFrame, path: str, headers: Mapping[str, str]) -> DataFrame:
    column_types = {
        name: "string" if name == "country" else "double" for name in headers
    }
    records = parse_typed_records(
        files.filter(files.file_path == path), column_types, headers
    )
    return records.filter("overlong_record IS NULL")
