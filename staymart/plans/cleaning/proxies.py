"""Use neighbouring countries as proxies for enclaves, which are missing from the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from staymart.functions import named_exprs
from staymart.model import INDICATORS, to_ddl
from staymart.operators.joins import lookup_join
from staymart.plans.rankings.extraction import merge_page_indicators
from staymart.sources.storage import checkpoint
from staymart.sources.tables import from_records

_PROXY_COLUMNS = {"country": "string", "donor_country": "string"} | dict.fromkeys(
    INDICATORS, "double"
)


def donor_values(
    listings: DataFrame, proxies: DataFrame, pages: DataFrame
) -> DataFrame:
    """Extract proxy country indicators for each enclave with listings. Skips reading ``pages`` if there are none."""
    country_mapping = proxies.selectExpr("target_country AS country", "donor_country")
    required_proxies = checkpoint(
        country_mapping.join(
            listings.select("country").distinct(), "country", "left_semi"
        )
    )
    if required_proxies.isEmpty():
        return from_records(listings.sparkSession, [], to_ddl(_PROXY_COLUMNS))
    proxy_countries = required_proxies.selectExpr("lower(donor_country) AS country")
    scraped = merge_page_indicators(pages, proxy_countries).withColumnRenamed(
        "country", "on_page"
    )
    return required_proxies.join(
        scraped, expr("lower(donor_country) = on_page"), "left"
    ).select(*_PROXY_COLUMNS)


def backfill_indicators(listings: DataFrame, proxy_indicators: DataFrame) -> DataFrame:
    """Fill null indicators of enclave listings from :func:`donor_values`, leaving other values unchanged."""
    indicator_cols = [name for name in INDICATORS if name in listings.columns]
    fill_values = proxy_indicators.selectExpr(
        "country", *[f"{name} AS donated_{name}" for name in indicator_cols]
    )
    return lookup_join(listings, fill_values, ["country"]).selectExpr(
        *[
            (
                f"coalesce({name}, donated_{name}) AS {name}"
                if name in indicator_cols
                else f"`{name}`"
            )
            for name in listings.columns
        ]
    )


def recode(listings: DataFrame, proxies: DataFrame) -> DataFrame:
    """Map enclave countries and cities to their proxies, non-transitively, and flag changed rows as ``recoded``."""
    country_mapping = proxies.selectExpr("target_country AS country", "donor_country")
    city_mapping = proxies.groupBy(*named_exprs(city="target_city")).agg(
        *named_exprs(donor_city="min(donor_city)")
    )
    joined = lookup_join(
        lookup_join(listings, country_mapping, ["country"]), city_mapping, ["city"]
    )
    column_updates = {
        "recoded": expr(
            "coalesce(donor_city != city OR donor_country != country, false)"
        ),
        "city": coalesce("donor_city", "city"),
        "country": coalesce("donor_country", "country"),
    }
    return joined.withColumns(column_updates).select(*listings.columns, "recoded")
