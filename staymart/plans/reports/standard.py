"""The seven standard reports.

They use only additive aggregates, so the same code runs against a stored warehouse or directly against staged
rows, and partial aggregation reduces each group to at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import DecimalType

from staymart.functions import named_exprs, sum_exprs
from staymart.functions.numbers import rounded_ratio
from staymart.model import INDICATORS, MEASURE_TYPES, PRICE_TYPE
from staymart.operators.joins import cross_join_single_rows
from staymart.plans.reports import moments
from staymart.plans.warehouse import staging
from staymart.plans.warehouse.schema import (
    CITY,
    COUNTRY,
    DAY_TYPE,
    FACT_TABLE,
    HOST,
    ROOM_TYPE,
)
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import checkpoint

PRICE_SUMS = {"listing_count": "1", "total_price": "price"}
AVG_PRICE = rounded_ratio("total_price", "listing_count", PRICE_TYPE)
PRICE_PER_GUEST = DecimalType(12, 2)


class Facts(Protocol):
    """A source of aggregated facts for reports: a :class:`Warehouse` or :class:`StagedFactSource`."""

    def totals(self, by: Sequence[str], **sums: str) -> DataFrame:
        """Sum the given expressions over the facts, grouped by the label columns in ``by``."""

    def totals_with_indicators(self, by: Sequence[str], **sums: str) -> DataFrame:
        """Return :meth:`totals` joined with the country indicators. ``by`` must include the country."""


@dataclass(frozen=True)
class StagedFactSource:
    """Aggregates ``staged`` directly, giving the same results as a warehouse loaded from it."""

    staged: DataFrame

    def totals(self, by: Sequence[str], **sums: str) -> DataFrame:
        return (
            staging.select_loadable_facts(self.staged)
            .groupBy(*by)
            .agg(*sum_exprs(sums))
        )

    def totals_with_indicators(self, by: Sequence[str], **sums: str) -> DataFrame:
        # Use one scan for both: indicators come from all valid rows, while only loadable rows are summed.
        valid_df = staging.select_valid_rows(self.staged).withColumn(
            "loadable", expr(f"NOT {staging.HAS_NULL_LABEL}")
        )
        pre_agg_df = checkpoint(
            valid_df.groupBy(*by, *INDICATORS, "batch_no", "loadable").agg(
                *named_exprs(stage_id="min(stage_id)"), *sum_exprs(sums)
            )
        )
        totals_df = (
            pre_agg_df.filter("loadable").groupBy(*by).agg(*sum_exprs(list(sums)))
        )
        return totals_df.join(staging.get_earliest_indicators(pre_agg_df), "country")


def price_by_city_day_type(facts: Facts) -> DataFrame:
    """Return the average price per city name and day type, highest first.

    Cities with the same name in different countries are grouped together.
    """
    return _average_prices(facts, ["city", "day_type"])


def price_by_room_type(facts: Facts) -> DataFrame:
    """Return the average price per room type name, highest first."""
    return _average_prices(facts, ["room_type"])


def superhost_comparison(facts: Facts) -> DataFrame:
    """Return the average price and average rating for superhosts and for other hosts."""
    rating_col = "guest_satisfaction_overall"
    totals_df = facts.totals(
        ["host_is_superhost"],
        **PRICE_SUMS,
        points=rating_col,
        rated=f"int({rating_col} IS NOT NULL)",
    )
    avg_exprs = named_exprs(
        avg_price=AVG_PRICE,
        avg_satisfaction=rounded_ratio("points", "rated", MEASURE_TYPES[rating_col]),
    )
    return totals_df.select("host_is_superhost", *avg_exprs, "listing_count")


def country_price_vs_indicators(facts: Facts) -> DataFrame:
    """Return each country's cost of living, happiness, GDP and average price, highest price first."""
    country_cols = [
        "country",
        "cost_of_living_index",
        "happiness_score",
        "gdp_per_capita",
    ]
    return (
        facts.totals_with_indicators(["country"], **PRICE_SUMS)
        .selectExpr(*country_cols, f"{AVG_PRICE} AS avg_listing_price", "listing_count")
        .orderBy(desc("avg_listing_price"), "country")
    )


def price_per_guest_by_city(facts: Facts) -> DataFrame:
    """Return the mean of the listings' prices per guest for each city name, highest first."""
    # Dividing these two decimal types gives a result with scale 7.
    totals_df = facts.totals(
        ["city"],
        ratios="try_divide(price, person_capacity)",
        n="int(person_capacity != 0)",
    )
    averages_df = totals_df.select(
        "city",
        *named_exprs(avg_price_per_guest=rounded_ratio("ratios", "n", PRICE_PER_GUEST)),
    )
    return averages_df.orderBy(desc("avg_price_per_guest"), "city")


def distance_price_correlation(facts: Facts) -> DataFrame:
    """Return the correlation between price and distance from the centre per city, most negative first."""
    return moments.compute_pearson_correlations(
        facts.totals(CITY.labels, **moments.MOMENT_SUMS)
    )


def warehouse_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of the six warehouse tables as a single row."""
    tables = {
        "country_count": COUNTRY.name,
        "city_count": CITY.name,
        "room_type_count": ROOM_TYPE.name,
        "host_profile_count": HOST.name,
        "day_type_count": DAY_TYPE.name,
        "fact_row_count": FACT_TABLE,
    }
    return cross_join_single_rows(
        *[
            warehouse.read(table).selectExpr(f"count(*) AS {alias}")
            for alias, table in tables.items()
        ]
    )


# Maps each report function to its primary measure column.
REPORTS = {
    price_by_city_day_type: "avg_price",
    price_by_room_type: "avg_price",
    superhost_comparison: "avg_price",
    country_price_vs_indicators: "avg_listing_price",
    price_per_guest_by_city: "avg_price_per_guest",
    distance_price_correlation: "dist_price_correlation",
    warehouse_row_counts: "fact_row_count",
}


def _average_prices(facts: Facts, by: Sequence[str]) -> DataFrame:
    averages_df = facts.totals(by, **PRICE_SUMS).selectExpr(
        *by, f"{AVG_PRICE} AS avg_price", "listing_count"
    )
    return averages_df.orderBy(desc("avg_price"), *by)
