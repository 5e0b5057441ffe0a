"""Reports that compare listing prices with country indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from staymart.functions import named_exprs
from staymart.functions.numbers import rounded_ratio
from staymart.model import INDICATORS
from staymart.operators.profiling import aggregate_per_column
from staymart.operators.ranking import running_totals
from staymart.plans.reports.standard import PRICE_SUMS, Facts
from staymart.plans.warehouse.schema import CITY
from staymart.sources.storage import checkpoint


def compute_indicator_correlations(facts: Facts) -> DataFrame:
    """Compute each indicator's Pearson correlation with the mean price per country, weighting countries equally."""
    totals = facts.totals_with_indicators(["country"], **PRICE_SUMS)
    mean_prices = totals.selectExpr(
        *INDICATORS, "double(total_price / listing_count) AS price"
    )
    paired_price = "IF({0} IS NULL, NULL, price)"
    has_variance = (
        f"min({{0}}) < max({{0}}) AND min({paired_price}) < max({paired_price})"
    )
    correlation_expr = f"try_divide(covar_pop({{0}}, price), stddev_pop({{0}}) * stddev_pop({paired_price}))"
    agg_exprs = {
        "country_count": "count({0})",
        "price_correlation": f"IF({has_variance}, {correlation_expr}, NULL)",
    }
    correlations = aggregate_per_column(mean_prices, list(INDICATORS), agg_exprs)
    return correlations.withColumnRenamed("column_name", "indicator_name")


def compute_cost_adjusted_prices(facts: Facts) -> DataFrame:
    """Normalize each city's mean price to a cost of living index of 100 and rank the cities, cheapest first."""
    cost_index = "IF(cost_of_living_index > 0, cost_of_living_index, NULL)"
    adjusted_price = rounded_ratio(
        "100 * total_price", f"listing_count * {cost_index}", DecimalType(16, 2)
    )
    totals = facts.totals_with_indicators(CITY.labels, **PRICE_SUMS)
    city_prices = checkpoint(
        totals.selectExpr(
            *CITY.labels, "listing_count", f"{adjusted_price} AS adjusted_price"
        )
    )
    price_counts = (
        city_prices.filter("adjusted_price IS NOT NULL")
        .groupBy("adjusted_price")
        .agg(*named_exprs(n="count(*)"))
    )
    cumulative_counts = running_totals(price_counts, [], "adjusted_price", ["n"])
    return city_prices.join(cumulative_counts, "adjusted_price", "left").selectExpr(
        *city_prices.columns, "int(n_before + 1) AS price_rank"
    )
