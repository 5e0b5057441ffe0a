"""Detailed price analyses. Each function takes facts with their dimension labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions import named_exprs
from staymart.functions.numbers import rounded_ratio
from staymart.operators.joins import lookup_join
from staymart.operators.quantiles import decimal_quantiles
from staymart.operators.ranking import running_totals, top_k_distinct
from staymart.plans.reports.standard import PRICE_PER_GUEST
from staymart.plans.warehouse.schema import CITY
from staymart.sources.storage import checkpoint, materialize

# Measures whose correlation with price is reported.
PRICE_FACTORS = (
    "person_capacity",
    "bedrooms",
    "cleanliness_rating",
    "guest_satisfaction_overall",
    "dist",
    "metro_dist",
    "attr_index",
    "rest_index",
)
_DAY_TYPES = ("weekday", "weekend")


def compute_weekend_premium(facts_df: DataFrame) -> DataFrame:
    """Compute each city's mean weekday and weekend prices, and the weekend-to-weekday ratio."""
    return _pivot_by_day_type(facts_df, CITY.labels).selectExpr(
        "*", "try_divide(weekend_price, weekday_price) AS weekend_ratio"
    )


def pair_homes_by_day_type(facts_df: DataFrame) -> DataFrame:
    """Return the homes priced for both day types. Homes have no ID, so the key is location, room type and capacity."""
    homes_df = _pivot_by_day_type(
        facts_df.dropna(subset=["lat", "lng"]),
        ["lat", "lng", "room_type", "person_capacity"],
    )
    return homes_df.filter("weekday_count > 0 AND weekend_count > 0")


def build_price_cube(facts_df: DataFrame) -> DataFrame:
    """Aggregate counts and prices overall, per country and per city, each with and without room type and day type."""
    group_cols = ["country", "city", "room_type", "day_type"]
    # Pre-aggregate to the finest grain, because the grouping sets expand every input row twelve times.
    pre_agg_df = facts_df.groupBy(*group_cols).agg(
        *named_exprs(
            n="count(*)", total="sum(price)", low="min(price)", high="max(price)"
        )
    )
    grouping_sets = [
        [*geo_cols, *room_cols, *day_cols]
        for geo_cols in ([], ["country"], ["country", "city"])
        for room_cols in ([], ["room_type"])
        for day_cols in ([], ["day_type"])
    ]
    agg_exprs = named_exprs(
        listing_count="sum(n)",
        total_price="CAST(sum(total) AS decimal(20,2))",
        min_price="min(low)",
        max_price="max(high)",
    )
    geo_level_expr = "CASE WHEN country IS NULL THEN 'all' WHEN city IS NULL THEN 'country' ELSE 'city' END"
    cube_df = pre_agg_df.groupingSets(grouping_sets, *group_cols).agg(*agg_exprs)
    return cube_df.filter("listing_count > 0").selectExpr(
        f"{geo_level_expr} AS geo_level", "*"
    )


def estimate_price_quantiles(facts_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 price per city and day type, with a relative rank error within ``1 / accuracy``."""
    group_cols = [*CITY.labels, "day_type"]
    quantiles_expr = (
        f"percentile_approx(double(price), array(0.5, 0.9, 0.99), {accuracy})"
    )
    quantiles_df = facts_df.groupBy(*group_cols).agg(
        *named_exprs(listing_count="count(*)", prices=quantiles_expr)
    )
    return quantiles_df.selectExpr(
        *group_cols,
        "listing_count",
        "prices[0] AS p50",
        "prices[1] AS p90",
        "prices[2] AS p99",
    )


def find_best_value_listings(facts_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` listings with the lowest price per guest per city and day type, breaking ties by higher rating."""
    group_cols = [*CITY.labels, "day_type"]
    candidates_df = facts_df.filter("price > 0 AND person_capacity > 0").selectExpr(
        *group_cols,
        "stage_id",
        f"{rounded_ratio('price', 'person_capacity', PRICE_PER_GUEST)} AS price_per_guest",
        "guest_satisfaction_overall",
    )
    order_by = "price_per_guest, guest_satisfaction_overall DESC NULLS LAST, stage_id"
    ranked_df = top_k_distinct(candidates_df, group_cols, order_by, k, "value_rank")
    return ranked_df.select(
        *group_cols,
        "value_rank",
        "stage_id",
        "price_per_guest",
        "guest_satisfaction_overall",
    )


def find_price_outliers(facts_df: DataFrame) -> DataFrame:
    """Return the listings priced outside Tukey's fences (1.5 * IQR) for their city and room type."""
    group_cols = [*CITY.labels, "room_type"]
    quartiles_df = decimal_quantiles(
        facts_df, group_cols, "price", {"q1": 0.25, "q3": 0.75}
    ).selectExpr(*group_cols, "CAST(q1 AS decimal(12,4))", "CAST(q3 AS decimal(12,4))")
    fences_df = quartiles_df.selectExpr(
        "*", "q1 - 1.5 * (q3 - q1) AS lowest", "q3 + 1.5 * (q3 - q1) AS highest"
    )
    return (
        lookup_join(
            facts_df.select("stage_id", *group_cols, "price"),
            checkpoint(fences_df),
            group_cols,
            "inner",
        )
        .filter("price < lowest OR price > highest")
        .selectExpr(
            "stage_id",
            *group_cols,
            "price",
            "q1",
            "q3",
            "IF(price < lowest, 'low', 'high') AS outlier_side",
        )
        .distinct()
    )


def compute_rank_correlations(
    facts_df: DataFrame, measures: Sequence[str] = PRICE_FACTORS
) -> DataFrame:
    """Compute the Spearman correlation of price with each measure per country, excluding null measure values.

    Prices are ranked once for all measures and joined back to the facts. The measures need no such join:
    summing the price ranks per distinct measure value produces a table that can be ranked directly.
    """

    def centred_rank_expr(count_col: str) -> str:
        """Build SQL for twice the offset of a value's mean rank from the middle rank; zero for a constant column."""
        return f"double(2 * {count_col}_before + {count_col} - {count_col}_total)"

    # Ranks are scale-invariant, so integer columns are scaled down to fit the common decimal type.
    dtypes = dict(facts_df.dtypes)
    cast_exprs = {
        name: f"CAST({name} {'* 0.0001' if dtypes[name] == 'int' else ''} AS decimal(10,4))"
        for name in measures
    }
    measures_df = materialize(
        facts_df.select("country", "price", *named_exprs(**cast_exprs))
    )

    count_exprs = {f"{measure}_n": f"count({measure})" for measure in measures}
    price_counts_df = running_totals(
        measures_df.groupBy("country", "price").agg(*named_exprs(**count_exprs)),
        ["country"],
        "price",
        list(count_exprs),
    )
    price_ranks_df = price_counts_df.selectExpr(
        "country",
        "price",
        *[f"{centred_rank_expr(name)} AS {name}_rank" for name in count_exprs],
    )

    stack_args = ", ".join(
        f"{index}, {measure}, {measure}_n_rank"
        for index, measure in enumerate(measures)
    )
    per_value_df = materialize(
        lookup_join(
            measures_df, materialize(price_ranks_df), ["price", "country"], "inner"
        )
        .selectExpr(
            "country", f"stack({len(measures)}, {stack_args}) AS (measure, value, y)"
        )
        # Give nulls zero weight instead of dropping them, so their country and measure stay in the result.
        .selectExpr(
            "country",
            "measure",
            "coalesce(value, 0BD) AS value",
            "int(value IS NOT NULL) AS n",
            "y",
        )
        .groupBy("country", "measure", "value")
        .agg(*named_exprs(n="sum(n)", y="sum(n * y)", yy="sum(n * y * y)"))
    )
    x_rank = centred_rank_expr("n")
    correlation_expr = f"round(try_divide(sum({x_rank} * y), sqrt(sum(n * {x_rank} * {x_rank}) * sum(yy))), 6)"
    measure_name_expr = f"array({', '.join(map(repr, measures))})[measure]"
    return (
        running_totals(per_value_df, ["country", "measure"], "value", ["n"])
        .groupBy("country", *named_exprs(measure_name=measure_name_expr))
        .agg(*named_exprs(pair_count="sum(n)", rank_correlation=correlation_expr))
    )


def _pivot_by_day_type(facts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_exprs = {
        f"{day}_count": f"count_if(day_type = '{day}')" for day in _DAY_TYPES
    }
    avg_price_exprs = {
        f"{day}_price": f"double(try_divide(sum(IF(day_type = '{day}', price, NULL)), {count_exprs[f'{day}_count']}))"
        for day in _DAY_TYPES
    }
    return (
        facts_df.filter(f"day_type IN {_DAY_TYPES}")
        .groupBy(*group_cols)
        .agg(*named_exprs(**count_exprs, **avg_price_exprs))
    )
