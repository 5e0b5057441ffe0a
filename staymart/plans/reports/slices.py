"""Price reports for the most common dashboard filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staymart.functions import literal, named_exprs, sum_exprs
from staymart.operators.joins import union_by_name
from staymart.plans.reports.standard import AVG_PRICE, PRICE_SUMS
from staymart.plans.warehouse import layout
from staymart.plans.warehouse.schema import FACT_DIMENSIONS, FACT_KEY, Dimension
from staymart.plans.warehouse.store import Warehouse


def aggregate_prices_by_filter(
    warehouse: Warehouse, filters: Mapping[Dimension, str], previous_max_key: int
) -> DataFrame:
    """Compute the fact count, new fact count and mean price per filter, city name and day type.

    A fact is new if its key is above ``previous_max_key``. Each filter is pushed down to the fact table scan.
    Facts with a foreign key that matches no dimension member are excluded.
    """
    foreign_keys = [dimension.key for dimension in FACT_DIMENSIONS]
    sums = PRICE_SUMS | {"new_count": f"int({FACT_KEY} > {previous_max_key})"}
    totals_df = union_by_name(
        facts_df.groupBy(*foreign_keys).agg(
            *sum_exprs(sums), *named_exprs(slice_name=literal(name))
        )
        for name, facts_df in layout.filter_facts_by_dimension(
            warehouse, filters
        ).items()
    )
    group_cols = ["slice_name", "city", "day_type"]
    per_city_df = (
        warehouse.labelled(totals_df, FACT_DIMENSIONS)
        .groupBy(*group_cols)
        .agg(*sum_exprs(list(sums)))
    )
    return per_city_df.selectExpr(
        *group_cols, "listing_count", "new_count", f"{AVG_PRICE} AS avg_price"
    )
