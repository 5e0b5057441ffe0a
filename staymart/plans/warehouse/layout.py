"""Physical layout of the fact table, optimized for data skipping on its dimension keys.

Parquet has no indexes, but it stores min/max statistics for each row group and page. Sorting by the low-cardinality
keys first makes every key constant or nearly so within a page. Every fact file is sorted this way. In a *clustered*
table the sort order also spans the files of each load unit, so that whole files can be skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staymart.functions import literal
from staymart.operators.joins import lookup_join
from staymart.operators.parallel import run_concurrently
from staymart.plans.warehouse.schema import (
    CITY,
    DAY_TYPE,
    FACT_KEY,
    FACT_TABLE,
    HOST,
    ROOM_TYPE,
    Dimension,
)
from staymart.plans.warehouse.store import FACT_PART_EXPR, Warehouse

CLUSTER_ORDER = (DAY_TYPE.key, HOST.key, ROOM_TYPE.key, CITY.key)
MOST_PUSHED_KEYS = 1000


def arrange_for_write(
    facts: DataFrame, delivery: str, clustered: bool, are_mixed: bool = False
) -> DataFrame:
    """Sort the facts for a write partitioned by the column that ``delivery`` names."""
    if clustered:
        # Including the fact key lets range partitioning split a skewed city across partitions.
        return facts.orderBy(delivery, *CLUSTER_ORDER, FACT_KEY)
    # Rebalance to avoid small files when every task holds a few rows of every load unit.
    partitioned = facts.hint("rebalance", delivery) if are_mixed else facts
    return partitioned.sortWithinPartitions(delivery, *CLUSTER_ORDER)


def cluster_facts(warehouse: Warehouse) -> None:
    """Rewrite the fact table in clustered order, unless already clustered. Later loads preserve the clustering."""
    if not warehouse.is_clustered:
        facts = warehouse.read(FACT_TABLE).withColumn("part", expr(FACT_PART_EXPR))
        warehouse.replace_facts(
            arrange_for_write(facts, "part", clustered=True),
            warehouse.receipts,
            clustered=True,
        )


def build_typical_filters(city: str) -> dict[Dimension, str]:
    """Return a typical dashboard filter for each dimension of the fact table."""
    return {
        CITY: f"city = {literal(city)}",
        ROOM_TYPE: "room_type = 'Shared room'",
        DAY_TYPE: "day_type = 'weekend'",
        HOST: "host_is_superhost",
    }


def filter_facts_by_dimension(
    warehouse: Warehouse, filters: Mapping[Dimension, str]
) -> dict[str, DataFrame]:
    """Run :func:`facts_where` for each filter, and return the results keyed by dimension subject."""
    apply_filter = partial(facts_where, warehouse.read(FACT_TABLE), warehouse)
    results = run_concurrently(
        warehouse.spark, *[partial(apply_filter, *entry) for entry in filters.items()]
    )
    return {dimension.subject: df for dimension, df in zip(filters, results)}


def facts_where(
    facts: DataFrame, warehouse: Warehouse, dimension: Dimension, condition: str
) -> DataFrame:
    """Return the facts whose dimension member matches ``condition``.

    Uses a key filter that is pushed down to the Parquet scan, or a semi join above ``MOST_PUSHED_KEYS`` keys.
    """
    members = warehouse.members(dimension).filter(condition).select(dimension.key)
    keys = [member[0] for member in members.take(MOST_PUSHED_KEYS + 1)]
    if len(keys) > MOST_PUSHED_KEYS:
        return lookup_join(facts, members, [dimension.key], "left_semi")
    return facts.filter(col(dimension.key).isin(keys))
