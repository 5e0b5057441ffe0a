"""Migrate the tables of a warehouse that was loaded by another system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from staymart.functions import named_exprs
from staymart.operators.joins import union_by_name
from staymart.operators.parallel import run_concurrently
from staymart.plans.warehouse import layout
from staymart.plans.warehouse.receipts import BATCHES, UNFINISHED, Receipt
from staymart.plans.warehouse.schema import FACT_DIMENSIONS, FACT_KEY, Dimension
from staymart.plans.warehouse.store import Warehouse


def migrate_warehouse(
    warehouse: Warehouse,
    members: Mapping[Dimension, DataFrame],
    facts_df: DataFrame,
    finished_batches_df: DataFrame,
    clustered: bool = False,
) -> Warehouse:
    """Replace the warehouse with the given dimension members and facts, preserving their surrogate keys.

    Each ``batch_no`` in ``finished_batches_df`` is recorded as loaded, even if it has no facts. Facts from
    other batches are also migrated, but those batches remain pending.
    """
    foreign_keys = [dimension.key for dimension in FACT_DIMENSIONS]
    agg_exprs = named_exprs(
        n=f"count({FACT_KEY})",
        total_price="string(coalesce(sum(price), 0))",
        last_key=f"coalesce(max({FACT_KEY}), 0)",
        finished="count(finished) > 0",
        **{key: f"coalesce(max({key}), 0)" for key in foreign_keys},
    )
    batch_dfs = [facts_df, finished_batches_df.selectExpr("batch_no", "1 AS finished")]
    commits, running_count = [], 0
    for batch in sorted(
        union_by_name(batch_dfs).groupBy("batch_no").agg(*agg_exprs).collect()
    ):
        series = BATCHES if batch.finished else UNFINISHED
        running_count = running_count + batch.n
        stats = (batch.n, batch.total_price, running_count, batch.last_key)
        commits.append(
            Receipt(
                series,
                batch.batch_no,
                *stats,
                used_keys={key: batch[key] for key in foreign_keys},
            )
        )

    part_by_batch = create_map(
        *[lit(value) for commit in commits for value in (commit.number, commit.part)]
    )
    with_part_df = facts_df.withColumn(
        "part", part_by_batch.cast("map<int, string>")[col("batch_no")]
    )
    output_df = layout.arrange_for_write(
        with_part_df, "part", clustered, are_mixed=True
    )
    with warehouse.replacement() as target:
        run_concurrently(
            target.spark,
            lambda: target.seed(members),
            lambda: target.replace_facts(output_df, commits, clustered),
        )
    return warehouse
