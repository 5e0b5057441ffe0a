"""Broadcast and salted joins between a large table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from staymart.functions import named_exprs
from staymart.operators.parallel import shuffle_partitions
from staymart.session import get_conf_bytes

_MAX_HOT_KEYS = 1000
# Salts are hash-partitioned, so use many small salt buckets: a few large ones would collide and cause skew.
_SALTS_PER_PARTITION = 32


class LookupTable:
    """A lookup table whose size is measured once and reused across joins.

    The table is broadcast only if its measured size is within the session's broadcast threshold. Otherwise it is
    joined with a shuffle join that salts the hot keys of the other side.
    """

    def __init__(self, table: DataFrame, size: int | None = None):
        """Pass ``size`` to skip the job that measures the table if :func:`row_size_expr` has already been summed."""
        self.table = table
        self.size = (
            table.selectExpr(f"coalesce(sum({row_size_expr(table)}), 0)").collect()[0][
                0
            ]
            if size is None
            else size
        )

    @property
    def is_broadcast(self) -> bool:
        return self.size <= broadcast_threshold(self.table.sparkSession)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df`` with the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` through a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df).join(df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` in proportion to its frequency.

    An approximate top-k sketch finds the keys that would fill a partition on their own. Their rows are salted by
    source partition id, which also spreads identical rows and is stable across task retries. Only the rows of
    ``lookup_df`` with a hot key are replicated.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtypes[name]})' for name in on)})"
    )
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {_MAX_HOT_KEYS})"
    ).collect()[0]
    salt_counts = {
        key: _SALTS_PER_PARTITION * n_partitions * n // n_rows
        for key, n in top_keys
        if n * n_partitions > n_rows
    }
    if not salt_counts:
        return df.join(lookup_df, list(on), how)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    n_salts_expr = f"IF({key_hash} IN ({', '.join(f'{key}L' for key in salt_counts)}), map({map_entries})[{key_hash}], 1)"
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(spark_partition_id(), {n_salts_expr})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {n_salts_expr} - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *named_exprs(**{name: f"max(`{name}`)" for name in unioned.columns})
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes for tables of known size; negative if disabled."""
    aqe_conf_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    return get_conf_bytes(
        spark,
        (
            aqe_conf_key
            if spark.conf.get(aqe_conf_key, None)
            else "spark.sql.autoBroadcastJoinThreshold"
        ),
    )


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of a row in bytes."""
    return " + ".join(
        _value_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _value_size_expr(f"{value_expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_expr}, 16L, (total, item) -> total + {_value_size_expr('item', data_type.elementType)}), 8)"
    return "8L"
