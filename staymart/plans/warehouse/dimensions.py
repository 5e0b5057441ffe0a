"""Merging members into the dimension tables. A member's surrogate key never changes once assigned."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.functions import named_exprs
from staymart.model import INDICATORS
from staymart.operators.joins import LookupTable, row_size_expr, union_by_name
from staymart.operators.numbering import number_rows
from staymart.operators.parallel import run_concurrently
from staymart.plans.warehouse.schema import COUNTRY, DIMENSIONS, Dimension
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import Folder, checkpoint
from staymart.sources.tables import PendingAppend

log = logging.getLogger(__name__)

# Maximum number of new members in a dimension for which surrogate keys are assigned in a single task.
ONE_TASK_MEMBERS = 500_000


class DimensionMerge:
    """New dimension members from a set of load units, assigned surrogate keys and written but not yet committed.

    A single aggregation matches all load units against all dimensions. A new member belongs to the first load
    unit that references it and takes the attributes of its earliest row. Keys are assigned in order of load unit
    and natural key, so committing the units in order gives the same result as merging them one at a time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        valid_df: DataFrame,
        pending_dir: Folder,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ):
        self._warehouse = warehouse
        self._members = checkpoint(_match_members(warehouse, valid_df, dimensions))
        size_expr = row_size_expr(
            self._members.select("key", *_label_columns(dimensions))
        )
        agg_exprs = named_exprs(
            n="count(*)",
            last_key="max(key)",
            copies="max(copies)",
            size=f"sum({size_expr})",
        )
        # Existing members are grouped under a null ``delivery``.
        self._tallies = (
            self._members.groupBy("dimension", "delivery").agg(*agg_exprs).collect()
        )
        self._added = {(row.dimension, row.delivery): row.n for row in self._tallies}
        if dimensions_with_duplicates := {
            row.dimension for row in self._tallies if row.copies > 1
        }:
            log.warning(
                "%s store some member twice; its facts get its highest key",
                sorted(dimensions_with_duplicates),
            )

        self._drafts: dict[Dimension, PendingAppend] = {}
        parents = {dimension.parent for dimension in dimensions}
        leaves = [dimension for dimension in dimensions if dimension not in parents]
        run_concurrently(
            warehouse.spark,
            *[partial(self._write, dimension, pending_dir) for dimension in leaves],
        )

    @property
    def deliveries(self) -> list[int]:
        """The sorted numbers of the load units that add at least one new member."""
        return sorted({row.delivery for row in self._tallies} - {None})

    @property
    def conflicting_countries(self) -> DataFrame:
        """The new countries whose rows have conflicting indicator values."""
        return self.unseen(COUNTRY).filter("conflicting").select("country")

    def unseen(self, dimension: Dimension) -> DataFrame:
        """Return the labels of a dimension's new members, with the load unit (``delivery``) that adds each."""
        return self._members.filter(f"dimension = '{dimension.name}' AND key IS NULL")

    def added(self, dimension: Dimension, delivery: int) -> int:
        """Return the number of members that a load unit adds to a dimension."""
        return self._added.get((dimension.name, delivery), 0)

    def keys(self, dimension: Dimension) -> LookupTable:
        """Return a lookup table from labels to surrogate keys, covering both existing and new members."""
        existing_df = self._members.filter(
            f"dimension = '{dimension.name}' AND key IS NOT NULL"
        )
        keys_df = existing_df.selectExpr(f"key AS {dimension.key}", *dimension.labels)
        if pending_append := self._drafts.get(dimension):
            parent = dimension.parent
            new_members_df = (
                self.keys(parent).join(pending_append.rows, [parent.key])
                if parent
                else pending_append.rows
            )
            keys_df = keys_df.unionByName(new_members_df.select(*keys_df.columns))
        return LookupTable(keys_df, size=sum(row.size for row in self._of(dimension)))

    def commit(self, delivery: int) -> None:
        """Commit one load unit's new members to the dimension tables, parent dimensions first."""
        for dimension in DIMENSIONS:
            if self.added(dimension, delivery):
                self._drafts[dimension].commit(delivery)

    def _write(self, dimension: Dimension, pending_dir: Folder) -> None:
        attribute_exprs = [
            f"CAST(earliest.{name} AS {dtype}) AS {name}"
            for name, dtype in dimension.attributes.items()
        ]
        new_members_df = self.unseen(dimension).selectExpr(
            "delivery", *dimension.labels, *attribute_exprs
        )
        if parent := dimension.parent:
            self._write(parent, pending_dir)
            new_members_df = self.keys(parent).join(
                new_members_df, parent.labels, "inner"
            )
        if new_count := sum(
            row.n for row in self._of(dimension) if row.delivery is not None
        ):
            last_key = next(
                (row.last_key for row in self._of(dimension) if row.delivery is None), 0
            )
            last_key = max(
                last_key, self._warehouse.last_used_key(dimension) or last_key
            )
            keyed_df = _assign_surrogate_keys(
                new_members_df,
                dimension.key,
                ["delivery", *dimension.natural_key],
                last_key + 1,
                new_count,
            )
            table = self._warehouse.tables[dimension.name]
            append_df = keyed_df.select(*dimension.columns, "delivery")
            self._drafts[dimension] = PendingAppend(
                table, append_df, "delivery", pending_dir / dimension.name
            )

    def _of(self, dimension: Dimension) -> list[Row]:
        return [row for row in self._tallies if row.dimension == dimension.name]


def insert_new_members(
    warehouse: Warehouse, valid_df: DataFrame, *dimensions: Dimension
) -> DimensionMerge:
    """Insert the new members in ``valid_df`` into the given dimensions, batch by batch, without loading facts."""
    with warehouse.folder.temporary("drafts") as pending_dir:
        merge = DimensionMerge(
            warehouse,
            valid_df.withColumn("delivery", col("batch_no")),
            pending_dir,
            dimensions,
        )
        for batch_no in merge.deliveries:
            merge.commit(batch_no)
    warehouse.refresh()
    return merge


def flag_new_members(
    warehouse: Warehouse, dimension: Dimension, previous_df: DataFrame
) -> DataFrame:
    """Return the dimension's current members, with ``is_new`` set for those absent from ``previous_df``."""
    previous_keys_df = previous_df.selectExpr(dimension.key, "false AS is_new")
    return (
        warehouse.members(dimension)
        .join(previous_keys_df, dimension.key, "left")
        .fillna({"is_new": True})
    )


def upsert_countries(warehouse: Warehouse, latest_df: DataFrame) -> DataFrame:
    """Upsert ``latest_df`` into the country dimension in one write. Nulls do not overwrite stored indicators.

    Returns the updated dimension, with each member's ``merge_action``.
    """
    table = warehouse.tables[COUNTRY.name]
    updates_df = latest_df.selectExpr(
        "country", *[f"{name} AS newest_{name}" for name in INDICATORS]
    )
    update_exprs = {name: f"coalesce(newest_{name}, {name})" for name in INDICATORS}
    is_unchanged = " AND ".join(
        f"{name} <=> {expr}" for name, expr in update_exprs.items()
    )
    action_expr = f"CASE WHEN {COUNTRY.key} IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    joined_df = table.read().join(updates_df, "country", "full")
    merged_df = checkpoint(
        joined_df.select(
            COUNTRY.key,
            "country",
            *named_exprs(**update_exprs, merge_action=action_expr),
        )
    )

    is_new = f"{COUNTRY.key} IS NULL"
    new_count, last_key = merged_df.selectExpr(
        f"count_if({is_new})", f"coalesce(max({COUNTRY.key}), 0)"
    ).collect()[0]
    inserted_df = _assign_surrogate_keys(
        merged_df.filter(is_new), COUNTRY.key, ["country"], last_key + 1, new_count
    )
    table.replace(
        merged_df.filter(f"NOT {is_new}")
        .unionByName(inserted_df)
        .select(*COUNTRY.columns)
    )
    warehouse.register()
    actions_df = merged_df.select("country", "merge_action")
    return (
        table.read()
        .join(actions_df, "country")
        .select(*COUNTRY.columns, "merge_action")
    )


def _match_members(
    warehouse: Warehouse, valid_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Match incoming members against existing ones, returning one row per dimension and member.

    An existing member has its stored ``key``; a new member has its first ``delivery`` and ``earliest`` row.
    """
    existing_dfs = [
        warehouse.members(dimension).selectExpr(
            f"'{dimension.name}' AS dimension",
            *dimension.labels,
            f"{dimension.key} AS key",
        )
        for dimension in dimensions
    ]
    return (
        union_by_name([_extract_distinct_members(valid_df, dimensions), *existing_dfs])
        .groupBy("dimension", *_label_columns(dimensions))
        .agg(
            *named_exprs(
                key="max(key)",
                copies="count(key)",
                delivery="IF(count(key) = 0, min(origin).delivery, NULL)",
                earliest="min(origin)",
                conflicting="min(attributes) != max(attributes)",
            )
        )
    )


def _extract_distinct_members(
    valid_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Deduplicate members per batch and set of attribute values. This is the only full scan and uses hash aggregation."""
    label_cols = _label_columns(dimensions)
    attribute_cols = [name for dimension in dimensions for name in dimension.attributes]
    batch_cols = ["delivery", "batch_no"]
    grouping_sets = [
        [*batch_cols, *dimension.labels, *dimension.attributes]
        for dimension in dimensions
    ]
    # Match child dimensions first, since their grouping sets include their parents' labels.
    when_clauses = " ".join(
        f"WHEN grouping({dimension.labels[0]}) = 0"
        f" THEN IF({' OR '.join(f'{label} IS NULL' for label in dimension.labels)}, NULL, '{dimension.name}')"
        for dimension in reversed(dimensions)
    )
    return (
        valid_df.groupingSets(grouping_sets, *batch_cols, *label_cols, *attribute_cols)
        .agg(
            *named_exprs(dimension=f"CASE {when_clauses} END", stage_id="min(stage_id)")
        )
        .filter("dimension IS NOT NULL")
        .selectExpr(
            "dimension",
            *label_cols,
            f"struct({', '.join([*batch_cols, 'stage_id', *attribute_cols])}) AS origin",
            f"array({', '.join(attribute_cols)}) AS attributes",
        )
    )


def _label_columns(dimensions: Sequence[Dimension]) -> list[str]:
    return [label for dimension in dimensions for label in dimension.own_labels]


def _assign_surrogate_keys(
    members_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    first_key: int,
    member_count: int,
) -> DataFrame:
    if member_count > ONE_TASK_MEMBERS:
        return number_rows(members_df, key, order_cols, first_key)
    sorted_df = members_df.repartition(1).sortWithinPartitions(*order_cols)
    return sorted_df.withColumn(
        key, F.expr(f"monotonically_increasing_id() + {first_key}")
    )
