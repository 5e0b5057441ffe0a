"""Gapless row numbering without a single-partition shuffle.

Each row gets a *slot*: a monotonically increasing ID made of its partition ID and its position in that partition.
Each partition holds runs of consecutive slots, and adding an offset to each run closes the gaps. The offsets are
a cumulative sum over one row per run. A retried task produces the same slots, and duplicate rows cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from staymart.functions import named_exprs
from staymart.operators.joins import LookupTable
from staymart.operators.ranking import sum_before
from staymart.sources.storage import checkpoint, materialize

SLOT_COLUMN = "_slot"
_POSITION_BITS = 33
_PARTITION_ID_EXPR = f"shiftright({SLOT_COLUMN}, {_POSITION_BITS})"


def with_slots(df: DataFrame) -> DataFrame:
    """Add the slot column. Materialize the result before using slots as row identifiers."""
    return df.withColumn(SLOT_COLUMN, monotonically_increasing_id())


def slots_to_row_numbers(
    slotted_df: DataFrame,
    runs_df: DataFrame,
    output_col: str,
    start_expr: str,
    section_expr: str = "0",
) -> DataFrame:
    """Replace slots with ``output_col``, which numbers each section's rows consecutively in partition order.

    Within each partition, the rows must occupy the first slots and be sorted by ``section_expr``. ``runs_df`` has
    the row ``count`` per ``section`` and ``task`` (partition ID). ``start_expr`` is an expression over its columns
    that gives each section's first row number.
    """
    first_slot_expr = f"shiftleft(bigint(task), {_POSITION_BITS}) + {sum_before('count', ['task'], 'section')}"
    offset_expr = f"{start_expr} + {sum_before('count', ['section'], 'task')} - ({first_slot_expr})"
    offsets_df = checkpoint(
        runs_df.select(
            *named_exprs(
                _section="bigint(section)", _task="bigint(task)", _shift=offset_expr
            )
        )
    )
    keyed_df = slotted_df.select(
        "*", *named_exprs(_section=f"bigint({section_expr})", _task=_PARTITION_ID_EXPR)
    )
    joined_df = LookupTable(offsets_df).join(keyed_df, ["_section", "_task"], "inner")
    return joined_df.withColumn(output_col, expr(f"{SLOT_COLUMN} + _shift")).drop(
        SLOT_COLUMN, *offsets_df.columns
    )


def number_rows(
    df: DataFrame, output_col: str, order_by: Iterable[Column | str], start: int = 0
) -> DataFrame:
    """Number the rows consecutively by ``order_by``, which should have no ties."""
    slotted_df = materialize(with_slots(df.orderBy(*order_by)))
    runs_df = (
        slotted_df.groupBy(*named_exprs(task=_PARTITION_ID_EXPR))
        .count()
        .withColumn("section", lit(0))
    )
    return slots_to_row_numbers(slotted_df, runs_df, output_col, f"{start}L")
