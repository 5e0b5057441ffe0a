"""Builders for scalar SQL expressions.

Each helper takes and returns Spark SQL strings, so helpers compose and a rule over thirty columns needs only one
JVM call. Pass the result to ``selectExpr``, ``where`` or :func:`named_exprs`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword, for ``select`` and ``agg``: ``named_exprs(total="sum(price)")``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_exprs(expressions: Mapping[str, str] | Sequence[str]) -> list[Column]:
    """Build sum aggregates from an alias-to-expression mapping, or from columns, which keep their names."""
    pairs = (
        expressions.items()
        if isinstance(expressions, Mapping)
        else zip(expressions, expressions)
    )
    return named_exprs(**{name: f"sum({expression})" for name, expression in pairs})


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
