"""Helpers for comparing query results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert row equality, ignoring order. Floats must match to nine significant digits, other values exactly."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        if len(got) != len(want) or not all(map(_values_equal, got, want)):
            raise AssertionError(
                f"{len(actual_rows)} rows for {len(expected_rows)}; first difference:\n{got}\n{want}"
            )
    if len(actual_rows) != len(expected_rows):
        raise AssertionError(f"{len(actual_rows)} rows for {len(expected_rows)}")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_keys, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]
