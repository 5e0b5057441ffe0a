"""Exact fixed-point arithmetic, and statistics computed from pre-aggregated sums."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import DecimalType


def nan_to_null(number: str) -> str:
    """Replace NaN with null in a double expression."""
    return f"nanvl({number}, double(NULL))"


def overflows(number: str, kind: DecimalType) -> str:
    """Check whether a double overflows ``kind`` after rounding. True for NaN and infinity, false for null."""
    limit = Decimal(10) ** (kind.precision - kind.scale) - _decimal_unit(kind) / 2
    return f"({number} IS NOT NULL AND abs({number}) >= {limit}D)"


def to_decimal(number: str, kind: DecimalType) -> str:
    """Cast a double to ``kind``, rounding its shortest decimal form half away from zero; null on overflow."""
    return f"try_cast({number} AS {kind.simpleString()})"


def to_decimal_quickly(number: str, kind: DecimalType) -> str:
    """Cast like :func:`to_decimal`, but without the round trip through a string. Does not support NaN.

    The shortest decimal form reaches a rounding midpoint exactly when the double reaches the double nearest to that
    midpoint, so one comparison is enough. This takes less than half the time but generates ten times the bytecode;
    too many of these expressions in one stage exceed the JVM's method size limit for compilation.
    """
    rounded_down = f"rint(abs({number}) * 1e{kind.scale} - 0.5D)"
    unscaled = f"signum({number}) * ({rounded_down} + double(abs({number}) >= ({rounded_down} + 0.5D) / 1e{kind.scale}))"
    return _unscaled_to_decimal(f"floor({unscaled})", kind)


def rounded_ratio(numerator: str, denominator: str, kind: DecimalType) -> str:
    """Divide two exact numbers and round once, half away from zero; null if the denominator is zero.

    ``round(avg(x), 2)`` rounds to six decimal places first, and that double rounding can put large groups a cent off.
    """
    dividend = f"abs({numerator})"
    divisor = f"nullif(abs({denominator}), 0)"
    unscaled = f"({dividend} * {2 * 10**kind.scale} + {divisor}) div (2 * {divisor})"
    return _unscaled_to_decimal(
        f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1) * ({unscaled})", kind
    )


def pearson(
    n: str, sum_x: str, sum_y: str, sum_xy: str, sum_xx: str, sum_yy: str
) -> str:
    """Compute the Pearson correlation of two integer variables from their sums; null if either is constant.

    Differences use 38-digit integers unless they overflow, so a constant variable has exactly zero variance.
    """

    def comoment(sum_ab: str, sum_a: str, sum_b: str) -> str:
        count, product, left, right = (
            f"CAST({term} AS decimal(38,0))" for term in (n, sum_ab, sum_a, sum_b)
        )
        exact = f"try_subtract(try_multiply({count}, {product}), try_multiply({left}, {right}))"
        return f"coalesce(double({exact}), double({n}) * double({sum_ab}) - double({sum_a}) * double({sum_b}))"

    xx = comoment(sum_xx, sum_x, sum_x)
    yy = comoment(sum_yy, sum_y, sum_y)
    return f"IF(least({xx}, {yy}) > 0, try_divide({comoment(sum_xy, sum_x, sum_y)}, sqrt({xx} * {yy})), NULL)"


def _decimal_unit(kind: DecimalType) -> Decimal:
    return Decimal(1).scaleb(-kind.scale)


def _unscaled_to_decimal(unscaled: str, kind: DecimalType) -> str:
    return to_decimal(
        f"try_cast({unscaled} AS decimal({kind.precision},0)) * {_decimal_unit(kind):f}",
        kind,
    )
