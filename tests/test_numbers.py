"""Compare fixed-point arithmetic with Python's exact decimals."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import DecimalType

from staymart.functions import literal, numbers
from staymart.model import MEASURE_TYPES, PRICE_TYPE
from tests.support.compare import assert_same_rows


def round_to_decimal_type(
    number: float | None, decimal_type: DecimalType
) -> Decimal | None:
    if number is None or abs(number) > 1e15:
        return None
    value = Decimal(repr(number)).quantize(
        Decimal(1).scaleb(-decimal_type.scale), ROUND_HALF_UP
    )
    return (
        value + 0
        if abs(value) < 10 ** (decimal_type.precision - decimal_type.scale)
        else None
    )


@pytest.mark.parametrize(
    "kind", list(dict.fromkeys(MEASURE_TYPES.values())), ids=DecimalType.simpleString
)
def test_rounding_at_and_near_midpoints(frame, kind):
    rng = random.Random(3)
    unscaled_values = [
        0,
        10**kind.precision - 1,
        *[rng.randrange(10 ** rng.randint(1, kind.precision)) for _ in range(1500)],
    ]
    boundaries = [
        (unscaled + offset) / 10**kind.scale
        for unscaled in unscaled_values
        for offset in (0, 0.5)
    ]
    edge_cases = [
        value
        for x in boundaries
        for value in (math.nextafter(x, 0), x, math.nextafter(x, math.inf))
    ]
    values = [
        None,
        *[sign * value for value in (*edge_cases, 1e300, math.inf) for sign in (1, -1)],
    ]
    expr_builders = (numbers.to_decimal, numbers.to_decimal_quickly, numbers.overflows)
    result_df = frame("at int, x double", list(enumerate(values))).selectExpr(
        "at", *[fn("x", kind) for fn in expr_builders]
    )
    expected = [round_to_decimal_type(value, kind) for value in values]
    assert_same_rows(
        result_df,
        [
            (i, value, value, i > 0 and value is None)
            for i, value in enumerate(expected)
        ],
    )


def test_ratio_avoids_double_rounding(frame):
    cases = [
        (Decimal("49999.99"), 10_000_000, Decimal("0.00")),
        (Decimal("0.01"), 2, Decimal("0.01")),
        (Decimal("-0.01"), 2, Decimal("-0.01")),
        (Decimal("-2.00"), -3, Decimal("0.67")),
        (Decimal("1.00"), 0, None),
        (None, 1, None),
    ]
    ratios_df = frame("total decimal(20,2), n bigint", cases).selectExpr(
        "*", numbers.rounded_ratio("total", "n", PRICE_TYPE)
    )
    assert_same_rows(ratios_df, cases)


@pytest.mark.parametrize(
    "points, copies, expected",
    [
        ([(1, 30), (2, 20), (3, 10)], 1, -1.0),
        ([(99_999_999, 1), (99_999_999, 2)], 10**9, None),
        ([(99_999_998, 1), (99_999_999, 2)], 10**9, 1.0),
        # The products of these sums exceed Spark's 38-digit decimal precision.
        ([(0, 0), (10**8, 10**10)], 10**12, 1.0),
    ],
)
def test_correlation_from_sums(spark, points, copies, expected):
    terms = zip(*[(1, x, y, x * y, x * x, y * y) for x, y in points])
    correlation_expr = numbers.pearson(*[f"{copies * sum(term)}BD" for term in terms])
    assert_same_rows(spark.sql(f"SELECT {correlation_expr}"), [(expected,)])


def test_literal_preserves_quotes_and_backslashes(spark):
    text = "Tol d'Urrask \\d \"x\" \\' é"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
