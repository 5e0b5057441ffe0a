"""Data profiling for arbitrary tables. Each profile processes all its columns together and treats NaN as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, desc, posexplode
from pyspark.sql.types import NumericType

from staymart.functions import literal, named_exprs
from staymart.functions.numbers import nan_to_null
from staymart.operators.quantiles import describe_doubles
from staymart.operators.ranking import window_clause

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *[
            (
                f"{nan_to_null(f'`{name}`')} AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``statistics`` per group and column, in one aggregation. ``{0}`` is the column placeholder."""
    structs = [
        f"struct({literal(column)} AS column_name, "
        + ", ".join(
            f"{template.format(f'`{column}`')} AS {name}"
            for name, template in statistics.items()
        )
        + ")"
        for column in columns
    ]
    profiles_df = (
        replace_nan_with_null(df)
        .groupBy(*by)
        .agg(*named_exprs(profiles=f"array({', '.join(structs)})"))
    )
    return profiles_df.selectExpr(*by, "inline(profiles)")


def distinct_estimate(*exprs: str) -> str:
    """Return SQL for a HyperLogLog distinct count of ``exprs`` (about 0.7% error), skipping rows where any is null."""
    all_not_null = " AND ".join(f"{expr} IS NOT NULL" for expr in exprs)
    return f"hll_sketch_estimate(hll_sketch_agg(IF({all_not_null}, xxhash64({', '.join(exprs)}), NULL), 14))"


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, row count and non-null count."""
    names_expr, dtypes_expr = (
        f"array({', '.join(map(literal, values))})" for values in zip(*df.dtypes)
    )
    ordinal_expr = f"int(array_position({names_expr}, column_name))"
    counts_df = aggregate_per_column(
        df, df.columns, {"row_count": "count(*)", "non_null_count": "count({0})"}
    )
    return counts_df.select(
        "column_name",
        *named_exprs(
            ordinal=ordinal_expr, data_type=f"{dtypes_expr}[{ordinal_expr} - 1]"
        ),
        "row_count",
        "non_null_count",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the missing values in each column."""
    return aggregate_per_column(df, df.columns, {"null_count": "count(*) - count({0})"})


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of every numeric column."""
    numeric_df = _numeric_columns_as_doubles(df)
    values_df = numeric_df.select(
        posexplode(array(*numeric_df.columns)).alias("at", "value")
    )
    stats_df = _column_names(numeric_df).join(
        describe_doubles(values_df, ["at"], "value", QUARTILES), "at", "left"
    )
    return stats_df.fillna({"value_count": 0}).select(
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_describe_numeric(df: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate each numeric column's quartiles (rank error up to ``1 / accuracy``) and distinct count in one scan."""
    numeric_df = _numeric_columns_as_doubles(df)
    probabilities = ", ".join(map(str, QUARTILES.values()))
    statistics = {
        "value_count": "count({0})",
        "quartiles": f"percentile_approx({{0}}, array({probabilities}), {accuracy})",
        "distinct_estimate": distinct_estimate("{0}"),
    }
    return aggregate_per_column(numeric_df, numeric_df.columns, statistics).selectExpr(
        "column_name",
        "value_count",
        *[f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)],
        "distinct_estimate",
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode of every column cast to string; ties go to the smallest value."""
    counts_df = (
        _unpivot_as_strings(df)
        .dropna()
        .groupBy("column_name", "label_value")
        .agg(*named_exprs(n="count(*)"))
    )
    # Placeholder rows keep all-null columns in the output.
    placeholders_df = _column_names(df).selectExpr(
        "column_name", "string(NULL) AS label_value", "0L AS n"
    )
    return (
        counts_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            *named_exprs(
                value_count="sum(n)",
                distinct_count="count(label_value)",
                top_value="min(struct(-n, label_value)).label_value",
                top_count="max(n)",
            )
        )
    )


def distinct_values(df: DataFrame) -> DataFrame:
    """Return the distinct values of every column as strings, including null."""
    return _unpivot_as_strings(df).distinct()


def duplicate_counts(df: DataFrame, index: str) -> DataFrame:
    """Count duplicate rows, both including and excluding the ``index`` column from the comparison."""
    data_cols = [name for name in df.columns if name != index]
    counts_with_index_df = (
        replace_nan_with_null(df)
        .groupBy(*data_cols, index)
        .agg(*named_exprs(_copies="count(*)"))
    )
    counts_df = counts_with_index_df.groupBy(*data_cols).agg(
        *named_exprs(_copies="sum(_copies)", _indexes="count(*)")
    )
    return counts_df.select(
        *named_exprs(
            row_count="coalesce(sum(_copies), 0)",
            duplicates_with_index="coalesce(sum(_copies - _indexes), 0)",
            duplicates_without_index="coalesce(sum(_copies - 1), 0)",
        )
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return the total row count and the number of duplicate rows, excluding first occurrences."""
    counts_df = (
        replace_nan_with_null(df)
        .groupBy(*df.columns)
        .agg(*named_exprs(_copies="count(*)"))
    )
    return counts_df.select(
        *named_exprs(
            row_count="coalesce(sum(_copies), 0)",
            duplicates="coalesce(sum(_copies - 1), 0)",
        )
    )


def value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the occurrences of each non-null value, ordered by descending count, then by value."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(*named_exprs(**{count_col: "count(*)"}))
    )
    return counts_df.orderBy(desc(count_col), column)


def top_values(
    df: DataFrame, column: str, count_col: str, rank_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of :func:`value_counts`, ranked from 1."""
    rank_expr = f"row_number() {window_clause([], f'{count_col} DESC, {column}')}"
    return (
        value_counts(df, column, count_col)
        .limit(k)
        .selectExpr(f"{rank_expr} AS {rank_col}", column, count_col)
    )


def frequent_values(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return every value that makes up at least ``share`` of the non-null rows, and none below ``share - tolerance``.

    Uses one frequent-items sketch per task to avoid shuffling all distinct values. The count error is at most
    3.5 times the row count divided by the number of tracked items, which is kept below half the tolerance.
    """
    threshold = share - tolerance / 2
    sketch_expr = f"approx_top_k({column}, {int(1 / (share - tolerance)) + 1}, {int(8 / tolerance)})"
    return (
        df.dropna(subset=[column])
        .select(*named_exprs(commonest=sketch_expr, total_rows="count(*)"))
        .selectExpr(f"inline(commonest) AS ({column}, count_estimate)", "total_rows")
        .filter(f"count_estimate >= {threshold}D * total_rows")
    )


def head_and_tail(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the first and last ``n`` rows by ``order_col``, each set numbered in ascending order."""
    head_df, tail_df = (
        df.orderBy(sort_order)
        .limit(n)
        .selectExpr(
            f"'{label}' AS table_end",
            f"row_number() {window_clause([], order_col)} AS ordinal",
            "*",
        )
        for label, sort_order in (("head", asc(order_col)), ("tail", desc(order_col)))
    )
    return replace_nan_with_null(head_df.unionByName(tail_df))


def _column_names(df: DataFrame) -> DataFrame:
    names = ", ".join(map(literal, df.columns))
    return df.sparkSession.sql(
        f"SELECT posexplode(array({names})) AS (at, column_name)"
    )


def _numeric_columns_as_doubles(df: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return replace_nan_with_null(
        df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in numeric_cols])
    )


def _unpivot_as_strings(df: DataFrame) -> DataFrame:
    strings_df = df.selectExpr(
        *[f"string(`{name}`) AS `{name}`" for name in df.columns]
    )
    return strings_df.unpivot([], df.columns, "column_name", "label_value")
