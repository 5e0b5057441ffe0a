"""Jobs that profile the landing files, the raw listings, the indicators and the master dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.functions import named_exprs
from staymart.model import HAPPINESS_INDICATORS, MASTER_COLUMNS
from staymart.operators import profiling
from staymart.operators.ranking import window_clause
from staymart.plans.cleaning import master
from staymart.plans.cleaning.indicators import merge_indicators
from staymart.plans.cleaning.listings import with_day_type
from staymart.plans.inputs import resolve_landing_zone, load_master_sources
from staymart.sources.csv_files import infer_schemas
from staymart.sources.tables import Outputs, read_table, read_tables


def infer_csv_schemas(
    spark: SparkSession, data_dir: str, listing_dir: str | None = None
) -> DataFrame:
    """Infer each landing file's column names and types, to detect schema drift before the files are unioned."""
    return infer_schemas(
        resolve_landing_zone(spark, data_dir, "listing_files", listing_dir).read()
    )


def profile_cleaning_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_dir: str | None = None,
    indicator_dir: str | None = None,
) -> DataFrame:
    """Profile the data after each cleaning stage, to show where rows fan out and nulls are introduced or filled."""
    sources = load_master_sources(spark, data_dir, listing_dir, indicator_dir)
    return master.profile_stages(
        master.clean_listings(sources, Outputs(spark, output_dir))
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and non-null count of each column in the raw listings."""
    return profiling.schema_profile(_read_raw_listings(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the raw listings' numeric columns."""
    return profiling.describe_numeric(
        _read_raw_listings(spark, data_dir).drop("row_id")
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts of the raw listings' numeric columns in a single scan."""
    return profiling.approx_describe_numeric(
        _read_raw_listings(spark, data_dir).drop("row_id")
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the raw listings' categorical and boolean columns."""
    listings = with_day_type(_read_raw_listings(spark, data_dir), "source_path")
    return profiling.describe_categorical(
        listings.select(
            "room_type", "room_shared", "room_private", "host_is_superhost", "day_type"
        )
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listings with and without the source files' index column, which masks most duplicates."""
    listings = with_day_type(_read_raw_listings(spark, data_dir), "source_path")
    return profiling.duplicate_counts(
        listings.drop("row_id", "source_path"), index="row_no"
    )


def head_tail_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first and last ``rows`` raw listings, ordered by row ID."""
    return profiling.head_and_tail(_read_raw_listings(spark, data_dir), "row_id", rows)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the master dataset."""
    return profiling.null_counts(_read_master(spark, data_dir))


def country_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master dataset's rows per country, in descending order of count."""
    return profiling.value_counts(
        _read_master(spark, data_dir), "country", "listing_count"
    )


def top_cities(spark: SparkSession, data_dir: str, cities: int = 5) -> DataFrame:
    """Return the most frequent city names in the master dataset."""
    return profiling.top_values(
        _read_master(spark, data_dir), "city", "listing_count", "city_rank", cities
    )


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city names in at least 0.5% of the master dataset's rows, without counting every distinct name."""
    return profiling.frequent_values(
        _read_master(spark, data_dir), "city", share=0.005, tolerance=0.001
    )


def distinct_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct room types and countries in the master dataset, including any nulls."""
    return profiling.distinct_values(
        _read_master(spark, data_dir).select("room_type", "country")
    )


def listings_of_country(
    spark: SparkSession, data_dir: str, country: str = "Veldrovia"
) -> DataFrame:
    """Return one country's rows from the master dataset, to inspect their geocoding and enrichment results."""
    staged = read_table(spark, data_dir, "staged_listings")
    return staged.filter(col("country") == country).select("stage_id", *MASTER_COLUMNS)


def indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check the merged indicators with row and country counts and the mean happiness score and GDP."""
    mean_exprs = {f"avg_{name}": f"avg({name})" for name in HAPPINESS_INDICATORS}
    return _read_indicators(spark, data_dir).select(
        *named_exprs(
            pair_count="count(*)", country_count="count(DISTINCT country)", **mean_exprs
        )
    )


def rank_countries_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries in the merged indicators by mean happiness score and by mean GDP. Ties share a rank."""
    unpivoted = _read_indicators(spark, data_dir).unpivot(
        "country", list(HAPPINESS_INDICATORS), "indicator_name", "value"
    )
    means = unpivoted.groupBy("indicator_name", "country").agg(
        *named_exprs(mean_value="avg(value)")
    )
    # Each window partition has at most one row per country, so partitioning by indicator alone is safe.
    rank_expr = (
        f"rank() {window_clause(['indicator_name'], 'round(mean_value, 9) DESC')}"
    )
    return means.selectExpr(
        "*", f"IF(mean_value IS NULL, NULL, {rank_expr}) AS country_rank"
    )


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_listings").select(*MASTER_COLUMNS)


def _read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.replace_nan_with_null(
        merge_indicators(*read_tables(spark, data_dir, "cost_of_living", "happiness"))
    )
