"""Jobs that transform raw listings into the master dataset.

``listing_dir`` and ``indicator_dir`` are directories of CSV files. If omitted, jobs unpack the archives
``listing_files`` and ``indicator_files``. The geocoder caches its search tree in ``tree_dir`` for later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from staymart.functions import named_exprs
from staymart.model import INDICATORS
from staymart.operators.joins import LookupTable
from staymart.operators.numbering import number_rows
from staymart.operators.parallel import run_concurrently, ensure_min_parallelism
from staymart.plans.cleaning import geocoding, indicators, master, proxies
from staymart.plans.inputs import (
    build_geocoder,
    resolve_landing_zone,
    load_master_sources,
)
from staymart.sources.csv_scan import scan_files
from staymart.sources.tables import Outputs, read_table, read_tables


def ingest_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_dir: str | None = None,
) -> DataFrame:
    """Ingest the landing zone's CSV files into one typed table and quarantine overlong records."""
    return master.ingest_listings(
        resolve_landing_zone(spark, data_dir, "listing_files", listing_dir).read(),
        Outputs(spark, output_dir),
    )


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_dir: str | None = None,
) -> DataFrame:
    """Union the landing files without a declared schema to reveal columns that ingestion would drop.

    Unparseable input is published as is to ``overlong_records`` and ``unread_files``.
    """
    outputs = Outputs(spark, output_dir)
    scan = scan_files(
        resolve_landing_zone(spark, data_dir, "listing_files", listing_dir).read()
    )
    run_concurrently(
        spark,
        lambda: outputs.publish("overlong_records", scan.overlong_records),
        lambda: outputs.publish("unread_files", scan.unread_files),
    )
    return scan.records


def number_stacked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign raw listings a consecutive index across all files, ordered by path and position in the file."""
    listings = read_table(spark, data_dir, "raw_listings").select(
        "source_path", "row_no", "row_id"
    )
    order_by = ["source_path", asc_nulls_last("row_no"), "row_id"]
    return number_rows(listings, "stack_index", order_by).select(
        "row_id", "stack_index"
    )


def prepare_country_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indicator_dir: str | None = None,
) -> DataFrame:
    """Merge the cost-of-living and happiness files and publish a table of six indicators per country."""
    merged = indicators.read_indicators(
        resolve_landing_zone(spark, data_dir, "indicator_files", indicator_dir)
    )
    return Outputs(spark, output_dir).publish("country_indicators", merged)


def geocode_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Reverse geocode each raw listing to its nearest place and country, and report unmapped country codes."""
    outputs = Outputs(spark, output_dir)
    points = read_table(spark, data_dir, "raw_listings").select("row_id", "lat", "lng")
    geocoded_points = build_geocoder(spark, data_dir, tree_dir).geocode(points)
    geocoded = outputs.publish("geocoded_listings", geocoded_points.drop("lat", "lng"))
    outputs.publish(
        "unnamed_country_codes", geocoding.find_unmapped_country_codes(geocoded)
    )
    return geocoded


def enrich_listings(
    spark: SparkSession, data_dir: str, tree_dir: str | None = None
) -> DataFrame:
    """Enrich raw listings with day type, city, country and country indicators."""
    raw, cost, happiness = read_tables(
        spark, data_dir, "raw_listings", "cost_of_living", "happiness"
    )
    geocoder, indicator_lookup = run_concurrently(
        spark,
        lambda: build_geocoder(spark, data_dir, tree_dir),
        lambda: LookupTable(indicators.merge_indicators(cost, happiness)),
    )
    return geocoding.enrich(raw, geocoder, indicator_lookup)


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries whose listings get no happiness score, with the likely cause and whether a proxy exists."""
    reference_tables = read_tables(
        spark, data_dir, "cost_of_living", "happiness", "country_proxies"
    )
    return indicators.countries_without_score(
        _listings_per_country(spark, data_dir), *reference_tables
    )


def suggest_country_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy name match for each country that has listings but is missing from a ranking."""
    table_names = ("cost_of_living", "happiness")
    rankings = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    return indicators.suggest_country_names(
        _listings_per_country(spark, data_dir), rankings
    )


def backfill_proxy_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill enclaves' null indicators with their proxy countries' scraped values, and publish those values."""
    staged, country_proxies, pages = read_tables(
        spark, data_dir, "staged_listings", "country_proxies", "ranking_pages"
    )
    listings = staged.select("stage_id", "country", *INDICATORS)
    proxy_indicators = Outputs(spark, output_dir).publish(
        "donor_values", proxies.donor_values(listings, country_proxies, pages)
    )
    return proxies.backfill_indicators(listings, proxy_indicators)


def recode_enclaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode enclaves to their proxy city and country, as an alternative to backfilling their indicators."""
    staged, country_proxies = read_tables(
        spark, data_dir, "staged_listings", "country_proxies"
    )
    return proxies.recode(staged.select("stage_id", "city", "country"), country_proxies)


def build_master_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    listing_dir: str | None = None,
    indicator_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Ingest, geocode, enrich and backfill the landing files, and export the result as CSV."""
    sources = load_master_sources(spark, data_dir, listing_dir, indicator_dir, tree_dir)
    return master.build_master(sources, Outputs(spark, output_dir)).drop("file_path")


def export_and_stage_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the master rows as CSV and load that export into the warehouse's typed staging table."""
    outputs = Outputs(spark, output_dir)
    master.export_master_csv(
        ensure_min_parallelism(read_table(spark, data_dir, "staged_listings")), outputs
    )
    return outputs.publish("staging", master.read_master_csv(outputs))


def _listings_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    geocoded = build_geocoder(spark, data_dir).geocode(
        read_table(spark, data_dir, "raw_listings").select("lat", "lng")
    )
    return geocoded.groupBy("country").agg(*named_exprs(listing_count="count(*)"))
