"""Build the master dataset of listings with their location and country indicators, and export it as CSV."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from staymart.functions import literal, named_exprs
from staymart.model import FILE_HEADERS, INDICATORS, MASTER_COLUMNS, to_ddl
from staymart.operators import profiling
from staymart.operators.joins import LookupTable, union_by_name
from staymart.operators.parallel import run_concurrently
from staymart.plans.cleaning import proxies
from staymart.plans.cleaning.geocoding import Geocoder
from staymart.plans.cleaning.indicators import read_indicators
from staymart.plans.cleaning.listings import STACKED_COLUMNS, ingest_listing_files
from staymart.sources.csv_files import export_csv, import_csv
from staymart.sources.landing import LandingZone
from staymart.sources.storage import materialize
from staymart.sources.tables import Outputs, Table

EXPORT_NAME = "master_csv"


@dataclass(frozen=True)
class MasterSources:
    """The inputs required to build the master dataset."""

    listings: LandingZone
    downloads: LandingZone
    places: DataFrame
    country_codes: DataFrame
    ranking_pages: DataFrame
    country_proxies: DataFrame
    tree_dir: str | None = None


class CleaningStages(NamedTuple):
    """The output of each cleaning stage. Listings retain their source ``file_path``."""

    stacked: DataFrame
    geocoded: DataFrame
    indicators: DataFrame
    enriched: DataFrame
    master: DataFrame


def ingest_listings(files: DataFrame, outputs: Outputs) -> DataFrame:
    """Publish the files' records as ``stacked_listings`` and ``overlong_records``; return the former."""
    listings_table = Table(outputs / "stacked_listings", to_ddl(STACKED_COLUMNS))
    ingest_listing_files(files, listings_table, Table(outputs / "overlong_records"))
    return listings_table.read()


def clean_listings(
    sources: MasterSources, outputs: Outputs, path_filter: Column | None = None
) -> CleaningStages:
    """Ingest, geocode, enrich and backfill all listing files, or those whose ``file_path`` matches ``path_filter``."""
    stacked, geocoder, indicator_lookup = run_concurrently(
        sources.places.sparkSession,
        lambda: ingest_listings(sources.listings.read(path_filter), outputs),
        lambda: Geocoder(sources.places, sources.country_codes, sources.tree_dir),
        lambda: LookupTable(
            outputs.publish("country_indicators", read_indicators(sources.downloads))
        ),
    )
    geocoded = geocoder.geocode(stacked).select(*stacked.columns, "city", "country")
    enriched = materialize(
        indicator_lookup.join(geocoded, ["country"]).select(
            *geocoded.columns, *INDICATORS
        )
    )
    proxy_indicators = proxies.donor_values(
        enriched, sources.country_proxies, sources.ranking_pages
    )
    master = proxies.backfill_indicators(
        enriched, outputs.publish("donor_values", proxy_indicators)
    )
    return CleaningStages(stacked, geocoded, indicator_lookup.table, enriched, master)


def build_master(
    sources: MasterSources, outputs: Outputs, path_filter: Column | None = None
) -> DataFrame:
    """Run :func:`clean_listings`, export the result and publish a data quality report for each lossy step."""
    stages = clean_listings(sources, outputs, path_filter)
    missing_score_counts = (
        stages.enriched.filter("happiness_score IS NULL")
        .groupBy("country")
        .agg(*named_exprs(listing_count="count(*)"))
    )
    run_concurrently(
        sources.places.sparkSession,
        lambda: export_master_csv(stages.master, outputs),
        lambda: outputs.publish(
            "duplicate_rows",
            profiling.duplicate_count(stages.stacked.drop("file_path")),
        ),
        lambda: outputs.publish("countries_without_score", missing_score_counts),
        lambda: outputs.publish(
            "null_counts", profiling.null_counts(stages.master.drop("file_path"))
        ),
    )
    return stages.master


def profile_stages(stages: CleaningStages) -> DataFrame:
    """Return the schema profile of every stage, labelled with its ``stage_name``."""
    return union_by_name(
        profiling.schema_profile(df.drop("file_path")).selectExpr(
            f"{literal(name)} AS stage_name", "*"
        )
        for name, df in stages._asdict().items()
    )


def export_master_csv(master: DataFrame, outputs: Outputs) -> None:
    """Overwrite the CSV export with the master columns of ``master``."""
    export_csv(master.select(*MASTER_COLUMNS), outputs / EXPORT_NAME, FILE_HEADERS)


def read_master_csv(outputs: Outputs) -> DataFrame:
    """Read the current CSV export using the master dataset's schema."""
    return import_csv(outputs / EXPORT_NAME, MASTER_COLUMNS, FILE_HEADERS)
