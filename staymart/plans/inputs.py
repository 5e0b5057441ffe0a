"""Input helpers shared by jobs across subject areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.model import to_ddl
from staymart.operators.parallel import run_concurrently
from staymart.plans.cleaning.geocoding import Geocoder
from staymart.plans.cleaning.master import MasterSources
from staymart.plans.warehouse.loading import rebuild_warehouse
from staymart.plans.warehouse.schema import (
    CITY,
    COUNTRY,
    DAY_TYPE,
    HOST,
    ROOM_TYPE,
    Dimension,
)
from staymart.plans.warehouse.staging import select_loadable_facts
from staymart.plans.warehouse.store import Warehouse
from staymart.plans.warehouse.takeover import migrate_warehouse
from staymart.sources.archive import UnpackedLandingZone
from staymart.sources.landing import LandingZone
from staymart.sources.storage import Folder, get_scratch_root
from staymart.sources.tables import Outputs, from_records, read_table, read_tables

# The legacy system's dimension tables, and its day types by surrogate key.
_STORED_TABLES = {
    COUNTRY: "stored_countries",
    CITY: "stored_cities",
    ROOM_TYPE: "stored_room_types",
    HOST: "stored_hosts",
}
_STORED_DAY_TYPES = {1: "weekend", 3: "weekday", 6: "midweek"}


def resolve_landing_zone(
    spark: SparkSession,
    data_dir: str,
    archive_table: str,
    landing_dir: str | None = None,
) -> LandingZone:
    """Return a landing zone for ``landing_dir`` if given, or else unpack ``archive_table`` into a scratch folder."""
    if landing_dir:
        return LandingZone(Folder(spark, landing_dir))
    return UnpackedLandingZone(get_scratch_root(spark).until_exit("landing")).add(
        read_table(spark, data_dir, archive_table)
    )


def build_geocoder(
    spark: SparkSession, data_dir: str, tree_dir: str | None = None
) -> Geocoder:
    """Build a geocoder from the ``places`` and ``country_codes`` tables."""
    return Geocoder(*read_tables(spark, data_dir, "places", "country_codes"), tree_dir)


def load_master_sources(
    spark: SparkSession,
    data_dir: str,
    listing_dir: str | None = None,
    indicator_dir: str | None = None,
    tree_dir: str | None = None,
) -> MasterSources:
    """Load the master dataset's inputs, unpacking the archive for any CSV directory that isn't given."""
    listing_zone, indicator_zone, reference_tables = run_concurrently(
        spark,
        lambda: resolve_landing_zone(spark, data_dir, "listing_files", listing_dir),
        lambda: resolve_landing_zone(spark, data_dir, "indicator_files", indicator_dir),
        lambda: read_tables(
            spark,
            data_dir,
            "places",
            "country_codes",
            "ranking_pages",
            "country_proxies",
        ),
    )
    return MasterSources(listing_zone, indicator_zone, *reference_tables, tree_dir)


def read_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loadable facts from ``staged_listings``, with natural keys instead of surrogate keys."""
    return select_loadable_facts(read_table(spark, data_dir, "staged_listings"))


def read_stored_members(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Read the legacy system's members for the given dimensions."""
    return dict(
        zip(
            dimensions,
            read_tables(spark, data_dir, *map(_STORED_TABLES.get, dimensions)),
        )
    )


def create_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *dimensions: Dimension,
    namespace: str | None = None,
) -> Warehouse:
    """Create a warehouse seeded only with the legacy members of the given dimensions."""
    warehouse = Warehouse(Outputs(spark, output_dir) / "warehouse", namespace)
    return warehouse.create(read_stored_members(spark, data_dir, *dimensions))


def open_or_migrate_warehouse(
    outputs: Outputs, data_dir: str, warehouse_dir: str | None, clustered: bool = False
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir`` or under ``outputs``, migrating the legacy one if none exists yet."""
    spark = outputs.folder.spark
    warehouse = Warehouse(
        Folder(spark, warehouse_dir) if warehouse_dir else outputs / "warehouse"
    )
    if warehouse.exists():
        return warehouse
    day_types = [
        dict(zip(DAY_TYPE.columns, member)) for member in _STORED_DAY_TYPES.items()
    ]
    members = read_stored_members(spark, data_dir, *_STORED_TABLES)
    members[DAY_TYPE] = from_records(spark, day_types, to_ddl(DAY_TYPE.columns))
    return migrate_warehouse(
        warehouse,
        members,
        *read_tables(spark, data_dir, "stored_facts", "stored_batches"),
        clustered,
    )


def open_or_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    warehouse_dir: str | None = None,
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir`` if given, or else build one from a full load of ``staged_listings``."""
    if warehouse_dir:
        return Warehouse(Folder(spark, warehouse_dir))
    warehouse = Warehouse(Outputs(spark, output_dir) / "warehouse")
    rebuild_warehouse(warehouse, read_table(spark, data_dir, "staged_listings"))
    return warehouse
