"""Jobs that create, load and repair the star schema.

The warehouse is stored in the ``warehouse`` folder of a job's output, or in ``warehouse_dir`` if the job accepts it.
Jobs that append or correct batches reuse an existing warehouse there; the others create a new one. A new warehouse
is either empty or seeded from the legacy ``stored_...`` tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from staymart.functions import literal, named_exprs, sum_exprs
from staymart.model import to_ddl
from staymart.operators.constraints import ConstraintViolation
from staymart.operators.joins import lookup_join, cross_join_single_rows, union_by_name
from staymart.operators.parallel import run_concurrently
from staymart.plans.inputs import (
    open_or_migrate_warehouse,
    open_or_build_warehouse,
    load_master_sources,
    create_seeded_warehouse,
    read_stored_members,
)
from staymart.plans.warehouse import dimensions, integrity, layout, loading, staging
from staymart.plans.warehouse.deliveries import checked
from staymart.plans.warehouse.landed import load_new_folders
from staymart.plans.warehouse.receipts import Receipt
from staymart.plans.warehouse.repair import find_duplicate_facts
from staymart.plans.warehouse.schema import (
    CITY,
    COUNTRY,
    DAY_TYPE,
    FACT_KEY,
    FACT_TABLE,
    HOST,
    LABEL_COLUMNS,
    ROOM_TYPE,
    TABLE_SCHEMAS,
    Dimension,
)
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.storage import Folder, checkpoint
from staymart.sources.tables import Outputs, from_records, read_table

_TOTAL_PRICE = "CAST(coalesce(total_price, 0) AS decimal(20,2)) AS total_price"
_NEW_MEMBER_COLUMNS = {
    "new_countries": COUNTRY,
    "new_cities": CITY,
    "new_room_types": ROOM_TYPE,
    "new_hosts": HOST,
    "new_day_types": DAY_TYPE,
}
_BATCH_LOG_SCHEMA = to_ddl(
    {"batch_no": "int"}
    | dict.fromkeys(
        [
            "staged_rows",
            "quarantined_rows",
            *_NEW_MEMBER_COLUMNS,
            "facts_added",
            "facts_total",
        ],
        "bigint",
    )
)
_FOLDER_LOG_SCHEMA = (
    "folder_name string, batch_no int, master_rows bigint, quarantined_rows bigint, new_countries bigint,"
    " new_cities bigint, facts_added bigint, total_price decimal(20,2), facts_total bigint"
)


def create_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Replace a namespace's stored dimensions with six empty tables, and return their schemas from the catalog."""
    seeded_warehouse = create_seeded_warehouse(
        spark,
        data_dir,
        output_dir,
        COUNTRY,
        CITY,
        namespace=namespace or _generate_namespace(),
    )
    warehouse = seeded_warehouse.create()

    def describe_table(name: str) -> DataFrame:
        table = spark.table(warehouse.qualified(name))
        columns = ", ".join(
            f"('{column}', {ordinal}, '{dtype}')"
            for ordinal, (column, dtype) in enumerate(table.dtypes, 1)
        )
        return table.selectExpr("count(*) AS row_count").selectExpr(
            f"'{name}' AS table_name",
            f"inline(array({columns})) AS (column_name, ordinal, data_type)",
            "row_count",
        )

    return union_by_name(map(describe_table, TABLE_SCHEMAS))


def load_dim_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new countries with their earliest indicators, and report those staged with conflicting indicators."""
    outputs = Outputs(spark, output_dir)
    warehouse = create_seeded_warehouse(spark, data_dir, outputs.folder.path, COUNTRY)
    existing_countries = warehouse.countries()
    merge = dimensions.insert_new_members(
        warehouse, _read_valid_rows(spark, data_dir), COUNTRY
    )
    conflicts, _ = run_concurrently(
        spark,
        lambda: outputs.publish("conflicting_countries", merge.conflicting_countries),
        lambda: integrity.require_no_violations(
            integrity.check_dimension_constraints(warehouse, COUNTRY)
        ),
    )
    members = dimensions.flag_new_members(warehouse, COUNTRY, existing_countries)
    flagged = members.join(
        conflicts.selectExpr("country", "true AS has_conflict"), "country", "left"
    )
    return flagged.select(*COUNTRY.columns, "is_new", "has_conflict").fillna(
        {"has_conflict": False}
    )


def load_dim_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new countries, then new cities that reference them; report cities with an orphaned country key."""
    outputs = Outputs(spark, output_dir)
    warehouse = create_seeded_warehouse(
        spark, data_dir, outputs.folder.path, COUNTRY, CITY
    )
    existing_cities = warehouse.read(CITY.name)
    dimensions.insert_new_members(
        warehouse, _read_valid_rows(spark, data_dir), COUNTRY, CITY
    )
    members = dimensions.flag_new_members(warehouse, CITY, existing_cities).select(
        *CITY.columns, "country", "is_new"
    )
    outputs.publish("cities_without_country", members.filter("country IS NULL"))
    return members


def load_dim_room_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the room type dimension in batch order, with one member per combination of name and flags."""
    return _load_in_batch_order(spark, data_dir, output_dir, ROOM_TYPE)


def load_dim_host(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the host profile dimension (superhost, multi-listing and business flags) in batch order."""
    return _load_in_batch_order(spark, data_dir, output_dir, HOST)


def load_dim_day_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the day type dimension in batch order, with one member per distinct value."""
    return _load_in_batch_order(spark, data_dir, output_dir, DAY_TYPE)


def upsert_country_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest indicators into the country dimension; insert-only loads never update them."""
    if warehouse_dir:
        warehouse = Warehouse(Folder(spark, warehouse_dir))
    else:
        warehouse = create_seeded_warehouse(spark, data_dir, output_dir, COUNTRY)
    members = dimensions.upsert_countries(
        warehouse, staging.get_latest_indicators(_read_valid_rows(spark, data_dir))
    )
    integrity.require_no_violations(
        integrity.check_dimension_constraints(warehouse, COUNTRY)
    )
    return members


def load_fact_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one fact with a surrogate key per loadable row, and return the stored facts with their dimension labels."""
    return open_or_build_warehouse(spark, data_dir, output_dir).labelled_facts()


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild and validate the star schema; return the fact count and total price per combination of members."""
    outputs = Outputs(spark, output_dir)
    staged = _read_staged(spark, data_dir)
    warehouse = Warehouse(outputs / "warehouse", namespace or _generate_namespace())
    conflicts = loading.rebuild_warehouse(
        warehouse,
        staged,
        lambda rebuilt: integrity.require_no_violations(
            integrity.check_all_constraints(rebuilt)
        ),
    )
    run_concurrently(
        spark,
        lambda: outputs.publish("conflicting_countries", conflicts),
        lambda: outputs.publish(
            "reconciliation", integrity.reconcile_counts(warehouse, staged)
        ),
    )
    totals = warehouse.totals(LABEL_COLUMNS, listing_count="1", total_price="price")
    return totals.selectExpr(*LABEL_COLUMNS, "listing_count", _TOTAL_PRICE)


def append_warehouse_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: str | None = None,
) -> DataFrame:
    """Append every staged batch and return the load log. Not idempotent: reloading a batch duplicates its facts.

    Each run records its batches as a new series. Pass the ``series`` of a failed run to resume it.
    """
    warehouse = Warehouse(Outputs(spark, output_dir) / "warehouse")
    if not warehouse.exists():
        warehouse.create(read_stored_members(spark, data_dir, COUNTRY, CITY))
    return _build_load_log(
        spark, loading.append_batches(warehouse, _read_staged(spark, data_dir), series)
    )


def load_new_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run the routine incremental load: add only new batches to the warehouse in ``output_dir``."""
    warehouse = Warehouse(Outputs(spark, output_dir) / "warehouse", namespace)
    if warehouse.exists():
        warehouse.register()
    else:
        warehouse.create()
    return _build_load_log(
        spark, loading.load_new_batches(warehouse, _read_staged(spark, data_dir))
    )


def append_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    listing_dir: str | None = None,
    indicator_dir: str | None = None,
    tree_dir: str | None = None,
) -> DataFrame:
    """Clean and load each top-level folder of listing files as the next batch, skipping folders already loaded.

    ``listing_dir`` and ``indicator_dir`` are folders of CSV files to read instead of the archived ones.
    ``tree_dir`` is where geocoding caches its search tree for later runs.
    """
    outputs = Outputs(spark, output_dir)
    warehouse, sources = run_concurrently(
        spark,
        lambda: open_or_migrate_warehouse(outputs, data_dir, warehouse_dir),
        lambda: load_master_sources(
            spark, data_dir, listing_dir, indicator_dir, tree_dir
        ),
    )
    return _build_load_log(
        spark, load_new_folders(warehouse, sources, outputs), _FOLDER_LOG_SCHEMA
    )


def replace_corrected_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Replace the facts of completed batches that were restaged; return old and new totals per batch and city."""
    warehouse = open_or_migrate_warehouse(
        Outputs(spark, output_dir), data_dir, warehouse_dir
    )
    group_cols = ["delivery", "country", "city"]
    old_totals = checkpoint(
        warehouse.totals(group_cols, old_count="1", old_total="price")
    )
    loading.correct_batches(warehouse, _read_staged(spark, data_dir))
    combined = union_by_name(
        [old_totals, warehouse.totals(group_cols, new_count="1", new_total="price")]
    )
    dtypes = {
        "old_count": "bigint",
        "old_total": "decimal(20,2)",
        "new_count": "bigint",
        "new_total": "decimal(20,2)",
    }
    measures = named_exprs(
        **{
            name: f"CAST(coalesce({name}, 0) AS {dtype})"
            for name, dtype in dtypes.items()
        }
    )
    totals = combined.groupBy(*group_cols).agg(*sum_exprs(list(dtypes)))
    return totals.select(
        *named_exprs(batch_no="int(delivery)"), "country", "city", *measures
    )


def remove_doubled_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate ``stored_facts`` per batch into ``repaired_facts``, writing the duplicates to ``removed_facts``."""
    outputs = Outputs(spark, output_dir)
    facts = read_table(spark, data_dir, "stored_facts")
    removed = outputs.publish("removed_facts", find_duplicate_facts(facts))
    repaired = outputs.publish(
        "repaired_facts",
        lookup_join(facts, removed.select(FACT_KEY), [FACT_KEY], "left_anti"),
    )
    tables = {"rows_before": facts, "rows_removed": removed, "rows_after": repaired}
    counts = cross_join_single_rows(
        *[df.selectExpr(f"count(*) AS {name}") for name, df in tables.items()]
    )
    rows_before, rows_removed, rows_after = outputs.publish(
        "reconciliation", counts
    ).first()
    if rows_before != rows_removed + rows_after:
        raise ConstraintViolation(
            f"of {rows_before} facts, {rows_removed} were removed but {rows_after} remain; keys must be unique"
        )
    return removed.select(FACT_KEY, "kept_key", "batch_no", CITY.key, "price")


def load_batches_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the batches with no constraint violations, and report why the others were rejected."""
    warehouse = create_seeded_warehouse(spark, data_dir, output_dir, COUNTRY, CITY)
    country_count = warehouse.countries().count()
    with checked(_read_staged(spark, data_dir)) as batches:
        violations_by_batch = loading.find_constraint_violations(warehouse, batches)
        accepted = batches.only(
            [
                batch_no
                for batch_no in batches.numbers
                if not violations_by_batch[batch_no]
            ]
        )
        commits_by_batch = {
            commit.number: commit for commit in loading.load(warehouse, accepted)
        }
    records = []
    for batch_no, violations in violations_by_batch.items():
        commit = commits_by_batch.get(batch_no)
        country_count += commit.new_members[COUNTRY.name] if commit else 0
        outcome = {
            "accepted": not violations,
            "facts_added": commit.facts_added if commit else 0,
        }
        records.append(
            {
                "batch_no": batch_no,
                **asdict(violations),
                **outcome,
                "country_count": country_count,
            }
        )
    return from_records(
        spark,
        records,
        "batch_no int, null_rows bigint, overflow_rows bigint, conflicting_countries bigint, accepted boolean,"
        " facts_added bigint, country_count bigint",
    )


def resume_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop before committing the last batch's facts, restart, then replay every batch.

    Returns the stored fact count and total price per batch and country.
    """
    folder = Outputs(spark, output_dir) / "warehouse"
    staged = _read_staged(spark, data_dir)
    with checked(staged) as batches, loading.prepared(
        Warehouse(folder).create(), batches
    ) as interrupted_load:
        for batch_no in batches.numbers:
            interrupted_load.commit_members(batch_no)
            if batch_no != batches.numbers[-1]:
                interrupted_load.commit_facts(batch_no)

    # Each new Warehouse sees only persisted state: the first completes the load, the second skips every batch.
    for warehouse in (Warehouse(folder), Warehouse(folder)):
        loading.load_new_batches(warehouse, staged)
    totals = warehouse.totals(
        ["delivery", "country"], listing_count="1", total_price="price"
    )
    return totals.selectExpr(
        "int(delivery) AS batch_no", "country", "listing_count", _TOTAL_PRICE
    )


def clustered_fact_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    city: str = "Orrowmere",
) -> DataFrame:
    """Cluster the fact table by its dimension keys, and run one typical lookup query per key."""
    warehouse = open_or_build_warehouse(spark, data_dir, output_dir, warehouse_dir)
    layout.cluster_facts(warehouse)
    lookups = layout.filter_facts_by_dimension(
        warehouse, layout.build_typical_filters(city)
    ) | {"all": warehouse.read(FACT_TABLE)}
    results = union_by_name(
        df.select(
            *named_exprs(
                lookup_name=literal(name),
                listing_count="count(*)",
                total_price="sum(price)",
            )
        )
        for name, df in lookups.items()
    )
    return results.selectExpr("lookup_name", "listing_count", _TOTAL_PRICE)


def _load_in_batch_order(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse(Outputs(spark, output_dir) / "warehouse").create()
    merge = dimensions.insert_new_members(
        warehouse, _read_valid_rows(spark, data_dir), dimension
    )
    members = warehouse.read(dimension.name).join(
        merge.unseen(dimension), dimension.labels
    )
    return members.selectExpr(*dimension.columns, "delivery AS first_batch")


def _build_load_log(
    spark: SparkSession, receipts: Sequence[Receipt], schema: str = _BATCH_LOG_SCHEMA
) -> DataFrame:
    records = [
        asdict(commit)
        | {
            "batch_no": commit.number,
            "folder_name": commit.origin,
            "total_price": Decimal(commit.total_price),
        }
        | {"master_rows": commit.staged_rows, "quarantined_rows": commit.unsound_rows}
        | {
            column: commit.new_members.get(dimension.name)
            for column, dimension in _NEW_MEMBER_COLUMNS.items()
        }
        for commit in receipts
    ]
    return from_records(spark, records, schema)


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_listings")


def _read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.select_valid_rows(_read_staged(spark, data_dir))


def _generate_namespace() -> str:
    return f"gold_{uuid.uuid4().hex[:12]}"
