"""Incremental loading of newly landed listing files into an existing warehouse."""

from __future__ import annotations

from pyspark.sql.functions import expr

from staymart.operators.joins import lookup_join
from staymart.plans.cleaning import master
from staymart.plans.warehouse import loading, staging
from staymart.plans.warehouse.deliveries import checked
from staymart.plans.warehouse.receipts import Receipt
from staymart.plans.warehouse.store import Warehouse
from staymart.sources.landing import TOP_FOLDER_EXPR
from staymart.sources.tables import Outputs, from_records


def load_new_folders(
    warehouse: Warehouse, sources: master.MasterSources, outputs: Outputs
) -> list[Receipt]:
    """Load each top-level listing folder that has no commit record as the next batch, in name order.

    Files outside any folder are grouped under the empty folder name. Each folder is loaded only once, so it must be
    complete by then. Files in loaded folders aren't read again, and all new folders are cleaned together.
    """
    loaded_folders = {commit.origin for commit in warehouse.receipts}
    next_batch_no = max((commit.number for commit in warehouse.receipts), default=0) + 1
    new_folders = dict(
        enumerate(
            [
                name
                for name in sources.listings.top_folders()
                if name not in loaded_folders
            ],
            next_batch_no,
        )
    )
    if not new_folders:
        return []
    listings = master.build_master(
        sources, outputs, expr(TOP_FOLDER_EXPR).isin(*new_folders.values())
    )
    records = [
        {"folder_name": name, "batch_no": batch_no}
        for batch_no, name in new_folders.items()
    ]
    batch_lookup = from_records(
        warehouse.spark, records, "folder_name string, batch_no int"
    )
    with_batch_no = lookup_join(
        listings.withColumn("folder_name", expr(TOP_FOLDER_EXPR)),
        batch_lookup,
        ["folder_name"],
    )
    staged = outputs.publish(
        "staging", staging.add_ingestion_columns(with_batch_no, "batch_no")
    )
    with checked(staged) as batches:
        return loading.load(warehouse, batches.named_after(new_folders))
