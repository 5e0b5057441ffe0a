"""Detection of duplicate facts caused by repeated loads or re-sent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from staymart.functions import named_exprs
from staymart.operators.joins import lookup_join
from staymart.plans.warehouse.schema import FACT_KEY
from staymart.sources.storage import checkpoint, materialize


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that match a lower-keyed fact on all other columns, with the lowest such key as ``kept_key``.

    The comparison is null-safe. Only a hash of each fact is shuffled; facts that share a hash are then compared in full.
    """
    hashed = facts.withColumn(
        "_content", struct(*[name for name in facts.columns if name != FACT_KEY])
    )
    hashed = hashed.withColumn("_hash", xxhash64("_content"))
    duplicate_hashes = checkpoint(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = materialize(
        lookup_join(hashed, duplicate_hashes, ["_hash"], "left_semi").select(
            FACT_KEY, "_content"
        )
    )
    min_keys = checkpoint(
        candidates.groupBy("_content").agg(*named_exprs(kept_key=f"min({FACT_KEY})"))
    )
    duplicates = lookup_join(candidates, min_keys, ["_content"], "inner").filter(
        f"{FACT_KEY} > kept_key"
    )
    return duplicates.select(FACT_KEY, "_content.*", "kept_key")
