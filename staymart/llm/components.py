"""Connected components of a graph given as an edge list of 64-bit node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from staymart.functions import named_exprs
from staymart.operators.joins import LookupTable
from staymart.sources.storage import checkpoint

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with the ``root`` that identifies its component.

    Each iteration contracts every node into its neighbour with the lowest random rank. This shrinks the graph by a
    constant factor, for both chains and stars, and needs only aggregations and salted joins. Once at most
    ``task_links`` edges remain, a single task resolves the rest.
    """
    edges, leader_mappings = checkpoint(edges), []
    while edges.count() > task_links:
        leader_mappings.append(
            checkpoint(_select_leaders(edges, seed=len(leader_mappings)))
        )
        leaders = LookupTable(leader_mappings[-1].toDF("old", "new"))
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            "a != b"
        )
        edges = checkpoint(
            contracted.select(
                *named_exprs(a="least(a, b)", b="greatest(a, b)")
            ).distinct()
        )
    roots = checkpoint(
        edges.repartition(1).mapInArrow(
            _resolve_components_locally, "node bigint, root bigint"
        )
    )
    for leaders in reversed(leader_mappings):
        roots = checkpoint(
            _relabel(leaders, "root", LookupTable(roots.toDF("old", "new")))
        )
    return roots


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_exprs = [
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS node)"
        for endpoint in "ab"
    ]
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(rank_exprs)}) AS lower"
    )
    return endpoints.groupBy("node").agg(*named_exprs(root="min(lower).node"))


def _relabel(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    joined = mapping.join(df.withColumn("old", col(column)), ["old"])
    return joined.withColumn(column, coalesce("new", "old")).select(*df.columns)


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        yield pa.record_batch(
            list(
                local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
            ),
            ["node", "root"],
        )
