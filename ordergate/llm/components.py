"""Connected components of an edge list, using per-partition contraction and pointer jumping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.session import freeze

EDGE_SCHEMA = "doc_id bigint, root bigint"
EDGES_PER_TASK = 500_000


def contract_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of non-root nodes and their roots (each component's minimum node)."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (cross_edges := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, cross_edges.max(axis=0), cross_edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[cross_edges]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `doc_id` in `edges` with its component's minimum id as `root`.

    Edges are partitioned by their larger endpoint to avoid skew on high-degree roots. Each task
    contracts its edges in batches of `links_per_task`, then every edge moves to its root's root.
    """

    def contract_partition(batches):
        for batch in frames.coalesce_batches(batches, 16 * links_per_task):
            nodes, roots = contract_edges(
                batch["doc_id"].to_numpy(), batch["root"].to_numpy()
            )
            yield pa.record_batch({"doc_id": nodes, "root": roots})

    endpoint_cols = ("doc_id", "root")
    edges = freeze(
        edges.select(
            F.greatest(*endpoint_cols).alias("doc_id"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    num_partitions = edges.count() // links_per_task + 1
    while True:
        star_edges = freeze(
            edges.repartition(num_partitions, "doc_id").mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        node_roots = star_edges.select(
            "doc_id", F.col("root").alias("above")
        ).unionByName(
            star_edges.select(
                F.col("root").alias("doc_id"), F.col("root").alias("above")
            )
        )
        # A node has not converged if it has multiple roots, or has a root and is also one itself.
        unconverged = freeze(
            node_roots.groupBy(F.col("doc_id").alias("root"))
            .agg(F.min("above").alias("above"), F.max("above").alias("other"))
            .where(F.col("above") < F.col("other"))
            .drop("other")
        )
        num_unconverged = unconverged.count()
        if not num_unconverged:
            return star_edges
        if num_unconverged <= frames.MAX_BROADCAST_IDS:
            joined = star_edges.join(F.broadcast(unconverged), "root", "left")
        else:
            joined = frames.skew_join(star_edges, unconverged, "root", "left")
        edges = joined.select("doc_id", F.coalesce("above", "root").alias("root"))
