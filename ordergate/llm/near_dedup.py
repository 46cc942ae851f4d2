"""Cluster near duplicates by weighted Jaccard similarity: BagMinHash, LSH and exact verification.

LSH buckets are neither expanded into pairs nor capped:

1. Link documents with identical shingle bags and continue with one representative.
2. Compare each bucket member with the bucket's lowest-id document. This connects most of a
   near-duplicate group of any size at linear cost.
3. In buckets that still span several clusters, compare documents outside the largest cluster with
   all members. First, prune documents that overlap too little with other clusters to reach the
   threshold, for example when shared boilerplate caused the collision.

Comparisons run on tiles of bounded size, and each task emits only a spanning forest per tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import to_list_array, offsets_to_row_indices
from ordergate.llm.bagminhash import ShingleBags, hash_bands, weighted_jaccard
from ordergate.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from ordergate.operators.frames import repartition_small_scan
from ordergate.session import freeze


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity, LSH and tiling parameters.

    With 32 bands of 5 rows, the false negative rate at similarity 0.8 is three in a million. A tile
    has two blocks, each of about `block_shingles` or `block_documents`, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_shingles: int = 150_000
    block_documents: int = 512


DEFAULT_SETTINGS = NearDedupSettings()


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per id: `doc_id`, `class_id` (the cluster's lowest id) and `kept` (true for that
    id). Clusters are connected components of the pairs whose multisets of lowercase word shingles
    meet the similarity threshold. A text shorter than a shingle matches only the same words; null
    and empty texts form one cluster. Rows with a null `doc_id` are dropped. Rows sharing an id are
    one document, which can match on any of its texts. Other columns are ignored.
    """
    documents = frames.drop_null_ids(frames.texts(docs))
    sketches = freeze(_compute_sketches(documents, settings))
    aggs = [F.min("doc_id").alias("root"), F.count("*").alias("members")]
    is_shared = F.col("members") > 1
    duplicates = frames.with_group_aggregates(
        sketches.select("doc_id", "bag"), ["bag"], aggs, is_shared
    )

    representatives = sketches.groupBy("bag").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
        F.first("bands").alias("bands"),
    )
    banded = representatives.select(
        "doc_id", "size", F.explode("bands").alias("bucket")
    )
    members = freeze(frames.with_group_aggregates(banded, ["bucket"], aggs, is_shared))
    candidate_ids = frames.broadcast_if_small(
        freeze(members.select("doc_id").distinct())
    )
    candidates = freeze(documents.join(candidate_ids, "doc_id", "semi").distinct())

    first_pass_entries = members.select(
        F.col("root").alias("arena"),
        "doc_id",
        F.col("doc_id").alias("label"),
        (F.col("doc_id") == F.col("root")).alias("is_probe"),
        "size",
    )
    clusters = connected_components(
        _verify_candidates(first_pass_entries, candidates, settings)
    )
    non_roots = members.where(
        (F.col("members") > 2) & (F.col("doc_id") != F.col("root"))
    ).drop("root")
    labelled = non_roots.join(clusters, "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("label"), "size"
    )
    cross_edges = _verify_candidates(
        _cross_cluster_entries(labelled, candidates, settings), candidates, settings
    )

    roots = connected_components(
        clusters.union(cross_edges).union(duplicates.select("doc_id", "root"))
    )
    return (
        sketches.select("doc_id")
        .distinct()
        .join(roots, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("root", "doc_id").alias("class_id"),
            F.isnull("root").alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    return frames.filter_kept_documents(docs, cluster_near_duplicates(docs, settings))


def _compute_sketches(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        bags = ShingleBags.of(batch["text"], settings.shingle_words)
        hashes = hash_bands(
            bags.signatures(settings.bands * settings.band_rows), settings.bands
        )
        return {
            "doc_id": batch["doc_id"],
            "bag": pa.array(bags.digests(), pa.binary()),
            "size": bags.sizes,
            "bands": to_list_array(
                np.arange(len(batch) + 1) * settings.bands, hashes.ravel()
            ),
        }

    schema = "doc_id bigint, bag binary, size bigint, bands array<bigint>"
    return frames.map_batches(repartition_small_scan(documents), sketch_batch, schema)


def _cross_cluster_entries(
    labelled: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build comparison entries for buckets that span several clusters.

    The label of a bucket's largest cluster is used as the comparison group key (`arena`).
    """
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    mixed = freeze(
        frames.with_group_aggregates(
            labelled, ["bucket"], [is_mixed], F.col("is_mixed")
        )
    )
    texts = candidates.join(mixed.select("doc_id", "label").distinct(), "doc_id")
    eligible = freeze(
        mixed.join(_filter_by_overlap_bound(texts, settings), "doc_id", "semi")
    )
    bucket_groups = (
        eligible.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "label"))["label"].alias("arena"), is_mixed)
        .where("is_mixed")
    )
    entries = frames.skew_join(eligible, bucket_groups.drop("is_mixed"), "bucket")
    is_probe = (F.col("label") != F.col("arena")).alias("is_probe")
    return entries.select("arena", "doc_id", "label", is_probe, "size")


def _filter_by_overlap_bound(
    texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return ids whose shingle overlap with all other clusters combined meets the threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        bags = ShingleBags.of(batch["text"], settings.shingle_words)
        row_indices = offsets_to_row_indices(bags.offsets)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "label": batch["label"].take(row_indices),
            "size": bags.sizes[row_indices],
            "element": bags.elements().view(np.int64),
        }

    schema = "doc_id bigint, label bigint, size bigint, element bigint"
    elements = frames.map_batches(texts, explode_shingles, schema)
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    return (
        frames.with_group_aggregates(
            elements, ["element"], [is_mixed], F.col("is_mixed")
        )
        .groupBy("doc_id", "size")
        .count()
        .where(F.col("count") / F.col("size") >= settings.threshold)
        .select("doc_id")
    )


def _verify_candidates(
    entries: DataFrame, candidates: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compare each probe with its group (`arena`) and return edges between matching labels."""

    def verify_tiles(batch: pa.RecordBatch) -> dict:
        labels, is_probe, texts = batch["entries"].flatten().flatten()
        labels = labels.to_numpy()
        is_probe = is_probe.to_numpy(zero_copy_only=False)
        bags = ShingleBags.of(texts, settings.shingle_words)
        elements = bags.elements()
        sizes = bags.sizes
        edges = []
        for start, stop in pairwise(batch["entries"].offsets.to_pylist()):
            probes = np.flatnonzero(is_probe[start:stop])
            tile_labels = labels[start:stop]
            tile = elements[bags.offsets[start] : bags.offsets[stop]]
            is_match = (
                weighted_jaccard(tile, sizes[start:stop], probes) >= settings.threshold
            )
            rows, columns = np.nonzero(
                is_match & (tile_labels[probes, None] != tile_labels)
            )
            edges.append(
                contract_edges(tile_labels[probes[rows]], tile_labels[columns])
            )
        nodes, roots = np.concatenate(edges, axis=1)
        return {"doc_id": nodes, "root": roots}

    tiles = (
        _assign_tiles(entries.distinct(), settings)
        .join(candidates, "doc_id")
        .repartition(frames.shuffle_partitions(entries.sparkSession), "arena", "tile")
        .groupBy("arena", "tile")
        .agg(F.collect_list(F.struct("label", "is_probe", "text")).alias("entries"))
    )
    return frames.map_batches(tiles.select("entries"), verify_tiles, EDGE_SCHEMA)


def _assign_tiles(entries: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Hash each group's probes, then its other entries, into blocks. A tile pairs a probe block
    with a later block; a self-pair is needed only when the group has a single block."""
    load = F.greatest(
        F.col("size") / settings.block_shingles, F.lit(1 / settings.block_documents)
    )

    def count_blocks(is_probe: bool):
        capped_load = F.when(
            F.col("is_probe") == is_probe, F.least(load, F.lit(1.0))
        ).otherwise(0)
        return F.ceil(F.sum(capped_load.cast("decimal(10,8)"))).cast("int")

    block_counts = [
        count_blocks(True).alias("probing"),
        count_blocks(False).alias("passive"),
    ]
    left = F.col("block")
    right = F.col("other")
    num_blocks = F.col("probing") + F.col("passive")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(F.col("is_probe"), F.pmod(doc_hash, "probing")).otherwise(
        F.col("probing") + F.pmod(doc_hash, F.greatest("passive", F.lit(1)))
    )
    num_paired_blocks = F.when(F.col("is_probe"), num_blocks).otherwise(
        F.col("probing")
    )
    return (
        frames.with_group_aggregates(entries, ["arena"], block_counts)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .where((left != right) | (num_blocks == 1))
        .withColumn("tile", F.least(left, right) * num_blocks + F.greatest(left, right))
        .select("arena", "tile", "doc_id", "label", "is_probe")
    )
