"""Exact deduplication using a cuckoo filter index.

Texts are duplicates if they are identical after ASCII lowercasing. Only digests are indexed. A
document whose digest has no index hit is unique, and its text is not shuffled. The remaining
candidates are grouped by digest and compared by content.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.cuckoo import DigestIndex
from ordergate.session import freeze


def text_digests(docs: DataFrame, with_content: bool = False) -> DataFrame:
    """Return `doc_id`, the normalized text's SHA-256 `digest`, and optionally its `content`."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        contents = pc.ascii_lower(batch["text"])
        digests = [hashlib.sha256(content.as_buffer()).digest() for content in contents]
        columns = {"doc_id": batch["doc_id"], "digest": pa.array(digests, pa.binary())}
        return {**columns, "content": contents} if with_content else columns

    schema = "doc_id bigint, digest binary" + ", content string" * with_content
    return frames.map_batches(
        frames.drop_null_ids(frames.texts(docs)), hash_batch, schema
    )


def find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, DigestIndex]:
    """Return a deduplication result for each row, and an index of the retained texts.

    Results have `doc_id`, `keep_id` (the largest id among equal texts), `group_size`, `kept` and
    `digest`. Null text is treated as empty. Rows with a null `doc_id` are dropped. Duplicate rows
    are each counted and each get a result. Other columns are ignored.
    """
    digests = freeze(text_digests(docs))
    index, hits = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    candidate_ids = _matching_doc_ids(digests, hits)
    contents = text_digests(
        docs.join(candidate_ids, "doc_id", "semi"), with_content=True
    )
    aggregates = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    verified = frames.with_group_aggregates(
        freeze(contents), ["digest", "content"], aggregates
    )
    unique = digests.join(candidate_ids, "doc_id", "anti").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    results = unique.unionByName(verified.drop("content"))
    return results.select("doc_id", "keep_id", "group_size", is_kept, "digest"), index


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row, with all columns, for each id that `find_exact_duplicates` keeps."""
    return frames.filter_kept_documents(docs, find_exact_duplicates(docs)[0])


def find_existing_duplicates(
    new_docs: DataFrame, index: DigestIndex, corpus: DataFrame
) -> DataFrame:
    """Return the `doc_id` of each new row whose text is in `corpus`, and the match's `held_id`.

    `corpus` is the output of `text_digests` with content for the indexed documents. Only new rows
    that hit the index are compared with it. Store it bucketed by `digest` to avoid shuffling it.
    """
    digests = freeze(text_digests(new_docs))
    candidates = new_docs.join(
        _matching_doc_ids(digests, index.probe(digests)), "doc_id", "semi"
    )
    existing = corpus.groupBy("digest", F.col("content").alias("held")).agg(
        F.max("doc_id").alias("held_id")
    )
    joined = frames.skew_join(
        text_digests(candidates, with_content=True), existing, "digest"
    )
    return joined.where(F.col("content") == F.col("held")).select("doc_id", "held_id")


def _matching_doc_ids(digests: DataFrame, hits: DataFrame) -> DataFrame:
    ids = frames.skew_join(digests, hits, "digest", "semi").select("doc_id")
    return frames.broadcast_if_small(freeze(ids))
