"""Substring deduplication: remove passages that also occur in a document with a smaller id.

Documents are hash-partitioned once into batches of about 1 MB, and hashes into buckets. Then:

1. Batches emit the recompression anchors of their windows; buckets return those emitted more than
   once. A duplicate window always has a shared anchor, and most windows do not.
2. Batches emit the full hash and document id of each window with a shared anchor; buckets return
   the smallest document id for each hash that occurs in multiple documents.
3. Batches remove the windows that occur in an earlier document.

A batch emits each hash at most twice, however often it occurs, so a very common passage costs no
more than a partial aggregation. All records from one batch to one bucket are shuffled as one row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    run_start_mask,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from ordergate.llm.recompression import anchors, hash_windows

BATCH_BYTES = 1 << 20
_BATCHES_PER_BUCKET = 6

_PACKET_SCHEMA = "sender int, receiver int, payload binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint,"
    " removed array<struct<start: int, length: int>>, text string"
)
# An anchor's high 32 bits select the bucket and only its low 32 bits are shuffled.
# A hash collision only costs an extra check.
_ANCHOR_DTYPE = np.dtype(np.uint32)
_OCCURRENCE_DTYPE = np.dtype([("name", np.uint64), ("doc_id", np.int64)])


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, parcel_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, and all windows are
    matched against the original input. For each document, returns `n_words`, `n_removed`, the
    `removed` spans (zero-based, in words) and the remaining words joined by spaces as `text`.
    Windows are treated as equal when their 64-bit hashes and their buckets match.

    Null or empty text has no words, and no words are removed from text shorter than a window.
    Repeats within a single document are kept. Rows with a null `doc_id` are dropped; for duplicate
    ids, the row whose text sorts first is used. Other columns are ignored.
    """
    spark = docs.sparkSession
    frames.limit_arrow_batches(spark)
    texts_df = frames.drop_null_ids(frames.texts(docs))
    (total_bytes,) = texts_df.agg(
        F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))
    ).first()
    num_batches = max(
        total_bytes // parcel_bytes, spark.sparkContext.defaultParallelism
    )
    num_buckets = max(
        num_batches // _BATCHES_PER_BUCKET, frames.shuffle_partitions(spark)
    )

    def emit_anchors(key: tuple, table: pa.Table) -> pa.Table:
        batch = _DocumentBatch.of(table, window)
        hashes = batch.anchors()
        is_start = run_start_mask(hashes) | run_start_mask(batch.owners)
        hashes = hashes[is_start][
            _first_and_last_occurrences(hashes[is_start], batch.owners[is_start])
        ]
        return _serialize_packets(
            key, (hashes >> 32) % num_buckets, hashes.astype(_ANCHOR_DTYPE)
        )

    def find_shared_anchors(key: tuple, packets: pa.Table) -> pa.Table:
        senders, hashes = _deserialize_packets(packets, _ANCHOR_DTYPE)
        packed_keys = np.sort(
            hashes.astype(np.uint64) << 32 | senders.astype(np.uint64)
        )
        is_start = run_start_mask(packed_keys >> 32)
        shared = packed_keys[
            ~(is_start & np.roll(is_start, -1)) & run_start_mask(packed_keys)
        ]
        return _serialize_packets(
            key, shared & 0xFFFFFFFF, (shared >> 32).astype(_ANCHOR_DTYPE)
        )

    def emit_candidate_windows(
        key: tuple, table: pa.Table, packets: pa.Table
    ) -> pa.Table:
        batch = _DocumentBatch.of(table, window)
        is_shared = pc.is_in(
            batch.anchors().astype(_ANCHOR_DTYPE),
            pa.array(_deserialize_packets(packets, _ANCHOR_DTYPE)[1]),
        )
        candidates = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
        hashes, bucket_hashes = hash_windows(
            batch.names, batch.starts[candidates], window
        )
        selected = _first_and_last_occurrences(hashes, batch.owners[candidates])
        doc_ids = batch.doc_ids[batch.owners[candidates[selected]]]
        occurrences = np.rec.fromarrays([hashes[selected], doc_ids], _OCCURRENCE_DTYPE)
        return _serialize_packets(
            key, bucket_hashes[selected] % num_buckets, occurrences
        )

    def find_duplicate_windows(key: tuple, packets: pa.Table) -> pa.Table:
        senders, occurrences = _deserialize_packets(packets, _OCCURRENCE_DTYPE)
        groups, num_groups = _factorize(occurrences["name"])
        min_doc_ids = np.full(num_groups, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, groups, np.ascontiguousarray(occurrences["doc_id"]))
        duplicates = np.flatnonzero(occurrences["doc_id"] > min_doc_ids[groups])
        first_seen = np.rec.fromarrays(
            [occurrences["name"][duplicates], min_doc_ids[groups[duplicates]]],
            _OCCURRENCE_DTYPE,
        )
        return _serialize_packets(key, senders[duplicates], first_seen)

    def remove_duplicate_windows(table: pa.Table, packets: pa.Table) -> pa.Table:
        batch = _DocumentBatch.of(table, window)
        first_seen = _deserialize_packets(packets, _OCCURRENCE_DTYPE)[1]
        hashes = hash_windows(batch.names, batch.starts, window)[0]
        positions = (
            pc.index_in(hashes, pa.array(first_seen["name"])).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(positions >= 0)
        is_duplicate = (
            batch.doc_ids[batch.owners[matched]]
            > first_seen["doc_id"][positions[matched]]
        )
        return batch.without(batch.starts[matched[is_duplicate]])

    # All three steps reuse this single shuffle of the texts.
    batches = (
        texts_df.withColumn(
            "parcel", F.pmod(F.xxhash64("doc_id"), F.lit(num_batches)).cast("int")
        )
        .repartition(frames.shuffle_partitions(spark), "parcel")
        .groupBy("parcel")
    )
    anchors_df = batches.applyInArrow(emit_anchors, _PACKET_SCHEMA)
    shared_df = anchors_df.groupBy("receiver").applyInArrow(
        find_shared_anchors, _PACKET_SCHEMA
    )
    candidates_df = batches.cogroup(shared_df.groupBy("receiver")).applyInArrow(
        emit_candidate_windows, _PACKET_SCHEMA
    )
    duplicates_df = candidates_df.groupBy("receiver").applyInArrow(
        find_duplicate_windows, _PACKET_SCHEMA
    )
    return batches.cogroup(duplicates_df.groupBy("receiver")).applyInArrow(
        remove_duplicate_windows, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DocumentBatch:
    """Tokenized documents, sorted and deduplicated by id.

    `names` holds the word hashes; `starts` and `owners` hold each window's word offset and
    document index.
    """

    doc_ids: np.ndarray
    words: TokenizedTexts
    names: np.ndarray
    window: int
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> _DocumentBatch:
        order = pc.sort_indices(
            table, [("doc_id", "ascending"), ("text", "ascending")]
        ).to_numpy()
        table = table.take(order[run_start_mask(table["doc_id"].to_numpy()[order])])
        words = TokenizedTexts.of(table["text"].combine_chunks())
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        doc_indices = offsets_to_row_indices(sizes_to_offsets(window_counts))
        return cls(
            table["doc_id"].to_numpy(),
            words,
            words.names(),
            window,
            starts,
            doc_indices,
        )

    def anchors(self) -> np.ndarray:
        return anchors(self.names, self.starts, self.window)

    def without(self, starts: np.ndarray) -> pa.Table:
        """Remove the windows at `starts` (ascending word offsets) and return the result rows."""
        offsets = self.words.offsets
        doc_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_span_start = run_start_mask(doc_indices) | (
            np.diff(starts, prepend=0) > self.window
        )
        span_starts = starts[is_span_start]
        doc_indices = doc_indices[is_span_start]
        lengths = starts[np.roll(is_span_start, -1)] + self.window - span_starts
        removed_counts = np.bincount(doc_indices, lengths, len(self.doc_ids)).astype(
            np.int64
        )
        remaining_words = self.words.vocabulary.take(
            np.delete(self.words.codes, concat_ranges(span_starts, lengths))
        )
        spans = [
            (span_starts - offsets[doc_indices]).astype(np.int32),
            lengths.astype(np.int32),
        ]
        span_offsets = sizes_to_offsets(
            np.bincount(doc_indices, minlength=len(self.doc_ids))
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": self.words.counts,
                "n_removed": removed_counts,
                "removed": to_list_array(
                    span_offsets, pa.StructArray.from_arrays(spans, ["start", "length"])
                ),
                "text": pc.binary_join(
                    to_list_array(
                        sizes_to_offsets(self.words.counts - removed_counts),
                        remaining_words,
                    ),
                    " ",
                ),
            }
        )


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, int]:
    encoded = pa.array(hashes).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _first_and_last_occurrences(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the first index of each hash, plus the last if it is in a different document.

    `doc_indices` must be sorted in ascending order.
    """
    groups, num_groups = _factorize(hashes)
    positions = np.arange(len(hashes))
    first = np.full(num_groups, len(hashes))
    last = np.zeros(num_groups, np.int64)
    np.minimum.at(first, groups, positions)
    np.maximum.at(last, groups, positions)
    return np.concatenate([first, last[doc_indices[first] != doc_indices[last]]])


def _serialize_packets(
    key: tuple, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Serialize the records into one row per receiver, with a binary payload."""
    packed_keys = np.sort(receivers.astype(np.int64) << 32 | np.arange(len(records)))
    group_starts = np.flatnonzero(run_start_mask(packed_keys >> 32))
    offsets = (np.append(group_starts, len(records)) * records.itemsize).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(packed_keys & 0xFFFFFFFF).tobytes()),
    ]
    return pa.table(
        {
            "sender": pa.repeat(key[0], len(group_starts)),
            "receiver": (packed_keys[group_starts] >> 32).astype(np.int32),
            "payload": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def _deserialize_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the payloads into parallel arrays of senders and records."""
    counts = pc.binary_length(packets["payload"]).to_numpy() // dtype.itemsize
    records = np.frombuffer(b"".join(packets["payload"].to_numpy()), dtype)
    return np.repeat(packets["sender"].to_numpy(), counts), records
