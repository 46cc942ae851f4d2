"""A sharded index of SHA-256 digests, backed by cuckoo filters (Fan et al., 2014).

Each shard is one row containing its filter (two bytes per slot) and the stored digests, which are
used to rebuild the filter on overflow. Lookups read only the filters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import to_list_array, hash_uint64
from ordergate.session import freeze

DIGESTS_PER_SHARD = 1 << 17
_DIGEST = np.dtype("S32")
_SLOTS = 4
_FIRST_BUCKETS = 16
_MOST_EVICTIONS = 64


class CuckooFilter:
    """Stores 16-bit fingerprints, four per bucket, each in its primary or alternate bucket."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS)

    @classmethod
    def empty(cls, num_buckets: int = _FIRST_BUCKETS) -> CuckooFilter:
        return cls(np.zeros(num_buckets * _SLOTS, np.uint16))

    def place(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each digest's nonzero fingerprint and primary bucket."""
        words = digests.view(np.uint64).reshape(-1, 4)
        return (words[:, 0] % 0xFFFF + 1).astype(np.uint16), words[:, 1] % len(
            self.slots
        )

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Test membership, with no false negatives and a false positive rate of about 0.01%."""
        fingerprints, primary = self.place(digests)
        return self._holds(primary, fingerprints) | self._holds(
            self._other(primary, fingerprints), fingerprints
        )

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests. Return False on overflow, which loses entries and requires a rebuild."""
        fingerprints, buckets = self.place(digests)
        for attempt in range(_MOST_EVICTIONS):
            if not len(fingerprints):
                break
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[targets] == 0
            eviction_slots = (hash_uint64(targets + (attempt << 32)) % _SLOTS).astype(
                np.int64
            )
            slot_idx = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[first_idx], self.slots[targets, slot_idx] = (
                self.slots[targets, slot_idx],
                fingerprints[first_idx],
            )
            buckets[first_idx] = self._other(targets, fingerprints[first_idx])
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Remove one fingerprint per digest. Every digest must have been inserted."""
        fingerprints, primary = self.place(digests)
        while len(fingerprints):
            buckets = np.where(
                self._holds(primary, fingerprints),
                primary,
                self._other(primary, fingerprints),
            )
            targets, first_idx = np.unique(buckets, return_index=True)
            self.slots[
                targets,
                (self.slots[targets] == fingerprints[first_idx, None]).argmax(axis=1),
            ] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            primary = np.delete(primary, first_idx)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == fingerprints[:, None]).any(axis=1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ hash_uint64(fingerprints.astype(np.uint64)) % len(self.slots)


@dataclass
class Shard:
    """A filter with exactly one fingerprint for each of the stored `keys`."""

    filter: CuckooFilter
    keys: np.ndarray

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Insert new digests and return those that matched the filter before insertion."""
        hits = [digests[:0]]
        while len(digests):
            pending, digests = np.split(digests, [len(self.filter.slots)])
            while len(pending):
                is_hit = self.filter.contains(pending)
                hits.append(pending[is_hit])
                pending = pending[~is_hit]
                # Insert one digest per bucket at a time, so duplicates always hit the first copy.
                first_idx = np.unique(self.filter.place(pending)[1], return_index=True)[
                    1
                ]
                self._store(pending[first_idx])
                pending = np.delete(pending, first_idx)
        distinct_hits = np.unique(np.concatenate(hits))
        self._store(distinct_hits[~np.isin(distinct_hits, self.keys)])
        return distinct_hits

    def delete(self, digests: np.ndarray) -> np.ndarray:
        """Delete and return only stored digests; others could remove a colliding fingerprint."""
        should_delete = np.isin(self.keys, digests)
        deleted, self.keys = self.keys[should_delete], self.keys[~should_delete]
        self.filter.delete(deleted)
        return deleted

    def _store(self, digests: np.ndarray) -> None:
        self.keys = np.concatenate([self.keys, digests])
        while not self.filter.insert(digests):
            self.filter, digests = (
                CuckooFilter.empty(2 * len(self.filter.slots)),
                self.keys,
            )


@dataclass(frozen=True)
class DigestIndex:
    """An index whose `shards` (`shard`, `slots`, `keys`) can be saved as Parquet and reloaded.

    All operations take a DataFrame with a 32-byte binary `digest` column and ignore nulls.
    The index is immutable: updates return a new index.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_digests: int) -> DigestIndex:
        null_binary = F.lit(None).cast("binary")
        shards = spark.range(0).select(
            F.col("id").cast("int"), null_binary, null_binary
        )
        shard_count = max(
            expected_digests // DIGESTS_PER_SHARD, 4 * frames.shuffle_partitions(spark)
        )
        return cls(shards.toDF("shard", "slots", "keys"), shard_count)

    def insert(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Return the updated index and hits: existing or duplicate digests, and false positives."""
        return self._change(digests, Shard.insert)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return the index without `digests`, ignoring any that are not present."""
        return self._change(digests, Shard.delete)[0]

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return the distinct `digests` found in the index, including a few false positives."""

        def probe_shard(shard_table: pa.Table, digest_table: pa.Table) -> pa.Table:
            queries = np.unique(_from_arrow(digest_table["digest"]))
            return pa.table(
                {
                    "digest": _to_arrow(
                        queries[_load_filter(shard_table).contains(queries)]
                    )
                }
            )

        filters = self.shards.select("shard", "slots").groupBy("shard")
        return filters.cogroup(self._routed(digests)).applyInArrow(
            probe_shard, "digest binary"
        )

    def _change(
        self, digests: DataFrame, operation: Callable[[Shard, np.ndarray], np.ndarray]
    ) -> tuple[DigestIndex, DataFrame]:
        def update_shard(
            key: tuple, shard_table: pa.Table, digest_table: pa.Table
        ) -> pa.Table:
            keys = np.frombuffer(b"".join(shard_table["keys"].to_pylist()), _DIGEST)
            shard = Shard(_load_filter(shard_table), keys)
            hits = operation(shard, _from_arrow(digest_table["digest"]))
            return pa.table(
                {
                    "shard": pa.array(key, pa.int32()),
                    "slots": [shard.filter.slots.tobytes()],
                    "keys": [shard.keys.tobytes()],
                    "found": to_list_array(np.array([0, len(hits)]), _to_arrow(hits)),
                }
            )

        schema = "shard int, slots binary, keys binary, found array<binary>"
        cogrouped = self.shards.groupBy("shard").cogroup(self._routed(digests))
        updated = freeze(cogrouped.applyInArrow(update_shard, schema))
        hits = updated.select(F.explode("found").alias("digest"))
        return DigestIndex(updated.drop("found"), self.shard_count), hits

    def _routed(self, digests: DataFrame):
        """Group by shard, keeping up to two copies of a digest per batch (enough for a hit)."""

        def limit_duplicates(batch: pa.RecordBatch) -> dict:
            values, counts = pc.value_counts(batch["digest"]).flatten()
            return {
                "digest": pa.concat_arrays(
                    [values, values.filter(pc.greater(counts, 1))]
                )
            }

        reduced = frames.map_batches(
            digests.select("digest").dropna(), limit_duplicates, "digest binary"
        )
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shard_count)).cast("int")
        return reduced.withColumn("shard", shard).groupBy("shard")


def _load_filter(shard_table: pa.Table) -> CuckooFilter:
    slots = bytearray(b"".join(shard_table["slots"].to_pylist()))
    return (
        CuckooFilter(np.frombuffer(slots, np.uint16)) if slots else CuckooFilter.empty()
    )


def _from_arrow(digests: pa.ChunkedArray) -> np.ndarray:
    return digests.to_numpy().astype(_DIGEST)


def _to_arrow(digests: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(digests.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(_DIGEST.itemsize), len(digests), buffers
    ).cast("binary")
