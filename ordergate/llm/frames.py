"""Shared DataFrame helpers for corpus operators: input cleaning, Arrow batching and skew joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks allocate arrays about 40 times the size of a batch, so batches are kept small.
ARROW_BATCH_BYTES = 2 << 20
# Ids are broadcast only if their actual row count is within this limit.
MAX_BROADCAST_IDS = 1_000_000
# One bit of a long per salt. Adaptive execution splits any partitions that are still too large.
_NUM_SALTS = 64


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame, *order_by: Column) -> DataFrame:
    """Keep the first row for each `doc_id`, ordered by `order_by` and then by text.

    The result stays partitioned by `doc_id`, so a join on it does not shuffle the texts again.
    """
    window = Window.partitionBy("doc_id").orderBy(*order_by, "text")
    duplicate_flag_col = "_" * (1 + max(map(len, docs.columns)))
    # Filtering on `row_number` would make Catalyst add a sort of all texts before the shuffle.
    flagged = docs.withColumn(duplicate_flag_col, F.lag(F.lit(1)).over(window))
    return flagged.where(F.isnull(duplicate_flag_col)).drop(duplicate_flag_col)


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all columns, for each `doc_id` marked `kept` in `results`."""
    return deduplicate_by_id(
        docs.join(results.where("kept").select("doc_id"), "doc_id", "left_semi")
    )


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by `doc_id` hash, with a broadcast hint. `df` should be narrow."""
    return F.broadcast(
        drop_null_ids(df).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast the materialized `ids` if small, to avoid shuffling the other side of a join."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids.hint("merge")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Catalyst would otherwise inline it in every lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, since a row limit does not bound text size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: StructType | str
) -> DataFrame:
    """Apply `func`, which returns a dict of output columns, to each Arrow batch of `df`."""
    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (pa.record_batch(func(b)) for b in batches), schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's batches into larger ones of about `target_bytes` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the groups that satisfy `having`.

    Unlike a window, this does not move a whole group to one task: the aggregates use partial
    aggregation and are joined back to the rows with a join salted by `doc_id`.
    """
    salted = _with_salt(df, "doc_id")
    groups = salted.groupBy(*keys).agg(*aggregates, _salt_bitmask())
    filtered_groups = groups if having is None else groups.where(having)
    return _join_salted(salted, filtered_groups, keys, "inner")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    salt_by: str = "doc_id",
) -> DataFrame:
    """Join a skewed `df` to `lookup_df` using salting. `lookup_df` must have one row per key."""
    salted = _with_salt(df, salt_by)
    lookup_with_salts = (
        salted.groupBy(join_key).agg(_salt_bitmask()).join(lookup_df, join_key)
    )
    return _join_salted(salted, lookup_with_salts, [join_key], how)


def _with_salt(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.hash(col_name), F.lit(_NUM_SALTS)))


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def _join_salted(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` and salt, replicating each group's row only for the salts it uses."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated = groups.withColumn("salt", F.explode(used_salts)).drop("salts")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
