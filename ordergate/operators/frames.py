"""DataFrame helpers for controlling broadcasts, partitioning and predicate pushdown."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import total

# Maximum measured size of a broadcast table, including a fixed overhead per row.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 96

# Target input size for a task that sorts or hashes its rows.
TASK_BYTES = 128 << 20

_COPIES_PER_TASK = 1 << 16


def fits_broadcast(
    df: DataFrame, row_bytes: Column, num_copies: Column | int = 1
) -> bool:
    """Check whether `df` fits the broadcast limit with each row replicated `num_copies` times."""
    (size,) = df.select(estimate_table_bytes(row_bytes, num_copies)).first()
    return is_within_broadcast_limit(size)


def estimate_table_bytes(row_bytes: Column, num_copies: Column | int = 1) -> Column:
    """Return an aggregate that estimates memory use with each row replicated `num_copies` times."""
    return total((row_bytes.cast("bigint") + _BYTES_PER_ROW) * num_copies)


def is_within_broadcast_limit(size: int) -> bool:
    return size <= BROADCAST_BYTES


def num_partitions_for_bytes(spark: SparkSession, size: int) -> int:
    """Return a multiple of the core count that splits `size` into partitions of at most TASK_BYTES."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(size / (num_cores * TASK_BYTES)), 1)


def except_keys(rows: DataFrame, done: DataFrame, key: str) -> DataFrame:
    """Anti-join `rows` against `done` on `key`, deduplicating the keys of `done` before any shuffle."""
    return rows.join(done.select(key).distinct(), key, "left_anti")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for columns that are expensive to parse.

    Catalyst pushes a `where` below the projections it depends on by inlining their expressions,
    which parses each row many times. A generator is not pushed down.
    """
    return df.withColumn("kept", F.explode(F.when(condition, F.lit([0])))).drop("kept")


def repartition_small_scan(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that may leave cores idle. Larger scans are returned unchanged.

    Spark divides a few small files into one split per core, but Parquet is read by whole row
    groups, so most of those splits can be empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_parallelism = (
        _file_count(df) >= num_cores or df.rdd.getNumPartitions() > num_cores
    )
    return df if has_enough_parallelism else df.repartition(num_cores, *keys)


def num_cpu_bound_partitions(source: DataFrame) -> int:
    """Return a partition count for CPU-bound work, since AQE coalescing only considers data size.

    Uses one per input file, capped at the session's shuffle partitions, but at least one per core.
    """
    spark = source.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(_file_count(source), shuffle_partitions),
    )


def _file_count(df: DataFrame) -> int:
    """Count input files using Spark's file index, without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def repeat_rows(
    df: DataFrame, keys: Sequence[str], num_copies: Column, into: str
) -> DataFrame:
    """Emit each row `num_copies` times, numbered from 0. Large counts are split across tasks."""
    batch_start = F.col("first_copy")
    last_index = num_copies.cast("bigint") - 1
    return (
        df.where(num_copies > 0)
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_TASK))),
        )
        .repartition(num_cpu_bound_partitions(df), *keys, batch_start)
        .withColumn(
            into,
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + _COPIES_PER_TASK - 1, last_index)
                )
            ),
        )
        .drop("first_copy")
    )
