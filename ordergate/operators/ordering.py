"""Row numbering and lag for data too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.logic import coalesce_zero
from ordergate.operators.lanes import block_id
from ordergate.session import freeze

# Bigint keys are bucketed into blocks of 2^16 values, and those into groups of 2^24 blocks. A
# window thus holds at most 65,536 rows or 2^24 block totals, regardless of key distribution.
BLOCK_BITS = (16, 24)

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_COUNTER_BITS = 33


class RankedRows(NamedTuple):
    rows: DataFrame
    total: int


def rank_rows(
    rows: DataFrame, order: Sequence[Column | str], into: str = "position"
) -> RankedRows:
    """Assign global 1-based row numbers. The `order` columns must uniquely identify each row.

    Rows are numbered within range partitions, then offset by the sizes of earlier partitions.
    Range boundaries are resampled on every evaluation, so the sorted rows are materialized first.
    """
    sorted_rows = freeze(
        rows.orderBy(*order).withColumn(into, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(into, _COUNTER_BITS).cast("int")
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(ordered_sizes, initial=1)))
    position = F.get(offsets, partition_id) + F.col(into) % (1 << _COUNTER_BITS)
    return RankedRows(
        sorted_rows.withColumn(into, position), sum(partition_sizes.values())
    )


def number_rows(
    rows: DataFrame, order: str, groups: Sequence[str] = (), into: str = "position"
) -> DataFrame:
    """Assign 1-based row numbers per group, ordered by a bigint column unique within the group."""
    return _running_sum(rows, F.lit(1), order, groups, into, BLOCK_BITS).select(
        *rows.columns, into
    )


def _running_sum(
    rows: DataFrame,
    value: Column,
    order: str,
    groups: Sequence[str],
    into: str,
    block_bits: Sequence[int],
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    Each block of keys uses its own window, offset by the total of the preceding blocks. Offsets
    are computed recursively over one row per block. A group's first block needs no offset, so
    single-block groups, the common case, add no offset rows to the join.
    """

    def cumulative_sum(partition_keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order)
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not block_bits:
        return rows.withColumn(into, cumulative_sum(groups))

    block_column = f"{order}_block"
    block_sum = F.col("block_sum")
    keys = [block_column, *groups]
    bucketed = rows.withColumn(block_column, block_id(order, block_bits[0]))
    block_totals = bucketed.groupBy(*keys).agg(F.sum(value).alias("block_sum"))
    offsets = _running_sum(
        block_totals, block_sum, block_column, groups, into, block_bits[1:]
    ).select(*keys, (F.col(into) - block_sum).alias("carried"))
    positive_offsets = offsets.where(F.col("carried") > 0)
    # One shuffle by block serves both the join and the window. Otherwise, Spark may shuffle all
    # rows to match the offsets, which are in a single partition when there are no groups.
    return (
        bucketed.join(positive_offsets.repartition(*keys).hint("merge"), keys, "left")
        .withColumn(into, coalesce_zero("carried") + cumulative_sum(keys))
        .drop(block_column, "carried")
    )


def with_lag(ranked: DataFrame, position: str, value: Column, into: str) -> DataFrame:
    """Add the previous row's `value` and drop the first row. Positions must be consecutive.

    Each block of positions is one window partition, which includes the previous block's last row.
    """
    current_position = F.col(position)
    bits = BLOCK_BITS[0]
    block_ids = F.sequence(
        F.shiftright(current_position, bits), F.shiftright(current_position + 1, bits)
    )
    window = Window.partitionBy("block").orderBy(position)
    return (
        ranked.withColumn("block", F.explode(block_ids))
        .withColumns(
            {into: F.lag(value).over(window), "nth": F.row_number().over(window)}
        )
        .where(F.col("nth") > 1)
        .drop("block", "nth")
    )
