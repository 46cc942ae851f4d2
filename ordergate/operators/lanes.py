"""Salting for skewed joins, where the number of salt buckets scales with group size.

Most files have ten rows, but a single file may hold a third of all rows. A row's *lane* (salt
bucket) is derived from its line number, so a small file uses one lane while a huge one spans
thousands. File-level attributes are replicated only to the lanes the file uses, and joined on
(file, lane). No task receives an entire large file, and small files incur no overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import named

LANE_BITS = 13
NUM_LANES = 65_521


def lane_id(order_column: str) -> Column:
    """Assign blocks of 2^LANE_BITS consecutive bigint values to lanes, round-robin.

    NUM_LANES is prime so that keys with a regular stride still reach every lane.
    """
    return F.pmod(block_id(order_column, LANE_BITS), F.lit(NUM_LANES)).cast("int")


def block_id(order_column: str, bits: int) -> Column:
    """Return the ID of the block of 2^bits consecutive values that contains a bigint.

    The result is non-nullable, so joining on it adds no null filter to the underlying scans.
    """
    return F.coalesce(F.shiftright(order_column, bits), F.lit(0))


def collect_lanes() -> Column:
    """Collect a group's lane IDs for `join_by_lane`: at most NUM_LANES, whatever its size."""
    return F.collect_set("lane")


def join_by_lane(
    df: DataFrame,
    group_attributes: DataFrame,
    keys: Sequence[str],
    broadcast: bool = False,
) -> DataFrame:
    """Join each row to its group's attributes, dropping unmatched rows.

    `df` needs a `lane` column, and `group_attributes` one row per group with `lanes`. Set
    `broadcast` only after checking the size of `group_attributes`.
    """
    per_lane = group_attributes.withColumn("lane", F.explode("lanes")).drop("lanes")
    return df.join(F.broadcast(per_lane) if broadcast else per_lane, [*keys, "lane"])


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], order_column: str, **aggregates: Column
) -> DataFrame:
    """Compute `aggregate OVER (PARTITION BY keys)` without shuffling a whole group to one task."""
    salted = df.withColumn("lane", lane_id(order_column))
    group_stats = salted.groupBy(*keys).agg(*named(lanes=collect_lanes(), **aggregates))
    return join_by_lane(salted, group_stats, keys).drop("lane")
