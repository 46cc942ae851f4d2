"""Streaming aggregations that incrementally maintain tables from a log.

Late rows are always included, so there is no watermark and the state store holds one entry per
output row. Each micro-batch upserts the updated values of the rows it changed, which makes
replays idempotent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordergate.operators import history, statistics
from ordergate.sources.store import KeyedTable
from ordergate.streaming.runner import EVERY_MINUTE, Schedule, start


class LiveTable(NamedTuple):
    query: StreamingQuery
    table: KeyedTable

    def when_done(self) -> DataFrame:
        """Wait for the streaming query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def daily_reorder_rate(
    log: DataFrame, output: str, schedule: Schedule = EVERY_MINUTE
) -> LiveTable:
    """Maintain the reorder rate per day and source from a stream of predictions."""
    return _start_upsert_stream(
        history.daily_rate_by_source(log), ["created_date", "source"], output, schedule
    )


def latest_predictions(
    log: DataFrame, output: str, schedule: Schedule = EVERY_MINUTE
) -> LiveTable:
    """Maintain the latest prediction per user from a stream of predictions."""
    return _start_upsert_stream(
        history.get_latest_per_user(log), ["user_id"], output, schedule
    )


def quality_windows(
    stats: DataFrame, output: str, schedule: Schedule = EVERY_MINUTE
) -> LiveTable:
    """Maintain the quality grade per sliding window from a stream of ingestion statistics."""
    return _start_upsert_stream(
        statistics.quality_windows(stats), ["window_start"], output, schedule
    )


def _start_upsert_stream(
    agg_df: DataFrame, keys: list[str], output: str, schedule: Schedule
) -> LiveTable:
    table = KeyedTable(agg_df.sparkSession, output, keys, agg_df.schema)
    return LiveTable(
        start(agg_df, table.upsert, f"{output}/checkpoints/table", schedule), table
    )
