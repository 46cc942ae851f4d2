"""Run streaming queries that pass each micro-batch to an idempotent handler."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger and retry settings. With no interval, process all available input and stop."""

    every: str | None = None
    retries: int = 1
    retry_seconds: float = 30


AVAILABLE_NOW = Schedule()
EVERY_MINUTE = Schedule("1 minute")
EVERY_TWO_MINUTES = Schedule("2 minutes")


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a streaming query that calls `handler` on each micro-batch.

    The handler must be idempotent: Spark replays the last batch after a restart, and failed
    batches are retried here. For an aggregation, the handler receives only the updated rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for _ in range(schedule.retries):
            try:
                handler(batch_df)
                return
            except Exception:
                logger.exception(
                    "Batch %d failed; again in %s s", batch_id, schedule.retry_seconds
                )
                time.sleep(schedule.retry_seconds)
        handler(batch_df)

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
