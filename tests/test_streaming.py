"""Check that streams match an uninterrupted run regardless of batching, failures and restarts."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordergate.jobs.ingestion import IngestionStore
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.plans import streams, streams_sql
from ordergate.plans.ingestion_sql import ALERTS
from ordergate.plans.scoring_sql import NEW_PREDICTIONS
from ordergate.plans.serving_sql import USER_PREDICTIONS
from ordergate.sources.ledger import Ledger
from ordergate.sources.tables import read_table, stream_table, table_path
from ordergate.streaming import arrivals, live_tables, runner
from ordergate.streaming.runner import Schedule
from tests.support import (
    assert_matches_sql,
    csv,
    run_sql,
    collect_sorted_tuples,
    write_folder,
)

NO_RETRY = Schedule(retries=0)


class MicroBatchSource:
    """A streaming source that delivers a table in three parts, one per micro-batch."""

    def __init__(self, spark, data_dir: str, name: str, folder: Path):
        self._rows = pq.read_table(table_path(data_dir, name))
        self._target = Path(table_path(folder / "feed", name))
        self._target.mkdir(parents=True)
        self.stream = stream_table(spark, folder / "feed", name, files_per_batch=1)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            rows = self._rows.take(list(range(part, len(self._rows), 3)))
            pq.write_table(rows, self._target / ".draft")
            (self._target / ".draft").rename(self._target / f"part{part}.parquet")

    def run_with_a_stop(self, run_stream) -> None:
        self.deliver(2, 0)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
        self.deliver(1)
        run_stream()


def assert_columns_match_sql(df, sql, data_dir):
    columns = run_sql(f"FROM ({sql}) LIMIT 0", data_dir).column_names
    assert_matches_sql(df.select(*columns), sql, data_dir)


@pytest.mark.parametrize(
    ("follow", "source", "sql"),
    [
        (
            live_tables.daily_reorder_rate,
            "predictions",
            streams_sql.DAILY_RATE_BY_SOURCE,
        ),
        (live_tables.latest_predictions, "predictions", streams_sql.LATEST_PREDICTIONS),
        (live_tables.quality_windows, "ingestion_stats", streams_sql.QUALITY_WINDOWS),
    ],
    ids=["daily rate", "latest", "windows"],
)
def test_live_tables_recover_after_restart(
    spark, awkward_dir, tmp_path, stop_at_commit, follow, source, sql
):
    batch_source = MicroBatchSource(spark, awkward_dir, source, tmp_path)

    def run_stream():
        return follow(
            batch_source.stream, str(tmp_path / "table"), NO_RETRY
        ).when_done()

    stop_at_commit(2, after=True)
    batch_source.run_with_a_stop(run_stream)
    assert_matches_sql(run_stream(), sql, awkward_dir)


def test_files_are_scored_exactly_once_across_restart(
    spark, awkward_dir, tmp_path, stop_at_commit, live
):
    batch_source = MicroBatchSource(spark, awkward_dir, "good_files", tmp_path)
    log = PredictionLog(spark, tmp_path)
    ledger = Ledger(
        spark, tmp_path / "ledger", read_table(spark, awkward_dir, "score_ledger")
    )

    def run_stream():
        arrivals.score_files(
            batch_source.stream, ledger, live, log.root, NO_RETRY
        ).awaitTermination()

    stop_at_commit(1, after=True)
    batch_source.run_with_a_stop(run_stream)
    assert_columns_match_sql(log.answers(), NEW_PREDICTIONS, awkward_dir)
    ids = collect_sorted_tuples(log.predictions(), "id")
    assert len(set(ids)) == len(ids)


def test_streaming_log_matches_scheduled_scoring(spark, shop_dir):
    sql = f"""SELECT file_name, line_no, user_id, probability, reordered::INT AS prediction_result,
        source FROM ({NEW_PREDICTIONS})"""
    assert_matches_sql(
        streams.stream_score_files(spark, shop_dir).drop("id"), sql, shop_dir
    )


def test_requests_are_served_exactly_once_across_restart(
    spark, awkward_dir, tmp_path, stop_at_commit, live
):
    batch_source = MicroBatchSource(spark, awkward_dir, "predict_requests", tmp_path)

    def run_stream():
        arrivals.serve_requests(
            batch_source.stream, live, str(tmp_path), NO_RETRY
        ).awaitTermination()

    stop_at_commit(2, after=True)
    batch_source.run_with_a_stop(run_stream)
    assert_columns_match_sql(
        PredictionLog(spark, tmp_path).answers(), USER_PREDICTIONS, awkward_dir
    )


@pytest.mark.parametrize("commit", [2, 3], ids=["in ingestion", "in scoring"])
def test_ingestion_and_scoring_recover_after_restart(
    spark, awkward_dir, tmp_path, stop_at_commit, live, commit
):
    batch_source = MicroBatchSource(spark, awkward_dir, "raw_files", tmp_path)
    job_args = (
        batch_source.stream,
        table_path(awkward_dir, "raw_lines"),
        live,
        str(tmp_path),
    )

    def run_stream():
        for query in arrivals.ingest_and_score(*job_args, NO_RETRY, NO_RETRY):
            query.awaitTermination()

    stop_at_commit(commit, after=True)
    batch_source.run_with_a_stop(run_stream)
    log = PredictionLog(spark, tmp_path / "scoring")
    assert_columns_match_sql(log.answers(), streams_sql.SCORED_RAW_ROWS, awkward_dir)
    assert_columns_match_sql(
        IngestionStore(spark, tmp_path / "ingestion").table("alerts"),
        ALERTS,
        awkward_dir,
    )


def test_failed_batch_is_retried_once(spark, awkward_dir, tmp_path):
    batch_source = MicroBatchSource(spark, awkward_dir, "score_ledger", tmp_path)
    attempt_times = []

    def process_batch(batch_df):
        attempt_times.append(time.monotonic())
        if len(attempt_times) != 2:
            raise OSError("storage is away")

    batch_source.deliver(0, 1)
    query = runner.start(
        batch_source.stream,
        process_batch,
        str(tmp_path / "state"),
        Schedule(retry_seconds=0.2),
    )
    with pytest.raises(StreamingQueryException, match="storage is away"):
        query.awaitTermination()
    assert len(attempt_times) == 4
    assert attempt_times[1] - attempt_times[0] >= 0.2


def await_next_batch(query):
    """Wait until a micro-batch that started after this call has completed."""

    def get_last_batch_id():
        return query.lastProgress["batchId"] if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id:
        assert not query.awaitTermination(0.2)


def test_files_in_watched_folder_are_ingested_and_scored(spark, tmp_path, live):
    raw_folder = write_folder(tmp_path / "raw", {})
    store = IngestionStore(spark, tmp_path / "ingested")
    ingestion_query = arrivals.ingest_folder(
        spark, raw_folder, store.root, schedule=Schedule("1 second", 0)
    )
    try:
        await_next_batch(ingestion_query)
        assert store.run_count() == 0
        for name, text in {
            "_a.csv": csv("1,2,3,4,1", "1,2,3,4,1"),
            "z 0:00.csv": "",
        }.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(Path(raw_folder, name))
            await_next_batch(ingestion_query)
    finally:
        ingestion_query.stop()
    ingested = collect_sorted_tuples(store.table("files"), "file_name", "rows_valid")
    assert ingested == [("_a.csv", 1), ("z 0:00.csv", 0)]

    log = PredictionLog(spark, tmp_path / "log")
    ledger_path = str(tmp_path / "ledger.txt")
    scoring_query = arrivals.score_folder(
        spark, store.good_folder, ledger_path, live, log.root, NO_RETRY
    )
    scoring_query.awaitTermination()
    assert collect_sorted_tuples(log.predictions(), "file_name", "user_id") == [
        ("good__a.csv", 1)
    ]


def test_backlog_ingestion_respects_max_files_per_run(spark, tmp_path):
    raw_folder = write_folder(
        tmp_path / "raw", {f"{name}.csv": csv("1,2,3,4,1") for name in "abc"}
    )
    store = IngestionStore(spark, tmp_path / "ingested")
    query = arrivals.ingest_folder(
        spark, raw_folder, store.root, schedule=NO_RETRY, max_files=2
    )
    query.awaitTermination()
    run_by_file = dict(
        collect_sorted_tuples(store.table("files"), "file_name", "run_no")
    )
    assert run_by_file == {"a.csv": 1, "b.csv": 1, "c.csv": 2}


def test_ingestion_and_scoring_run_concurrently(spark, awkward_dir, tmp_path, live):
    batch_source = MicroBatchSource(spark, awkward_dir, "raw_files", tmp_path)
    schedule = Schedule("1 second", retries=0)
    lines_path = table_path(awkward_dir, "raw_lines")
    queries = arrivals.ingest_and_score(
        batch_source.stream, lines_path, live, str(tmp_path), schedule, schedule
    )
    try:
        batch_source.deliver(0, 1, 2)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    log = PredictionLog(spark, tmp_path / "scoring")
    assert_columns_match_sql(log.answers(), streams_sql.SCORED_RAW_ROWS, awkward_dir)
