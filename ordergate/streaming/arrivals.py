"""Run the batch jobs whenever files or requests arrive.

Each job is idempotent: it checks its own store, so a micro-batch replayed after a restart writes
no duplicates. Spark's checkpoint only avoids redelivering old input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordergate.jobs import ingestion, scoring, serving
from ordergate.layouts import USER, Layout
from ordergate.model.forest import ReorderModel
from ordergate.sources.csv_files import CsvLines, CsvTexts
from ordergate.sources.ledger import Ledger
from ordergate.sources.paths import escape_glob
from ordergate.sources.tables import SCHEMAS
from ordergate.streaming.runner import EVERY_MINUTE, EVERY_TWO_MINUTES, Schedule, start


def ingest_files(
    listing: DataFrame, lines_path: str, output: str, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Ingest a stream of distinct file names whose lines are fully written to `lines_path`."""

    def process_batch(batch_df: DataFrame) -> None:
        reader = batch_df.sparkSession.read.schema(SCHEMAS["raw_lines"])
        lines = reader.parquet(escape_glob(lines_path))
        ingestion.ingest(CsvLines(batch_df, lines, partial=True), output)

    return start(listing, process_batch, f"{output}/checkpoints/listing", schedule)


def ingest_folder(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    layout: Layout = USER,
    schedule: Schedule = EVERY_MINUTE,
    max_files: int | None = None,
    reports: str | None = None,
    archive: str | None = None,
) -> StreamingQuery:
    """Poll a folder and ingest new CSV files.

    A backlog is processed in runs of `max_files`, which limits the work lost to an interruption.
    """

    def process_batch(batch_df: DataFrame) -> None:
        while True:
            run = ingestion.ingest_folder(
                batch_df.sparkSession,
                raw_folder,
                output,
                layout,
                max_files,
                reports,
                archive,
            )
            if run is None or run.files != max_files:
                return

    return start(
        _create_trigger_stream(spark),
        process_batch,
        f"{output}/checkpoints/ticks",
        schedule,
    )


def score_files(
    texts: DataFrame,
    ledger: Ledger,
    model: ReorderModel,
    output: str,
    schedule: Schedule = EVERY_TWO_MINUTES,
) -> StreamingQuery:
    """Score a stream of files, each with a unique `file_name` and its `csv_text`.

    To swap the model, stop the stream and restart it with the new one. Each model version reads
    the whole stream once, and the ledger prevents it from rescoring already processed files.
    """

    def process_batch(batch_df: DataFrame) -> None:
        scoring.score_files(CsvTexts(batch_df), ledger, model, output)

    return start(
        texts, process_batch, f"{output}/checkpoints/files-{model.version}", schedule
    )


def score_folder(
    spark: SparkSession,
    good_folder: str,
    ledger_file: str,
    model: ReorderModel,
    output: str,
    schedule: Schedule = EVERY_TWO_MINUTES,
    strict: bool = False,
) -> StreamingQuery:
    """Poll a folder and score new CSV files."""

    def process_batch(batch_df: DataFrame) -> None:
        scoring.score_folder(
            batch_df.sparkSession, good_folder, ledger_file, model, output, strict
        )

    return start(
        _create_trigger_stream(spark),
        process_batch,
        f"{output}/checkpoints/ticks",
        schedule,
    )


def _create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a rate stream that is used only to trigger polling.

    A file source would list the folder a second time, track every name, and skip hidden files.
    """
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def score_ingested(
    spark: SparkSession,
    ingestion_root: str,
    model: ReorderModel,
    output: str,
    schedule: Schedule = EVERY_TWO_MINUTES,
) -> StreamingQuery:
    """Score the valid rows of each ingestion run under `ingestion_root` once it is committed."""
    store = ingestion.IngestionStore(spark, ingestion_root)
    ledger = Ledger(spark, f"{output}/ledger")

    def process_batch(files: DataFrame) -> None:
        runs = [run_no for (run_no,) in files.select("run_no").distinct().collect()]
        if runs:
            scoring.score_files(store.good_files(files, runs), ledger, model, output)

    committed_files = spark.readStream.schema(store.SCHEMAS["files"]).parquet(
        store.pattern("files")
    )
    return start(
        committed_files, process_batch, f"{output}/checkpoints/ingested", schedule
    )


def ingest_and_score(
    listing: DataFrame,
    lines_path: str,
    model: ReorderModel,
    output: str,
    ingest_schedule: Schedule = EVERY_MINUTE,
    score_schedule: Schedule = EVERY_TWO_MINUTES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start ingestion and scoring, writing to `<output>/ingestion` and `<output>/scoring`.

    If the ingestion schedule has no interval, scoring starts after ingestion terminates.
    """
    ingestion_root = f"{output}/ingestion"
    scoring_root = f"{output}/scoring"
    ingest_query = ingest_files(listing, lines_path, ingestion_root, ingest_schedule)
    if ingest_schedule.every is None:
        ingest_query.awaitTermination()
    return ingest_query, score_ingested(
        listing.sparkSession, ingestion_root, model, scoring_root, score_schedule
    )


def serve_requests(
    requests: DataFrame,
    model: ReorderModel,
    output: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Serve each prediction request in a stream exactly once, even if it is late or redelivered."""

    def process_batch(batch_df: DataFrame) -> None:
        serving.serve_requests(batch_df, model, output)

    return start(
        requests,
        process_batch,
        f"{output}/checkpoints/{model.layout.name}-requests",
        schedule,
    )
