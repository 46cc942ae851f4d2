"""The shop's Parquet tables, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordergate.sources.csv_files import CsvLines
from ordergate.sources.paths import escape_glob

# Schemas of the tables written by the shop's own systems. The labelled datasets are external, so
# their schemas are inferred on read and then validated.
SCHEMAS = {
    "raw_files": "file_name string, arrived_at timestamp",
    "raw_lines": "file_name string, line_no bigint, line_text string",
    "good_files": "file_name string, arrived_at timestamp, csv_text string",
    "score_ledger": "entry_no bigint, entry string",
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "predict_requests": "request_id bigint, received_at timestamp, body string",
    "predictions": (
        "id bigint, user_id bigint, input_features string, prediction_result int,"
        " probability decimal(6,4), source string, model_version string, created_at timestamp"
    ),
    "ingestion_stats": (
        "id bigint, run_id string, file_name string, rows_total int, rows_valid int,"
        " rows_invalid int, error_summary string, ingested_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(table_path(data_dir, name)))


def read_raw_files(spark: SparkSession, data_dir: str) -> CsvLines:
    """Read the listing and lines of all raw files, without filtering by name."""
    listing, lines = (
        read_table(spark, data_dir, name) for name in ("raw_files", "raw_lines")
    )
    return CsvLines(listing, lines)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob. Use a glob so that a single file also matches.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{name}}}"))
