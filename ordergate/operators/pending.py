"""Reconcile the good-data folder with the ledger to identify scored and pending files."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import first_matching_label, named, coalesce_zero
from ordergate.functions.times import MICROS_PER_HOUR, timestamp_literal, micros_between
from ordergate.operators.ordering import rank_rows
from ordergate.operators.parsing import ParsedFiles, parse_files
from ordergate.operators.records import scoring_status
from ordergate.session import freeze
from ordergate.sources.csv_files import CsvFiles, is_csv_name


def parse_pending(files: CsvFiles, scored_files: DataFrame) -> ParsedFiles:
    """Parse the CSV files whose `file_name` is not in `scored_files`."""
    return parse_files(files.named_csv().without(scored_files))


def build_queue(pending: ParsedFiles) -> DataFrame:
    """Assign queue numbers to the pending files, ordered by file name."""
    # Materialize first, or the sort would reparse every file to sample its range boundaries.
    files = freeze(
        pending.files.select("file_name", *named(status=scoring_status()), "rows_total")
    )
    ranked = rank_rows(files, ["file_name"], into="queue_no")
    return ranked.rows.select("file_name", "queue_no", "status", "rows_total")


def audit_ledger(
    listing: DataFrame, ledger_names: DataFrame, now: date | datetime
) -> DataFrame:
    """Classify each file in the folder or ledger as scored, gone or pending (with wait time)."""
    entry_counts = ledger_names.groupBy("file_name").agg(F.count("*").alias("entries"))
    existing_files = listing.where(is_csv_name()).select(
        "file_name", "arrived_at", F.lit(1).alias("here")
    )
    is_pending = F.isnull("entries")
    waiting_hours = F.floor(
        micros_between("arrived_at", timestamp_literal(now)) / MICROS_PER_HOUR
    )
    return existing_files.join(entry_counts, "file_name", "full").select(
        "file_name",
        *named(
            state=first_matching_label(
                {"pending": is_pending, "gone": F.isnull("here")}, "scored"
            ),
            entries=coalesce_zero("entries"),
            arrived_at=F.col("arrived_at"),
            waiting_hours=F.when(is_pending, waiting_hours),
        ),
    )
