"""Scheduled scoring: score the good files not yet in the ledger, then append them to it.

A run commits its predictions together with the names of the files it processed, and the ledger
is updated from those names afterwards. If the job stops between the two steps, the next run finds
the names in the log and updates the ledger without rescoring the files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.jobs.prediction_log import PredictionLog, ScoringSummary
from ordergate.layouts import LABEL, USER, require_columns
from ordergate.model.forest import ReorderModel
from ordergate.operators import records
from ordergate.operators.csv_tables import parse_strictly
from ordergate.operators.parsing import number_in
from ordergate.operators.pending import parse_pending
from ordergate.session import freeze
from ordergate.sources.csv_files import CsvFiles, CsvLines
from ordergate.sources.csv_folder import read_csv_folder
from ordergate.sources.ledger import Ledger, LedgerFile
from ordergate.sources.text_files import (
    export_csv,
    build_file_lines,
    get_part_number,
    write_files,
)

logger = logging.getLogger(__name__)


class UnscorableRowError(ValueError):
    """Raised in strict mode when a row cannot be scored."""


def read_scored_files(log: PredictionLog) -> DataFrame:
    return log.keys("files", "file_name string")


def read_rejected_rows(log: PredictionLog) -> DataFrame:
    """Read the quarantined rows that could not be scored, each with its invalid cell."""
    schema = "file_name string, line_no bigint, column_name string, fault string, cell_text string"
    return log.read("rejects", schema)


def score_files(
    files: CsvFiles,
    ledger: Ledger,
    model: ReorderModel,
    output: str,
    strict: bool = False,
) -> ScoringSummary | None:
    """Score pending files into the log at `output`. Return None if there are none.

    Rows that cannot be scored are quarantined. With `strict`, any such row fails the whole run
    with UnscorableRowError instead: nothing is stored, and all files stay pending.
    """
    log = PredictionLog(files.listing.sparkSession, output)
    summary = score_pending_files(files, ledger, model, log, strict)
    ledger.follow(log, "files")
    return summary


def score_folder(
    spark: SparkSession,
    good_folder: str,
    ledger_file: str,
    model: ReorderModel,
    output: str,
    strict: bool = False,
) -> ScoringSummary | None:
    """Run `score_files` on a CSV folder with a text ledger. Files in the ledger are not opened."""
    ledger = LedgerFile(spark, ledger_file)
    files = read_csv_folder(spark, good_folder, skip=ledger.names())
    return score_files(files, ledger, model, output, strict)


def score_pending_files(
    files: CsvFiles,
    ledger: Ledger,
    model: ReorderModel,
    log: PredictionLog,
    strict: bool = False,
) -> ScoringSummary | None:
    """Score pending files and commit the predictions, without updating the ledger.

    Unreadable files and files without features stay pending. With a file-based ledger, no names
    are recorded if none of the files has a data row.
    """
    if model.layout != USER:
        raise ValueError(f"Model {model.version} does not take the user features")
    run = log.begin()
    processed_df = ledger.names().select("file_name").union(read_scored_files(log))
    pending = parse_pending(files, processed_df).where(records.has_features())
    batch = pending.with_files(freeze(pending.files))
    min_rows = 1 if isinstance(ledger, LedgerFile) else 0
    if batch.files.where(F.col("rows_total") >= min_rows).isEmpty():
        logger.info("No file waits for scoring")
        return None

    rows_df = records.read_scheduled_records(batch)
    origin_cols = [
        name
        for name in ("file_name", "good_name", "line_no")
        if name in rows_df.columns
    ]
    validated_df = freeze(
        rows_df.select(*origin_cols, *records.typed_values(USER), records.first_fault())
    )
    rejected_df = validated_df.where(F.isnotnull("cell")).select(
        "file_name", "line_no", "cell.*"
    )
    if strict and (row := rejected_df.first()):
        raise UnscorableRowError(
            f"Cannot score line {row.line_no} of {row.file_name}: {row.column_name} is {row.fault}"
        )
    valid_df = validated_df.where(F.isnull("cell")).withColumn(
        "source", F.lit(records.SCHEDULED)
    )
    summary = log.commit(
        run,
        model.predict(valid_df, LABEL),
        model,
        origin_cols,
        lambda: run.write("rejects", rejected_df),
        lambda: run.write("files", batch.files.select("file_name")),
    )
    logger.info(
        "Scored %d rows, of which %d will reorder", summary.scored, summary.will_reorder
    )
    return summary


def write_request_bodies(
    files: CsvFiles, scored_files_df: DataFrame, folder: str
) -> DataFrame:
    """Write the pending files' records as request bodies, one per line, and return the batches."""
    rows_df = records.read_scheduled_records(parse_pending(files, scored_files_df))
    batches_df = freeze(records.build_request_batches(rows_df))
    batches_df.select("predictions").write.json(str(folder))
    return batches_df


def export_scored(df: DataFrame, model: ReorderModel, folder: str) -> DataFrame:
    """Write a typed dataset as CSV with `probability` and `predicted`, and return those rows.

    Both new columns are null where a feature is missing or out of bounds.
    """
    require_columns(df, model.layout.feature_names)
    scored_df = freeze(model.predict(df, "predicted", only=model.layout.in_bounds()))
    export_csv(scored_df, folder)
    return scored_df


def export_scored_files(source: CsvLines, model: ReorderModel, folder: str) -> int:
    """Export CSV files like `export_scored`, preserving file names, columns and cell text.

    Returns the row count. Raises ValueError if a file cannot be read or lacks a feature column.
    """
    parsed = parse_strictly(source)
    features = model.layout.feature_names
    missing_cols = csv_text.absent_columns(F.col("header"), features).alias("absent")
    if (
        invalid_file := parsed.files.select("file_name", missing_cols)
        .where(F.size("absent") > 0)
        .first()
    ):
        raise ValueError(
            f"Missing columns in {invalid_file.file_name}: {', '.join(invalid_file.absent)}"
        )

    typed_df = parsed.rows(features).withColumns(
        {name: number_in(name) for name in features}
    )
    scored_df = model.predict(typed_df, "predicted", only=model.layout.in_bounds())
    padded = F.concat(
        "content", F.repeat(F.lit(","), F.col("header_width") - F.size("cells"))
    )
    decimal_probability = F.col("probability").cast("decimal(5,4)")
    line_text = F.concat_ws(
        ",", padded, *map(csv_text.number_cell, ("probability", "predicted"))
    )
    file_cols = ["file_name", "header_text", "rows_total"]
    rows_df = scored_df.withColumn("probability", decimal_probability).select(
        *file_cols, "line_no", line_text.alias("text")
    )
    header_only_df = parsed.files.where(F.col("rows_total") == 0).select(*file_cols)
    lines_df = build_file_lines(
        rows_df.unionByName(header_only_df, allowMissingColumns=True),
        name=F.col("file_name"),
        text=F.col("text"),
        order=F.col("line_no"),
        header=F.concat(
            csv_text.line_content("header_text"), F.lit(",probability,predicted")
        ),
        piece=get_part_number(F.col("line_no"), F.col("rows_total")),
    )
    write_files(lines_df, folder)
    return parsed.files.agg(F.sum("rows_total")).first()[0] or 0
