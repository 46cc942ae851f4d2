"""Queries over the raw folder (`raw_files`, `raw_lines`) and the ingestion log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.jobs import ingestion
from ordergate.layouts import LABEL, USER
from ordergate.operators import (
    duplicates,
    expectations,
    profiling,
    routing,
    statistics,
    validation,
)
from ordergate.operators.ordering import number_rows
from ordergate.operators.parsing import ParsedLines, parse_lines
from ordergate.session import freeze, unique_work_folder
from ordergate.sources.csv_files import is_csv_name
from ordergate.sources.store import RunStore
from ordergate.sources.tables import read_raw_files, read_table
from ordergate.sources.text_files import write_files


def parse_raw_files(
    spark: SparkSession, data_dir: str, typed: bool = False
) -> ParsedLines:
    return parse_lines(read_raw_files(spark, data_dir).named_csv(), typed)


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job and return each file's row counts, criticality and output names."""
    output_dir = unique_work_folder(spark, "ingestion")
    ingestion.ingest(read_raw_files(spark, data_dir), output_dir)
    return (
        ingestion.IngestionStore(spark, output_dir)
        .table("files")
        .select(*validation.REPORT_COLUMNS)
    )


def grade_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return the same per-file report without writing output."""
    graded_df = validation.grade_files(parse_raw_files(spark, data_dir, typed=True))
    return graded_df.select(*validation.REPORT_COLUMNS)


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all readable files by column name."""
    return profiling.map_cells_to_columns(parse_raw_files(spark, data_dir))


def raw_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's status: ignored (non-CSV name), readable, or its error and line."""
    non_csv_df = read_table(spark, data_dir, "raw_files").where(~is_csv_name())
    ignored_df = non_csv_df.select(
        "file_name", *named(status=F.lit("ignored"), rows_total=F.lit(0))
    )
    statuses_df = profiling.get_file_statuses(parse_raw_files(spark, data_dir))
    return statuses_df.unionByName(ignored_df, allowMissingColumns=True)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect non-numeric values in numeric columns."""
    return profiling.infer_column_types(parse_raw_files(spark, data_dir))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each incoming row as valid or invalid and list all its failure reasons."""
    validated_df = validation.validate_cells(
        parse_raw_files(spark, data_dir, typed=True)
    )
    reasons = validation.row_reasons().alias("reasons")
    return validation.flag_rows(validated_df).select(
        "file_name", "line_no", "is_bad", reasons
    )


def expectation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default expectation suite against each readable file."""
    suite = expectations.build_default_suite(USER)
    return expectations.evaluate(parse_raw_files(spark, data_dir), suite)


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value that fails a range check, with its count and first occurrence."""
    return profiling.find_unexpected_values(parse_raw_files(spark, data_dir))


def repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows within each file, with the line number of their first occurrence."""
    return duplicates.find_duplicate_rows(parse_raw_files(spark, data_dir, typed=True))


def route_good_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows to the good folder and return them typed, with output file and position."""
    parsed = parse_raw_files(spark, data_dir, typed=True)
    valid_df = freeze(validation.good_rows(parsed, keep=["lane", "line_text"]))
    graded = parsed.with_files(
        freeze(validation.grade_by_good_rows(parsed.files, valid_df))
    )
    lines_df = routing.row_lines(graded.describe(valid_df), "good_name", "rows_valid")
    write_files(lines_df, unique_work_folder(spark, "good"))
    return graded.describe(number_rows(valid_df, "line_no", ["file_name"])).select(
        "file_name", "line_no", "good_name", "position", *USER.required, LABEL
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines in the bad folder and return their raw text and rejection cause."""
    parsed = parse_raw_files(spark, data_dir, typed=True)
    flagged_df = validation.flag_rows(validation.validate_cells(parsed))
    invalid_df = freeze(flagged_df.where(F.col("is_bad")).select(*routing.LINE_COLUMNS))
    graded = parsed.with_files(
        freeze(validation.grade_by_bad_rows(parsed.files, invalid_df))
    )
    lines_df = routing.quarantine(graded, invalid_df)
    write_files(
        routing.quarantine_file_lines(lines_df), unique_work_folder(spark, "bad")
    )
    return lines_df.select("file_name", "line_no", "bad_name", "cause", "line_text")


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one alert per file with Medium or High criticality and return the alerts table."""
    alerts_df = validation.alerts(grade_raw_files(spark, data_dir))
    store = RunStore(spark, unique_work_folder(spark, "alerts"))
    return store.append("alerts", alerts_df, once_per=["file_name"])


def publish_validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a site with one report per file and return each file's result and report pages."""
    parsed = parse_raw_files(spark, data_dir, typed=True)
    suite = expectations.build_default_suite(USER)
    graded_df = validation.grade_files(parsed)
    results_df = expectations.evaluate(parsed, suite)
    return ingestion.publish_reports(
        graded_df, results_df, unique_work_folder(spark, "reports")
    ).select(
        "file_name",
        "status",
        "criticality",
        "rows_total",
        "rows_invalid",
        "expectations_met",
        "expectations_failed",
        "report_page",
        "index_page",
    )


def merge_ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending files' stats into the latest logged states and return every file's state."""
    log_df = read_table(spark, data_dir, "ingestion_stats")
    graded_df = grade_raw_files(spark, data_dir)
    return ingestion.upsert_file_states(
        log_df, graded_df, unique_work_folder(spark, "file-states")
    )


def daily_ingestion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ingestion log by day: runs, rows, invalid percentage and criticality counts."""
    return statistics.daily_quality(read_table(spark, data_dir, "ingestion_stats"))


def daily_fault_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by arrival date, column and failure type."""
    return profiling.count_daily_faults(parse_raw_files(spark, data_dir, typed=True))


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers of incoming files to detect schema drift."""
    return profiling.find_header_variants(parse_raw_files(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files redelivered under a new name, which would be scored twice."""
    return duplicates.find_duplicate_files(parse_raw_files(spark, data_dir))


def good_rows_unfit_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that pass ingestion validation but would be rejected or truncated by scoring."""
    return profiling.find_rejected_or_truncated_cells(
        parse_raw_files(spark, data_dir, typed=True)
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each required column across all raw files."""
    return profiling.profile_columns(parse_raw_files(spark, data_dir))
