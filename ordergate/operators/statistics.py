"""Build the ingestion log (one row per run and file) and derive data quality trends from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import grading
from ordergate.functions.json_values import as_string, is_true, with_parsed_json
from ordergate.functions.logic import named, total
from ordergate.functions.times import timestamp_literal, utc_date

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"

_GRADE_COUNTS = dict(
    zip(("high_runs", "medium_runs", "low_runs", "clean_runs"), grading.GRADES)
)


def build_stats_rows(graded_df: DataFrame, started_at: datetime) -> DataFrame:
    """Build statistics for graded files with an `id`. `run_id` is `started_at` in epoch seconds."""
    return graded_df.select(
        "id",
        F.lit(str(started_at.timestamp())).alias("run_id"),
        "file_name",
        "rows_total",
        "rows_valid",
        "rows_invalid",
        F.to_json(F.struct("criticality", "missing_column")).alias("error_summary"),
        timestamp_literal(started_at).alias("ingested_at"),
    )


def with_summary(stats_df: DataFrame) -> DataFrame:
    """Add `criticality` and `missing_column` from the JSON in `error_summary`."""
    summary = F.col("summary")
    summary_cols = {
        "criticality": as_string(summary["criticality"]),
        "missing_column": is_true(summary["missing_column"]),
    }
    parsed_df = with_parsed_json(stats_df, "error_summary", "summary", summary_cols)
    return parsed_df.withColumns(summary_cols).drop("summary", "is_json")


def _row_totals() -> list[Column]:
    return named(rows_total=total("rows_total"), rows_invalid=total("rows_invalid"))


def daily_quality(stats_df: DataFrame) -> DataFrame:
    """Aggregate run, row and grade counts by UTC ingestion date."""
    grade = F.col("criticality")
    run_counts = {
        name: F.count_if(grade == label) for name, label in _GRADE_COUNTS.items()
    }
    run_counts["ungraded_runs"] = F.count("*") - F.count_if(grade.isin(*grading.GRADES))
    run_counts["missing_column_runs"] = F.count_if("missing_column")
    return (
        with_summary(stats_df.where(F.isnotnull("ingested_at")))
        .groupBy(utc_date("ingested_at").alias("ingested_date"))
        .agg(
            *named(
                runs=F.count("*"), files=F.count_distinct("file_name"), **run_counts
            ),
            *_row_totals(),
        )
        .select(
            "ingested_date",
            "runs",
            "files",
            "rows_total",
            "rows_invalid",
            grading.invalid_pct().alias("invalid_pct"),
            *run_counts,
        )
    )


def quality_windows(stats_df: DataFrame) -> DataFrame:
    """Grade each sliding window on the combined row counts of its runs. Also supports streaming."""
    return (
        stats_df.groupBy(F.window("ingested_at", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(F.count("*").alias("runs"), *_row_totals())
        .select(
            F.col("window.start").alias("window_start"),
            "runs",
            "rows_total",
            "rows_invalid",
        )
        .withColumn("criticality", grading.criticality())
        .withColumn("alert", grading.needs_alert(F.col("criticality")))
    )


def get_latest_per_file(stats_df: DataFrame) -> DataFrame:
    """Return the row counts and grade of each file's latest run. Null timestamps sort as oldest."""
    latest = F.max(
        F.struct("ingested_at", "id", "rows_total", "rows_invalid", "error_summary")
    )
    latest_df = (
        stats_df.where(F.isnotnull("file_name"))
        .groupBy("file_name")
        .agg(latest.alias("run"))
    )
    return with_summary(latest_df.select("file_name", "run.*")).select(
        "file_name", "rows_total", "rows_invalid", "criticality"
    )
