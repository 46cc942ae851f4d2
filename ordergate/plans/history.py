"""Queries over the prediction log (`predictions`)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordergate.jobs import history as jobs
from ordergate.operators import history, logged_features
from ordergate.operators.frames import repartition_small_scan
from ordergate.plans.models import candidate_model, live_model
from ordergate.session import unique_work_folder
from ordergate.sources.models import list_model_versions
from ordergate.sources.tables import read_table, table_path

LATE_MARCH = history.Search(
    start=date(2025, 3, 10), end=date(2025, 3, 31), source="scheduled"
)
LAST_WEEK_OF_MARCH = history.Search.past_week(today=date(2025, 3, 31))


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _read_log_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_read_log(spark, data_dir), "id")


def search_past_predictions(
    spark: SparkSession, data_dir: str, search: history.Search = LATE_MARCH
) -> DataFrame:
    """Export the latest predictions matching the search filters and return the exported rows."""
    return jobs.export_search(
        _read_log(spark, data_dir), search, unique_work_folder(spark, "search")
    )


def history_dashboard(
    spark: SparkSession, data_dir: str, search: history.Search = LAST_WEEK_OF_MARCH
) -> DataFrame:
    """Compute dashboard counts and daily reorder rates for the latest matching predictions."""
    return history.compute_dashboard_metrics(_read_log(spark, data_dir), search)


def history_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction KPIs overall, by source, and by source and model version."""
    return history.kpis(_read_log(spark, data_dir))


def daily_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing-week predicted reorder rates over the full log."""
    return history.daily_rate(_read_log(spark, data_dir))


def user_prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predictions for each user."""
    return history.get_recent_per_user(_read_log(spark, data_dir)).select(
        "id",
        "user_id",
        "position",
        "user_total",
        "prediction_result",
        "probability",
        "source",
        "created_at",
    )


def retried_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate predictions logged when a request timed out and was retried."""
    return history.retries(_read_log(spark, data_dir))


def flatten_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log, partitioned by day, with typed features and display labels."""
    return jobs.write_partitioned_by_day(
        _read_log_for_parsing(spark, data_dir), unique_work_folder(spark, "flat-log")
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full log with the candidate model to show which predictions would change."""
    log_df = _read_log_for_parsing(spark, data_dir)
    model = candidate_model(spark, data_dir)
    return jobs.rescore(log_df, model, unique_work_folder(spark, "rescored")).drop(
        "model_version"
    )


def reorder_rate_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and predicted reorder rates by day of week and hour."""
    orders_df = read_table(spark, data_dir, "user_orders")
    return logged_features.rates_by_hour_of_week(
        orders_df, _read_log_for_parsing(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature drift relative to the live model's training statistics."""
    scaler = live_model(spark, data_dir).scaler
    return logged_features.compute_feature_drift(
        _read_log_for_parsing(spark, data_dir), scaler
    )


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week counts of distinct scored users."""
    return history.estimate_daily_users(_read_log(spark, data_dir))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of logged probabilities by day, model version and source."""
    return history.estimate_probability_quantiles(_read_log(spark, data_dir))


def audit_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions that would distort or break the history dashboard, with failure reasons."""
    versions = list_model_versions(spark, table_path(data_dir, "saved_models"))
    return logged_features.audit_log(
        read_table(spark, data_dir, "predictions"), versions
    )
