"""Queries and metrics over the prediction log."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordergate.functions.logic import all_of, named
from ordergate.functions.sketches import distinct_estimate, distinct_sketch, quantiles
from ordergate.functions.times import (
    MICROS_PER_SECOND,
    as_utc,
    timestamp_literal,
    micros_between,
    utc_date,
)
from ordergate.operators.lanes import with_group_aggregates
from ordergate.operators.ordering import rank_rows, with_lag
from ordergate.session import freeze

DEFAULT_LIMIT = 500
MAX_LIMIT = 5000
# The "past week" covers a given day plus this many preceding days.
LOOKBACK_DAYS = 7
# A request that times out is retried within this interval.
RETRY_SECONDS = 180

_CALL_COLUMNS = (
    "input_features",
    "prediction_result",
    "probability",
    "source",
    "model_version",
)
_USER_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Search:
    """Optional search filters. Both time bounds are inclusive, and a date means midnight UTC."""

    user_id: int | None = None
    start: date | datetime | None = None
    end: date | datetime | None = None
    source: str | None = "all"
    limit: int = DEFAULT_LIMIT

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_LIMIT:
            raise ValueError(f"The limit must lie in 1..{MAX_LIMIT}, not {self.limit}")

    @classmethod
    def past_week(
        cls, today: date, source: str = "all", limit: int = DEFAULT_LIMIT
    ) -> Search:
        return cls(
            start=today - timedelta(days=LOOKBACK_DAYS),
            end=today,
            source=source,
            limit=limit,
        )

    def through_end_day(self) -> Search:
        """Extend `end` to the end of its day, since a plain date only reaches the start of it."""
        if self.end is None:
            return self
        return replace(self, end=datetime.combine(as_utc(self.end).date(), time.max))


def _newest_first() -> list[Column]:
    return [F.desc("created_at"), F.desc("id")]


def _filter_timestamped(log: DataFrame) -> DataFrame:
    return log.where(F.isnotnull("created_at"))


def _group_by_day(log: DataFrame, *keys: str) -> GroupedData:
    return _filter_timestamped(log).groupBy(
        utc_date("created_at").alias("created_date"), *keys
    )


def _decision_counts() -> list[Column]:
    return named(total=F.count("*"), will_reorder=F.sum("prediction_result"))


def _rate_columns() -> dict[str, Column]:
    total = F.col("total")
    will_reorder = F.col("will_reorder")
    return {"wont_reorder": total - will_reorder, "reorder_rate": will_reorder / total}


def search_predictions(log: DataFrame, filters: Search) -> DataFrame:
    """Return the latest matching predictions with their `position`. Filters are pushed down."""
    if filters.user_id is not None:
        log = log.where(F.col("user_id") == filters.user_id)
    if filters.start is not None:
        log = log.where(F.col("created_at") >= timestamp_literal(filters.start))
    if filters.end is not None:
        log = log.where(F.col("created_at") <= timestamp_literal(filters.end))
    if filters.source and filters.source != "all":
        log = log.where(F.col("source") == filters.source)
    position = F.row_number().over(Window.orderBy(*_newest_first()))
    return (
        log.orderBy(*_newest_first())
        .limit(filters.limit)
        .select(*named(position=position), "*")
    )


def compute_dashboard_metrics(log: DataFrame, filters: Search) -> DataFrame:
    """Compute counts and reorder rate for the search results, per day plus a total `period`."""
    return (
        search_predictions(_filter_timestamped(log), filters)
        .withColumn("period", utc_date("created_at").cast("string"))
        .rollup("period")
        .agg(*_decision_counts())
        .fillna("total", "period")
        .withColumns(_rate_columns())
    )


def kpis(log: DataFrame) -> DataFrame:
    """Compute KPIs for the whole log, per source, and per source and model version."""
    per_user = log.groupBy("source", "model_version", "user_id").agg(
        *_decision_counts(), F.sum("probability").alias("probability_sum")
    )
    rollup_levels = F.lit(["by_version", "by_source", "total"])
    metrics = named(
        breakdown=F.get(
            rollup_levels, F.grouping("source") + F.grouping("model_version")
        ),
        total=F.sum("total"),
        users=F.count_distinct("user_id"),
        will_reorder=F.sum("will_reorder"),
        mean_probability=F.sum("probability_sum").cast("double") / F.sum("total"),
    )
    return (
        per_user.rollup("source", "model_version")
        .agg(*metrics)
        .fillna("*", ["source", "model_version"])
        .select(
            "breakdown",
            "source",
            "model_version",
            "total",
            "users",
            "will_reorder",
            *named(**_rate_columns()),
            "mean_probability",
        )
    )


def _with_rolling_week(daily_stats: DataFrame, **aggregates: Column) -> DataFrame:
    """Add rolling aggregates over each day and the preceding LOOKBACK_DAYS days."""
    day = F.col("created_date")
    week_end = F.col("week_end")
    current_row = F.first(
        F.when(day == week_end, F.struct(*daily_stats.columns)), ignorenulls=True
    )
    return (
        daily_stats.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS)))
        )
        .withColumn("week_end", F.date_add(day, "ahead"))
        .groupBy(week_end)
        .agg(*named(day=current_row, **aggregates))
        .where(F.isnotnull("day"))
        .select("day.*", *aggregates)
    )


def daily_rate(log: DataFrame) -> DataFrame:
    """Compute the predicted reorder rate per day and rolling week."""
    daily_stats = (
        _group_by_day(log)
        .agg(*_decision_counts())
        .withColumn("reorder_rate", _rate_columns()["reorder_rate"])
    )
    week_total = F.sum("total")
    return _with_rolling_week(
        daily_stats, week_total=week_total, week_rate=F.sum("will_reorder") / week_total
    )


def daily_rate_by_source(log: DataFrame) -> DataFrame:
    """Compute the predicted reorder rate per day and source. Supports streaming input."""
    metrics = named(
        reorder_rate=F.avg("prediction_result"), last_created_at=F.max("created_at")
    )
    return _group_by_day(log, "source").agg(*_decision_counts(), *metrics)


def estimate_daily_users(log: DataFrame) -> DataFrame:
    """Estimate distinct users per day and rolling week from daily HyperLogLog sketches."""
    daily_stats = _group_by_day(log).agg(
        *named(predictions=F.count("*"), users=distinct_sketch("user_id"))
    )
    rolling_stats = _with_rolling_week(
        daily_stats, week_users=distinct_estimate(F.hll_union_agg("users"))
    )
    return rolling_stats.withColumn("users", distinct_estimate(F.col("users")))


def estimate_probability_quantiles(log: DataFrame) -> DataFrame:
    """Estimate probability quantiles per day, model version and source."""
    quantile_levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantile_values = quantiles(
        F.col("probability").cast("double"), list(quantile_levels.values())
    )
    return _group_by_day(log, "model_version", "source").agg(
        F.count("*").alias("predictions"),
        *(
            F.get(quantile_values, index).alias(name)
            for index, name in enumerate(quantile_levels)
        ),
    )


def get_recent_per_user(log: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return each user's latest predictions, with `position` and the pre-limit `user_total`.

    The limit is applied per salt bucket first, so no task sorts a heavy user's entire history.
    """

    def take_latest(df: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy("user_id", *extra_keys).orderBy(*_newest_first())
        return df.withColumn("position", F.row_number().over(window)).where(
            F.col("position") <= limit
        )

    user_totals = (
        _filter_timestamped(log)
        .groupBy("user_id")
        .agg(F.count("*").alias("user_total"))
    )
    candidates = take_latest(
        _filter_timestamped(log), F.pmod(F.hash("id"), F.lit(_USER_SALT_BUCKETS))
    )
    return take_latest(candidates).join(user_totals, "user_id")


def get_latest_per_user(log: DataFrame) -> DataFrame:
    """Return each user's latest prediction and prediction count. Supports streaming input."""
    output_columns = ["id", *_CALL_COLUMNS]
    latest = F.max(F.struct("created_at", *output_columns))
    return (
        log.groupBy("user_id")
        .agg(*named(latest=latest, predictions=F.count("*")))
        .select(
            "user_id",
            *(f"latest.{name}" for name in (*output_columns, "created_at")),
            "predictions",
        )
    )


def retries(log: DataFrame, within_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Find predictions logged soon after an identical one, with their retry chain's original ID.

    A single range-partitioned sort orders identical predictions by time and splits even the
    largest group across tasks. Each chain's retries then occupy consecutive positions.
    """
    request_columns = ["user_id", *_CALL_COLUMNS]
    sort_columns = [*request_columns, "created_at", "id"]
    ranked = rank_rows(_filter_timestamped(log).select(*sort_columns), sort_columns)
    is_same_request = all_of(
        F.col(name) == F.col(f"previous.{name}") for name in request_columns
    )
    gap_seconds = (
        micros_between("previous.created_at", "created_at") / MICROS_PER_SECOND
    )
    retry_rows = freeze(
        with_lag(ranked.rows, "position", F.struct(*sort_columns), "previous")
        .where(is_same_request & (gap_seconds <= within_seconds))
        .select(
            "position",
            "id",
            "user_id",
            *named(previous_id=F.col("previous.id"), gap=gap_seconds),
        )
    )
    position = F.col("position")
    ranked_retries = rank_rows(retry_rows, [position], into="nth").rows
    chains = with_group_aggregates(
        ranked_retries.withColumn("chain", position - F.col("nth")),
        ["chain"],
        "position",
        first_position=F.min(position),
        original_id=F.min_by("previous_id", position),
    )
    retry_columns = named(
        retry_no=position - F.col("first_position") + 1, gap_seconds=F.col("gap")
    )
    return chains.select("id", "user_id", "previous_id", "original_id", *retry_columns)
