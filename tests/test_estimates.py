"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ordergate.layouts import USER
from ordergate.operators.history import estimate_daily_users
from ordergate.plans import history, ingestion
from ordergate.plans.history_sql import LOG_CTES
from ordergate.plans.ingestion_sql import RAW_CTES
from tests.support import run_sql


@pytest.fixture(params=["shop_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(sql, data_dir):
    """Run the query and group the last column's values by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in (row.values() for row in run_sql(sql, data_dir).to_pylist()):
        groups[tuple(key)].append(value)
    return groups


def approx_distinct_count_of(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_daily_and_weekly_user_estimates_are_within_tolerance(spark, data_dir):
    users_by_day = query_grouped_values(
        f"{LOG_CTES} SELECT created_date, user_id FROM timed", data_dir
    )
    daily_rows = history.approx_daily_users(spark, data_dir).collect()
    assert sorted(row[:1] for row in daily_rows) == sorted(users_by_day)
    for day, num_predictions, day_estimate, week_estimate in daily_rows:
        week_users = [
            user
            for offset in range(8)
            for user in users_by_day[(day - timedelta(days=offset),)]
        ]
        assert num_predictions == len(users_by_day[(day,)])
        assert day_estimate == approx_distinct_count_of(users_by_day[(day,)])
        assert week_estimate == approx_distinct_count_of(week_users)


def test_user_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    day = F.col("id") % 2
    log_df = spark.range(600_000).withColumns(
        {"user_id": F.col("id"), "created_at": F.timestamp_seconds(day * 86_400)}
    )
    last_day = estimate_daily_users(log_df).orderBy("created_date").collect()[-1]
    assert (last_day.users, last_day.week_users) == pytest.approx(
        (300_000, 600_000), rel=0.05
    )


def test_probability_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"{LOG_CTES} SELECT created_date, model_version, source, probability::DOUBLE FROM timed"
    groups = query_grouped_values(sql, data_dir)
    quantiles_df = history.approx_probability_quantiles(spark, data_dir)
    for row in quantiles_df.collect():
        values = groups.pop(row[:3])
        assert row.predictions == len(values)
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(estimate, values, quantile, 0.01)
    assert not groups


def test_raw_column_profile_is_within_tolerance(spark, data_dir):
    sql = f"{RAW_CTES} SELECT column_name, struct_pack(cell_text, amount) FROM checked WHERE present"
    cells_by_column = query_grouped_values(sql, data_dir)
    profile_df = ingestion.approx_raw_profile(spark, data_dir)
    for name, row in zip(USER.required, profile_df.collect(), strict=True):
        cells = cells_by_column[(name,)]
        texts = [cell["cell_text"] for cell in cells if cell["cell_text"] is not None]
        numbers = [cell["amount"] for cell in cells if cell["amount"] is not None]
        assert row[:4] == (
            name,
            len(cells) - len(texts),
            len(texts) - len(numbers),
            len(numbers),
        )
        assert row.distinct_texts == approx_distinct_count_of(texts)
        for estimate, quantile in ((row.p50, 0.5), (row.p99, 0.99)):
            assert_is_quantile(
                estimate, list(filter(math.isfinite, numbers)), quantile, 0.005
            )
