"""Tests for prediction log search and the tables derived from the log."""

import csv
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordergate.jobs import history as jobs
from ordergate.operators import history, ordering
from ordergate.operators.history import Search
from ordergate.plans.history import retried_predictions
from ordergate.plans.history_sql import RETRIES
from ordergate.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    assert_matches_sql,
    create_df,
    read_folder,
    collect_sorted_tuples,
)

FEATURES_JSON = '{"order_dow": 2, "order_hour_of_day": 14, "days_since_prior": 7.0}'
MIDNIGHT = NOON - timedelta(hours=12)


@pytest.fixture
def log(spark):
    requests = [
        (7, "webapp", MIDNIGHT),
        (8, "scheduled", NOON),
        (7, " x ", NOON),
        (7, "webapp", None),
    ]
    rows = [
        (
            prediction_id,
            user_id,
            FEATURES_JSON,
            1,
            Decimal("0.7000"),
            source,
            "v1.0",
            created_at,
        )
        for prediction_id, (user_id, source, created_at) in enumerate(requests, start=1)
    ]
    return create_df(spark, rows, SCHEMAS["predictions"])


@pytest.mark.parametrize(
    ("search", "ids"),
    [
        (Search(), [3, 2, 1, 4]),
        (Search(source=""), [3, 2, 1, 4]),
        (Search(source="webapp"), [1, 4]),
        (Search(user_id=7, limit=2), [3, 1]),
        (Search(user_id=0), []),
        (Search(start=NOON), [3, 2]),
        (Search(end=NOON.date()), [1]),
        (Search(end=NOON.date()).through_end_day(), [3, 2, 1]),
        (Search(end=NOON - timedelta(days=1)).through_end_day(), []),
    ],
)
def test_search_filters_are_optional_and_can_be_combined(log, search, ids):
    assert collect_sorted_tuples(
        history.search_predictions(log, search), "position", "id"
    ) == list(enumerate(ids, 1))


@pytest.mark.parametrize("limit", [0, 5001])
def test_search_filters_reject_out_of_range_limit(limit):
    with pytest.raises(ValueError, match="1..5000"):
        Search(limit=limit)


def test_metrics_are_empty_when_no_predictions_match(log):
    assert (
        history.compute_dashboard_metrics(
            log, Search.past_week(date(2020, 1, 1))
        ).count()
        == 0
    )
    assert history.kpis(log.where("id < 0")).count() == 0


def test_export_search_preserves_result_order(log, tmp_path):
    jobs.export_search(log.repartition(3), Search(), tmp_path / "export")
    (text,) = read_folder(tmp_path / "export", "*.csv").values()
    rows = list(csv.DictReader(text.splitlines()))
    assert [row["id"] for row in rows] == ["3", "2", "1", "4"]
    assert (rows[0]["input_features"], rows[0]["source"]) == (FEATURES_JSON, " x ")


def test_flattened_log_is_partitioned_by_day_and_keeps_null_dates(spark, log, tmp_path):
    stored_df = jobs.write_partitioned_by_day(log, str(tmp_path / "flat"))
    assert (
        spark.read.parquet(str(tmp_path / "flat/created_date=2025-03-10")).count() == 3
    )
    assert collect_sorted_tuples(
        stored_df.where("created_date IS NULL"), "id", "weekday_name"
    ) == [(4, "Tue")]


def test_rescoring_keeps_one_row_per_id_and_version(log, tmp_path, live, candidate):
    initial_rows = collect_sorted_tuples(jobs.rescore(log, live, str(tmp_path)))
    assert (
        len(jobs.rescore(log, candidate, str(tmp_path)).collect())
        == len(initial_rows)
        == 4
    )
    assert (
        collect_sorted_tuples(jobs.rescore(log.where("id = 1"), live, str(tmp_path)))
        == initial_rows
    )


def test_retry_chains_are_detected_across_block_boundaries(
    spark, awkward_dir, monkeypatch, settings
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", (2, 3))
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_sql(retried_predictions(spark, awkward_dir), RETRIES, awkward_dir)
