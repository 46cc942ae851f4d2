"""Tests for scheduled scoring and its ledger. The corrupted rows are synthetic."""

import json

import pytest

from ordergate.jobs import scoring
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.operators import requests
from ordergate.sources.ledger import Ledger, LedgerFile
from ordergate.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    Stopped,
    as_texts,
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
    write_folder,
)

FILES = {
    "usual.csv": csv("5,6.5,14,7.5,1", "invalid_user@id,2,14,7,1", "6,7,14,7,1"),
    "anonymous.csv": csv(
        "3,-0.5,9", header="days_since_prior,order_dow,order_hour_of_day"
    ),
    "header.csv": csv(),
    "broken.csv": csv('"1'),
    "featureless.csv": csv("1", header="user_id"),
}
EXPECTED_PROCESSED_FILES = [("anonymous.csv",), ("header.csv",), ("usual.csv",)]


def test_score_folder_tracks_processed_files_in_text_ledger(spark, tmp_path, live):
    good_folder = write_folder(
        tmp_path / "good", {**FILES, "done.csv": csv("1,2,3,4,1")}
    )
    ledger_file = tmp_path / ".scored"
    log = PredictionLog(spark, tmp_path / "log")
    ledger_file.write_text(" done.csv\r\n\nUSUAL.csv\n")

    summary = scoring.score_folder(spark, good_folder, str(ledger_file), live, log.root)
    anonymous_row, usual_row = log.predictions().orderBy("file_name").collect()
    assert summary.scored == 2
    assert (
        summary.will_reorder
        == anonymous_row.prediction_result + usual_row.prediction_result
    )
    assert (anonymous_row.user_id, usual_row.user_id, usual_row.source) == (
        0,
        5,
        "scheduled",
    )
    features = {"order_dow": 6, "order_hour_of_day": 14, "days_since_prior": 7.5}
    assert json.loads(usual_row.input_features) == features
    assert collect_sorted_tuples(scoring.read_rejected_rows(log)) == [
        ("usual.csv", 3, "user_id", "not_number", "invalid_user@id"),
        ("usual.csv", 4, "order_dow", "out_of_range", "7"),
    ]
    ledger_df = LedgerFile(spark, str(ledger_file)).names()
    assert collect_sorted_tuples(ledger_df, "file_name") == sorted(
        [*EXPECTED_PROCESSED_FILES, ("done.csv",), ("USUAL.csv",)]
    )
    assert ledger_file.read_bytes().startswith(
        b" done.csv\r\n\nUSUAL.csv\nanonymous.csv\n"
    )

    assert (
        scoring.score_folder(spark, good_folder, str(ledger_file), live, log.root)
        is None
    )
    write_folder(tmp_path / "good", {"broken.csv": csv("1,2,3,4,1")})
    assert (
        scoring.score_folder(
            spark, good_folder, str(ledger_file), live, log.root
        ).scored
        == 1
    )
    assert len(set(collect_sorted_tuples(log.predictions(), "id"))) == 3


@pytest.mark.parametrize(
    ("commit", "logged"), [(1, 0), (2, 2)], ids=["in log", "in ledger"]
)
def test_rerun_completes_interrupted_run(
    spark, tmp_path, live, stop_at_commit, commit, logged
):
    files = as_texts(spark, FILES)
    ledger = Ledger(spark, tmp_path / "ledger")
    log = PredictionLog(spark, tmp_path / "log")
    stop_at_commit(commit)
    with pytest.raises(Stopped):
        scoring.score_files(files, ledger, live, log.root)
    assert (log.predictions().count(), ledger.names().count()) == (logged, 0)

    scoring.score_files(files, ledger, live, log.root)
    assert log.predictions().count() == 2
    assert (
        collect_sorted_tuples(ledger.names(), "file_name") == EXPECTED_PROCESSED_FILES
    )

    paths_before = sorted(tmp_path.rglob("*"))
    assert scoring.score_files(files, ledger, live, log.root) is None
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_strict_scoring_writes_nothing_if_any_row_is_unscorable(spark, tmp_path, live):
    ledger = Ledger(spark, tmp_path / "ledger")
    files = {"sound.csv": csv("1,2,3,4,1"), "faulty.csv": csv("1,2,3,4,1", "1,7,3,4,1")}
    with pytest.raises(
        scoring.UnscorableRowError, match="line 3 of faulty.csv: order_dow"
    ):
        scoring.score_files(
            as_texts(spark, files), ledger, live, tmp_path / "log", strict=True
        )
    assert not any(tmp_path.iterdir())

    fixed_files = as_texts(spark, files | {"faulty.csv": csv("1,6,3,4,1")})
    assert (
        scoring.score_files(
            fixed_files, ledger, live, tmp_path / "log", strict=True
        ).scored
        == 2
    )


def test_time_range_query_reads_only_matching_runs(spark, tmp_path, live):
    ledger = Ledger(spark, tmp_path / "ledger")
    log = PredictionLog(spark, tmp_path / "log")
    for name in ("early.csv", "late.csv"):
        scoring.score_files(
            as_texts(spark, {name: csv("1,2,3,4,1")}), ledger, live, log.root
        )
    early_ts, late_ts = sorted(log.predictions().toArrow()["created_at"].to_pylist())
    assert collect_sorted_tuples(
        log.predictions_between(None, early_ts), "file_name"
    ) == [("early.csv",)]
    assert collect_sorted_tuples(
        log.predictions_between(late_ts, None), "file_name"
    ) == [("late.csv",)]
    assert log.predictions_between(None, NOON).inputFiles() == []


def test_scheduled_scoring_rejects_product_model(spark, tmp_path, product):
    with pytest.raises(ValueError, match="user features"):
        scoring.score_files(
            as_texts(spark, FILES), Ledger(spark, tmp_path), product, tmp_path
        )


def test_written_request_bodies_pass_request_validation(spark, tmp_path):
    files = as_texts(spark, {**FILES, "large.csv": csv(*["1,2,3,4,1"] * 9_000)})
    scoring.write_request_bodies(
        files, create_df(spark, [], "file_name string"), tmp_path / "bodies"
    )
    bodies = "".join(read_folder(tmp_path / "bodies", "part-*").values()).splitlines()
    request_rows = [(request_id, NOON, body) for request_id, body in enumerate(bodies)]
    deduplicated_df = requests.deduplicate_requests(
        create_df(spark, request_rows, SCHEMAS["predict_requests"])
    )
    statuses = requests.verdicts(requests.validate_records(deduplicated_df)).collect()
    assert [row.verdict for row in statuses] == ["accepted"] * 4
    assert sum(row.records for row in statuses) == 9_002
