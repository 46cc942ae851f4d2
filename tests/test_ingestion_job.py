"""Tests for ingestion outputs and failure recovery. The malformed files are synthetic."""

import json
import re

import pytest

from ordergate.jobs import ingestion
from ordergate.jobs.ingestion import IngestionStore, IngestionSummary
from ordergate.layouts import USER
from ordergate.operators import expectations, report_pages, statistics, validation
from ordergate.operators.parsing import parse_lines
from ordergate.plans.ingestion import publish_validation_reports
from ordergate.plans.ingestion_sql import EXPECTATION_RESULTS, FILE_GRADES
from ordergate.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    Stopped,
    as_lines,
    assert_matches_sql,
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
    write_folder,
)

VALID_ROW = "1,2,14,7.0,1"
OTHER_VALID_ROW = "2,3,9,30,0"
INVALID_ROW = "3,9,14,7.0,1"
FILES = {
    "clean.csv": csv(VALID_ROW, OTHER_VALID_ROW),
    "mixed.csv": csv(OTHER_VALID_ROW, INVALID_ROW, VALID_ROW, OTHER_VALID_ROW),
    "spoilt.csv": csv(INVALID_ROW),
    "header.csv": csv(),
    "broken.csv": csv(VALID_ROW, "", '"4,1'),
    "zero.csv": "",
    "unfinished.csv.tmp": csv(VALID_ROW),
}
EXPECTED_GOOD_FILES = {
    "clean.csv": FILES["clean.csv"],
    "good_mixed.csv": csv(OTHER_VALID_ROW, VALID_ROW),
}
EXPECTED_BAD_FILES = {"bad_mixed.csv": csv(INVALID_ROW, OTHER_VALID_ROW)} | {
    name: FILES[name] for name in ("spoilt.csv", "header.csv", "broken.csv", "zero.csv")
}


def test_files_are_routed_logged_and_ingested_exactly_once(spark, tmp_path):
    raw_dir = write_folder(tmp_path / "raw", FILES)
    store = IngestionStore(spark, tmp_path / "out")
    assert ingestion.ingest_folder(spark, raw_dir, store.root) == IngestionSummary(
        6, 4, 3, alerts=4
    )

    assert read_folder(raw_dir) == FILES
    assert read_folder(store.good_folder) == EXPECTED_GOOD_FILES
    assert read_folder(store.bad_folder) == EXPECTED_BAD_FILES
    assert dict(
        collect_sorted_tuples(store.table("alerts"), "file_name", "criticality")
    ) == {
        "broken.csv": "High",
        "mixed.csv": "Medium",
        "spoilt.csv": "High",
        "zero.csv": "High",
    }
    (stats,) = store.table("statistics").where("file_name = 'mixed.csv'").collect()
    assert (stats.rows_total, stats.rows_valid, stats.rows_invalid) == (4, 2, 2)
    assert json.loads(stats.error_summary) == {
        "criticality": "Medium",
        "missing_column": False,
    }
    assert float(stats.run_id) == pytest.approx(stats.ingested_at.timestamp(), abs=1e-3)
    results_df = store.table("expectations")
    assert results_df.count() == 40
    assert collect_sorted_tuples(
        results_df.where("NOT success"), "file_name", "expectation", "unexpected"
    ) == [
        ("mixed.csv", "between", 1),
        ("spoilt.csv", "between", 1),
    ]

    assert ingestion.ingest_folder(spark, raw_dir, store.root) is None
    write_folder(tmp_path / "raw", {"late.csv": ""})
    assert ingestion.ingest_folder(spark, raw_dir, store.root) == IngestionSummary(
        1, 0, 0, alerts=1
    )
    ids = collect_sorted_tuples(store.table("statistics"), "id")
    assert (store.run_count(), len(ids), len(set(ids))) == (2, 7, 7)
    assert statistics.get_latest_per_file(store.table("statistics")).count() == 7


def test_max_files_limits_files_per_run(spark, tmp_path):
    raw_dir = write_folder(
        tmp_path / "raw", {"b.csv": csv(INVALID_ROW), "a.csv": csv(VALID_ROW)}
    )
    summaries = [
        ingestion.ingest_folder(spark, raw_dir, tmp_path / "out", max_files=1)
        for _ in range(3)
    ]
    assert summaries == [
        IngestionSummary(1, 1, 0, alerts=0),
        IngestionSummary(1, 0, 1, alerts=1),
        None,
    ]


def test_read_folder_rows_skips_unreadable_files(spark, tmp_path):
    rows_df = ingestion.read_folder_rows(spark, write_folder(tmp_path, FILES))
    row_counts = collect_sorted_tuples(rows_df.groupBy("file_name").count())
    assert row_counts == [("clean.csv", 2), ("mixed.csv", 4), ("spoilt.csv", 1)]


def test_run_is_skipped_for_empty_folder(spark, tmp_path):
    raw_dir = write_folder(tmp_path / "raw", {})
    output_dir = tmp_path / "out"
    assert ingestion.ingest_folder(spark, raw_dir, str(output_dir)) is None
    assert not output_dir.exists()


def test_retry_after_crash_before_commit_ingests_exactly_once(
    spark, tmp_path, stop_at_commit
):
    files = as_lines(spark, FILES)
    store = IngestionStore(spark, tmp_path)
    stop_at_commit(1)
    with pytest.raises(Stopped):
        ingestion.ingest(files, store.root)
    assert store.table("statistics").count() == 0

    ingestion.ingest(files, store.root)
    assert ingestion.ingest(files, store.root) is None
    assert [store.table(name).count() for name in ("statistics", "alerts", "rows")] == [
        6,
        4,
        7,
    ]
    assert read_folder(store.good_folder) == EXPECTED_GOOD_FILES
    assert read_folder(store.bad_folder) == EXPECTED_BAD_FILES


def test_upsert_file_states_is_idempotent(spark, tmp_path):
    stats_rows = [
        (1, "1", "old.csv", 9, 9, 0, "{}", NOON),
        (2, "2", "both.csv", 9, 9, 0, "{}", NOON),
    ]
    stats_df = create_df(spark, stats_rows, SCHEMAS["ingestion_stats"])
    grades_df = create_df(
        spark,
        [("both.csv", 4, 2, "Medium"), ("new.csv", 1, 0, "None")],
        "file_name string, rows_total bigint, rows_invalid bigint, criticality string",
    )
    first_df = ingestion.upsert_file_states(stats_df, grades_df, str(tmp_path))
    assert collect_sorted_tuples(first_df) == [
        ("both.csv", "updated", 4, 2, "Medium"),
        ("new.csv", "inserted", 1, 0, "None"),
        ("old.csv", "kept", 9, 0, None),
    ]
    second_df = ingestion.upsert_file_states(stats_df, grades_df, str(tmp_path))
    assert collect_sorted_tuples(second_df.drop("action")) == collect_sorted_tuples(
        first_df.drop("action")
    )


def test_every_report_is_reachable_from_home_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_pages, "FILES_PER_INDEX_PAGE", 2)
    parsed = parse_lines(
        as_lines(spark, {**FILES, "<i>&%s.csv": csv(VALID_ROW)}).named_csv(), True
    )
    results_df = expectations.evaluate(parsed, expectations.build_default_suite(USER))
    published_df = ingestion.publish_reports(
        validation.grade_files(parsed), results_df, str(tmp_path)
    )

    pages = read_folder(tmp_path)
    visited = set()
    frontier = {"index.html"}
    while frontier:
        visited |= frontier
        frontier = {
            link
            for page in frontier
            for link in re.findall('href="(.*?)"', pages[page])
        }
        frontier -= visited
    assert visited == set(pages)
    reports = {
        name: pages[page]
        for name, page in collect_sorted_tuples(
            published_df, "file_name", "report_page"
        )
    }
    assert len(reports) == 7
    assert "2/4 rows (50.0%) failed validation" in reports["mixed.csv"]
    assert reports["mixed.csv"].count("<b>failed</b>") == 1
    assert "broken_quotes" in reports["broken.csv"]
    assert "<h1>&lt;i&gt;&amp;%s.csv</h1>" in reports["<i>&%s.csv"]
    assert not any("<i>" in page for page in pages.values())


def test_published_reports_match_validation_results(spark, awkward_dir):
    sql = f"""
        SELECT file_name, criticality, rows_total, rows_invalid,
            count(*) FILTER (success) AS expectations_met,
            count(*) FILTER (NOT success) AS expectations_failed
        FROM ({FILE_GRADES}) LEFT JOIN ({EXPECTATION_RESULTS}) USING (file_name)
        GROUP BY ALL"""
    published_df = publish_validation_reports(spark, awkward_dir)
    assert_matches_sql(
        published_df.drop("status", "report_page", "index_page"), sql, awkward_dir
    )
