"""Tests for run stores, keyed tables and output files with data-derived names."""

from datetime import datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ordergate.sources import store as stores
from ordergate.sources import text_files
from ordergate.sources.store import KeyedTable, RunStore
from ordergate.sources.text_files import build_file_lines, get_part_number, write_files
from ordergate.tasks.file_writer import stored_name
from tests.support import create_df, read_folder, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value int"


def test_run_is_not_visible_until_committed(spark, tmp_path):
    store = RunStore(spark, tmp_path / "store [1]")
    run = store.begin()
    run.write("pairs", create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert store.read("pairs", KEY_VALUE_SCHEMA).count() == 0
    run.commit(note="done")
    assert (
        collect_sorted_tuples(store.read("pairs", KEY_VALUE_SCHEMA))
        == collect_sorted_tuples(run.read("pairs"))
        == [("a", 1)]
    )
    assert store.summary(1)["note"] == "done"


def test_table_reads_have_snapshot_isolation(spark, tmp_path):
    store = RunStore(spark, tmp_path / "store {a,b}")
    earlier_df = store.append("pairs", create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    store.begin().commit()
    later_df = store.append("pairs", create_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_sorted_tuples(earlier_df) == [("a", 1)]
    assert collect_sorted_tuples(later_df) == [("a", 1), ("b", 2)]
    assert store.read("others", KEY_VALUE_SCHEMA).count() == 0


def test_only_one_concurrent_run_can_commit(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    first_run = store.begin()
    conflicting_run = store.begin()
    for value, run in enumerate((first_run, conflicting_run)):
        run.write("pairs", create_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
    first_run.commit()
    with pytest.raises(Py4JJavaError, match="already exists"):
        conflicting_run.commit()
    assert collect_sorted_tuples(store.read("pairs", KEY_VALUE_SCHEMA)) == [("a", 0)]


def test_run_count_matches_number_of_commits(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    for count in range(19):
        assert store.run_count() == count
        store.begin().commit()


def test_run_timestamps_stay_monotonic_when_clock_moves_backward(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    tomorrow = datetime.now(timezone.utc) + timedelta(days=1)
    store.begin().commit()
    store.begin().commit(started_at=tomorrow.isoformat())
    store.begin().commit()
    assert list(store.runs_between(tomorrow, tomorrow)) == [2, 3]
    assert list(store.runs_between(None, tomorrow - timedelta(hours=1))) == [1]


def test_append_once_per_key_skips_existing_keys(spark, tmp_path):
    store = RunStore(spark, tmp_path)
    store.append(
        "pairs", create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), once_per=["key"]
    )
    table = store.append(
        "pairs",
        create_df(spark, [("a", 2), ("b", 2)], KEY_VALUE_SCHEMA),
        once_per=["key"],
    )
    assert collect_sorted_tuples(table) == [("a", 1), ("b", 2)]


def test_keys_are_compacted_across_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "RUNS_PER_BLOCK", 2)
    store = RunStore(spark, tmp_path)
    store.begin().commit()
    for key_count, key in enumerate("abcdefgh", start=1):
        store.append("pairs", create_df(spark, [(key, 0)], KEY_VALUE_SCHEMA))
        keys_df = store.keys("pairs", "key string")
        assert collect_sorted_tuples(keys_df) == [
            (expected_key,) for expected_key in "abcdefgh"[:key_count]
        ]
    assert len(keys_df.inputFiles()) == 2


def test_keyed_table_upsert_keeps_latest_values_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(
        spark, tmp_path, ["key"], create_df(spark, [], KEY_VALUE_SCHEMA).schema
    )
    expected = {}
    assert table.read().count() == 0
    for value, keys in enumerate(["abc", "a", "", "bd", "a", "e", "b"]):
        changes = dict.fromkeys(keys, value)
        table.upsert(create_df(spark, list(changes.items()), KEY_VALUE_SCHEMA))
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())


def test_stored_names_are_unique_and_prevent_path_traversal():
    names = [
        "../up.csv",
        "..",
        "",
        "%",
        "a/b",
        "a%2Fb",
        "_x",
        "a:b",
        "é" * 300,
        "é" * 301,
    ]
    sanitized = [stored_name(name) for name in names] + [stored_name("a", claim=2)]
    assert len(set(sanitized)) == len(sanitized)
    assert not any(
        "/" in name or name in ("", ".", "..") or len(name.encode()) > 255
        for name in sanitized
    )
    assert all(
        stored_name(name) == name for name in ("Süd 1.csv", "50%.csv", "_x.csv", ".x~2")
    )


def test_write_files_concatenates_parts_and_resolves_name_collisions(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(text_files, "PIECE_BITS", 2)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [("big.csv", "x", line_no, 6) for line_no in (5, 1, 3, 0, 2, 4)]
    rows += [
        ("same.csv", "x", 7, 1),
        ("same.csv", "y", 8, 1),
        ("same~2.csv", "z", 9, 1),
    ]
    lines = build_file_lines(
        create_df(
            spark, rows, "target string, sender string, line_no bigint, size bigint"
        ),
        name=F.col("target"),
        text=F.col("line_no").cast("string"),
        order=F.col("line_no"),
        header="h",
        piece=get_part_number(F.col("line_no"), F.col("size")),
        origin=F.col("sender"),
    )
    assert (
        write_files(lines, str(tmp_path / "Süd 100%"), str(tmp_path / "receipts")) == 4
    )
    manifest_df = spark.read.parquet(str(tmp_path / "receipts")).dropna(
        subset="stored_name"
    )
    files = read_folder(tmp_path / "Süd 100%")
    assert [
        name for (name,) in collect_sorted_tuples(manifest_df, "stored_name")
    ] == list(files)
    colliding_contents = [
        files.pop(name) for name in list(files) if name.startswith("same")
    ]
    assert sorted(colliding_contents) == ["h\n7\n", "h\n8\n", "h\n9\n"]
    assert files == {"big.csv": "h\n0\n1\n2\n3\n4\n5\n"}


def test_write_files_is_idempotent_and_does_not_overwrite(spark, tmp_path):
    for text in ("first", "first", "second", "second"):
        write_files(
            build_file_lines(spark.range(1), name=F.lit("a.csv"), text=F.lit(text)),
            tmp_path,
        )
    assert read_folder(tmp_path) == {"a.csv": "first\n", "a~2.csv": "second\n"}
