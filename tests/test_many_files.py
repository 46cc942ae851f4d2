"""Tests for reading and archiving many small files on executors. All files are synthetic."""

import pytest
from pyspark.sql import functions as F

from ordergate.jobs import ingestion
from ordergate.sources.csv_folder import move_files, read_csv_folder
from ordergate.sources.paths import StoragePath
from ordergate.tasks import folder_files
from tests.support import (
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
    write_folder,
)


@pytest.fixture(params=[True, False], ids=["pyarrow", "hadoop"])
def either_client(request, monkeypatch):
    monkeypatch.setattr(folder_files, "can_reach", lambda uri: request.param)


def test_small_files_do_not_inflate_partition_count(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files = {f"{i}.csv": "a\n1\n" for i in range(100 * parallelism)}
    lines_df = read_csv_folder(spark, write_folder(tmp_path, files)).lines
    assert lines_df.rdd.getNumPartitions() <= parallelism
    assert lines_df.count() == 2 * len(files)


def test_archiving_does_not_move_files_on_driver(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        StoragePath, "move_files", lambda *_: pytest.fail("Moved by the driver")
    )
    files = {"a.csv": csv("1,2,14,7.0,1"), "_marked 5%.csv": "﻿" + csv("1,2,14,7.0,1")}
    raw_dir = write_folder(tmp_path / "raw", files)
    ingestion.ingest_folder(
        spark, raw_dir, tmp_path / "gate", archive=tmp_path / "archive"
    )
    assert read_folder(raw_dir) == {}
    assert read_folder(tmp_path / "archive" / "00000001") == files
    assert read_folder(tmp_path / "gate" / "good") == files


def test_line_bytes_are_preserved_across_split_boundaries(
    spark, tmp_path, settings, either_client
):
    settings("spark.sql.files.maxPartitionBytes", 16)
    raw_lines = [b"x" * 15, b"", b"S\xfcd\r", b"y" * 50, b"", b"", b"no line feed"]
    (tmp_path / "_a.csv").write_bytes(b"\n".join(raw_lines))
    lines_df = read_csv_folder(spark, str(tmp_path), max_files=1).lines
    actual = collect_sorted_tuples(
        lines_df.select("line_no", F.col("line_text").cast("binary"))
    )
    assert actual == list(enumerate(raw_lines, start=1))


def test_move_files_skips_missing_sources_and_existing_targets(
    spark, tmp_path, either_client
):
    raw_dir = write_folder(
        tmp_path / "raw", {"a.csv": "a", "b.csv": "new", "c.csv": "c"}
    )
    archive_dir = write_folder(tmp_path / "archive", {"b.csv": "old"})
    file_names_df = create_df(
        spark, [("a.csv",), ("b.csv",), ("gone.csv",)], "file_name string"
    )
    move_files(file_names_df, raw_dir, archive_dir)
    assert read_folder(raw_dir) == {"b.csv": "new", "c.csv": "c"}
    assert read_folder(archive_dir) == {"a.csv": "a", "b.csv": "old"}
