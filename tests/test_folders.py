"""Tests that folder-based jobs preserve file names, lines and cells. All files are synthetic."""

import csv as standard_csv
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordergate.jobs import datasets, ingestion, scoring
from ordergate.jobs.ingestion import IngestionStore
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.layouts import PRODUCT
from ordergate.operators import cell_noise, duplicates
from ordergate.operators.parsing import parse_lines
from ordergate.sources import text_files
from ordergate.sources.csv_files import CsvLines
from ordergate.sources.csv_folder import read_csv_folder
from ordergate.sources.ledger import Ledger
from ordergate.sources.store import RunStore
from tests.support import (
    HEADER,
    Stopped,
    as_lines,
    assert_near_expectation,
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
    write_folder,
)

GOOD, BAD = "1,2,14,7.0,1", "3,9,14,7.0,1"
PRODUCT_HEADER = ",".join([*PRODUCT.data_columns, "product_id"])
EDGE_CASE_FILES = {
    "odd.csv": csv(
        '2.5,14,7,3,UNKNOWN,024,1,"7,""7"\r', "2,14,7,3,4,24", header=PRODUCT_HEADER
    ),
    "header.csv": csv(header=PRODUCT_HEADER),
}


def test_large_and_unusually_named_files_preserve_names_and_lines(
    spark, tmp_path, live
):
    rows = (
        f"{user_id},2,14,7.0,1" for user_id in range((1 << text_files.PIECE_BITS) + 1)
    )
    files = dict.fromkeys(
        ["_a.csv", ".a.csv", "50%.csv", "_k=v.csv"], f"\n{csv(GOOD, ' ')}"
    )
    files["big.csv"] = csv(*rows)
    store = IngestionStore(spark, tmp_path / "gate")
    assert (
        ingestion.ingest_folder(
            spark, write_folder(tmp_path / "raw", files), store
        ).files
        == 5
    )
    assert read_folder(store.good_folder) == files
    assert collect_sorted_tuples(store.outputs()) == [
        (name, 1, "good", name) for name in sorted(files)
    ]

    ledger_path = tmp_path / "scored.txt"
    log = PredictionLog(spark, tmp_path / "log")
    ledger_path.write_text("big.csv")
    scoring.score_folder(spark, store.good_folder, ledger_path, live, log.root)
    small_files = sorted(files.keys() - {"big.csv"})
    assert collect_sorted_tuples(log.predictions(), "file_name", "line_no") == [
        (name, 3) for name in small_files
    ]
    assert ledger_path.read_text().splitlines() == ["big.csv", *small_files]


def test_flags_injected_duplicates_in_large_corrupted_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cell_noise, "DROP_CHANCE", 0.0)
    num_rows = (1 << text_files.PIECE_BITS) + 1
    source_df = spark.range(num_rows).selectExpr(
        "id", "id + 0.5 AS days_since_prior", "id % 7 AS order_dow"
    )
    corrupted_df, _ = datasets.write_corrupted_dataset(
        source_df, "id", tmp_path / "big.csv", 1.0
    )
    parsed = parse_lines(read_csv_folder(spark, str(tmp_path)), typed=True)
    appended_df = duplicates.flag_duplicates(parsed.rows()).where(
        F.col("line_no") > num_rows + 1
    )
    flag_counts = collect_sorted_tuples(
        appended_df.groupBy("file_name", "is_repeat").count()
    )
    assert flag_counts == [("big.csv", True, corrupted_df.where("copy_no > 0").count())]


def test_archiving_and_reports_recover_from_crash_after_commit(
    spark, tmp_path, stop_at_commit
):
    store = IngestionStore(
        spark, tmp_path / "gate", str(tmp_path / "good"), str(tmp_path / "bad")
    )
    raw_dir = tmp_path / "raw"
    reports_dir = tmp_path / "site"
    archive_dir = tmp_path / "archive"

    def write_and_ingest(files):
        return ingestion.ingest_folder(
            spark,
            write_folder(raw_dir, files),
            store,
            reports=reports_dir,
            archive=archive_dir,
        )

    stop_at_commit(1, after=True)
    with pytest.raises(Stopped):
        write_and_ingest({"a.csv": csv(GOOD), "note.txt": "stays"})
    assert write_and_ingest({}) is None
    assert (
        write_and_ingest({"a.csv": csv("2,2,2,2,0"), "b 0:00.csv": csv(BAD)}).files == 2
    )

    assert read_folder(raw_dir) == {"note.txt": "stays"}
    assert read_folder(archive_dir / "00000001") == {"a.csv": csv(GOOD)}
    assert read_folder(store.good_folder) == {
        "a.csv": csv(GOOD),
        "a~2.csv": csv("2,2,2,2,0"),
    }
    assert store.table("statistics").count() == 3
    pages = read_folder(reports_dir)
    links = re.findall(r'href="(report_.*?)">(.*?)<', pages["index_0001.html"])
    assert [name for _, name in links] == ["b 0:00.csv", "a.csv", "a.csv"]
    assert all(
        f"<h1>{name}</h1>" in pages[page] and "met" in pages[page]
        for page, name in links
    )
    assert len(pages) == 5 and ">High<" in pages["index.html"]


def test_ledger_records_each_file_exactly_once_after_crash(
    spark, tmp_path, live, stop_at_commit
):
    good_dir = write_folder(tmp_path / "good", {"header.csv": csv()})
    ledger_path = tmp_path / "scored.txt"
    job_args = (spark, good_dir, ledger_path, live, str(tmp_path / "log"))
    assert scoring.score_folder(*job_args) is None and not ledger_path.exists()

    write_folder(tmp_path / "good", {"é.csv": csv(GOOD), "Z.csv": csv(BAD)})
    stop_at_commit(2)
    with pytest.raises(Stopped):
        scoring.score_folder(*job_args)
    assert scoring.score_folder(*job_args) is None
    assert ledger_path.read_text() == "Z.csv\nheader.csv\né.csv\n"


def test_ledger_reads_only_new_runs(spark, tmp_path):
    log = RunStore(spark, tmp_path / "log")
    ledger = Ledger(spark, tmp_path / "ledger")
    for name in ("a.csv", "b.csv"):
        log.append("files", create_df(spark, [(name,)], "file_name string"))
        ledger.follow(log, "files")
        for part_file in (tmp_path / "log").rglob("*.parquet"):
            part_file.write_text("no longer readable")
    assert collect_sorted_tuples(ledger.names(), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_ingest_scans_input_lines_once(spark, tmp_path):
    files = as_lines(spark, {"a.csv": csv(GOOD, BAD), "b.csv": csv()})
    lines_scanned = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_scanned.add(len(batch))
            yield batch

    lines_df = files.lines.mapInArrow(count_lines, files.lines.schema)
    ingestion.ingest(CsvLines(files.listing, lines_df, partial=True), str(tmp_path))
    assert lines_scanned.value == 4


def test_split_csv_rejects_folder_with_existing_chunks(spark, tmp_path):
    output_dir = write_folder(tmp_path, {"chunk_0007.csv": csv(GOOD)})
    with pytest.raises(FileExistsError):
        datasets.split_csv(as_lines(spark, {"new.csv": csv(BAD)}), output_dir)


def test_zero_error_rate_leaves_files_unchanged(spark, tmp_path, monkeypatch):
    files = EDGE_CASE_FILES | {
        "zero.csv": "",
        "broken.csv": '\n"a\n',
        "blank.csv": "a\n\n1\n",
    }
    raw_dir = write_folder(tmp_path / "raw", files)
    assert datasets.inject_csv_file_errors(
        read_csv_folder(spark, raw_dir), tmp_path / "out", 0
    )[1:] == (5, 0)
    assert read_folder(tmp_path / "out") == files

    monkeypatch.setattr(cell_noise, "DROP_CHANCE", 0.0)
    datasets.write_corrupted_csv_copy(
        read_csv_folder(spark, f"{raw_dir}/odd.csv"), f"{raw_dir}/copy.csv", 0.0
    )
    assert read_folder(raw_dir) == files | {"copy.csv": files["odd.csv"]}


def test_injected_error_leaves_other_cells_unchanged(spark, tmp_path):
    row = '02,14,7.50,3,4,24,1,"x"'
    files = as_lines(
        spark, {f"{n}.csv": csv(row, row, header=PRODUCT_HEADER) for n in range(60)}
    )
    datasets.inject_csv_file_errors(files, tmp_path, share=1)
    before = Counter(zip(PRODUCT_HEADER.split(",") * 2, row.split(",") * 2))
    changes = set()
    for name, text in read_folder(tmp_path).items():
        header, *rows = (line.split(",") for line in text.splitlines())
        after = Counter(
            cell for cells in rows for cell in zip(header, cells, strict=True)
        )
        changes.add(
            (
                name.partition("_err_")[2][:-4],
                (before - after).total(),
                (after - before).total(),
            )
        )
    single_cell_changes = {
        (error_type, 1, 1)
        for error_type in ("null", "range", "category", "type", "outlier")
    }
    assert changes == single_cell_changes | {
        ("duplicate", 0, 8),
        ("schema", 2, 0),
        ("schema", 0, 2),
    }


def test_cell_errors_are_injected_per_column_in_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "PIECE_BITS", 5)
    clean_row = dict(
        zip([*HEADER.split(","), "note"], ["01", "2", "3", "4.5", "1", "a,b"])
    )
    row_counts = {f"{n}.csv": 20 if n else 40 for n in range(150)}
    files = {
        name: csv(*['01,2,3,4.5,1,"a,b"'] * n, header=f"{HEADER},note")
        for name, n in row_counts.items()
    }
    source = as_lines(spark, files | {"broken.csv": '"\n'})
    result = datasets.write_corrupted_csv_copies(
        source, tmp_path, F.col("file_name"), 0.4
    )
    assert collect_sorted_tuples(result.unreadable) == [("broken.csv", "broken_quotes")]

    written_files = {
        name: list(standard_csv.reader(text.splitlines()))
        for name, text in read_folder(tmp_path).items()
    }
    reported_lines = collect_sorted_tuples(
        result.lines.select(
            "file_name", F.col("copy_no") > 0, "line_no", "copy_no", "cells"
        )
    )
    assert [[cell or "" for cell in line[-1]] for line in reported_lines] == sum(
        written_files.values(), []
    )
    counts = Counter()
    for name, (header, *rows) in written_files.items():
        num_rows = row_counts[name]
        assert len(rows) in (num_rows, num_rows + num_rows // 5)
        counts.update(
            {"dropped": len(clean_row) - len(header), "copied": len(rows) > num_rows}
        )
        for column, cells in zip(header, zip(*rows, strict=True), strict=True):
            counts["user"] += cells.count("invalid_user@id")
            is_text = column == "note"
            for cell in () if "invalid_user@id" in cells else cells[:num_rows]:
                error_values = (
                    ["INVALID_CATEGORY"]
                    if is_text
                    else ["WRONG_TYPE", f"{float(clean_row[column]) * 9999:g}"]
                )
                assert cell in ["", clean_row[column], *error_values]
                is_text |= cell == "WRONG_TYPE"
                counts.update(cells=1, missing=cell == "")
    assert_near_expectation(counts["missing"], [0.1] * counts["cells"])
    for event, probability in {"dropped": 0.05, "copied": 0.4, "user": 0.4}.items():
        assert_near_expectation(counts[event], [probability] * len(row_counts))


def test_scored_files_preserve_all_input_columns(spark, tmp_path, product):
    assert (
        scoring.export_scored_files(as_lines(spark, EDGE_CASE_FILES), product, tmp_path)
        == 2
    )
    files = read_folder(tmp_path)
    header, unscored_line, scored_line = files["odd.csv"].splitlines()
    assert (
        files["header.csv"]
        == f"{header}\n"
        == f"{PRODUCT_HEADER},probability,predicted\n"
    )
    assert unscored_line == '2.5,14,7,3,UNKNOWN,024,1,"7,""7",,'
    assert re.fullmatch(r"2,14,7,3,4,24,,,0\.\d{4},(true|false)", scored_line)
