"""End-to-end tests for the CLI quick start, from one CSV file to exported predictions."""

import json

import pytest

from ordergate.cli import main
from tests.support import csv, read_folder


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_command


def test_quick_start_runs_end_to_end(run, tmp_path):
    orders_path, raw_dir, gate_dir, log_dir = (
        tmp_path / name for name in ("orders.csv", "raw", "gate", "log")
    )
    orders = (
        f"{user_id},{user_id % 7},{user_id % 24},{user_id % 31},{user_id % 2}"
        for user_id in range(100)
    )
    orders_path.write_text(csv(*orders))

    report = json.loads(run("train", orders_path, tmp_path / "models"))
    assert (report["train_rows"], report["validation_rows"]) == (80, 20)
    assert run("split", orders_path, raw_dir, "--files", 3) == "3 files"
    assert "files=3, rows_valid=30" in run("ingest", raw_dir, gate_dir)
    assert run("ingest", raw_dir, gate_dir) == "Nothing to do"
    run("report", gate_dir, tmp_path / "site")
    assert "orders_part3.csv" in read_folder(tmp_path / "site")["index_0001.html"]

    options = ("--model", report["model"], "--ledger", tmp_path / "scored.txt")
    assert "scored=30" in run("score", gate_dir / "good", log_dir, *options)
    assert run("search", log_dir, tmp_path / "found", "--user", 7) == "1 predictions"
    summary_dir = run(
        "summarize", log_dir, tmp_path / "figures", "--start", "2025-01-01"
    )
    assert "\ntotal,30," in "".join(read_folder(summary_dir, "*.csv").values())
    assert (
        run("score-table", orders_path, tmp_path / "all", "--model", report["model"])
        == "100 rows"
    )

    run("corrupt", orders_path, raw_dir / "faulty.csv", "--probability", 0.4)
    assert "alerts=1" in run(
        "ingest", raw_dir, gate_dir, "--archive", tmp_path / "archive"
    )
    assert "faulty.csv" in read_folder(gate_dir / "reports")["index_0001.html"]
    assert read_folder(raw_dir) == {}


def test_corrupt_files_accepts_populated_template(run, tmp_path):
    header, row = run("template", "--layout", "product").splitlines()
    (tmp_path / "lines.csv").write_text(csv(f"{row},1", header=f"{header},reordered"))
    assert (
        run("corrupt-files", tmp_path, tmp_path / "out", "--share", 1)
        == "1 of 1 files damaged"
    )


def test_runs_predefined_query_by_name(spark, run, shop_dir, tmp_path):
    output_path = run(
        "query", shop_dir, tmp_path / "kpis", "--name", "history.history_kpis"
    )
    assert spark.read.parquet(output_path).where("breakdown = 'total'").count() == 1
    with pytest.raises(SystemExit):
        run("query", shop_dir, tmp_path / "none", "--name", "history.unknown")
