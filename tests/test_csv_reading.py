"""Tests for parsing CSV text into rows. The malformed lines are synthetic test data."""

import csv as standard_csv
import io
import random

import pytest
from pyspark.sql import functions as F

from ordergate.functions.csv_text import MISSING_TOKENS, align_to_header, quote_cell
from ordergate.functions.numbers import cut, number
from ordergate.layouts import USER
from ordergate.operators import parsing, profiling
from ordergate.operators.csv_tables import build_typed_table
from ordergate.operators.parsing import parse_files, parse_lines
from ordergate.sources import csv_folder
from ordergate.sources.csv_folder import read_csv_folder
from tests.support import (
    as_lines,
    as_texts,
    csv,
    create_df,
    collect_sorted_tuples,
    write_folder,
)

parametrize_input_format = pytest.mark.parametrize("shape", [as_lines, as_texts])


def test_parses_valid_numbers_and_returns_null_otherwise(spark):
    valid_cases = {
        "+3": 3,
        "09": 9,
        "7.": 7,
        ".5": 0.5,
        "1e1": 10,
        " 7\t": 7,
        "-INF": float("-inf"),
    }
    invalid_cases = dict.fromkeys(
        ["7d", "7f", "0x10", "1_0", "7,5", "２", "NaN", "", ".", "1e", "7\n"]
    )
    df = create_df(
        spark, [(text,) for text in valid_cases | invalid_cases], "text string"
    )
    assert (
        dict(df.select("text", number(F.col("text"))).collect())
        == valid_cases | invalid_cases
    )


def test_truncates_doubles_within_safe_integer_range(spark):
    cases = {
        6.9: 6,
        -0.5: 0,
        -1.5: -1,
        2.0**53 - 1: 2**53 - 1,
        2.0**53: None,
        float("inf"): None,
    }
    df = create_df(spark, [(value,) for value in cases], "value double")
    assert dict(df.select("value", cut(F.col("value"))).collect()) == cases


@parametrize_input_format
def test_assigns_parse_status_per_file(spark, shape):
    cases = {
        "": ("empty", None, 0),
        " \t\n\n": ("empty", None, 0),
        "a,b\n\n": ("header_only", ["a", "b"], 0),
        'a,b\n1,"2\n1,2,3\n': ("broken_quotes", None, 0),
        '"a"x,b\n1,2\n': ("broken_quotes", None, 0),
        "a,b\n1,2,\n": ("long_row", None, 0),
        '\n\ufeff"a,1",NA,\r\n1\r\n \r\n,,\r\n': ("readable", ["a,1", "NA", ""], 2),
    }
    files_df = parse_files(shape(spark, {text: text for text in cases})).files
    actual = collect_sorted_tuples(
        files_df, "file_name", "status", "header", "rows_total"
    )
    assert {name: tuple(metadata) for name, *metadata in actual} == cases


@parametrize_input_format
def test_round_trips_stdlib_csv_output(spark, shape, monkeypatch):
    monkeypatch.setattr(parsing, "SLICE_LINES", 7)
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        " ",
        "7",
        ".0",
        "é",
        "\\",
        "$1",
        "\u2028",
        *MISSING_TOKENS[:3],
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    rows.append(['long, "quoted" ' * 20_000, *MISSING_TOKENS[-2:]])
    buffer = io.StringIO()
    for row in [["a", "b", "c"], *rows]:
        quoting = rng.choice([standard_csv.QUOTE_ALL, standard_csv.QUOTE_MINIMAL])
        standard_csv.writer(buffer, quoting=quoting).writerow(row)

    parsed_df = parse_files(shape(spark, {"f.csv": buffer.getvalue()})).rows()
    values = align_to_header(F.col("header"), F.col("cells"))
    serialized_line = F.concat_ws(",", F.transform(values, quote_cell))
    actual = sorted(parsed_df.select("line_no", values, serialized_line).collect())
    expected = [
        [None if cell in ("", *MISSING_TOKENS) else cell for cell in row]
        for row in rows
    ]
    assert [(line_no, cells) for line_no, cells, _ in actual] == list(
        enumerate(expected, start=2)
    )
    reparsed_rows = standard_csv.reader(line for *_, line in actual[:-1])
    assert [[cell or None for cell in row] for row in reparsed_rows] == expected[:-1]


def test_maps_columns_by_name_using_first_occurrence(spark):
    files = {
        "usual.csv": csv("1,2,14,7.0,1"),
        "odd.csv": csv("x,3,9,4", "y", header="note,order_dow,user_id,order_dow"),
    }
    assert collect_sorted_tuples(
        profiling.map_cells_to_columns(parse_files(as_lines(spark, files)))
    ) == [
        ("odd.csv", 2, "9", "3", None, None, None, ["x", "4"]),
        ("odd.csv", 3, None, None, None, None, None, ["y", None]),
        ("usual.csv", 2, "1", "2", "14", "7.0", "1", []),
    ]


def test_uses_first_non_blank_line_as_header(spark):
    files = {"late.csv": "\n" * 9000 + "a,b\n1,2\n", "numbers.csv": "1,2\nx,y\n3,4\n"}
    files_df = parse_lines(as_lines(spark, files)).files
    assert collect_sorted_tuples(
        files_df, "file_name", "header", "header_line_no", "rows_total"
    ) == [
        ("late.csv", ["a", "b"], 9001, 1),
        ("numbers.csv", ["1", "2"], 1, 2),
    ]


def test_read_csv_folder_preserves_lines_across_splits(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "large.csv": csv(*(f"{user_id},1,2,3,0" for user_id in range(400))),
        "Süd 50%+[1]{a}.csv": "\r\na,b\r\nlone\rreturn\nno line feed",
        "at 12:30.csv": "a\n",
        "zero.csv": "",
    }
    source = read_csv_folder(spark, write_folder(tmp_path / "in [x]", files))
    assert collect_sorted_tuples(source.listing, "file_name") == [
        (name,) for name in sorted(files)
    ]
    assert collect_sorted_tuples(source.lines) == collect_sorted_tuples(
        as_lines(spark, files).lines
    )


def test_skipped_files_are_not_read(spark, tmp_path):
    folder = write_folder(tmp_path, {"old.csv": "a\n", "new.csv": "b\n"})
    source = read_csv_folder(
        spark, folder, skip=create_df(spark, [("old.csv",)], "file_name string")
    )
    assert collect_sorted_tuples(source.lines) == [("new.csv", 1, "b")]


def test_tolerates_skipped_file_deleted_after_listing(spark, tmp_path, monkeypatch):
    expected_names = ["Süd 50%+[1]{a}.csv", "at 12:30 [x].csv", "it's.csv"]
    folder = write_folder(tmp_path, dict.fromkeys(["old.csv", *expected_names], "a\n"))
    original_except_keys = csv_folder.except_keys

    def delete_file_after_listing(*args):
        (tmp_path / "old.csv").unlink()
        return original_except_keys(*args)

    monkeypatch.setattr(csv_folder, "except_keys", delete_file_after_listing)
    source = read_csv_folder(
        spark, folder, skip=create_df(spark, [("old.csv",)], "file_name string")
    )
    assert collect_sorted_tuples(source.lines) == [
        (name, 1, "a") for name in expected_names
    ]


def test_non_utf8_file_is_marked_unreadable(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("a,b\n1,2\nSüd,3\n".encode("latin-1"))
    statuses_df = profiling.get_file_statuses(
        parse_lines(read_csv_folder(spark, str(tmp_path)))
    )
    assert collect_sorted_tuples(statuses_df) == [("latin.csv", "not_utf8", 3, 0, None)]


def test_build_typed_table_casts_columns_and_numbers_rows_across_files(spark):
    header = "order_dow,days_since_prior"
    files = {
        "b.csv": csv("2.5,x", header=header),
        "a.csv": csv("1,2", "", "3.0,.5", header=header),
    }
    typed_df = build_typed_table(as_lines(spark, files), USER)
    assert typed_df.columns == ["row_no", "file_name", "order_dow", "days_since_prior"]
    assert collect_sorted_tuples(typed_df) == [
        (1, "a.csv", 1, 2.0),
        (2, "a.csv", 3, 0.5),
        (3, "b.csv", None, None),
    ]
    with pytest.raises(ValueError, match="c.csv: long_row"):
        build_typed_table(as_lines(spark, {**files, "c.csv": "a\n1,2"}), USER)
