"""Tests for the data quality validation rules, using deliberately corrupted rows."""

import pytest

from ordergate.functions import grading
from ordergate.layouts import PRODUCT
from ordergate.operators import duplicates, validation
from ordergate.operators.expectations import (
    Between,
    Exists,
    Expectation,
    NotNull,
    evaluate,
)
from ordergate.operators.parsing import parse_lines
from tests.support import as_lines, csv, create_df, collect_sorted_tuples


def reasons(spark, files):
    validated_df = validation.validate_cells(
        parse_lines(as_lines(spark, files), typed=True)
    )
    flagged_df = validation.flag_rows(validated_df).select(
        "file_name", "line_no", validation.row_reasons()
    )
    return [row_reasons for *_, row_reasons in collect_sorted_tuples(flagged_df)]


def test_reports_all_failure_reasons_per_row(spark):
    cases = {
        "1,2,14,7.0,1": [],
        "1,0,0,0,": [],
        "any text,6,23,30,9": [],
        "1,5.5,14,7,1": [],
        "1,,14,7,1": ["order_dow:missing"],
        "1,9,14,7,1": ["order_dow:out_of_range"],
        "1,2,14,-1.0,1": ["days_since_prior:out_of_range"],
        "N/A,2,abc,7,1": ["user_id:missing", "order_hour_of_day:not_number"],
        "1,2,14,7,1": ["row:duplicate"],
        "1,NA,14,7,1": ["order_dow:missing", "row:duplicate"],
    }
    assert reasons(spark, {"f.csv": csv(*cases)}) == list(cases.values())


def test_missing_column_fails_every_row(spark):
    text = csv("1,14,7", "2,15,8", header="user_id,order_hour_of_day,days_since_prior")
    assert reasons(spark, {"f.csv": text}) == [["order_dow:absent"]] * 2


def test_duplicate_check_ignores_number_format_only_in_numeric_columns(spark):
    rows = ["1,2,14,7,1", "1.0,2,14,7,1", "1,2.0,14,7.0,1", "1,2,14,70e-1,+1"]
    actual = reasons(
        spark, {"numeric.csv": csv(*rows), "text.csv": csv(*rows, "x,2,14,7,1")}
    )
    duplicate = ["row:duplicate"]
    assert actual == [
        [],
        duplicate,
        duplicate,
        duplicate,
        [],
        [],
        duplicate,
        duplicate,
        [],
    ]


def test_criticality_grades_and_issue_messages(spark):
    cases = {
        (True, 0, 10): ("High", "0.0"),
        (False, 6, 10): ("High", "60.0"),
        (False, 5, 10): ("Medium", "50.0"),
        (False, 1, 10): ("Medium", "10.0"),
        (False, 3, 16): ("Medium", "18.8"),
        (False, 1, 16): ("Low", "6.2"),
        (False, 0, 10): ("None", "0.0"),
        (False, 0, 0): ("None", "0.0"),
    }
    files_df = create_df(
        spark, list(cases), "lacking boolean, rows_invalid bigint, rows_total bigint"
    )
    graded_df = files_df.select(
        "*", grading.criticality(files_df.lacking), grading.issues_text()
    )
    for (
        has_missing_column,
        rows_invalid,
        rows_total,
        grade,
        message,
    ) in graded_df.collect():
        expected_grade, percent = cases[has_missing_column, rows_invalid, rows_total]
        assert grade == expected_grade
        assert (
            message
            == f"{rows_invalid}/{rows_total} rows ({percent}%) failed validation"
        )


def test_grade_files_supports_product_layout(spark):
    text = csv("2,14,7.0,3,4,24", "2,14,7.0,3,22,24", header=",".join(PRODUCT.required))
    graded_df = validation.grade_files(
        parse_lines(as_lines(spark, {"f.csv": text}), True), PRODUCT
    )
    assert collect_sorted_tuples(
        graded_df, "rows_valid", "rows_invalid", "missing_column"
    ) == [(1, 1, False)]


def test_evaluate_supports_custom_expectations(spark):
    class Lowercase(Expectation):
        name = "lowercase"

        def unexpected(self, cell):
            return cell.rlike("[A-Z]")

    suite = [
        Exists("store"),
        NotNull("unit.price"),
        Between("unit.price", 1, 5),
        Lowercase("note"),
    ]
    text = csv("1,ok", "9,Late", "x", ",fine", header="unit.price,note")
    results_df = evaluate(parse_lines(as_lines(spark, {"f.csv": text})), suite).drop(
        "file_name"
    )
    assert collect_sorted_tuples(results_df) == [
        ("between", "unit.price", 3, 2, pytest.approx(200 / 3), False),
        ("exists", "store", None, None, None, False),
        ("lowercase", "note", 3, 1, pytest.approx(100 / 3), False),
        ("not_null", "unit.price", 4, 1, 25.0, False),
    ]


def test_duplicate_files_require_same_cells_in_same_order(spark):
    files = {
        "a.csv": "x,y\n7,\n8,1\n",
        "quoted.csv": '\ufeff"x",y\r\n\r\n"7",NA\r\n8,1\r\n',
        "short.csv": "x,y\n7\n8,1\n",
        "reordered.csv": "x,y\n8,1\n7,\n",
        "respelled.csv": "x,y\n7.0,\n8,1\n",
        "renamed.csv": "x,z\n7,\n8,1\n",
    }
    duplicates_df = duplicates.find_duplicate_files(parse_lines(as_lines(spark, files)))
    assert collect_sorted_tuples(duplicates_df) == [
        ("quoted.csv", "a.csv", 2, 0),
        ("short.csv", "a.csv", 2, 0),
    ]
