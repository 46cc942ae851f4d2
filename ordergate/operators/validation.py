"""Validate the rows of incoming files and assign each file a data quality grade."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import grading
from ordergate.functions.csv_text import absent_columns
from ordergate.functions.logic import first_matching_label, named, coalesce_zero
from ordergate.layouts import USER, Field, Layout
from ordergate.operators.duplicates import deduplicate_rows, flag_duplicates
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.parsing import ParsedLines, number_in

REPORT_COLUMNS = (
    "file_name",
    "rows_total",
    "rows_valid",
    "rows_invalid",
    "missing_column",
    "criticality",
    "good_name",
    "bad_name",
)


@cache
def cell_fault(field: Field, numeric: bool = True) -> Column:
    """Return a parsed cell's first validation error, or null. Numeric checks need `<name>_value`."""
    errors = {
        "absent": F.col(f"{field.name}_index") < 0,
        "missing": F.isnull(field.name),
    }
    if numeric:
        value = F.col(f"{field.name}_value")
        errors |= {"not_number": value.isNull(), "out_of_range": ~field.within(value)}
    return first_matching_label(errors)


def validate_cells(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Validate the required columns of each parsed row.

    Adds `<name>_value` per feature, `<name>_fault` per required column, and `has_fault`.
    Identifiers only need to be present; they do not have to be numeric.
    """
    value_cols = {f"{name}_value": number_in(name) for name in layout.feature_names}
    error_cols = {
        f"{field.name}_fault": cell_fault(field, numeric=field in layout.features)
        for field in layout.fields
    }
    return (
        parsed.rows(layout.data_columns)
        .withColumns(value_cols)
        .withColumns(error_cols)
        .withColumn("has_fault", F.coalesce(*error_cols).isNotNull())
    )


def flag_rows(df: DataFrame) -> DataFrame:
    """Add `is_repeat` and `is_bad` to the validated rows of files parsed with `typed`."""
    return flag_duplicates(df).withColumn(
        "is_bad", F.col("has_fault") | F.col("is_repeat")
    )


def good_rows(
    parsed: ParsedLines, layout: Layout = USER, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid, deduplicated rows of files parsed with `typed`.

    The result has the row keys, the layout's data columns with features converted to numbers,
    and the columns in `keep`.
    """
    feature_cols = {name: F.col(f"{name}_value") for name in layout.feature_names}
    valid_df = filter_without_pushdown(
        validate_cells(parsed, layout), ~F.col("has_fault")
    )
    return deduplicate_rows(
        valid_df.withColumns(feature_cols), [*layout.data_columns, *keep]
    )


@cache
def row_reasons(layout: Layout = USER) -> Column:
    """Return a flagged row's errors as an array of `column:error` strings, in column order."""
    errors = (F.concat(F.lit(f"{name}:"), f"{name}_fault") for name in layout.required)
    reasons = F.concat_ws(",", *errors, F.when(F.col("is_repeat"), "row:duplicate"))
    return F.when(F.col("is_bad"), F.split(reasons, ",")).otherwise(F.array())


def grade_files(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Grade files parsed with `typed`, without deduplicating their invalid rows.

    Duplicates have identical errors, so the valid rows are the distinct error-free rows.
    """
    return grade_by_good_rows(parsed.files, good_rows(parsed, layout), layout)


def grade_by_good_rows(
    files_df: DataFrame, valid_df: DataFrame, layout: Layout = USER
) -> DataFrame:
    return _with_grade(
        _with_row_count(files_df, valid_df),
        F.col("rows_total") - coalesce_zero("count"),
        layout,
    )


def grade_by_bad_rows(
    files_df: DataFrame, invalid_df: DataFrame, layout: Layout = USER
) -> DataFrame:
    return _with_grade(
        _with_row_count(files_df, invalid_df), coalesce_zero("count"), layout
    )


def _with_row_count(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    return files_df.join(rows_df.groupBy("file_name").count(), "file_name", "left")


def _with_grade(
    files_df: DataFrame, invalid_count: Column, layout: Layout
) -> DataFrame:
    """Add the remaining REPORT_COLUMNS to parsed files.

    A file with both valid and invalid rows is split into outputs prefixed with `good_` and
    `bad_`. Any other file keeps its name, and is quarantined if it has no valid rows.
    """
    name = F.col("file_name")
    valid_count = F.col("rows_total") - invalid_count
    is_split = (valid_count > 0) & (invalid_count > 0)
    missing_column = ~F.array_size(
        absent_columns(F.col("header"), layout.required)
    ).eqNullSafe(0)
    report_cols = {
        "rows_valid": valid_count,
        "rows_invalid": invalid_count,
        "missing_column": missing_column,
        "criticality": grading.criticality(missing_column),
        "good_name": F.when(is_split, F.concat(F.lit("good_"), name)).when(
            valid_count > 0, name
        ),
        "bad_name": F.when(is_split, F.concat(F.lit("bad_"), name)).when(
            valid_count == 0, name
        ),
    }
    return files_df.withColumns(report_cols).drop("count")


def alerts(graded_df: DataFrame) -> DataFrame:
    """Return one alert per file with Medium or High criticality."""
    return graded_df.where(grading.needs_alert(F.col("criticality"))).select(
        "file_name",
        "criticality",
        "missing_column",
        "rows_invalid",
        "rows_total",
        *named(invalid_pct=grading.invalid_pct(), issues=grading.issues_text()),
    )
