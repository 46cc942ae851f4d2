"""Convert parsed CSV rows into typed records for model scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import (
    collect_in_order,
    first_matching_label,
    named,
    make_struct,
)
from ordergate.functions.numbers import cut
from ordergate.layouts import USER, Layout
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.lanes import block_id
from ordergate.operators.parsing import ParsedFiles, is_readable, number_in
from ordergate.operators.validation import cell_fault

# Values of the `source` column in the prediction log.
SCHEDULED = "scheduled"
WEBAPP = "webapp"

# Default user ID for scheduled scoring when a file has no `user_id` column.
UNKNOWN_USER_ID = 0

# A request body holds at most 2^13 records.
_REQUEST_BATCH_BITS = 13


def read_records(
    parsed: ParsedFiles, *layouts: Layout, defaults: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the parsed rows with `<name>_value` and `<name>_fault` for each required column.

    Unlike ingestion validation, this truncates values in integer columns before the range check
    and requires numeric identifiers. A missing column uses its value from `defaults`, if any.
    """
    fields = {field.name: field for layout in layouts for field in layout.fields}
    value_cols, error_cols = {}, {}
    for name, field in fields.items():
        value, error = number_in(name), cell_fault(field)
        value = cut(value) if field.whole else value
        if defaults and name in defaults:
            has_column = F.col(f"{name}_index") >= 0
            value = F.when(has_column, value).otherwise(defaults[name])
            error = F.when(has_column, error)
        value_cols[f"{name}_value"] = value
        error_cols[f"{name}_fault"] = error
    return parsed.rows(fields).withColumns(value_cols).withColumns(error_cols)


def is_scorable(layout: Layout) -> Column:
    return F.coalesce(*(f"{name}_fault" for name in layout.required)).isNull()


def typed_values(layout: Layout) -> list[Column]:
    """Cast each `<name>_value` column to its field's SQL type and alias it as `<name>`."""
    return [
        F.col(f"{f.name}_value").try_cast(f.sql_type).alias(f.name)
        for f in layout.fields
    ]


def filter_scorable(
    df: DataFrame, layout: Layout, *extra_cols: Column | str
) -> DataFrame:
    return filter_without_pushdown(df, is_scorable(layout)).select(
        *extra_cols, *typed_values(layout)
    )


def first_fault(layout: Layout = USER) -> Column:
    """Return a record's first invalid `cell` as a struct of column, error and text, or null."""
    cell_errors = (
        F.when(
            F.isnotnull(f"{name}_fault"),
            make_struct(
                column_name=F.lit(name),
                fault=F.col(f"{name}_fault"),
                cell_text=F.col(name),
            ),
        )
        for name in layout.required
    )
    return F.coalesce(*cell_errors).alias("cell")


def rejects(df: DataFrame, layout: Layout = USER) -> DataFrame:
    """Return the records that cannot be scored, each with its first invalid cell."""
    invalid_df = filter_without_pushdown(df, ~is_scorable(layout)).select(
        "*", first_fault(layout)
    )
    return invalid_df.select("file_name", "line_no", "cell.*")


def has_features(layout: Layout = USER) -> Column:
    """Check whether a parsed file has any feature column. Scheduled scoring skips it otherwise."""
    return F.arrays_overlap("header", F.lit(layout.feature_names))


def scoring_status() -> Column:
    """Return the scheduled scoring status of a parsed file."""
    status_conditions = {
        "unreadable": ~is_readable(),
        "no_features": ~has_features(),
        "no_rows": F.col("rows_total") == 0,
    }
    return first_matching_label(status_conditions, otherwise="ready")


def read_scheduled_records(parsed: ParsedFiles) -> DataFrame:
    """Read records from the files eligible for scheduled scoring."""
    return read_records(
        parsed.where(has_features()), USER, defaults={"user_id": UNKNOWN_USER_ID}
    )


def build_request_batches(df: DataFrame) -> DataFrame:
    """Batch each file's scorable records into ordered `predictions` arrays of bounded size."""
    request = make_struct(
        user_id=F.col("user_id"),
        features=F.struct(*USER.feature_names),
        source=F.lit(SCHEDULED),
    )
    return (
        filter_scorable(df, USER, "file_name", "line_no")
        .groupBy(
            "file_name", block_id("line_no", _REQUEST_BATCH_BITS).alias("batch_no")
        )
        .agg(collect_in_order("line_no", request).alias("predictions"))
    )


def merge_batches_per_file(batches_df: DataFrame) -> DataFrame:
    """Merge each file's batches into one array. Intended for files received as a single string."""
    merged = F.flatten(collect_in_order("batch_no", F.col("predictions")))
    return batches_df.groupBy("file_name").agg(
        *named(records=F.size(merged), predictions=merged)
    )
