"""Profiling and data quality reports on incoming files, intended for upstream data producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.functions.logic import (
    first_matching_label,
    lookup,
    named,
    coalesce_zero,
    make_struct,
    unpivot,
)
from ordergate.functions.numbers import (
    INTEGER_PATTERN,
    cut,
    is_number,
    is_whole,
    number,
)
from ordergate.functions.sketches import distinct_estimate, distinct_sketch, quantiles
from ordergate.functions.times import utc_date
from ordergate.layouts import USER, Layout
from ordergate.operators.duplicates import row_key
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.parsing import (
    ParsedFiles,
    ParsedLines,
    header_index,
    is_readable,
    number_in,
    value_at,
)
from ordergate.operators.validation import validate_cells, flag_rows


def map_cells_to_columns(parsed: ParsedFiles, layout: Layout = USER) -> DataFrame:
    """Combine all rows in one table, with layout columns by name and the rest in `other_cells`."""
    all_indexes = F.sequence(F.lit(0), F.col("header_width") - 1)
    other_indexes = F.array_except(
        all_indexes, F.array(*map(header_index, layout.data_columns))
    )
    other_cells = F.transform("other_indexes", value_at).alias("other_cells")
    columns = layout.data_columns
    files = parsed.files.withColumn("other_indexes", other_indexes)
    return (
        parsed.with_files(files)
        .rows(columns)
        .select("file_name", "line_no", *columns, other_cells)
    )


def get_file_statuses(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Return each file's parse status and, for malformed files, the first offending line."""
    width = csv_text.count_cells(csv_text.line_content())
    error_conditions = {
        "not_utf8": ~F.is_valid_utf8("line_text"),
        "broken_quotes": width.isNull(),
        "long_row": width > F.col("header_width"),
    }
    first_errors = (
        parsed.where(F.col("status").isin(*error_conditions))
        .lines()
        .where(lookup(F.col("status"), error_conditions))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("problem_line_no"))
    )
    missing_columns = csv_text.absent_columns(F.col("header"), layout.required)
    return parsed.files.join(first_errors, "file_name", "left").select(
        "file_name",
        "status",
        "problem_line_no",
        "rows_total",
        missing_columns.alias("absent_columns"),
    )


def infer_column_types(parsed: ParsedLines) -> DataFrame:
    """Infer the column types of each readable file from its own values."""
    cell, is_plain = F.col("cell"), F.col("plain")
    is_integer = F.when(is_plain, ~cell.contains(".")).otherwise(
        cell.rlike(INTEGER_PATTERN)
    )
    counts = (
        parsed.rows()
        .select(
            "file_name", "plain", F.posexplode_outer("cells").alias("index", "cell")
        )
        .where(cell != "")
        .groupBy("file_name", "index")
        .agg(
            *named(
                filled=F.count(cell),
                texts=F.count_if(~is_plain & ~is_number(cell)),
                integers=F.count_if(is_integer),
            )
        )
    )
    rows_total = F.col("rows_total")
    type_conditions = {
        "string": (rows_total == 0) | (F.col("texts") > 0),
        "integer": F.col("integers") == rows_total,
    }
    columns = parsed.files.select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    return columns.join(counts, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        *named(
            missing_cells=rows_total - coalesce_zero("filled"),
            text_cells=coalesce_zero("texts"),
            inferred_type=first_matching_label(type_conditions, otherwise="double"),
        ),
    )


def find_header_variants(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Return the distinct headers of readable files, with their missing and unexpected columns."""

    def is_unexpected(name: Column, index: Column) -> Column:
        return ~name.isin(layout.data_columns) | (
            F.array_position("header", name) <= index
        )

    usage_stats = {
        "files": F.count("*"),
        "rows_total": F.sum("rows_total"),
        "first_seen": F.min("arrived_at"),
        "last_seen": F.max("arrived_at"),
    }
    schema_diff = named(
        absent_columns=csv_text.absent_columns(F.col("header"), layout.required),
        unexpected_columns=F.filter("header", is_unexpected),
    )
    return (
        parsed.files.where(is_readable())
        .groupBy("header")
        .agg(*named(first_file=F.min("file_name"), **usage_stats))
        .select("first_file", "header", *usage_stats, *schema_diff)
    )


def find_unexpected_values(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Return each distinct non-numeric or out-of-range feature value and where it occurs."""
    cells = (
        make_struct(
            column_name=F.lit(name), cell_text=F.col(name), fault=F.col(f"{name}_fault")
        )
        for name in layout.feature_names
    )
    group_keys = ["column_name", "cell_text", "fault"]
    return (
        filter_without_pushdown(validate_cells(parsed, layout), F.col("has_fault"))
        .select("file_name", "line_no", unpivot(cells))
        .where(F.col("fault").isin("not_number", "out_of_range"))
        .groupBy(*group_keys, "file_name")
        .agg(*named(occurrences=F.count("*"), line_no=F.min("line_no")))
        .groupBy(*group_keys)
        .agg(
            *named(
                occurrences=F.sum("occurrences"),
                files=F.count("*"),
                first_file=F.min("file_name"),
                first_line_no=F.min_by("line_no", "file_name"),
            )
        )
    )


def count_daily_faults(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Count affected rows and files per arrival date, column and fault. Requires `typed` parsing.

    Most rows are unique, so grouping them would hold an entire input split in memory.
    Instead, rows are flagged within their lanes and only the faults are aggregated.
    """
    dated_files = parsed.files.withColumn("arrived_date", utc_date("arrived_at"))
    faults = {name: F.col(f"{name}_fault") for name in layout.required}
    faults["row"] = F.when(F.col("is_repeat"), "duplicate")
    fault_structs = (
        make_struct(column_name=F.lit(name), fault=fault)
        for name, fault in faults.items()
    )
    group_keys = ["arrived_date", "column_name", "fault"]
    daily_totals = dated_files.groupBy("arrived_date").agg(
        F.sum("rows_total").alias("day_rows")
    )
    return (
        flag_rows(validate_cells(parsed.with_files(dated_files), layout))
        .where(F.col("is_bad"))
        .select("arrived_date", "file_name", unpivot(fault_structs))
        .where(F.isnotnull("fault"))
        .groupBy(*group_keys)
        .agg(*named(faulty_rows=F.count("*"), files=F.count_distinct("file_name")))
        .join(daily_totals, "arrived_date")
        .withColumn("share", F.try_divide("faulty_rows", "day_rows"))
        .drop("day_rows")
    )


def find_rejected_or_truncated_cells(
    parsed: ParsedLines, layout: Layout = USER
) -> DataFrame:
    """Find cells in valid rows that scoring would reject or truncate. Requires `typed` parsing.

    Plain lines never contain such cells. Duplicate rows contain the same ones, so only the few
    affected rows need to be deduplicated.
    """
    integer_columns = [field.name for field in layout.fields if field.whole]
    cells = (
        make_struct(column_name=F.lit(name), cell_text=F.col(name))
        for name in integer_columns
    )
    value = number(F.col("cell_text"))
    return (
        filter_without_pushdown(
            validate_cells(parsed, layout), ~F.col("plain") & ~F.col("has_fault")
        )
        .select("file_name", "line_no", row_key().alias("row_key"), unpivot(cells))
        .where(~is_whole(value).eqNullSafe(True))
        .groupBy("file_name", "row_key", "column_name")
        .agg(
            *named(line_no=F.min("line_no"), cell_text=F.min_by("cell_text", "line_no"))
        )
        .withColumn("scored_as", cut(value))
        .withColumn(
            "problem", F.when(F.isnull("scored_as"), "refused").otherwise("cut")
        )
        .select(
            "file_name", "line_no", "column_name", "problem", "cell_text", "scored_as"
        )
    )


def profile_columns(parsed: ParsedLines, layout: Layout = USER) -> DataFrame:
    """Profile required columns across files: exact counts, estimated cardinality and quantiles."""

    def build_profile(name: str) -> Column:
        value = F.col(f"{name}_value")
        quantile_values = quantiles(
            F.when(F.abs(value) < float("inf"), value), [0.5, 0.99]
        )
        return make_struct(
            column_name=F.lit(name),
            missing_cells=F.count_if(F.col(f"{name}_index") >= 0) - F.count(name),
            text_cells=F.count(name) - F.count(value),
            number_cells=F.count(value),
            distinct_texts=distinct_estimate(distinct_sketch(name)),
            p50=F.get(quantile_values, 0),
            p99=F.get(quantile_values, 1),
        )

    numeric_columns = {f"{name}_value": number_in(name) for name in layout.required}
    return (
        parsed.rows(layout.required)
        .withColumns(numeric_columns)
        .agg(F.array(*map(build_profile, layout.required)).alias("profiles"))
        .select(F.inline("profiles"))
    )
