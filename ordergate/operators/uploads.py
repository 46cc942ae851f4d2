"""Process files that users upload for scoring. An upload is rejected if any row is invalid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.functions.logic import (
    any_of,
    first_matching_label,
    lookup,
    named,
    coalesce_zero,
    make_struct,
    unpivot,
)
from ordergate.layouts import LABEL, USER, Layout
from ordergate.operators.parsing import ParsedFiles, is_readable
from ordergate.operators.records import is_scorable, read_records
from ordergate.sources.text_files import build_file_lines, get_part_number

PREVIEW_ROWS = 5

# Parsed columns that `export_lines` needs in addition to the row keys, features and predictions.
EXPORT_COLUMNS = ("header", "header_text", "rows_total", "plain", "cells")


def template(layout: Layout) -> str:
    """Return a CSV upload template with the required header and one example row."""
    example = ",".join(str(field.example) for field in layout.fields)
    return f"{','.join(layout.required)}\n{example}\n"


def read_complete_records(parsed: ParsedFiles, *layouts: Layout) -> DataFrame:
    """Read records from uploads that have all required columns of at least one layout.

    Other uploads are skipped because a missing column invalidates every row.
    """
    complete = parsed.where(
        any_of(F.array_size(_missing_columns(layout)) == 0 for layout in layouts)
    )
    return read_records(complete, *layouts)


def validate_uploads(parsed: ParsedFiles, *layouts: Layout) -> DataFrame:
    """Return the status per upload and layout: `accepted` or the first rejection reason."""
    valid_counts = {layout.name: F.count_if(is_scorable(layout)) for layout in layouts}
    counts_df = (
        read_complete_records(parsed, *layouts)
        .groupBy("upload_id")
        .agg(*named(**valid_counts))
    )
    return validate_from_counts(parsed, counts_df, *layouts)


def validate_from_counts(
    parsed: ParsedFiles, counts_df: DataFrame, *layouts: Layout
) -> DataFrame:
    """Return the same result as `validate_uploads` from precomputed scorable row counts.

    `counts_df` has one row per upload and a count column named after each layout.
    """
    layout_results = (
        make_struct(
            layout=F.lit(layout.name),
            absent_columns=_missing_columns(layout),
            rows_invalid=F.col("rows_total") - coalesce_zero(layout.name),
        )
        for layout in layouts
    )
    status_conditions = {
        "unreadable": ~is_readable(),
        "absent_columns": F.size("absent_columns") > 0,
        "no_rows": F.col("rows_total") == 0,
        "invalid_rows": F.col("rows_invalid") > 0,
    }
    return (
        parsed.files.join(counts_df, "upload_id", "left")
        .select("upload_id", "header", "rows_total", unpivot(layout_results))
        .withColumn(
            "status", first_matching_label(status_conditions, otherwise="accepted")
        )
        .select(
            "upload_id",
            "layout",
            "status",
            "absent_columns",
            "rows_total",
            "rows_invalid",
        )
    )


def preview(parsed: ParsedFiles, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of each upload. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy("upload_id").orderBy("line_no"))
    cells = csv_text.align_to_header(
        F.col("header"), csv_text.split_normalized_cells("normal")
    )
    return (
        parsed.rows()
        .withColumn("position", position)
        .where(F.col("position") <= num_rows)
        .select(
            "upload_id",
            "position",
            "line_no",
            "header",
            cells.alias("cells"),
            "rows_total",
        )
    )


def export_lines(scored_df: DataFrame, layout: Layout) -> DataFrame:
    """Build output lines from scored rows, with one CSV file per upload.

    User-level exports keep all original columns; product-level exports keep only the features.
    The two prediction columns are appended, or overwrite existing columns with the same names.
    """
    results = {
        LABEL: F.col(LABEL).cast("string"),
        "probability": F.col("probability").cast("decimal(5,4)").cast("string"),
    }
    if layout == USER:
        header, text = _lines_with_original_columns(results)
    else:
        header = F.lit(",".join([*layout.feature_names, *results]))
        text = F.concat_ws(
            ",", *map(csv_text.number_cell, layout.feature_names), *results.values()
        )
    return build_file_lines(
        scored_df,
        name=F.concat(
            F.lit("predictions_"), F.col("upload_id").cast("string"), F.lit(".csv")
        ),
        text=text,
        order=F.col("line_no"),
        header=header,
        piece=get_part_number(F.col("line_no"), F.col("rows_total")),
    )


def _missing_columns(layout: Layout) -> Column:
    return csv_text.absent_columns(F.col("header"), layout.required)


def _lines_with_original_columns(
    results: Mapping[str, Column],
) -> tuple[Column, Column]:
    """Return the CSV header and data line with `results` merged into the original columns."""

    def format_cell(name: Column, cell: Column) -> Column:
        original_cell = F.when(F.col("plain"), cell).otherwise(
            csv_text.quote_cell(cell)
        )
        return lookup(name, results).otherwise(original_cell)

    appended_cols = F.array_except(F.lit(list(results)), "header")
    cells = F.zip_with(F.concat("header", appended_cols), "cells", format_cell)
    header = F.concat_ws(",", csv_text.line_content("header_text"), appended_cols)
    return header, F.array_join(cells, ",", "")
