"""Route each line of an incoming file to the valid output or to quarantine.

The raw line text is preserved, so valid files retain all their columns and quarantined files
can be fixed and resubmitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.operators.parsing import ParsedLines, is_readable
from ordergate.sources.text_files import (
    build_file_lines,
    build_file_lines_with_headers,
    needs_multipart_write,
    get_part_number,
)

LINE_COLUMNS = ("file_name", "lane", "line_no", "line_text")


def quarantine(graded: ParsedLines, invalid_df: DataFrame) -> DataFrame:
    """Return the lines that fail ingestion, each with its `cause` and its graded file's columns.

    This includes invalid rows and every line of files without data rows. A file with no lines
    is represented by a placeholder with `line_no` 0 and null text.
    """
    zero_row_files = graded.few(F.col("rows_total") == 0)
    zero_row_files_df = zero_row_files.files.withColumn(
        "cause", F.when(is_readable(), "no_rows").otherwise("unreadable")
    )
    empty_files_df = zero_row_files_df.where(F.isnull("lanes")).select(
        "*", *named(line_no=F.lit(0))
    )
    return (
        graded.describe(invalid_df)
        .withColumn("cause", F.lit("bad_row"))
        .unionByName(
            zero_row_files.with_files(zero_row_files_df).lines(),
            allowMissingColumns=True,
        )
        .unionByName(empty_files_df.drop("lanes"), allowMissingColumns=True)
    )


def needs_verbatim_copy() -> Column:
    """Check whether a graded file has no data rows, or has blank lines and is not split."""
    has_blank_lines = F.col("lines_total") > F.col("rows_total") + 1
    is_split = F.isnotnull("good_name") & F.isnotnull("bad_name")
    return (F.col("rows_total") == 0) | (has_blank_lines & ~is_split)


def is_compact() -> Column:
    """Check whether a file has only a header and data rows, and can be written by a single task.

    Applies to both parsed files and their rows.
    """
    line_count = F.col("lines_total")
    row_count = F.col("rows_total")
    return (
        (row_count > 0)
        & (line_count == row_count + 1)
        & ~needs_multipart_write(line_count)
    )


def _base_file_name() -> Column:
    """Strip the `good_` and `bad_` prefixes, which can cause output collisions, from `file_name`."""
    name = F.col("file_name")
    has_prefix = name.startswith("good_") | name.startswith("bad_")
    return F.when(
        has_prefix, F.regexp_replace(name, r"\A(?:good_|bad_)++", "")
    ).otherwise(name)


def compact_lines(graded_df: DataFrame, rows_df: DataFrame, name_col: str) -> DataFrame:
    """Build output lines for either the valid or the invalid rows of compact files.

    `rows_df` does not need the file-level columns from `graded_df`.
    """
    return build_file_lines_with_headers(
        graded_df.where(is_compact() & F.isnotnull(name_col)),
        rows_df,
        name=F.col(name_col),
        header=F.col("header_text"),
        text=F.col("line_text"),
        order=F.col("line_no"),
        origin=F.col("file_name"),
        family=_base_file_name(),
    )


def verbatim_lines(graded: ParsedLines, name_col: str) -> DataFrame:
    """Build verbatim output lines for files with a non-null `name_col`, including empty files."""
    files_df = graded.files.where(F.isnotnull(name_col))
    empty_files_df = files_df.where(F.isnull("lanes")).drop("lanes")
    return build_file_lines(
        graded.with_files(files_df)
        .lines()
        .unionByName(empty_files_df, allowMissingColumns=True),
        name=F.col(name_col),
        text=F.col("line_text"),
        order=F.col("line_no"),
        piece=get_part_number(F.col("line_no"), F.col("lines_total")),
        origin=F.col("file_name"),
        family=_base_file_name(),
    )


def row_lines(rows_df: DataFrame, name_col: str, row_count_col: str) -> DataFrame:
    """Build output lines with a header from rows that include their graded file's columns."""
    return build_file_lines(
        rows_df,
        name=F.col(name_col),
        text=F.col("line_text"),
        order=F.col("line_no"),
        header=F.col("header_text"),
        piece=get_part_number(F.col("line_no"), F.col(row_count_col)),
        origin=F.col("file_name"),
        family=_base_file_name(),
    )


def quarantine_file_lines(quarantined_df: DataFrame) -> DataFrame:
    """Build CSV output lines for quarantine. Files copied in full already include their header."""
    is_invalid_row = F.col("cause") == "bad_row"
    line_count = F.when(is_invalid_row, F.col("rows_invalid")).otherwise(
        F.col("lines_total")
    )
    return build_file_lines(
        quarantined_df,
        name=F.col("bad_name"),
        text=F.col("line_text"),
        order=F.col("line_no"),
        header=F.when(is_invalid_row, F.col("header_text")),
        piece=get_part_number(F.col("line_no"), line_count),
        origin=F.col("file_name"),
        family=_base_file_name(),
    )
