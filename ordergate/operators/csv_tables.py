"""Load datasets from CSV text. Unlike incoming files, every file must be readable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.numbers import is_whole
from ordergate.layouts import LABEL, Layout
from ordergate.operators.ordering import rank_rows
from ordergate.operators.parsing import ParsedLines, is_readable, number_in, parse_lines
from ordergate.sources.csv_files import CsvLines


def parse_strictly(files: CsvLines) -> ParsedLines:
    """Parse the files, raising ValueError with the file name and status if one is unreadable."""
    parsed = parse_lines(files)
    unreadable = (
        parsed.files.where(~is_readable()).select("file_name", "status").first()
    )
    if unreadable:
        raise ValueError(f"Cannot read {unreadable.file_name}: {unreadable.status}")
    return parsed


def build_typed_table(files: CsvLines, layout: Layout) -> DataFrame:
    """Return typed rows with `file_name` and the layout's `row_id`, sequential across all files.

    Includes the layout's data columns that appear in at least one file. Values that do not fit
    their column's type become null.
    """
    parsed = parse_strictly(files)
    sql_types = {field.name: field.sql_type for field in layout.fields} | {LABEL: "int"}

    def cast_column(name: str) -> Column:
        value, sql_type = number_in(name), sql_types[name]
        return (
            value
            if sql_type == "double"
            else F.when(is_whole(value), value.try_cast(sql_type))
        )

    presence_df = parsed.files.agg(
        *(F.bool_or(F.array_contains("header", name)) for name in sql_types)
    )
    columns = [
        name
        for name, is_present in zip(sql_types, presence_df.first(), strict=True)
        if is_present
    ]
    sort_keys = ["file_name", "line_no"]
    rows = parsed.rows(columns).select(
        *sort_keys, *(cast_column(name).alias(name) for name in columns)
    )
    return rank_rows(rows, sort_keys, layout.row_id).rows.select(
        layout.row_id, "file_name", *columns
    )
