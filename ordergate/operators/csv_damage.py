"""Inject errors into raw CSV files, preserving the exact text of unaffected columns and cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.functions.draws import (
    DEFAULT_SEED,
    random_int_below,
    draw,
    bernoulli,
    random_choice,
)
from ordergate.functions.logic import named
from ordergate.functions.numbers import is_whole, number
from ordergate.layouts import USER, USER_ID
from ordergate.operators import cell_noise, file_errors
from ordergate.operators.lanes import with_group_aggregates
from ordergate.operators.parsing import ParsedLines, header_index, is_readable
from ordergate.session import freeze
from ordergate.sources.text_files import build_file_lines, get_part_number

_FAULT_TYPES = _MISSING, _RANGE, _CATEGORY, _TYPE = range(4)
_LINE_COLUMNS = ("file_name", "line_no", "copy_no", "line_text", "lines_total")


def corrupt_files(
    parsed: ParsedLines, probability: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Corrupt each readable file (parsed with `typed`) independently, like `cell_noise.corrupt`.

    Returns one row per output line, including the header: `file_name`, `line_no`, `copy_no` (0 for
    originals, from 1 for duplicates), `line_text`, and `cells` (one per retained column, unquoted,
    null if missing).

    Faults are derived from a cell's location, so a duplicate is corrupted exactly like its
    original. Rows are therefore duplicated first and then corrupted in a single pass.
    """

    def draw_per_file(purpose: str) -> Column:
        return draw(seed, purpose, "file_name")

    column_to_drop = random_choice(draw_per_file("column"), USER.data_columns)
    should_drop = bernoulli(draw_per_file("drop"), cell_noise.DROP_CHANCE)
    target_indexes = {
        "dropped": _header_index(F.when(should_drop, column_to_drop)),
        "user": F.when(
            bernoulli(draw_per_file("format"), probability), header_index(USER_ID.name)
        ),
    }
    files = parsed.where(is_readable()).files.withColumns(target_indexes)
    first_type_errors = _find_first_type_errors(parsed, probability, seed)
    with_duplicates = _add_duplicate_rows(
        parsed, bernoulli(draw_per_file("copies"), probability), probability, seed
    )
    random_key = draw(seed, "format", "file_name", "line_no", "copy_no")
    candidate_rows = with_duplicates.with_files(files.where(F.col("user") >= 0)).rows()
    min_keys = candidate_rows.groupBy("file_name").agg(
        F.min(random_key).alias("lowest")
    )
    error_plans = files.join(first_type_errors, "file_name", "left").join(
        min_keys, "file_name", "left"
    )

    faults = F.transform(
        "cells", lambda cell, position: _fault(cell, position, probability, seed)
    )
    invalid_user_index = F.when(random_key == F.col("lowest"), F.col("user"))
    with_invalid_user = _set_cell(
        F.col("written"), invalid_user_index, F.lit(cell_noise.INVALID_USER_ID)
    )
    rows = (
        with_duplicates.with_files(error_plans)
        .rows()
        .withColumn("faults", faults)
        .withColumn("written", _corrupted_cells())
        .withColumn("written", with_invalid_user)
        .select(*_LINE_COLUMNS, "header_width", "dropped", "written")
    )

    header_columns = named(
        line_no=F.col("header_line_no"),
        copy_no=F.lit(0),
        line_text=F.col("header_text"),
        written=csv_text.split_raw_cells(csv_text.line_content("header_text")),
    )
    headers = files.select(
        "file_name", "lines_total", "header_width", "dropped", *header_columns
    )
    padded_cells = _drop_cell(
        _pad_cells(F.col("written"), F.col("header_width")), F.col("dropped")
    )
    output_columns = {
        "cells": F.transform(padded_cells, csv_text.read_cell),
        "line_text": csv_text.rebuild_line(
            _drop_cell(F.col("written"), F.col("dropped"))
        ),
    }
    lines = rows.unionByName(headers, allowMissingColumns=True)
    return lines.withColumns(output_columns).select(*_LINE_COLUMNS, "cells")


def corrupt_sampled_files(
    parsed: ParsedLines, share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all lines, with one `file_errors` error each in a fraction `share` of the files.

    Unreadable files and files without rows are left unchanged. An error that targets a column the
    file lacks has no effect. The output also includes `error_type` and `out_name`.
    """
    files = parsed.files.withColumn("error_type", sample_error_type(share, seed))
    is_non_blank = csv_text.is_non_blank(csv_text.line_content())
    is_data_row = is_non_blank & (F.col("line_no") > F.col("header_line_no"))
    random_key = F.when(is_data_row, draw(seed, "row", "file_name", "line_no"))
    lines = with_group_aggregates(
        parsed.with_files(files).lines(),
        ["file_name"],
        "line_no",
        lowest=F.min(random_key),
    )
    planned_df = file_errors.plan_row_errors(lines, random_key == F.col("lowest"), seed)

    raw_cells = csv_text.split_raw_cells(csv_text.line_content())
    corrupted_cells = _set_cell(
        raw_cells,
        _header_index(F.col("column_name")),
        csv_text.number_cell("new_value"),
    )
    extra_column = F.col(file_errors.EXTRA_COLUMN)
    extra_cell = F.when(
        extra_column.isNotNull(),
        F.when(is_data_row, extra_column).otherwise(file_errors.EXTRA_COLUMN),
    )
    cells = _set_cell(
        F.col("struck"),
        F.when(extra_cell.isNotNull(), F.col("header_width")),
        extra_cell,
    )
    corrupted_line = csv_text.rebuild_line(
        _drop_cell(cells, _header_index(F.col("dropped_column")))
    )
    is_changed = (
        is_non_blank
        & F.coalesce("column_name", "dropped_column", extra_column).isNotNull()
    )
    output_columns = {
        "line_text": F.when(is_changed, corrupted_line).otherwise(F.col("line_text")),
        "copy_no": F.col("is_copy").cast("int"),
    }
    files_without_lines = files.where(F.isnull("lanes")).select(
        "file_name", F.lit(0).alias("copy_no")
    )
    return (
        planned_df.withColumn("struck", F.when(is_changed, corrupted_cells))
        .withColumns(output_columns)
        .select(*_LINE_COLUMNS, "error_type")
        .unionByName(files_without_lines, allowMissingColumns=True)
        .withColumn("out_name", file_errors.out_name())
    )


def sample_error_type(share: float, seed: int) -> Column:
    """Return the error type that `corrupt_sampled_files` assigns to a parsed file, or null."""
    return F.when(F.col("rows_total") > 0, file_errors.drawn_kind(share, seed))


def to_output_lines(corrupted_df: DataFrame, name: Column) -> DataFrame:
    """Format corrupted lines for `write_files`, in their original order with duplicates last."""
    is_duplicate = F.col("copy_no") > 0
    return build_file_lines(
        corrupted_df,
        name=name,
        text=F.col("line_text"),
        order=F.struct(is_duplicate, "line_no", "copy_no"),
        piece=get_part_number(F.col("line_no"), F.col("lines_total"), is_duplicate),
        origin=F.col("file_name"),
    )


def _add_duplicate_rows(
    parsed: ParsedLines, chosen: Column, probability: float, seed: int
) -> ParsedLines:
    """Add `copy_no` to all lines and append sampled duplicates to files matching `chosen`."""
    lines = parsed.laned_lines
    rows = parsed.where(chosen).rows().select(*lines.columns)
    sampled = cell_noise.append_sampled_duplicates(
        rows, "line_no", probability, ["file_name"], seed
    )
    duplicates = freeze(sampled.where(F.col("copy_no") > 0))
    return replace(
        parsed,
        laned_lines=lines.withColumn("copy_no", F.lit(0)).unionByName(duplicates),
    )


def _fault(cell: Column, position: Column, probability: float, seed: int) -> Column:
    """Return the fault type sampled for the cell at `position` in a parsed row, or null."""
    cell_key = ("file_name", "line_no", position)
    is_sampled = bernoulli(draw(seed, "hit", *cell_key), probability) & (cell != "")
    return F.when(
        is_sampled, random_int_below(draw(seed, "fault", *cell_key), len(_FAULT_TYPES))
    )


def _find_first_type_errors(
    parsed: ParsedLines, probability: float, seed: int
) -> DataFrame:
    """Return `turns` per file: a map from column position to the first line with a type error."""
    return (
        parsed.rows()
        .select(
            "file_name",
            "line_no",
            F.posexplode_outer("cells").alias("position", "cell"),
        )
        .where(_fault(F.col("cell"), F.col("position"), probability, seed) == _TYPE)
        .groupBy("file_name", "position")
        .agg(F.min("line_no").alias("line_no"))
        .groupBy("file_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "line_no"))).alias(
                "turns"
            )
        )
    )


def _corrupted_cells() -> Column:
    """Apply a parsed row's `faults` to its raw cells and return the cells to write."""

    def corrupt_cell(raw_cell: Column, position: Column) -> Column:
        fault = F.get("faults", position)
        is_after_type_error = (
            F.col("line_no") > F.try_element_at("turns", position)
        ).eqNullSafe(True)
        is_text = F.array_contains("text_positions", position) | is_after_type_error
        value = (
            number(F.get("cells", position), F.col("plain"))
            * cell_noise.OUT_OF_RANGE_FACTOR
        )
        integer_text = F.when(is_whole(value), value.try_cast("bigint").cast("string"))
        return (
            F.when(fault.isNull(), raw_cell)
            .when(fault == _MISSING, "")
            .when((fault == _CATEGORY) & is_text, cell_noise.INVALID_CATEGORY)
            .when((fault == _CATEGORY) | is_text, raw_cell)
            .when(fault == _TYPE, cell_noise.WRONG_TYPE)
            .otherwise(F.coalesce(integer_text, value.cast("string")))
        )

    return F.transform(csv_text.split_raw_cells(F.col("content")), corrupt_cell)


def _header_index(name: Column) -> Column:
    """Return the first zero-based index of `name` in `header`, or -1 if it is absent or null."""
    return F.coalesce(F.array_position("header", name).cast("int") - 1, F.lit(-1))


def _pad_cells(cells: Column, width: Column) -> Column:
    padded = F.concat(cells, F.array_repeat(F.lit(""), width - F.size(cells)))
    return F.when(F.size(cells) >= width, cells).otherwise(padded)


def _set_cell(cells: Column, position: Column, text: Column) -> Column:
    """Set the cell at `position` to `text`, padding short rows. A null or -1 position is a no-op."""

    def replace_cell(cell: Column, index: Column) -> Column:
        return F.when(index == position, text).otherwise(cell)

    return F.when(
        position >= 0, F.transform(_pad_cells(cells, position + 1), replace_cell)
    ).otherwise(cells)


def _drop_cell(cells: Column, position: Column) -> Column:
    return F.when(position < 0, cells).otherwise(
        F.filter(cells, lambda _, index: index != position)
    )
