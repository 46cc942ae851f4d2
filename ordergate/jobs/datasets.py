"""Generate input files for the quality gate: dataset chunks and corrupted copies.

Every job writes CSV with headers to its output directory and leaves its input unchanged. Split
jobs raise FileExistsError if the directory has chunks from a previous run, to avoid mixing them.
"""

from __future__ import annotations

import logging
import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordergate.functions.csv_text import number_cell, quote_cell
from ordergate.functions.draws import DEFAULT_SEED
from ordergate.operators import cell_noise, chunking, csv_damage, file_errors
from ordergate.operators.csv_tables import parse_strictly
from ordergate.operators.parsing import is_readable, parse_lines
from ordergate.session import freeze, run_concurrently
from ordergate.sources.csv_files import CsvLines
from ordergate.sources.paths import StoragePath, escape_glob
from ordergate.sources.text_files import (
    build_file_lines,
    check_output_paths_available,
    write_files,
    write_sorted_file,
)

logger = logging.getLogger(__name__)


class CorruptionSummary(NamedTuple):
    rows: DataFrame
    files: int
    damaged_files: int


class CorruptedCopies(NamedTuple):
    """The written `lines`, plus the `file_name` and `status` of files skipped as unreadable."""

    lines: DataFrame
    unreadable: DataFrame


def write_chunks(
    df: DataFrame, order_col: str, output_dir: str, size: int = chunking.ROWS_PER_FILE
) -> DataFrame:
    """Split all of `df` into files of `size` rows. `order_col` must be unique and is not written."""
    _require_no_existing_chunks(df, output_dir)
    return _write_chunk_files(
        chunking.into_chunks(df, order_col, size), df.drop(order_col), output_dir
    )


def write_n_files(
    df: DataFrame, order_col: str, output_dir: str, files: int, stem: str
) -> DataFrame:
    """Write exactly `files` files of ten rows each, repeating `df` if it has too few rows."""
    _require_no_existing_chunks(df, output_dir, stem)
    return _write_chunk_files(
        chunking.split_into_files(df, order_col, files, stem),
        df.drop(order_col),
        output_dir,
    )


def _require_no_existing_chunks(
    df: DataFrame, output_dir: str, stem: str | None = None
) -> None:
    prefix = f"{output_dir}/{chunking.name_prefix(stem)}"
    if StoragePath(df.sparkSession, f"{escape_glob(prefix)}[0-9]*.csv").has_matches():
        raise FileExistsError(f"There are files like {prefix}1.csv already")


def _write_chunk_files(
    chunked_df: DataFrame, schema_df: DataFrame, output_dir: str
) -> DataFrame:
    header_cells = (quote_cell(F.lit(name)) for name in schema_df.columns)
    _write_lines(
        chunked_df, F.concat_ws(",", *header_cells), _csv_line(schema_df), output_dir
    )
    return chunked_df


def _csv_line(schema_df: DataFrame) -> Column:
    cells = (
        (
            number_cell(field.name)
            if isinstance(field.dataType, NumericType)
            else quote_cell(F.col(field.name).cast("string"))
        )
        for field in schema_df.schema
    )
    return F.concat_ws(",", *cells)


def split_csv(
    source: CsvLines,
    output_dir: str,
    size: int = chunking.ROWS_PER_FILE,
    files: int | None = None,
    stem: str = "data",
) -> int:
    """Split one CSV file into chunks, or into exactly `files` files, preserving the raw row text.

    Returns the number of files written.
    """
    _require_no_existing_chunks(
        source.listing, output_dir, None if files is None else stem
    )
    _require_single_file(source)
    parsed = parse_strictly(source)
    rows_df = parsed.rows().select("line_no", "header_text", "line_text")
    if files is None:
        chunked_df = chunking.into_chunks(rows_df, "line_no", size)
    else:
        chunked_df = chunking.split_into_files(rows_df, "line_no", files, stem, size)
    return _write_lines(
        chunked_df, F.col("header_text"), F.col("line_text"), output_dir
    )


def _require_single_file(source: CsvLines) -> None:
    if source.listing.count() != 1:
        raise ValueError("The input has to be exactly one CSV file")


def _write_lines(
    chunked_df: DataFrame, header: Column, text: Column, output_dir: str
) -> int:
    file_name = F.col("file_name")
    position = F.col("position")
    lines_df = build_file_lines(
        chunked_df, name=file_name, text=text, order=position, header=header
    )
    file_count = write_files(lines_df, output_dir)
    logger.info("Wrote %d files to %s", file_count, output_dir)
    return file_count


def write_corrupted_dataset(
    df: DataFrame,
    order_col: str,
    path: str,
    probability: float,
    seed: int = DEFAULT_SEED,
) -> cell_noise.CorruptedData:
    """Write a typed dataset to one new file with cell-level errors, appending duplicate rows last."""
    corrupted = cell_noise.corrupt(df, order_col, probability, seed)
    output_cols = [
        name for name in df.columns if name not in (order_col, corrupted.dropped_column)
    ]
    header = F.concat_ws(",", *(quote_cell(F.lit(name)) for name in output_cols))
    write_sorted_file(corrupted.rows, path, _csv_line(df.select(*output_cols)), header)
    return corrupted


def write_corrupted_csv_copies(
    source: CsvLines,
    output_dir: str,
    output_name: Column,
    probability: float,
    seed: int = DEFAULT_SEED,
) -> CorruptedCopies:
    """Copy each readable CSV file to `output_dir`, injecting cell-level errors.

    `output_name` derives each copy's name from `file_name`. Other files there are left unchanged.
    """
    parsed = parse_lines(source.named_csv(), typed=True)
    lines_df = freeze(csv_damage.corrupt_files(parsed, probability, seed))
    write_files(csv_damage.to_output_lines(lines_df, output_name), output_dir)
    unreadable_df = parsed.files.where(~is_readable()).select("file_name", "status")
    if unreadable_count := unreadable_df.count():
        logger.warning(
            "Left out %d unreadable files, such as %s: %s",
            unreadable_count,
            *unreadable_df.first(),
        )
    return CorruptedCopies(lines_df, unreadable_df)


def write_corrupted_csv_copy(
    source: CsvLines, path: str, probability: float, seed: int = DEFAULT_SEED
) -> None:
    """Write a corrupted copy of one CSV file to a new path. Raises ValueError if it is unreadable."""
    _require_single_file(source)
    check_output_paths_available(source.listing, path)
    output_dir, file_name = posixpath.split(str(path))
    copies = write_corrupted_csv_copies(
        source, output_dir or ".", F.lit(file_name), probability, seed
    )
    if unreadable_file := copies.unreadable.first():
        raise ValueError(
            f"Cannot read {unreadable_file.file_name}: {unreadable_file.status}"
        )


def inject_csv_file_errors(
    source: CsvLines,
    output_dir: str,
    share: float = file_errors.CORRUPT_FILE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> CorruptionSummary:
    """Copy all CSV files verbatim apart from injected errors. See `write_files_with_errors`."""
    parsed = parse_lines(source)
    lines_df = csv_damage.corrupt_sampled_files(parsed, share, seed)
    write_files(csv_damage.to_output_lines(lines_df, F.col("out_name")), output_dir)
    counts = parsed.files.agg(
        F.count("*"), F.count(csv_damage.sample_error_type(share, seed))
    ).first()
    logger.info("Processed %d files and damaged %d", *counts)
    return CorruptionSummary(lines_df, *counts)


def write_files_with_errors(
    df: DataFrame,
    output_dir: str,
    share: float = file_errors.CORRUPT_FILE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> CorruptionSummary:
    """Copy product-level files, injecting one error per sampled file and noting it in the file name."""
    corrupted_df = file_errors.damage_some_files(df, share, seed)
    file_names_df = df.select("file_name").distinct()
    _, (file_count, corrupted_count) = run_concurrently(
        df.sparkSession,
        lambda: write_files(file_errors.corrupted_file_lines(corrupted_df), output_dir),
        file_names_df.agg(
            F.count("*"), F.count(file_errors.drawn_kind(share, seed))
        ).first,
    )
    logger.info("Processed %d files and damaged %d", file_count, corrupted_count)
    return CorruptionSummary(corrupted_df, file_count, corrupted_count)
