"""Split an ordered dataset into files, adding `file_name` and each row's `position` in its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.numbers import integer_divide
from ordergate.operators.frames import repeat_rows
from ordergate.operators.ordering import rank_rows

ROWS_PER_FILE = 10

# Chunk numbers are zero-padded to at least this many digits.
_CHUNK_DIGITS = 4
_RANK_ERROR = 1e-3


def name_prefix(stem: str | None = None) -> str:
    """Return the file name prefix for chunks, or for part files if `stem` is given."""
    return "chunk_" if stem is None else f"{stem}_part"


def into_chunks(df: DataFrame, order: str, size: int = ROWS_PER_FILE) -> DataFrame:
    """As many chunks of `size` rows as it takes, from `chunk_0001.csv`; the last may be short."""
    if size < 1:
        raise ValueError(f"A chunk needs at least one row, not {size}")
    row_index = F.col("position") - 1
    file_no = _file_number(row_index, size)
    padded = F.lpad(file_no, F.greatest(F.length(file_no), F.lit(_CHUNK_DIGITS)), "0")
    return rank_rows(df, [order]).rows.withColumns(
        _file_position_columns(name_prefix(), padded, row_index, size)
    )


def split_into_files(
    df: DataFrame, order: str, num_files: int, stem: str, size: int = ROWS_PER_FILE
) -> DataFrame:
    """Split into exactly `num_files` files of `size` rows, starting at `<stem>_part1.csv`.

    If there are too few rows, the input is repeated and `pass_no` numbers the passes. Empty input
    returns no rows.
    """
    if num_files < 0 or size < 1:
        raise ValueError(f"Cannot make {num_files} files of {size} rows")
    num_required = num_files * size
    rows, num_available = rank_rows(
        _prefilter_top_rows(df, order, num_required), [order]
    )
    remaining = num_required - F.col("position")
    num_passes = integer_divide(remaining, max(num_available, 1)) + 1
    row_index = F.col("pass_no") * num_available + F.col("position") - 1
    file_columns = _file_position_columns(
        name_prefix(stem), _file_number(row_index, size), row_index, size
    )
    return repeat_rows(
        rows.where(remaining >= 0), [order], num_passes, into="pass_no"
    ).withColumns({**file_columns, "pass_no": (F.col("pass_no") + 1).cast("int")})


def _file_number(row_index: Column, size: int) -> Column:
    return (integer_divide(row_index, size) + 1).cast("string")


def _file_position_columns(
    prefix: str, file_no: Column, row_index: Column, size: int
) -> dict[str, Column]:
    file_name = F.concat(F.lit(prefix), file_no, F.lit(".csv"))
    return {"file_name": file_name, "position": (row_index % size + 1).cast("int")}


def _prefilter_top_rows(df: DataFrame, order: str, num_rows: int) -> DataFrame:
    """Keep the first `num_rows` rows plus a small margin, to avoid sorting the full dataset.

    The cutoff is an approximate quantile, padded to exceed its maximum estimation error.
    """
    quantile = num_rows / max(df.count(), 1) + 2 * _RANK_ERROR
    if quantile >= 1:
        return df
    (cutoff,) = df.select(
        F.percentile_approx(order, quantile, round(1 / _RANK_ERROR))
    ).first()
    return df.where(F.col(order) <= cutoff)
