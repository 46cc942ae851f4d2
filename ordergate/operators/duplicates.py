"""Detect duplicate rows within a file, and files that duplicate an earlier file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.functions.numbers import integer_divide
from ordergate.functions.times import MICROS_PER_SECOND, micros_between
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.lanes import with_group_aggregates
from ordergate.operators.ordering import number_rows
from ordergate.operators.parsing import ParsedLines
from ordergate.session import freeze

# Number of independent 64-bit checksums used to compare files.
_NUM_CHECKSUMS = 3


def row_key() -> Column:
    """Return the deduplication key for rows parsed with `typed`.

    Within a file, keys are equal if and only if the rows are equal.
    """
    return csv_text.comparison_key("text_positions")


def _occurrence_number(*extra_keys: Column | str) -> Column:
    window = Window.partitionBy(
        "row_hash", "row_key", "file_name", *extra_keys
    ).orderBy("line_no")
    return F.row_number().over(window)


def flag_duplicates(rows: DataFrame) -> DataFrame:
    """Add `is_repeat` to rows parsed with `typed`: true if an earlier row in the file is equal.

    Duplicates are first detected within each lane, which parsing has placed in a single task. Only
    each lane's first occurrence is then compared across lanes, so a heavily duplicated row does
    not cause skew. Single-lane files skip that shuffle.
    """
    is_lane_duplicate = F.col("is_repeat")
    spans_lanes = F.col("spans_lanes")
    # This hash resolves nearly every sort comparison, and its high bits keep a file's rows together.
    high_bits = F.shiftleft(F.xxhash64("file_name"), 32)
    row_hash = high_bits.bitwiseOR(F.shiftrightunsigned(F.xxhash64("row_key"), 32))
    keyed_df = rows.withColumn("row_key", row_key()).withColumn("row_hash", row_hash)
    single_lane_df, multi_lane_df = (
        keyed_df.where(condition).withColumn(
            "is_repeat", _occurrence_number("lane") > 1
        )
        for condition in (~spans_lanes, spans_lanes)
    )
    is_duplicate = is_lane_duplicate | (
        _occurrence_number(F.when(is_lane_duplicate, F.col("lane"))) > 1
    )
    return single_lane_df.union(
        multi_lane_df.withColumn("is_repeat", is_duplicate)
    ).drop("row_hash")


def deduplicate_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `file_name`, `line_no` and `columns` for each row's first occurrence in its file."""
    deduplicated_df = filter_without_pushdown(
        flag_duplicates(rows), ~F.col("is_repeat")
    )
    return deduplicated_df.select("file_name", "line_no", *columns)


def find_duplicate_rows(parsed: ParsedLines) -> DataFrame:
    """Return every duplicate row after the first occurrence, with its occurrence number.

    Rows that are unique within their lane are filtered out early, unless the file has other lanes.
    """
    keys = ["row_key", "file_name"]
    candidates = freeze(
        parsed.rows()
        .withColumn("row_key", row_key())
        .withColumn("in_lane", F.count("*").over(Window.partitionBy(*keys, "lane")))
        .where((F.col("in_lane") > 1) | F.col("spans_lanes"))
        .select(*keys, "line_no")
    )
    grouped = with_group_aggregates(
        candidates,
        keys,
        "line_no",
        first_line_no=F.min("line_no"),
        group_size=F.count("*"),
    )
    duplicates = freeze(grouped.where(F.col("group_size") > 1).drop("row_key"))
    return (
        number_rows(
            duplicates, "line_no", ["file_name", "first_line_no"], into="occurrence"
        )
        .where(F.col("occurrence") > 1)
        .select("file_name", "line_no", "first_line_no", "occurrence", "group_size")
    )


def find_duplicate_files(parsed: ParsedLines) -> DataFrame:
    """Return files with the same header, rows and row order as a file that arrived earlier.

    A sum of row hashes ignores order, but needs no sort and rules out nearly every file. Only
    files with matching sums have their rows numbered and rehashed with their positions.
    """
    unordered_checksums = _with_checksum(
        parsed.files, _serialize_rows(parsed), ["text"]
    )
    candidates = freeze(
        _with_original_file(unordered_checksums)
        .where(F.col("alike") > 1)
        .select("file_name")
    )
    candidate_files = parsed.files.join(candidates, "file_name", "left_semi")
    serialized_rows = freeze(_serialize_rows(parsed.with_files(candidate_files)))
    numbered_rows = number_rows(serialized_rows, "line_no", ["file_name"])
    delay_micros = micros_between("original.arrived_at", "arrived_at")
    return (
        _with_original_file(
            freeze(_with_checksum(parsed.files, numbered_rows, ["position", "text"]))
        )
        .where(F.col("file_name") != F.col("original.file_name"))
        .select(
            "file_name",
            F.col("original.file_name").alias("original_name"),
            "rows_total",
            integer_divide(delay_micros, MICROS_PER_SECOND).alias("seconds_later"),
        )
    )


def _serialize_rows(parsed: ParsedLines) -> DataFrame:
    text = csv_text.strip_trailing_missing(F.col("normal"))
    return parsed.rows().select("file_name", "line_no", text.alias("text"))


def _with_checksum(
    files: DataFrame, rows: DataFrame, hash_columns: list[str]
) -> DataFrame:
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), *hash_columns).cast("decimal(28,0)"))
        for salt in range(_NUM_CHECKSUMS)
    )
    sums_per_file = rows.groupBy("file_name").agg(F.array(*hash_sums).alias("sums"))
    checksum = F.sha2(F.to_json(F.struct("header", "rows_total", "sums")), 256)
    return files.join(sums_per_file, "file_name").select(
        "file_name", "arrived_at", "rows_total", checksum.alias("checksum")
    )


def _with_original_file(files: DataFrame) -> DataFrame:
    return with_group_aggregates(
        files.withColumn("salt", F.xxhash64("file_name")),
        ["checksum"],
        "salt",
        alike=F.count("*"),
        original=F.min(F.struct("arrived_at", "file_name")),
    )
