"""Parse CSV text into rows, using each file's own header.

Whether a row is accepted depends on its entire file, so file metadata is computed before rows are
read. Files loaded as a single string are summarized in place. Files loaded as lines take two
passes: the first aggregates the lines, and the second joins the metadata back by file and lane.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions import csv_text
from ordergate.functions.logic import (
    first_matching_label,
    named,
    coalesce_zero,
    make_struct,
    total,
)
from ordergate.functions.numbers import number
from ordergate.operators.frames import (
    fits_broadcast,
    filter_without_pushdown,
    is_within_broadcast_limit,
    repartition_small_scan,
    estimate_table_bytes,
    num_cpu_bound_partitions,
    num_partitions_for_bytes,
)
from ordergate.operators.lanes import join_by_lane, lane_id, collect_lanes
from ordergate.session import freeze
from ordergate.sources.csv_files import CsvFiles, CsvLines, CsvTexts

# Large texts are distributed across tasks in slices of this many lines.
SLICE_LINES = 4096
# A header within this many lines is found in the first pass; a later one needs an extra scan.
HEADER_SEARCH_LINES = 2
# Approximate in-memory size of an order line after parsing and validation.
_PARSED_LINE_BYTES = 256

# Summary columns used only to determine a file's status.
_STATUS_INPUT_COLUMNS = ("filled_lines", "widest", "misquoted", "garbled")


@dataclass(frozen=True)
class ParsedFiles(ABC):
    """CSV files with structural metadata. `files` is the listing with these columns added:

    - `status`: empty, not_utf8, broken_quotes, long_row, header_only or readable;
    - `header`: the column names, or null if the file is unreadable;
    - `header_text`, `header_line_no`, `header_width`: details of the first non-blank line;
    - `lines_total`, and `rows_total`, which is 0 unless the status is readable.
    """

    files: DataFrame

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return every stored line as `line_no` and `line_text`, with its file's columns."""

    def with_files(self, files: DataFrame) -> Self:
        """Return a copy over the same text with a filtered or extended `files` DataFrame."""
        return replace(self, files=files)

    def where(self, condition: Column) -> Self:
        return self.with_files(filter_without_pushdown(self.files, condition))

    def rows(self, columns: Iterable[str] = ()) -> DataFrame:
        """Return the data lines of readable files, with `plain`, `normal` and `cells` added.

        Each name in `columns` adds the cell under that header (null if the value or column is
        missing) and `<name>_index`: its 0-based position, or -1 if it is not in the header.
        """
        index_columns = {name: f"{name}_index" for name in columns}
        indexed_files = self.where(F.col("status") == "readable").files.withColumns(
            {index: header_index(name) for name, index in index_columns.items()}
        )
        return (
            self.with_files(indexed_files)
            .lines()
            .withColumn("content", csv_text.line_content())
            .where(_non_blank_line_no() > F.col("header_line_no"))
            .withColumn("plain", csv_text.is_plain())
            .withColumn("normal", csv_text.normal_form())
            .withColumn("cells", csv_text.split_normalized_cells("normal"))
            .withColumns(
                {name: value_at(index) for name, index in index_columns.items()}
            )
        )


@dataclass(frozen=True)
class ParsedLines(ParsedFiles):
    """Files loaded as lines. `files` is materialized, broadcastable if `small`, and also has:

    - `lanes` (null if the file has no lines) and `spans_lanes` (true if it uses multiple lanes);
    - `text_positions`, if parsed with `typed`: 0-based indexes of the columns containing text.

    Lines are repartitioned by file and lane into `tasks` partitions, scaled to the line count.
    This happens for the join if `files` is not small, and always with `by_lane`, so that rows can
    be compared within a lane without another shuffle.
    """

    scanned_lines: DataFrame
    laned_lines: DataFrame
    small: bool
    tasks: int
    by_lane: bool

    def lines(self) -> DataFrame:
        return self.describe(
            self._dealt(self.laned_lines) if self.by_lane else self.laned_lines
        )

    def few(self, condition: Column) -> Self:
        """Select a small subset of files, filtering their scanned lines before any shuffle."""
        files = self.files.where(condition)
        lines = self.scanned_lines
        if not self.small and fits_broadcast(files, F.octet_length("file_name")):
            lines = _filter_lines_by_files(lines, files)
        return replace(self, files=files, laned_lines=lines, by_lane=False)

    def describe(self, salted_rows: DataFrame) -> DataFrame:
        """Join the columns of `files` to the given rows on `file_name` and `lane`."""
        if self.small:
            return join_by_lane(salted_rows, self.files, ["file_name"], broadcast=True)
        # Each partition of `files` fits in memory, so use a shuffle hash join to avoid a sort.
        return join_by_lane(
            self._dealt(salted_rows), self.files.hint("shuffle_hash"), ["file_name"]
        )

    def _dealt(self, salted_rows: DataFrame) -> DataFrame:
        return salted_rows.repartition(self.tasks, "file_name", "lane")


@dataclass(frozen=True)
class ParsedTexts(ParsedFiles):
    """Files loaded as single strings. `files` retains `csv_text`, so reading rows needs no join."""

    key: str
    tasks: int

    def lines(self) -> DataFrame:
        slice_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(SLICE_LINES))
        slices = F.transform(
            slice_starts,
            lambda start: make_struct(
                start=start, texts=F.slice("lines", start, SLICE_LINES)
            ),
        )
        return (
            self.files.withColumn("lines", F.split("csv_text", "\n"))
            .select("*", F.inline(slices))
            .drop("csv_text", "lines")
            .repartition(self.tasks, self.key, "start")
            .select("*", F.posexplode_outer("texts").alias("offset", "line_text"))
            .withColumn("line_no", (F.col("start") + F.col("offset")).cast("bigint"))
            .drop("texts", "start", "offset")
        )


@cache
def header_index(name: str) -> Column:
    """Return the 0-based index of the first occurrence of `name` in `header`, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def value_at(index: Column | str) -> Column:
    """Return a parsed row's cell at a 0-based index, or null if missing or out of bounds."""
    return csv_text.null_if_missing(F.get("cells", index))


@cache
def number_in(name: str) -> Column:
    """Return a parsed row's named cell as a double, or null if it is non-numeric."""
    return number(F.col(name), known=F.col("plain"))


def is_readable() -> Column:
    return F.col("header").isNotNull()


def parse_files(files: CsvFiles) -> ParsedFiles:
    return parse_texts(files) if isinstance(files, CsvTexts) else parse_lines(files)


def parse_texts(files: CsvTexts) -> ParsedTexts:
    """Compute each file's metadata within its own row, without a shuffle."""
    summaries = (
        files.listing.withColumn("lines", F.split("csv_text", "\n"))
        .withColumn("widths", _line_widths())
        .select(*files.listing.columns, *_text_summary())
    )
    metadata = _with_status(summaries).drop(*_STATUS_INPUT_COLUMNS)
    return ParsedTexts(metadata, files.key, num_cpu_bound_partitions(files.listing))


@cache
def _line_widths() -> Column:
    """Count the cells in each line: 0 if it is blank, or null if its quoting is malformed."""

    def count_line_cells(line: Column) -> Column:
        content = csv_text.strip_bom_and_cr(line)
        return F.when(
            csv_text.is_non_blank(content), csv_text.count_cells(content)
        ).otherwise(0)

    return F.transform("lines", count_line_cells)


@cache
def _text_summary() -> Sequence[Column]:
    non_blank_widths = F.array_remove("widths", 0)
    header_line_no = F.array_position("widths", F.get(non_blank_widths, 0))
    return named(
        header_text=F.get("lines", (header_line_no - 1).cast("int")),
        header_line_no=header_line_no,
        lines_total=F.size("lines").cast("bigint"),
        filled_lines=F.size(non_blank_widths).cast("bigint"),
        widest=F.array_max("widths"),
        misquoted=F.exists("widths", F.isnull),
        garbled=~F.is_valid_utf8("csv_text"),
    )


def parse_lines(files: CsvLines, typed: bool = False) -> ParsedLines:
    """Compute metadata per listed file. Comparing rows needs `typed`, which inspects every cell."""
    files = files.narrowed()
    scanned_lines = files.lines.withColumn("lane", lane_id("line_no"))
    listed_lines = scanned_lines
    lines = repartition_small_scan(scanned_lines, "file_name", "lane")
    name_bytes = F.octet_length("file_name")
    if files.partial and fits_broadcast(files.listing, name_bytes):
        listed_lines = _filter_lines_by_files(listed_lines, files.listing)
        lines = _filter_lines_by_files(lines, files.listing)
    summaries = _join_file_summaries(files, lines, typed)
    metadata = _resolve_late_headers(freeze(_with_status(summaries)), files.lines).drop(
        *_STATUS_INPUT_COLUMNS
    )
    metadata = metadata.withColumn("spans_lanes", F.size("lanes") > 1)
    # The header is stored both as text and as an array, and jobs may add two output file names.
    row_bytes = (
        3 * name_bytes + 2 * F.octet_length("header_text") + 20 * F.col("header_width")
    )
    size_estimates = (
        estimate_table_bytes(row_bytes, F.size("lanes")),
        total("lines_total") * _PARSED_LINE_BYTES,
    )
    file_bytes, line_bytes = metadata.select(*size_estimates).first()
    return ParsedLines(
        metadata,
        scanned_lines,
        laned_lines=listed_lines if typed else lines,
        small=is_within_broadcast_limit(file_bytes),
        tasks=num_partitions_for_bytes(metadata.sparkSession, file_bytes + line_bytes),
        by_lane=typed,
    )


def _filter_lines_by_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(files.select("file_name")), "file_name", "left_semi")


def _join_file_summaries(files: CsvLines, lines: DataFrame, typed: bool) -> DataFrame:
    if files.sound and not typed:
        well_formed_stats = {
            "widest": F.lit(0),
            "misquoted": F.lit(False),
            "garbled": F.lit(False),
        }
        return files.listing.withColumns(
            {"filled_lines": F.col("lines_total"), **well_formed_stats}
        )
    summaries = _summarize_files(lines, typed)
    return files.listing.drop(*summaries.columns[1:]).join(
        summaries, "file_name", "left"
    )


@cache
def _non_blank_line_no() -> Column:
    return F.when(csv_text.is_non_blank(F.col("content")), F.col("line_no"))


def _summarize_files(lines: DataFrame, typed: bool) -> DataFrame:
    """Aggregate lines by lane and text position, then into one row per file that has lines.

    Lines are aggregated into numbers and booleans only, so Spark can use hash aggregation. A
    string aggregate would sort every line, so the leading lines are used as grouping keys instead.

    The header also contains text and has not been located yet. Each position therefore tracks its
    last line containing text, and counts as a text column if that line comes after the header.
    """
    # A non-plain line explodes into one row per cell; the first row represents the line.
    is_first_cell = coalesce_zero("nth") == 0
    cell_columns = {
        "is_line": is_first_cell,
        "opening": F.when(is_first_cell, F.col("opening")),
        "position": F.when(F.col("text") != "", F.col("nth")),
    }
    return (
        lines.withColumn("content", csv_text.line_content())
        .select("file_name", "lane", *_line_stats(typed))
        .select("*", F.posexplode_outer("texts").alias("nth", "text"))
        .withColumns(cell_columns)
        .groupBy("file_name", "lane", "position", "opening")
        .agg(*_lane_summary())
        .groupBy("file_name")
        .agg(*_file_summary(typed))
    )


@cache
def _line_stats(typed: bool) -> Sequence[Column]:
    return named(
        opening=F.when(
            F.col("line_no").between(0, HEADER_SEARCH_LINES), F.col("line_text")
        ),
        filled_line_no=_non_blank_line_no(),
        width=csv_text.count_cells(F.col("content")),
        garbled=~F.is_valid_utf8("line_text"),
        texts=csv_text.text_cells() if typed else F.lit(None).cast("array<string>"),
    )


@cache
def _lane_summary() -> Sequence[Column]:
    non_blank_line_no = F.when(F.col("is_line"), F.col("filled_line_no"))
    return named(
        first_line_no=F.min(non_blank_line_no),
        last_line_no=F.max("filled_line_no"),
        lines_total=F.count_if("is_line"),
        filled_lines=F.count(non_blank_line_no),
        widest=F.max("width"),
        misquoted=F.bool_or(F.isnull("width")),
        garbled=F.bool_or("garbled"),
    )


@cache
def _file_summary(typed: bool) -> Sequence[Column]:
    header_line_no = F.min("first_line_no")
    summary = {
        "header_text": F.min_by("opening", "first_line_no"),
        "header_line_no": header_line_no,
        "lines_total": F.sum("lines_total"),
        "filled_lines": F.sum("filled_lines"),
        "widest": F.max("widest"),
        "misquoted": F.bool_or("misquoted"),
        "garbled": F.bool_or("garbled"),
        "lanes": collect_lanes(),
    }
    if typed:
        # The list is bounded: at most one entry per lane and position.
        text_entries = F.collect_list(
            F.when(F.isnotnull("position"), F.struct("position", "last_line_no"))
        )
        below_header = F.filter(
            text_entries, lambda entry: entry["last_line_no"] > header_line_no
        )
        summary["text_positions"] = F.array_distinct(below_header["position"])
    return named(**summary)


def _resolve_late_headers(metadata: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up headers that were not in the leading lines, and recompute the file statuses."""
    (max_header_line_no,) = (
        metadata.where(F.isnull("header_text")).select(F.max("header_line_no")).first()
    )
    if max_header_line_no is None:
        return metadata
    candidates = lines.where(F.col("line_no") <= max_header_line_no).select(
        "file_name",
        *named(header_line_no=F.col("line_no"), header_text=F.col("line_text")),
    )
    resolved = metadata.drop("header_text").join(
        candidates, ["file_name", "header_line_no"], "left"
    )
    return freeze(_with_status(resolved))


def _with_status(summaries: DataFrame) -> DataFrame:
    status = F.col("status")
    derived_columns = {
        "header_width": F.array_size("header"),
        "rows_total": F.when(status == "readable", F.col("filled_lines") - 1).otherwise(
            0
        ),
        "header": F.when(status.isin("header_only", "readable"), F.col("header")),
    }
    return (
        summaries.withColumn("content", csv_text.line_content("header_text"))
        .withColumn("header", csv_text.header_names())
        .withColumn("status", _status())
        .withColumns(derived_columns)
        .drop("content")
    )


@cache
def _status() -> Column:
    status_conditions = {
        "empty": coalesce_zero("filled_lines") == 0,
        "not_utf8": F.col("garbled"),
        "broken_quotes": F.col("misquoted"),
        "long_row": F.col("widest") > F.array_size("header"),
        "header_only": F.col("filled_lines") == 1,
    }
    return first_matching_label(status_conditions, otherwise="readable")
