"""Column expressions for parsing and serializing individual CSV lines.

Spark's CSV reader matches columns by position across files and silently repairs malformed
quoting. The quality gate must detect both problems, so it parses lines with these expressions.

Each line is first converted to *normal form*: cells are unquoted, missing values become empty
strings, and the delimiter becomes a newline, which no cell can contain. This needs only string
functions, which support codegen, whereas higher-order array functions would be interpreted.

Nearly all order lines are *plain*: they contain only unsigned integers (optionally ending in
`.0`) and empty cells. One check per line enables a fast path that skips per-cell checks.

The parsing expressions are chained through the `content`, `plain` and `normal` columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergate.functions.numbers import NUMBER_PATTERN, is_whole

# Null markers produced by pandas and spreadsheets. Empty cells are also treated as missing.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive to avoid backtracking and stack growth on long lines.
_CELL = r'(?>"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_NEXT_CELL = rf"\G({_CELL}),"
_PLAIN_LINE = r"\A,*+(?:(?:[1-9][0-9]{0,14}+|0)(?:\.0)?+(?:,++|\z))*+\z"
_BOM_OR_TRAILING_CR = r"\A\x{FEFF}|\r\z"
_NEEDS_QUOTES = r'[",\r\n]'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Cells are newline-delimited, so the (?md) flags anchor ^ and $ to cell boundaries.
_QUOTING = r'(?md)^([^"\n].*+)|^"|"$|"(")'
_MISSING_CELL = rf"(?md)^(?:{'|'.join(map(re.escape, MISSING_TOKENS))})$"
_NUMBER_CELL = rf"(?md)^{NUMBER_PATTERN}$"


@cache
def line_content(col_name: str = "line_text") -> Column:
    return strip_bom_and_cr(F.col(col_name))


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte order mark and one trailing CR to produce the line's `content`."""
    has_bom_or_cr = line.startswith(_BYTE_ORDER_MARK) | line.endswith("\r")
    return F.when(
        has_bom_or_cr, F.regexp_replace(line, _BOM_OR_TRAILING_CR, "")
    ).otherwise(line)


def is_non_blank(content: Column) -> Column:
    """Check for characters other than spaces and tabs. Most lines short-circuit on the first byte."""
    return (content >= "!") | content.rlike(r"[^ \t]")


def count_cells(content: Column) -> Column:
    """Return the number of cells in the line, or null if its quoting is malformed."""
    delimiter_count = F.when(
        content.rlike(_WELL_FORMED_LINE),
        _count_char(_delimiters_to_newlines(content), "\n"),
    )
    return (
        F.when(content.contains('"'), delimiter_count).otherwise(
            _count_char(content, ",")
        )
        + 1
    )


def _count_char(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _delimiters_to_newlines(content: Column) -> Column:
    return F.regexp_replace(content, _NEXT_CELL, "$1\n")


def _commas_to_newlines() -> Column:
    return F.replace("content", F.lit(","), F.lit("\n"))


@cache
def _unquote_cells() -> Column:
    content = F.col("content")
    unquoted = F.regexp_replace(_delimiters_to_newlines(content), _QUOTING, "$1$2")
    return F.when(content.contains('"'), unquoted).otherwise(_commas_to_newlines())


def header_names() -> Column:
    """Parse well-formed `content` into unquoted column names. Null markers like `NA` are kept."""
    return split_normalized_cells(_unquote_cells())


@cache
def is_plain() -> Column:
    return F.col("content").rlike(_PLAIN_LINE)


@cache
def normal_form() -> Column:
    """Convert well-formed `content` to normal form."""
    normalized = F.regexp_replace(_unquote_cells(), _MISSING_CELL, "")
    return F.when(F.col("plain"), _commas_to_newlines()).otherwise(normalized)


def split_normalized_cells(normalized: Column | str) -> Column:
    return F.split(normalized, "\n")


def split_raw_cells(content: Column) -> Column:
    """Split a well-formed line into raw cells, preserving quotes."""
    quote_aware_split = split_normalized_cells(_delimiters_to_newlines(content))
    return F.when(content.contains('"'), quote_aware_split).otherwise(
        F.split(content, ",")
    )


def read_cell(written: Column) -> Column:
    """Unquote a raw cell, returning null for a missing value."""
    unquoted = F.regexp_replace(written, _QUOTING, "$1$2")
    text = F.when(written.startswith('"'), unquoted).otherwise(written)
    return F.when(~text.isin("", *MISSING_TOKENS), text)


def rebuild_line(written: Column) -> Column:
    """Rebuild `line_text` from raw cells, preserving its BOM and CR and quoting a blank result."""
    line = F.col("line_text")
    content = F.array_join(written, ",")
    quoted_if_blank = F.regexp_replace(content, r"\A[ \t]*+\z", '"$0"')
    return F.concat_ws(
        "",
        F.when(line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK),
        F.when(F.size(written) > 1, content).otherwise(quoted_if_blank),
        F.when(line.endswith("\r"), "\r"),
    )


def null_if_missing(cell: Column) -> Column:
    """Return a normalized cell, or null if it is empty."""
    return F.when(cell != "", cell)


@cache
def text_cells() -> Column:
    """Split `content` into cells, blanking numeric and missing values. Null for plain lines."""
    text_only = F.regexp_replace(
        _unquote_cells(), f"{_NUMBER_CELL}|{_MISSING_CELL}", ""
    )
    return F.when(~is_plain(), split_normalized_cells(text_only))


@cache
def comparison_key(text_indices_col: str) -> Column:
    """Build a deduplication key that two rows of a file share if and only if all cells match.

    Cells at the positions listed in `text_indices_col` are compared verbatim. The rest are
    numeric and are canonicalized, so `7` equals `7.0`.
    """

    def canonicalize_cell(cell: Column, index: Column) -> Column:
        numeric_value = cell.try_cast("double")
        return (
            F.when((cell == "") | F.array_contains(text_indices_col, index), cell)
            .when(
                is_whole(numeric_value), numeric_value.try_cast("bigint").cast("string")
            )
            .otherwise(numeric_value.cast("string"))
        )

    normalized = F.col("normal")
    per_cell_key = F.concat_ws(
        "\n", F.transform(split_normalized_cells(normalized), canonicalize_cell)
    )
    # Fast path: a plain line only needs its `.0` suffixes stripped, unless one is in a text column.
    has_dot_in_text = F.array_contains(
        text_indices_col, _count_char(F.substring_index(normalized, ".", 1), "\n")
    )
    has_no_text = F.size(text_indices_col) == 0
    fast_path_key = F.when(~has_no_text & has_dot_in_text, normalized).otherwise(
        F.replace(normalized, F.lit(".0"))
    )
    use_fast_path = F.col("plain") & (has_no_text | (_count_char(normalized, ".") <= 1))
    return strip_trailing_missing(
        F.when(use_fast_path, fast_path_key).otherwise(per_cell_key)
    )


def strip_trailing_missing(normalized: Column) -> Column:
    """Strip trailing missing cells so that padded and short rows compare equal."""
    return F.rtrim(normalized, F.lit("\n"))


def absent_columns(header: Column, required: Sequence[str]) -> Column:
    """Return the required columns missing from the header, or null if the header is null."""
    return F.array_except(F.lit(list(required)), header)


def align_to_header(header: Column, cells: Column) -> Column:
    """Return one value per header position, with null for missing cells."""
    return F.zip_with(header, cells, lambda _, cell: null_if_missing(cell))


def quote_cell(text: Column) -> Column:
    """Serialize a string as a CSV cell, quoting it if needed. Null becomes an empty cell."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def number_cell(name: str) -> Column:
    """Serialize a column that never needs quoting as a CSV cell."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
