"""The two representations of CSV input to the jobs: one row per file, or one row per line."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import total
from ordergate.operators.frames import except_keys, fits_broadcast
from ordergate.session import freeze

# Maximum number of file names to push down to the scan as a filter.
MAX_PUSHDOWN_NAMES = 256


def is_csv_name() -> Column:
    """Check whether the file name ends in `.csv`; other files are incomplete or unrelated."""
    return F.col("file_name").endswith(".csv")


@dataclass(frozen=True)
class CsvTexts:
    """CSV files stored as one row per file, with the full contents in `csv_text`."""

    listing: DataFrame
    key: str = "file_name"

    def named_csv(self) -> Self:
        return replace(self, listing=self.listing.where(is_csv_name()))

    def without(self, processed_df: DataFrame) -> Self:
        """Exclude files whose key is in `processed_df`."""
        return replace(self, listing=except_keys(self.listing, processed_df, self.key))


@dataclass(frozen=True)
class CsvLines:
    """CSV files of any size, stored in `lines` as (`file_name`, `line_no`, `line_text`) rows.

    A listed file may have no lines, and lines from unlisted files are ignored. Set `partial` if
    most lines may be from unlisted files, e.g. when an incremental run reads a few new files.

    Set `sound` if the files were already parsed, are readable and have no blank lines. The listing
    then includes `header_text`, `header_line_no`, `lines_total` and `lanes` from that parse.
    """

    listing: DataFrame
    lines: DataFrame
    partial: bool = False
    sound: bool = False

    def named_csv(self) -> Self:
        return replace(self, listing=self.listing.where(is_csv_name()))

    def without(self, processed_df: DataFrame) -> Self:
        """Exclude files whose name is in `processed_df`."""
        return replace(
            self,
            listing=except_keys(self.listing, processed_df, "file_name"),
            partial=True,
        )

    def narrowed(self) -> Self:
        """Push down a file name filter for a small partial listing so the scan skips row groups."""
        if not self.partial:
            return self
        names = [
            name
            for (name,) in self.listing.select("file_name").take(MAX_PUSHDOWN_NAMES + 1)
        ]
        if len(names) > MAX_PUSHDOWN_NAMES:
            return self
        return replace(
            self, lines=self.lines.where(F.col("file_name").isin(names)), partial=False
        )

    def isolated(self) -> Self:
        """Checkpoint the listed files' lines in one scan, for jobs that read them repeatedly.

        Skip the checkpoint if the listing is too large for pushdown and covers most lines anyway.
        """
        if not self.partial:
            return self
        files = self.narrowed()
        lines_df = files.lines
        names_df = self.listing.select("file_name")
        if files.partial:
            if self._lists_most_lines():
                return replace(self, partial=False)
            can_broadcast = fits_broadcast(names_df, F.octet_length("file_name"))
            lines_df = lines_df.join(
                F.broadcast(names_df) if can_broadcast else names_df,
                "file_name",
                "left_semi",
            )
        return replace(self, lines=freeze(lines_df), partial=False)

    def _lists_most_lines(self) -> bool:
        """Check whether the listed files hold over half of all lines, reading only `file_name`."""
        names_df = self.listing.select("file_name", F.lit(True).alias("is_listed"))
        line_counts_df = (
            self.lines.groupBy("file_name").count().join(names_df, "file_name", "left")
        )
        listed_line_count = total(F.when(F.col("is_listed"), F.col("count")))
        return line_counts_df.select(2 * listed_line_count > total("count")).first()[0]


CsvFiles = CsvTexts | CsvLines
