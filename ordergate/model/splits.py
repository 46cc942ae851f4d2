"""Stratified random splits with exact sizes per label, without a full shuffle.

A hash of the row id defines a random order, and only the hashes at the split boundaries are
needed. A histogram locates the bucket containing each boundary, so only those buckets are
sorted. Each row is then assigned to a split by comparing its hash with the boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.draws import DEFAULT_SEED, draw
from ordergate.functions.logic import named
from ordergate.layouts import LABEL

VALIDATION_FRACTION = 0.2

# The histogram has at most 2^16 buckets per label.
_BUCKET_SHIFT = 48

# Maps (label, row count) to the start offset of each split after the first.
SplitStarts = Callable[[int, int], list[int]]


class _SplitBoundary(NamedTuple):
    """The first row of a split. `place` is its 1-based row number within the bucket."""

    label: int
    bucket: int
    place: int


def stratified_split(
    rows: DataFrame,
    row_id: str,
    share: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`: "validation" for a fraction `share` of each label's usable rows, else "train"."""
    if not 0 < share < 1:
        raise ValueError(f"The validation share must lie between 0 and 1, not {share}")
    split_number = _split_number(
        rows, draw(seed, "split", row_id), lambda _, num_rows: [round(num_rows * share)]
    )
    return rows.withColumn(
        "split", F.when(split_number == 1, "validation").otherwise("train")
    )


def stratified_folds(
    rows: DataFrame, row_id: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based `fold` column. Fold sizes differ by at most one, per label and overall."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")

    def get_fold_starts(label: int, num_rows: int) -> list[int]:
        # Assign remainder rows to the first folds for label 0 and the last folds for label 1.
        base_size, remainder = divmod(num_rows, num_folds)
        fold_sizes = sorted(
            [base_size + 1] * remainder + [base_size] * (num_folds - remainder),
            reverse=label == 0,
        )
        return [sum(fold_sizes[:fold]) for fold in range(1, num_folds)]

    return rows.withColumn(
        "fold", _split_number(rows, draw(seed, "fold", row_id), get_fold_starts)
    )


def _split_number(rows: DataFrame, order: Column, get_starts: SplitStarts) -> Column:
    """Return each row's 1-based split number."""
    bucketed_df = rows.select(
        LABEL, *named(bucket=F.shiftright(order, _BUCKET_SHIFT), order=order)
    )
    boundaries = list(_find_split_boundaries(bucketed_df, get_starts))
    bucket_window = Window.partitionBy(LABEL, "bucket").orderBy("order")
    candidates = (
        bucketed_df.where(
            F.col("bucket").isin([boundary.bucket for boundary in boundaries])
        )
        .withColumn("place", F.row_number().over(bucket_window))
        .where(F.col("place").isin([boundary.place for boundary in boundaries]))
        .collect()
    )
    boundary_hashes = {
        _SplitBoundary(row[LABEL], row.bucket, row.place): row.order
        for row in candidates
    }
    conditions = (
        (F.col(LABEL) == boundary.label) & (order >= boundary_hashes[boundary])
        for boundary in boundaries
    )
    return sum((condition.cast("int") for condition in conditions), F.lit(1))


def _find_split_boundaries(
    bucketed_df: DataFrame, get_starts: SplitStarts
) -> Iterator[_SplitBoundary]:
    """Yield split boundaries from the bucket histogram, skipping trailing empty splits."""
    histogram = (
        bucketed_df.groupBy(LABEL, "bucket")
        .count()
        .toArrow()
        .sort_by("bucket")
        .to_pandas()
    )
    for label, buckets in histogram.groupby(LABEL):
        *bucket_offsets, num_rows = accumulate(buckets["count"].tolist(), initial=0)
        for start in get_starts(int(label), num_rows):
            if start < num_rows:
                idx = bisect_right(bucket_offsets, start) - 1
                yield _SplitBoundary(
                    int(label),
                    int(buckets["bucket"].iloc[idx]),
                    start - bucket_offsets[idx] + 1,
                )
