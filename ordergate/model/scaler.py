"""Standardize features using their mean and population standard deviation.

Spark ML's StandardScaler divides by n - 1, so the statistics are aggregated directly instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordergate.functions.logic import make_struct


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def __post_init__(self) -> None:
        if not 0 < len(set(self.features)) == len(self.means) == len(self.scales):
            raise ValueError("a scaler needs one mean and one scale per feature")
        stats = (*self.means, *self.scales)
        if None in stats or not all(map(math.isfinite, stats)) or 0 in self.scales:
            raise ValueError(
                "means and scales must be finite numbers, and scales not 0"
            )

    @classmethod
    def from_statistics(cls, stats: Sequence[Row]) -> Scaler:
        """Build a scaler from the output of `feature_statistics`, one row per feature."""
        sorted_stats = sorted(
            (row.position, row.feature, row.mean_value, row.scale) for row in stats
        )
        _, features, means, scales = zip(*sorted_stats, strict=True)
        return cls(features, means, scales)

    @staticmethod
    def sums(features: Sequence[str], weight_col: str) -> list[Column]:
        """Return aggregates for each feature's weighted sum and sum of squares.

        Uses decimals because, unlike doubles, their sum does not depend on row order.
        """
        weight = F.col(weight_col).cast("decimal(13,0)")
        values = (F.col(name).cast("decimal(11,8)") for name in features)
        return [
            F.struct(F.sum(weight * value), F.sum(weight * value * value))
            for value in values
        ]

    @classmethod
    def from_sums(
        cls, features: Sequence[str], total_weight: int, sums: Sequence[Row]
    ) -> Scaler:
        """Build a scaler from `sums` results and the total weight. Features must be in bounds."""
        moments = [
            (Fraction(sum_x) / total_weight, Fraction(sum_sq) / total_weight)
            for sum_x, sum_sq in sums
        ]
        scales = (math.sqrt(mean_sq - mean**2) or 1.0 for mean, mean_sq in moments)
        return cls(
            tuple(features), tuple(float(mean) for mean, _ in moments), tuple(scales)
        )

    def standardized(self) -> dict[str, Column]:
        """Return (value - mean) / scale for each feature, in the scaler's feature order."""
        return {
            name: (F.col(name) - mean) / scale
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        }


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of statistics per feature, null for empty input. Constants get scale 1."""

    def build_stats(position: int, name: str) -> Column:
        return make_struct(
            feature=F.lit(name),
            position=F.lit(position),
            rows_used=F.count("*"),
            mean_value=F.avg(name),
            std_value=F.stddev_pop(name),
            scale=F.when(F.min(name) == F.max(name), 1.0).otherwise(F.stddev_pop(name)),
        )

    feature_stats = (build_stats(*feature) for feature in enumerate(features, start=1))
    return df.agg(F.array(*feature_stats).alias("features")).select(
        F.inline("features")
    )


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature with its z-score over `df`, which must contain only usable rows."""
    stats = feature_statistics(df, features).collect()
    return df.withColumns(
        {
            row.feature: (F.col(row.feature) - row.mean_value) / row.scale
            for row in stats
        }
    )
