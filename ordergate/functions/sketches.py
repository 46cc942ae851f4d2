"""Fixed-size sketches for aggregates that would shuffle every value if computed exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be merged with `hll_union_agg`."""
    return F.hll_sketch_agg(value, _LOG_BUCKETS)


def distinct_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def quantiles(value: Column, probabilities: list[float]) -> Column:
    """Compute approximate quantiles without interpolation, or null if there are no values."""
    return F.percentile_approx(value, probabilities, _RANK_ACCURACY)
