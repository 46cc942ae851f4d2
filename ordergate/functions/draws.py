"""Deterministic pseudo-random values derived from a seed and a row key.

`rand()` depends on partitioning and row order, so a retried task could corrupt different cells
or hold out different rows than its first attempt. Hashing the row key is stable across retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key to 64 random bits, independent across salts. Distinct bigint keys never collide."""
    return F.xxhash64(F.lit(f"{seed}/{salt}"), *key_cols)


def bernoulli(bits: Column, probability: float) -> Column:
    """Return true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability must lie in 0..1, not {probability}")
    return F.shiftrightunsigned(bits, 11) < int(probability * 2**53)


def random_int_below(bits: Column, upper_bound: Column | int) -> Column:
    """Sample an integer uniformly from `[0, upper_bound)`."""
    return F.pmod(bits, F.lit(upper_bound))


def random_choice(bits: Column, options: Sequence[str]) -> Column:
    """Sample uniformly from a list of literal options."""
    return F.get(F.lit(list(options)), random_int_below(bits, len(options)).cast("int"))
