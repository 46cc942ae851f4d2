"""Combinators for conditions and labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    return _build_case_when(
        (condition, label) for label, condition in conditions.items()
    ).otherwise(otherwise)


def lookup(label: Column, mapping: Mapping[str, Column]) -> Column:
    """Look up `label` in `mapping`. Unmatched labels yield null unless `otherwise` is chained."""
    return _build_case_when((label == key, value) for key, value in mapping.items())


def _build_case_when(branches: Iterable[tuple[Column, Column | str]]) -> Column:
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Column) -> Column:
    return F.struct(*named(**fields))


def unpivot(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with their fields as columns."""
    return F.inline(F.array(*structs))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def collect_in_order(order_col: str, value: Column) -> Column:
    """Collect a group's values into an array sorted by `order_col`. Use only on bounded groups."""
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]
