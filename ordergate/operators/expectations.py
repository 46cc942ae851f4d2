"""Declarative data quality expectations, evaluated per file. A suite is any sequence of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import named, coalesce_zero, make_struct, unpivot
from ordergate.functions.numbers import number
from ordergate.layouts import Layout
from ordergate.operators.parsing import ParsedFiles, header_index, is_readable, value_at

_AS_EXPECTED = "+"
_UNEXPECTED = "-"
_NOT_EVALUATED = " "


@dataclass(frozen=True)
class Expectation:
    """A validation rule for one column. It fails if the column is missing from the file."""

    name: ClassVar[str]
    column: str

    def unexpected(self, cell: Column) -> Column | None:
        """Return whether a cell violates the rule (null if skipped), or None if no cells are checked."""
        return None


@dataclass(frozen=True)
class Exists(Expectation):
    name = "exists"


@dataclass(frozen=True)
class NotNull(Expectation):
    name = "not_null"

    def unexpected(self, cell: Column) -> Column:
        return cell.isNull()


@dataclass(frozen=True)
class Between(Expectation):
    """Expect every non-null cell to be a number between `low` and `high`, inclusive."""

    name = "between"
    low: float
    high: float

    def unexpected(self, cell: Column) -> Column:
        is_in_range = number(cell, F.col("plain")).between(self.low, self.high)
        return F.when(cell.isNotNull(), ~is_in_range.eqNullSafe(True))


def build_default_suite(layout: Layout) -> list[Expectation]:
    """Build a suite checking that required columns exist and features are non-null and in range."""
    return [
        *(Exists(name) for name in layout.required),
        *(NotNull(name) for name in layout.feature_names),
        *(Between(field.name, *field.bounds) for field in layout.features),
    ]


def evaluate(parsed: ParsedFiles, suite: Sequence[Expectation]) -> DataFrame:
    """Evaluate the suite and return one result per readable file and expectation."""
    return summarize(
        parsed.files,
        with_outcomes(resolve_column_positions(parsed, suite).rows(), suite),
        suite,
    )


def resolve_column_positions[Parsed: ParsedFiles](
    parsed: Parsed, suite: Sequence[Expectation]
) -> Parsed:
    """Look up each expectation's column index in each file's header, for `with_outcomes`."""
    if not suite:
        raise ValueError("A suite needs at least one expectation")
    indexes = {
        f"rule_{rule_no}": header_index(rule.column)
        for rule_no, rule in enumerate(suite, 1)
    }
    return parsed.with_files(parsed.files.withColumns(indexes))


def with_outcomes(
    rows: DataFrame, suite: Sequence[Expectation], is_known_valid: Column | None = None
) -> DataFrame:
    """Add `outcomes`, a string with one status character per expectation.

    Requires the indexes from `resolve_column_positions`. Most rows share the same string, which
    makes it cheap to store and count. Rows matching `is_known_valid` are known to pass every
    cell-level rule and are not checked again.
    """

    def encode_outcome(rule_no: int, rule: Expectation) -> Column:
        unexpected = F.lit(rule.unexpected(value_at(f"rule_{rule_no}"))).cast("int")
        codes = F.lit([_AS_EXPECTED, _UNEXPECTED])
        return F.coalesce(F.get(codes, unexpected), F.lit(_NOT_EVALUATED))

    outcomes = F.concat(*starmap(encode_outcome, enumerate(suite, 1)))
    if is_known_valid is not None:
        checks = (rule.unexpected(F.lit("")) for rule in suite)
        passing_outcomes = "".join(
            _NOT_EVALUATED if check is None else _AS_EXPECTED for check in checks
        )
        outcomes = F.when(is_known_valid, passing_outcomes).otherwise(outcomes)
    return rows.withColumn("outcomes", outcomes)


def summarize(
    files: DataFrame, outcomes: DataFrame, suite: Sequence[Expectation]
) -> DataFrame:
    """Aggregate row outcomes per file, for all expectations at once."""
    aggregates = {}
    results = []
    row_count = F.col("count")
    for rule_no, rule in enumerate(suite, 1):
        outcome = F.substring("outcomes", rule_no, 1)
        is_present = header_index(rule.column) >= 0
        aggregates[f"evaluated_{rule_no}"] = F.sum(
            F.when(outcome != _NOT_EVALUATED, row_count)
        )
        aggregates[f"unexpected_{rule_no}"] = F.sum(
            F.when(outcome == _UNEXPECTED, row_count)
        )
        has_counts = F.lit(False) if isinstance(rule, Exists) else is_present
        results.append(
            make_struct(
                expectation=F.lit(rule.name),
                column_name=F.lit(rule.column),
                evaluated=F.when(has_counts, coalesce_zero(f"evaluated_{rule_no}")),
                unexpected=F.when(has_counts, coalesce_zero(f"unexpected_{rule_no}")),
                present=is_present,
            )
        )
    outcome_counts = outcomes.groupBy("file_name", "outcomes").count()
    summary_columns = {
        "unexpected_pct": F.try_divide(F.col("unexpected") * 100.0, "evaluated"),
        "success": F.col("present") & (coalesce_zero("unexpected") == 0),
    }
    return (
        files.where(is_readable())
        .join(
            outcome_counts.groupBy("file_name").agg(*named(**aggregates)),
            "file_name",
            "left",
        )
        .select("file_name", unpivot(results))
        .withColumns(summary_columns)
        .drop("present")
    )
