"""Inject one error per product-level file to test the quality gate.

Input rows have `file_name`, a `line_id` that orders them within their file, the features and the
label. All randomness comes from seeded hashes, so a seed gives the same errors on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.csv_text import number_cell
from ordergate.functions.draws import (
    DEFAULT_SEED,
    random_int_below,
    draw,
    bernoulli,
    random_choice,
)
from ordergate.functions.logic import lookup, named, make_struct
from ordergate.functions.numbers import number, without_nan
from ordergate.layouts import LABEL, PRODUCT, require_columns
from ordergate.operators.lanes import with_group_aggregates
from ordergate.sources.text_files import build_file_lines, get_part_number

CORRUPT_FILE_FRACTION = 0.3


@dataclass(frozen=True)
class CellError:
    """Sets a cell in one of `columns` to one of `texts`, its upper bound plus `excess`, or null."""

    columns: tuple[str, ...]
    texts: tuple[str, ...] = ()
    excess: range | None = None


# Cell error types, with their target columns and replacement values.
CELL_ERRORS = {
    "null": CellError(tuple(PRODUCT.feature_names)),
    "range": CellError(tuple(PRODUCT.feature_names), excess=range(10, 51)),
    "category": CellError(
        ("department_id", "aisle_id"), ("UNKNOWN", "N/A", "other", "X99")
    ),
    "type": CellError(
        ("order_dow", "order_hour_of_day", "add_to_cart_order"), ("not_a_number",)
    ),
    "outlier": CellError(("days_since_prior_order",), ("999", "-99", "10000")),
}
DUPLICATE, SCHEMA = "duplicate", "schema"
SCHEMA_ERRORS = ADD_COLUMN, DROP_COLUMN = "schema_add", "schema_drop"
EXTRA_COLUMN = "unexpected_field"
EXTRA_TEXT = "garbage"
ERROR_TYPES = (*CELL_ERRORS, DUPLICATE, SCHEMA)


def inject_error(
    rows: DataFrame, error_type: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject one error of the given type into every file; see `apply_errors`."""
    valid_types = (*ERROR_TYPES, *SCHEMA_ERRORS)
    if error_type not in valid_types:
        raise ValueError(
            f"Unknown error type {error_type!r}; known are {', '.join(valid_types)}"
        )
    return _corrupt_rows(rows, F.lit(error_type), seed)


def damage_some_files(
    rows: DataFrame, fraction: float = CORRUPT_FILE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of the files and inject one random error into each; see `apply_errors`."""
    return _corrupt_rows(rows, drawn_kind(fraction, seed), seed)


def drawn_kind(fraction: float, seed: int) -> Column:
    """Return a random error type per `file_name`, or null if the file is not sampled."""
    is_sampled = bernoulli(draw(seed, "hit", "file_name"), fraction)
    return F.when(
        is_sampled, random_choice(draw(seed, "kind", "file_name"), ERROR_TYPES)
    )


def _corrupt_rows(rows: DataFrame, error_type: Column, seed: int) -> DataFrame:
    require_columns(rows, ["file_name", "line_id", *PRODUCT.data_columns])
    marked_df = mark_targets(
        rows.withColumn("error_type", error_type), seed, F.col("error_type")
    )
    return apply_errors(marked_df, seed).withColumn("out_name", out_name())


def out_name() -> Column:
    """Return the output file name, suffixed with the file's `error_type` if it has one."""
    suffix = F.concat(F.lit("_err_"), "error_type", F.lit(".csv"))
    return F.coalesce(F.replace("file_name", F.lit(".csv"), suffix), "file_name")


def list_cell_errors(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """List the exact change `inject_error` makes per file and cell error type, in one aggregation."""
    row = F.struct("line_id", *PRODUCT.feature_names)
    targets = (
        make_struct(
            error_type=F.lit(error_type),
            row=F.min_by(row, _row_random_value(seed, F.lit(error_type))),
        )
        for error_type in CELL_ERRORS
    )
    column = F.col("column_name")
    original_values = {
        name: F.col("row")[name].cast("double") for name in PRODUCT.feature_names
    }
    return (
        rows.groupBy("file_name")
        .agg(F.array(*targets).alias("targets"))
        .select("file_name", F.inline("targets"))
        .withColumn("column_name", _target_column(seed))
        .select(
            "file_name",
            "error_type",
            "row.line_id",
            column,
            *named(
                old_value=lookup(column, original_values),
                new_value=_replacement_value(seed),
            ),
        )
    )


def mark_targets(rows: DataFrame, seed: int, error_type: Column) -> DataFrame:
    """Add `file_rows` and `target_id`, the `line_id` of a row sampled uniformly from the file."""
    target_id = F.min_by("line_id", _row_random_value(seed, error_type))
    return with_group_aggregates(
        rows, ["file_name"], "line_id", file_rows=F.count("*"), target_id=target_id
    )


def apply_errors(
    marked_df: DataFrame, seed: int, as_numbers: bool = False
) -> DataFrame:
    """Corrupt marked rows according to their `error_type`; null means no error.

    Features are returned as strings or, with `as_numbers`, as the numbers the quality gate would
    parse from them. Adds `is_copy` (true for an appended duplicate), EXTRA_COLUMN (null unless
    added to the file) and `dropped_column` (the name of the column whose cells are set to null).
    """
    new_value = F.col("new_value")
    cells = {
        name: F.when(
            F.col("column_name") == name, number(new_value) if as_numbers else new_value
        )
        .when(F.col("dropped_column") == name, None)
        .otherwise(without_nan(name).cast("double" if as_numbers else "string"))
        for name in PRODUCT.feature_names
    }
    planned_df = plan_row_errors(
        marked_df, F.col("line_id") == F.col("target_id"), seed
    )
    return planned_df.withColumns(cells).drop("column_name", "new_value", "target_id")


def plan_row_errors(rows: DataFrame, is_target: Column, seed: int) -> DataFrame:
    """Add columns describing how the file's `error_type` changes each row, and emit any duplicate.

    On the target row, `column_name` identifies the cell to replace with `new_value`.
    """
    error_type = F.col("error_type")
    schema_error = random_choice(draw(seed, "schema", "file_name"), SCHEMA_ERRORS)
    resolved_type = F.when(error_type == SCHEMA, schema_error).otherwise(error_type)
    random_feature = random_choice(
        draw(seed, "column", "file_name"), PRODUCT.feature_names
    )
    plan_columns = {
        "column_name": F.when(is_target, _target_column(seed)),
        "dropped_column": F.when(resolved_type == DROP_COLUMN, random_feature),
        EXTRA_COLUMN: F.when(resolved_type == ADD_COLUMN, EXTRA_TEXT),
    }
    copy_flags = F.when(
        is_target & (error_type == DUPLICATE), F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        rows.withColumns(plan_columns)
        .withColumn("new_value", F.when(is_target, _replacement_value(seed)))
        .withColumn("is_copy", F.explode_outer(copy_flags))
    )


def _row_random_value(seed: int, error_type: Column) -> Column:
    return draw(seed, "row", error_type, "file_name", "line_id")


@cache
def _target_column(seed: int) -> Column:
    random_bits = draw(seed, "column", "error_type", "file_name")
    choices = {
        error_type: random_choice(random_bits, error.columns)
        for error_type, error in CELL_ERRORS.items()
    }
    return lookup(F.col("error_type"), choices)


@cache
def _replacement_value(seed: int) -> Column:
    random_bits = draw(seed, "value", "error_type", "file_name")
    upper_bound = lookup(
        F.col("column_name"), {f.name: F.lit(f.bounds[1]) for f in PRODUCT.features}
    )
    replacements = {}
    for error_type, error in CELL_ERRORS.items():
        if error.texts:
            replacements[error_type] = random_choice(random_bits, error.texts)
        elif error.excess:
            excess = error.excess.start + random_int_below(
                random_bits, len(error.excess)
            )
            replacements[error_type] = (upper_bound + excess).cast("string")
    return lookup(F.col("error_type"), replacements)


def corrupted_file_lines(corrupted_df: DataFrame) -> DataFrame:
    """Format corrupted rows as CSV lines, including only the columns present in each file."""
    column_mask = {
        name: ~F.col("dropped_column").eqNullSafe(name)
        for name in PRODUCT.feature_names
    }
    column_mask |= {LABEL: F.lit(True), EXTRA_COLUMN: F.isnotnull(EXTRA_COLUMN)}
    cells = (
        F.when(is_present, number_cell(name))
        for name, is_present in column_mask.items()
    )
    return build_file_lines(
        corrupted_df,
        name=F.col("out_name"),
        text=F.concat_ws(",", *cells),
        order=F.struct("is_copy", "line_id"),
        header=F.concat_ws(
            ",", *(F.when(is_present, name) for name, is_present in column_mask.items())
        ),
        piece=get_part_number(F.col("line_id"), F.col("file_rows"), F.col("is_copy")),
        origin=F.col("file_name"),
    )
