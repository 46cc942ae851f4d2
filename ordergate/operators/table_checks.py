"""Data quality checks for already structured data with a `file_name` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions import grading
from ordergate.functions.draws import DEFAULT_SEED
from ordergate.functions.logic import all_of, named, make_struct
from ordergate.functions.numbers import without_nan
from ordergate.layouts import PRODUCT, USER, Layout, require_columns
from ordergate.operators import file_errors


def _comparison_columns(layout: Layout) -> list[Column]:
    return [without_nan(name).alias(name) for name in layout.data_columns]


def flag_chunk_rows(chunks_df: DataFrame, layout: Layout = USER) -> DataFrame:
    """Flag invalid and duplicate rows as `is_bad`.

    Each row needs a `position` within its chunk. The chunk size bounds the window partition size.
    """
    dedup_window = Window.partitionBy(
        "file_name", *_comparison_columns(layout)
    ).orderBy("position")
    not_null_checks = [F.isnotnull(field.name) for field in layout.identifiers]
    is_valid = all_of([*not_null_checks, layout.in_bounds()]).eqNullSafe(True)
    return chunks_df.withColumn(
        "is_bad", ~is_valid | (F.row_number().over(dedup_window) > 1)
    )


def grade_chunks(flagged_df: DataFrame, order_col: str) -> DataFrame:
    """Return the minimum `order_col` value, row counts and grade for each chunk."""
    counts = named(rows_total=F.count("*"), rows_invalid=F.count_if("is_bad"))
    return (
        flagged_df.groupBy("file_name")
        .agg(F.min(order_col).alias(f"first_{order_col}"), *counts)
        .withColumn("criticality", grading.criticality())
    )


def validate_files(df: DataFrame, layout: Layout = PRODUCT) -> DataFrame:
    """Return each file's valid and invalid row counts and the names of its failed expectations."""
    require_columns(df, ["file_name", *layout.data_columns])
    occurrences = F.col("count")
    failures = {"unique_rows": occurrences > 1}
    for field in layout.features:
        failures[f"between:{field.name}"] = ~field.within(F.col(field.name))
        failures[f"not_null:{field.name}"] = F.isnull(field.name)
    failed_names = (
        F.when(F.bool_or(failures[name]), name) for name in sorted(failures)
    )
    row_count = F.sum(occurrences)
    valid_count = F.count_if(layout.in_bounds())
    return (
        df.groupBy("file_name", *_comparison_columns(layout))
        .count()
        .groupBy("file_name")
        .agg(
            *named(
                total_rows=row_count,
                valid_rows=valid_count,
                invalid_rows=row_count - valid_count,
                passed=row_count == valid_count,
                failed_expectations=F.when(
                    row_count > valid_count, F.concat_ws(",", *failed_names)
                ),
            )
        )
    )


def compute_detection_rates(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test the validator by injecting each error type into clean product files and counting grades."""
    clean_df = (
        df.where(PRODUCT.in_bounds())
        .groupBy("file_name", *PRODUCT.data_columns)
        .agg(F.min("line_id").alias("line_id"))
    )
    error_types = [
        *file_errors.CELL_ERRORS,
        file_errors.DUPLICATE,
        *file_errors.SCHEMA_ERRORS,
    ]
    marked_df = file_errors.mark_targets(clean_df, seed, F.lit("any"))
    exploded_df = marked_df.withColumn("error_type", F.explode(F.lit(error_types)))
    # Most rows are identical across error types. With a count per type they are shuffled only once.
    counts = {
        f"under_{name}": F.count_if(F.col("error_type") == name) for name in error_types
    }

    def summarize_error_type(error_type: str) -> Column:
        """Aggregate row counts. Duplicates validate identically, so only distinct rows are checked."""
        count = F.col(f"under_{error_type}")
        total = F.sum(count)
        valid = F.count_if((count > 0) & PRODUCT.in_bounds())
        return make_struct(
            error_type=F.lit(error_type), rows_total=total, rows_invalid=total - valid
        )

    return (
        file_errors.apply_errors(exploded_df, seed, as_numbers=True)
        .groupBy("file_name", *PRODUCT.data_columns, file_errors.EXTRA_COLUMN)
        .agg(*named(**counts))
        .groupBy("file_name")
        .agg(F.array(*map(summarize_error_type, error_types)).alias("verdicts"))
        .select(F.inline("verdicts"))
        .groupBy("error_type", grading.criticality().alias("criticality"))
        .agg(
            F.count("*").alias("files"),
            *named(rows_total=F.sum("rows_total"), rows_invalid=F.sum("rows_invalid")),
        )
    )
