"""Queries that split, corrupt and validate the `user_orders` and `product_lines` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.jobs import datasets
from ordergate.layouts import PRODUCT, USER
from ordergate.operators import cell_noise, chunking, file_errors, table_checks
from ordergate.operators.frames import repartition_small_scan
from ordergate.session import unique_work_folder
from ordergate.sources.store import RunStore
from ordergate.sources.tables import read_raw_files, read_table

ERROR_PROBABILITY = 0.4


def split_into_chunks(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Write the orders as numbered CSV files and return each row with its file and position."""
    orders_df = read_table(spark, data_dir, "user_orders")
    chunks_df = datasets.write_chunks(
        orders_df, "row_no", unique_work_folder(spark, "chunks"), size
    )
    return chunks_df.select("row_no", "file_name", "position", *USER.data_columns)


def split_into_n_files(
    spark: SparkSession, data_dir: str, files: int = 1200
) -> DataFrame:
    """Write exactly `files` ten-row CSV files from the orders and return the written rows."""
    orders_df = read_table(spark, data_dir, "user_orders")
    output_dir = unique_work_folder(spark, "parts")
    written_df = datasets.write_n_files(
        orders_df, "row_no", output_dir, files, stem="user_orders"
    )
    return written_df.select(
        "file_name", "position", "pass_no", "row_no", *USER.data_columns
    )


def split_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and grade the orders in ten-row chunks, writing the rows partitioned by `is_bad`."""
    chunks_df = chunking.into_chunks(
        read_table(spark, data_dir, "user_orders"), "row_no"
    )
    run = RunStore(spark, unique_work_folder(spark, "chunk-rows")).begin()
    run.write("rows", table_checks.flag_chunk_rows(chunks_df), partition_by=["is_bad"])
    run.commit()
    return table_checks.grade_chunks(run.read("rows"), "row_no")


def corrupt_dataset(
    spark: SparkSession, data_dir: str, probability: float = ERROR_PROBABILITY
) -> DataFrame:
    """Write a copy of the orders with injected cell-level errors and return its rows."""
    orders_df = read_table(spark, data_dir, "user_orders")
    path = f"{unique_work_folder(spark, 'damaged')}/user_orders.csv"
    corrupted_df, dropped_col = datasets.write_corrupted_dataset(
        orders_df, "row_no", path, probability
    )
    return corrupted_df.withColumn("dropped_column", F.lit(dropped_col).cast("string"))


def corrupt_chunk_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the product files, injecting one error each into a subset, and return the rows."""
    lines_df = repartition_small_scan(
        read_table(spark, data_dir, "product_lines"), "line_id"
    )
    return datasets.write_files_with_errors(
        lines_df, unique_work_folder(spark, "damaged")
    ).rows.select(
        "line_id",
        "is_copy",
        "file_name",
        "out_name",
        "error_type",
        *PRODUCT.data_columns,
        file_errors.EXTRA_COLUMN,
    )


def plant_faulty_files(
    spark: SparkSession, data_dir: str, probability: float = ERROR_PROBABILITY
) -> DataFrame:
    """Write a corrupted copy of each readable raw file as `faulty_<name>` and return its cells."""
    output_name = F.concat(F.lit("faulty_"), "file_name")
    files = read_raw_files(spark, data_dir)
    output_dir = unique_work_folder(spark, "raw")
    corrupted = datasets.write_corrupted_csv_copies(
        files, output_dir, output_name, probability
    )
    return corrupted.lines.select("file_name", "line_no", "copy_no", "cells")


def inject_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell modified by each single-cell error type in each product file.

    Use `file_errors.inject_error` to get the corrupted copy for one error type.
    """
    return file_errors.list_cell_errors(read_table(spark, data_dir, "product_lines"))


def inject_duplicate_rows(
    spark: SparkSession, data_dir: str, probability: float = ERROR_PROBABILITY
) -> DataFrame:
    """Return each product file's rows with a sample of them appended as duplicates."""
    lines_df = read_table(spark, data_dir, "product_lines")
    df = cell_noise.append_sampled_duplicates(
        lines_df, "line_id", probability, groups=["file_name"]
    )
    return df.select("line_id", "copy_no", "file_name", *PRODUCT.data_columns)


def validator_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade distribution for each error type injected into clean product files."""
    return table_checks.compute_detection_rates(
        read_table(spark, data_dir, "product_lines")
    )


def validate_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each product file's pass/fail result to a statistics table and return those rows."""
    results_df = table_checks.validate_files(
        read_table(spark, data_dir, "product_lines")
    )
    timestamped_df = results_df.withColumn("ingested_at", F.current_timestamp())
    store = RunStore(spark, unique_work_folder(spark, "product-statistics"))
    return store.append("statistics", timestamped_df).drop("ingested_at")
