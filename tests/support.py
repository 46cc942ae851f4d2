"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordergate.sources.csv_files import CsvLines, CsvTexts
from ordergate.sources.tables import SCHEMAS

HEADER = "user_id,order_dow,order_hour_of_day,days_since_prior,reordered"
NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)

ORDERS_SCHEMA = """row_no bigint, user_id bigint, order_dow int, order_hour_of_day int,
    days_since_prior double, reordered int"""
LINES_SCHEMA = """line_id bigint, file_name string, order_dow int, order_hour_of_day int,
    days_since_prior_order double, add_to_cart_order int, department_id int, aisle_id int,
    reordered int"""


class Stopped(Exception):
    """Raised to simulate a job failure."""


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can read it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def csv(*rows: str, header: str = HEADER) -> str:
    return "".join(f"{line}\n" for line in (header, *rows))


def as_lines(spark: SparkSession, files: Mapping[str, str]) -> CsvLines:
    lines = [
        (name, line_no, line)
        for name, text in files.items()
        if text
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), start=1)
    ]
    listing_df = create_df(
        spark, [(name, NOON) for name in files], SCHEMAS["raw_files"]
    )
    return CsvLines(listing_df, create_df(spark, lines, SCHEMAS["raw_lines"]))


def as_texts(spark: SparkSession, files: Mapping[str, str]) -> CsvTexts:
    rows = [(name, NOON, text) for name, text in files.items()]
    return CsvTexts(create_df(spark, rows, SCHEMAS["good_files"]))


def write_folder(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_folder(folder: Path | str, pattern: str = "*") -> dict[str, str]:
    return {
        path.name: path.read_bytes().decode()
        for path in sorted(Path(folder).glob(pattern))
    }


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    records = [tuple(row) for row in selected_df.collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str, **views: DataFrame) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir` and any DataFrames passed by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, df in views.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_is_close, *pair))
    ]
    assert not mismatches, f"Found, and stated: {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Found {len(actual_rows)} rows, not {len(expected_rows)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    sort_key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows,
        key=lambda row: [
            repr(value) for value, is_key in zip(row, sort_key_mask) if is_key
        ],
    )


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(expected)
        )
    return type(found) is type(expected) and found == expected


def assert_near_expectation(count: int, probabilities: Sequence[float]) -> None:
    """Assert that a count of independent events is within five standard deviations of its mean."""
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert (
        abs(count - sum(probabilities)) <= 5 * stddev + 1
    ), f"{count} is far from {sum(probabilities)}"
