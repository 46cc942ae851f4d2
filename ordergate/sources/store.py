"""Atomically committed job outputs, stored as plain Parquet.

A run writes its tables to `<root>/staging/<id>` and then renames that folder to
`<root>/runs/<number>`. Readers only look under `runs`, so an interrupted run never exposes
partial results. If two runs start from the same state, only one commits the next number; the
other fails and can be retried. Nothing is ever deleted or overwritten.

The root must be on a file system with atomic directory renames, such as HDFS.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergate.functions.times import as_utc
from ordergate.sources.paths import StoragePath, escape_glob

Schema = StructType | str

RUNS_PER_BLOCK = 100


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


class RunStore:
    """The committed runs of a job, numbered from 1. A table is the union of its runs' parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def run_count(self) -> int:
        """Count committed runs. Run numbers are contiguous, so a binary search avoids a listing."""

        def is_unused(run_no: int) -> bool:
            return not StoragePath(self.spark, self.run_folder(run_no)).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def runs_between(
        self, start: date | datetime | None, end: date | datetime | None
    ) -> range:
        """Return the runs that started in this inclusive time range. Either bound may be None."""

        def get_start_time(run_no: int) -> datetime:
            return datetime.fromisoformat(self.summary(run_no)["started_at"])

        runs = range(1, self.run_count() + 1)
        if start is not None:
            runs = runs[bisect_left(runs, as_utc(start), key=get_start_time) :]
        if end is not None:
            runs = runs[: bisect_right(runs, as_utc(end), key=get_start_time)]
        return runs

    def run_folder(self, run_no: int) -> str:
        return f"{self.root}/runs/{run_no:08d}"

    def pattern(self, table: str) -> str:
        """Return the glob that matches every committed part of a table."""
        return f"{escape_glob(self.root)}/runs/*/{table}"

    def read(self, table: str, schema: Schema) -> DataFrame:
        return self._read([self.pattern(table)], schema)

    def read_runs(
        self, table: str, schema: Schema, run_numbers: Iterable[int]
    ) -> DataFrame:
        paths = (f"{self.run_folder(run_no)}/{table}" for run_no in run_numbers)
        return self._read(map(escape_glob, paths), schema)

    def _read(self, patterns: Iterable[str], schema: Schema) -> DataFrame:
        matched = [
            pattern
            for pattern in patterns
            if StoragePath(self.spark, pattern).has_matches()
        ]
        if not matched:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*matched)

    def keys(self, table: str, key_schema: str) -> DataFrame:
        """Read a table's key column, which jobs check on every run to skip processed input.

        Running once a minute soon produces too many small files for this lookup, so the keys of
        each full block of RUNS_PER_BLOCK runs are compacted into one part on first access.
        """
        blocks = RunStore(self.spark, f"{self.root}/keys/{table}")
        runs = range(1, self.run_count() + 1)
        while True:
            block = blocks.begin()
            uncompacted_runs = runs[(block.number - 1) * RUNS_PER_BLOCK :]
            keys_df = self.read_runs(
                table, key_schema, uncompacted_runs[:RUNS_PER_BLOCK]
            )
            if len(uncompacted_runs) < RUNS_PER_BLOCK:
                return (
                    keys_df
                    if block.number == 1
                    else keys_df.union(blocks.keys(table, key_schema))
                )
            block.write(table, keys_df.hint("rebalance"))
            block.commit()

    def summary(self, run_no: int) -> dict[str, Any]:
        """Return the summary committed with a run, or an empty dict for run 0."""
        if run_no == 0:
            return {}
        path = f"{self.run_folder(run_no)}/summary.json"
        return json.loads(StoragePath(self.spark, path).read_text())

    def latest(self) -> dict[str, Any]:
        """Return the summary of the latest run."""
        return self.summary(self.run_count())

    def begin(self) -> Run:
        """Start a run. Call this before reading the output of earlier runs."""
        return Run(self, self.run_count() + 1)

    def append(
        self, table: str, rows: DataFrame, once_per: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows in a new run, skipping those whose `once_per` key is already stored.

        Returns the whole table.
        """
        run, schema = self.begin(), rows.schema
        if once_per:
            rows = rows.join(self.read(table, schema), list(once_per), "left_anti")
        run.write(table, rows)
        run.commit()
        return self.read(table, schema)


class Run:
    """The tables of one run, invisible to readers of the store until `commit`.

    `last_id` is the highest id used by earlier runs. `started_at` never precedes their start
    times, even if the clock is set back.
    """

    def __init__(self, store: RunStore, number: int):
        previous = store.summary(number - 1)
        self.store = store
        self.number = number
        self.last_id = previous.get("last_id", 0)
        self.started_at = datetime.now(timezone.utc)
        if previous:
            self.started_at = max(
                self.started_at, datetime.fromisoformat(previous["started_at"])
            )
        self.folder = f"{store.root}/staging/{uuid.uuid4().hex}"
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def new_ids(self) -> Column:
        """Generate unique, non-consecutive ids above `last_id`. Pass the highest to `commit`."""
        return F.monotonically_increasing_id() + (self.last_id + 1)

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        rows.write.partitionBy(*partition_by).parquet(self.path(table))
        self._schemas[table] = rows.schema

    def read(self, table: str) -> DataFrame:
        """Read a table of this run. Committing moves its files, so read it again afterwards."""
        reader = self.store.spark.read.schema(self._schemas[table])
        return reader.parquet(escape_glob(self.path(table)))

    def commit(self, last_id: int | None = None, **report: Any) -> None:
        """Publish the run, with the report as its `summary.json`."""
        spark = self.store.spark
        target = self.store.run_folder(self.number)
        metadata = {
            "started_at": self.started_at.isoformat(),
            "last_id": last_id or self.last_id,
        }
        summary = json.dumps(metadata | report, indent=2)
        StoragePath(spark, self.path("summary.json")).write_bytes(summary.encode())
        StoragePath(spark, self.folder).rename_to(StoragePath(spark, target))
        self.folder = target


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert stores only the changed rows, and a read returns the latest version of each key.
    A full snapshot is written every SNAPSHOT_EVERY runs, which bounds how far back a read goes.
    """

    SNAPSHOT_EVERY = 32

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType
    ):
        self._store = RunStore(spark, root)
        self._keys = list(keys)
        self._schema = StructType(list(schema)).add("run_no", "long")

    def is_new(self) -> bool:
        return self._store.run_count() == 0

    def read(self) -> DataFrame:
        runs = self._runs_up_to(self._store.run_count())
        versions = self._store.read_runs("rows", self._schema, runs)
        return (self._newest(versions) if len(runs) > 1 else versions).drop("run_no")

    def upsert(self, changes: DataFrame) -> None:
        """Idempotently insert or replace rows. `changes` must have at most one row per key."""
        run = self._store.begin()
        rows = changes.withColumn("run_no", F.lit(run.number).cast("long"))
        if run.number % self.SNAPSHOT_EVERY == 0:
            existing = self._store.read_runs(
                "rows", self._schema, self._runs_up_to(run.number - 1)
            )
            rows = self._newest(rows.unionByName(existing))
        run.write("rows", rows)
        run.commit()

    def _runs_up_to(self, last: int) -> range:
        return range(max(last - last % self.SNAPSHOT_EVERY, 1), last + 1)

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("run_no"))
        )
        return (
            versions.withColumn("age", row_number).where(F.col("age") == 1).drop("age")
        )
