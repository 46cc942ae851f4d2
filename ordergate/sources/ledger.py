"""The ledger of file names that the scoring job has already processed."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.operators.frames import except_keys
from ordergate.session import unique_work_folder
from ordergate.sources.paths import WITHOUT_CHECKSUM_FILES, StoragePath, escape_glob
from ordergate.sources.store import Run, RunStore

_FILE_NAME_SCHEMA = "file_name string"


def parse_ledger_entries(entries: DataFrame) -> DataFrame:
    """Return each trimmed `entry` as `file_name` with its `entry_no`, dropping blank entries."""
    name = F.btrim("entry", F.lit(" \t\r\n"))
    return entries.select(name.alias("file_name"), "entry_no").where(
        F.col("file_name") != ""
    )


class Ledger:
    """An append-only list of processed files: read-only initial entries plus later additions."""

    def __init__(
        self, spark: SparkSession, folder: str, entries: DataFrame | None = None
    ):
        self._additions = RunStore(spark, folder)
        self._given = entries

    def names(self) -> DataFrame:
        """Return each entry's `file_name` and `entry_no`. `entry_no` is null for additions."""
        added = self._additions.keys("names", _FILE_NAME_SCHEMA)
        added = added.withColumn("entry_no", F.lit(None).cast("bigint"))
        entries = self._entries()
        return (
            added
            if entries is None
            else parse_ledger_entries(entries).unionByName(added)
        )

    def add(self, files: DataFrame, **progress: Any) -> None:
        """Record files not yet listed. Writes nothing if there are none and `progress` is empty."""
        run = self._additions.begin()
        new_files = except_keys(files.select("file_name"), self.names(), "file_name")
        if progress or not new_files.isEmpty():
            self._store(run, new_files)
            run.commit(**{"followed": self._followed(), **progress})

    def follow(self, log: RunStore, table: str) -> None:
        """Record the `file_name`s in the log's `table`, reading only runs not yet consumed."""
        offsets = self._followed()
        last_run = log.run_count()
        if runs := range(offsets.get(log.root, 0) + 1, last_run + 1):
            self.add(
                log.read_runs(table, _FILE_NAME_SCHEMA, runs),
                followed=offsets | {log.root: last_run},
            )

    def _followed(self) -> dict[str, int]:
        return self._additions.latest().get("followed", {})

    def _entries(self) -> DataFrame | None:
        return self._given

    def _store(self, run: Run, new_files: DataFrame) -> None:
        run.write("names", new_files)


class LedgerFile(Ledger):
    """A ledger backed by a text file with one name per line, which other programs also read.

    A missing file is treated as empty. New names are appended in code point order, leaving the
    existing content unchanged. The last run consumed from each log is tracked in `<path>.d`.
    `entry_no` gives the line order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}.d")
        self._spark, self._path = spark, str(path)

    def _entries(self) -> DataFrame | None:
        path = self._path
        file = StoragePath(self._spark, self._path)
        if not file.exists():
            return None
        if file.is_hidden():
            path = unique_work_folder(self._spark, "ledger-copy")
            file.copy_to(StoragePath(self._spark, path))
        lines = self._spark.read.options(**WITHOUT_CHECKSUM_FILES).text(
            escape_glob(path)
        )
        columns = named(
            entry_no=F.monotonically_increasing_id() + 1, entry=F.col("value")
        )
        return lines.select(*columns)

    def _store(self, run: Run, new_files: DataFrame) -> None:
        new_files.orderBy("file_name").write.text(run.path("appended"))
        parts = StoragePath(self._spark, run.path("appended")).files("part-*")
        if non_empty_parts := [part for part in parts if part.size()]:
            StoragePath(self._spark, self._path).append_lines(non_empty_parts)
