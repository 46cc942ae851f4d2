"""Ingestion: validate incoming files, assign each a criticality, and route their rows.

The output folder contains the CSV files under `good/` and `bad/`, and the tables read by
`IngestionStore` under `runs/`. The store tracks ingested files, so they can stay in the source
folder; if an archive is configured, they are moved there. Input files are never deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.functions import grading
from ordergate.functions.logic import named
from ordergate.layouts import USER, Layout
from ordergate.operators import (
    expectations,
    profiling,
    report_pages,
    routing,
    statistics,
    validation,
)
from ordergate.operators.parsing import ParsedLines, parse_lines
from ordergate.session import freeze, run_concurrently
from ordergate.sources.csv_files import CsvLines
from ordergate.sources.csv_folder import move_files, read_csv_folder
from ordergate.sources.store import KeyedTable, Run, RunStore
from ordergate.sources.text_files import origin_key, write_files

logger = logging.getLogger(__name__)


class IngestionStore(RunStore):
    """Outputs of all committed ingestion runs. The CSV folders may be outside the store root."""

    SCHEMAS = {
        "files": """file_name string, rows_total bigint, rows_valid bigint, rows_invalid bigint,
            missing_column boolean, criticality string, good_name string, bad_name string,
            status string, header_text string, header_line_no bigint, run_no int,
            lanes array<int>""",
        "rows": """file_name string, line_no bigint, line_text string, is_bad boolean,
            reasons array<string>""",
        "statistics": """id bigint, run_id string, file_name string, rows_total bigint,
            rows_valid bigint, rows_invalid bigint, error_summary string, ingested_at timestamp""",
        "alerts": """file_name string, criticality string, missing_column boolean,
            rows_invalid bigint, rows_total bigint, invalid_pct double, issues string""",
        "expectations": """file_name string, expectation string, column_name string,
            evaluated bigint, unexpected bigint, unexpected_pct double, success boolean,
            run_no int""",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        good_folder: str | None = None,
        bad_folder: str | None = None,
    ):
        super().__init__(spark, root)
        self.good_folder = good_folder or f"{self.root}/good"
        self.bad_folder = bad_folder or f"{self.root}/bad"

    def table(self, name: str) -> DataFrame:
        return self.read(name, self.SCHEMAS[name])

    def taken(self) -> DataFrame:
        """Return the `file_name` of every file ingested so far."""
        return self.keys("files", "file_name string")

    def outputs(self) -> DataFrame:
        """Return the output `folder` and `stored_name` for each `file_name` and `run_no`."""
        schema = "origin bigint, stored_name string"
        run_no = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)/[^/]+/[^/]+$", 1
        ).cast("int")
        files_df = self.table("files").select("file_name", "run_no")
        if not self.run_count():
            return files_df.withColumns(
                dict.fromkeys(["folder", "stored_name"], F.lit(""))
            )
        good_df, bad_df = (
            self.read(f"{route}_outputs", schema).select(
                "*", *named(run_no=run_no, folder=F.lit(route))
            )
            for route in ("good", "bad")
        )
        keyed_df = files_df.withColumn("origin", origin_key(F.col("file_name")))
        stored_df = keyed_df.join(good_df.union(bad_df).dropna(), ["origin", "run_no"])
        return stored_df.select("file_name", "run_no", "folder", "stored_name")

    def catch_up(self, step: str, action: Callable[[range], object]) -> None:
        """Apply an idempotent step to the runs committed since its last checkpoint."""
        progress = RunStore(self.spark, f"{self.root}/progress/{step}")
        last_run = self.run_count()
        if runs := range(progress.latest().get("done", 0) + 1, last_run + 1):
            action(runs)
            progress.begin().commit(done=last_run)

    def good_files(self, files_df: DataFrame, runs: Iterable[int]) -> CsvLines:
        """Return the headers and valid rows for entries of the `files` table from these runs.

        Source file names and line numbers are preserved, so predictions can be traced back.
        """
        listing_df = files_df.where(F.isnotnull("good_name"))
        headers_df = listing_df.select("file_name", "header_line_no", "header_text")
        valid_df = self.read_runs("rows", self.SCHEMAS["rows"], runs).where(
            ~F.col("is_bad")
        )
        lines_df = valid_df.select("file_name", "line_no", "line_text").union(
            headers_df
        )
        line_count = (F.col("rows_valid") + 1).alias("lines_total")
        metadata_df = listing_df.select(
            *headers_df.columns, "good_name", "lanes", line_count
        )
        return CsvLines(metadata_df, lines_df, sound=True)


@dataclass(frozen=True)
class IngestionSummary:
    files: int
    rows_valid: int
    rows_invalid: int
    alerts: int


def ingest(
    files: CsvLines,
    output: str | IngestionStore,
    layout: Layout = USER,
    suite: Sequence[expectations.Expectation] | None = None,
    all_new: bool = False,
) -> IngestionSummary | None:
    """Ingest the CSV files not processed by an earlier run. Return None if there are none.

    A run's tables are committed atomically when it ends. An interrupted run may leave some CSV
    files behind, which the next run rewrites under the same names. With `all_new`, files are
    ingested even if their names have been seen before.
    """
    spark = files.listing.sparkSession
    suite = expectations.build_default_suite(layout) if suite is None else suite
    store = _resolve_store(spark, output)
    run = store.begin()
    pending = files.named_csv()
    if run.number > 1 and not all_new:
        pending = pending.without(store.taken())
    if pending.listing.isEmpty():
        logger.info("No file waits for ingestion")
        return None

    parsed = parse_lines(pending.isolated(), typed=True)
    validated_df = validation.validate_cells(
        expectations.resolve_column_positions(parsed, suite), layout
    )
    # The default expectations are no stricter than validation, so error-free rows always pass.
    default_suite = expectations.build_default_suite(layout)
    known_to_pass = (
        ~F.col("has_fault") if all(rule in default_suite for rule in suite) else None
    )
    evaluated_df = expectations.with_outcomes(validated_df, suite, known_to_pass)
    flagged_df = validation.flag_rows(
        evaluated_df.withColumn("is_compact", routing.is_compact())
    )
    result_cols = [
        "is_bad",
        validation.row_reasons(layout).alias("reasons"),
        "outcomes",
    ]
    run.write(
        "rows", flagged_df.select(*routing.LINE_COLUMNS, *result_cols, "is_compact")
    )

    summary = _write_outputs_and_commit(store, run, parsed, layout, suite)
    logger.log(
        logging.WARNING if summary.alerts else logging.INFO, "Ingested: %s", summary
    )
    return summary


def _resolve_store(spark: SparkSession, output: str | IngestionStore) -> IngestionStore:
    return (
        output if isinstance(output, IngestionStore) else IngestionStore(spark, output)
    )


def _write_outputs_and_commit(
    store: IngestionStore,
    run: Run,
    parsed: ParsedLines,
    layout: Layout,
    suite: Sequence[expectations.Expectation],
) -> IngestionSummary:
    """Derive the remaining outputs from the run's `rows` table, then commit the run."""
    rows_df = run.read("rows")
    valid_df = rows_df.where(~F.col("is_bad"))
    invalid_df = rows_df.where(F.col("is_bad"))
    report_df = freeze(
        validation.grade_by_bad_rows(parsed.files, invalid_df, layout).withColumns(
            {"id": run.new_ids(), "run_no": F.lit(run.number)}
        )
    )
    graded = parsed.with_files(report_df)
    alert_count = F.count_if(grading.needs_alert(F.col("criticality")))
    totals_df = report_df.agg(
        F.max("id"),
        F.count("*"),
        F.sum("rows_valid"),
        F.sum("rows_invalid"),
        alert_count,
    )
    results_df = expectations.summarize(report_df, rows_df, suite).withColumn(
        "run_no", F.lit(run.number)
    )
    (last_id, *counts), *_ = run_concurrently(
        store.spark,
        totals_df.first,
        lambda: _route_files(store, run, graded, valid_df, invalid_df),
        lambda: run.write("expectations", results_df),
        lambda: run.write(
            "statistics", statistics.build_stats_rows(report_df, run.started_at)
        ),
        lambda: run.write("alerts", validation.alerts(report_df)),
        lambda: run.write("files", report_df),
    )
    summary = IngestionSummary(*counts)
    run.commit(last_id=last_id, **asdict(summary))
    return summary


def _route_files(
    store: IngestionStore,
    run: Run,
    graded: ParsedLines,
    valid_df: DataFrame,
    invalid_df: DataFrame,
) -> None:
    """Write the good and bad folders. Unsplit files are copied verbatim, including blank lines."""
    other_files_df = graded.files.where(
        ~routing.is_compact() & ~routing.needs_verbatim_copy()
    )
    row_routed = graded.with_files(other_files_df)
    is_compact = F.col("is_compact")
    verbatim = graded.few(routing.needs_verbatim_copy())

    def write_route(route: str, df: DataFrame, count_col: str, folder: str) -> None:
        name_col = f"{route}_name"
        lines_df = (
            routing.compact_lines(graded.files, df.where(is_compact), name_col)
            .union(
                routing.row_lines(
                    row_routed.describe(df.where(~is_compact)), name_col, count_col
                )
            )
            .union(routing.verbatim_lines(verbatim, name_col))
        )
        write_files(lines_df, folder, run.path(f"{route}_outputs"))

    run_concurrently(
        store.spark,
        lambda: write_route("good", valid_df, "rows_valid", store.good_folder),
        lambda: write_route("bad", invalid_df, "rows_invalid", store.bad_folder),
    )


def ingest_folder(
    spark: SparkSession,
    raw_folder: str,
    output: str | IngestionStore,
    layout: Layout = USER,
    max_files: int | None = None,
    reports: str | None = None,
    archive: str | None = None,
) -> IngestionSummary | None:
    """Run `ingest` on a folder of CSV files, without opening previously ingested files.

    `max_files` limits the number of files per run; the rest stay pending. With `reports`, the
    report site in that folder is refreshed. With `archive`, a committed run's files are moved from
    the raw folder to `<archive>/<run number>`, after which their names can be reused.
    If a run is interrupted before these steps, the next run completes them.
    """
    store = _resolve_store(spark, output)

    def archive_ingested_files(runs: range) -> None:
        for run_no in runs:
            file_names_df = store.read_runs("files", "file_name string", [run_no])
            move_files(file_names_df, raw_folder, f"{archive}/{run_no:08d}")

    def refresh_reports(runs: range) -> None:
        is_new = F.col("run_no") >= runs.start
        publish_reports(
            store.table("files"), store.table("expectations"), reports, is_new
        )

    if archive:
        store.catch_up("archive", archive_ingested_files)
    files = read_csv_folder(
        spark, raw_folder, None if archive else store.taken(), max_files
    )
    summary = ingest(files, store, layout, all_new=bool(archive))
    if archive:
        store.catch_up("archive", archive_ingested_files)
    if reports:
        store.catch_up("reports", refresh_reports)
    return summary


def read_folder_rows(
    spark: SparkSession, raw_folder: str, layout: Layout = USER
) -> DataFrame:
    """Load a folder's readable CSV files into one DataFrame, without ingesting them."""
    return profiling.map_cells_to_columns(
        parse_lines(read_csv_folder(spark, raw_folder)), layout
    )


def publish_reports(
    graded_df: DataFrame,
    results_df: DataFrame,
    folder: str,
    is_new: Column | None = None,
) -> DataFrame:
    """Write a report page per file and an index starting at `index.html`; return the catalog.

    The inputs match the `files` and `expectations` tables of an `IngestionStore`. Existing pages
    are overwritten, the index last. Files for which `is_new` is false keep their pages.
    """
    catalog_df = report_pages.build_report_catalog(graded_df, results_df)
    to_render_df = catalog_df if is_new is None else catalog_df.where(is_new)
    write_files(report_pages.render_file_pages(to_render_df), folder, replace=True)
    write_files(report_pages.render_index_pages(catalog_df), folder, replace=True)
    return catalog_df


def upsert_file_states(
    log_df: DataFrame, graded_df: DataFrame, folder: str
) -> DataFrame:
    """Upsert graded files into a table with the current state of every file, and return it.

    A new table is seeded from the ingestion log. `action` records the last operation on each row:
    inserted, updated, or kept from the log.
    """

    def select_states(files_df: DataFrame, action: Column) -> DataFrame:
        count_cols = (
            F.col(name).cast("bigint") for name in ("rows_total", "rows_invalid")
        )
        return files_df.select(
            "file_name", *named(action=action), *count_cols, "criticality"
        )

    seed_df = select_states(statistics.get_latest_per_file(log_df), F.lit("kept"))
    table = KeyedTable(log_df.sparkSession, folder, ["file_name"], seed_df.schema)
    if table.is_new():
        table.upsert(seed_df)
    joined_df = graded_df.join(
        table.read().select("file_name", "action"), "file_name", "left"
    )
    table.upsert(
        select_states(
            joined_df, F.when(F.isnull("action"), "inserted").otherwise("updated")
        )
    )
    return table.read()
