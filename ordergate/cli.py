"""Run the jobs from a shell. A data set is CSV, unless its path ends in `.parquet`."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from ordergate.functions.draws import DEFAULT_SEED
from ordergate.jobs import datasets, history, ingestion, scoring, serving, training
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.layouts import LAYOUTS, USER, Layout
from ordergate.operators import uploads
from ordergate.operators.chunking import ROWS_PER_FILE
from ordergate.operators.csv_tables import build_typed_table
from ordergate.operators.file_errors import CORRUPT_FILE_FRACTION
from ordergate.operators.history import DEFAULT_LIMIT, Search, compute_dashboard_metrics
from ordergate.session import build_session
from ordergate.sources.csv_folder import read_csv_folder
from ordergate.sources.models import load_model
from ordergate.sources.text_files import export_csv
from ordergate.streaming import arrivals


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_dataset(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    if _is_parquet(path):
        return spark.read.parquet(path)
    return build_typed_table(read_csv_folder(spark, path), layout)


def ingest(spark: SparkSession, args: Namespace) -> object:
    """Validate the new files of a raw folder, route their rows, and refresh the reports."""
    job = (spark, args.input, args.output, LAYOUTS[args.layout])
    reports = None if args.no_reports else f"{args.output}/reports"
    options = {"max_files": args.max_files, "reports": reports, "archive": args.archive}
    if args.watch:
        return arrivals.ingest_folder(*job, **options).awaitTermination()
    return ingestion.ingest_folder(*job, **options)


def report(spark: SparkSession, args: Namespace) -> object:
    """Publish HTML reports on everything in an ingestion folder."""
    store = ingestion.IngestionStore(spark, args.input)
    ingestion.publish_reports(
        store.table("files"), store.table("expectations"), args.output
    )
    return f"{args.output}/index.html"


def score(spark: SparkSession, args: Namespace) -> object:
    """Score the files of a good folder that the ledger does not list."""
    model = load_model(spark, args.model, args.version, USER)
    job = (spark, args.input, args.ledger, model, args.output)
    if args.watch:
        return arrivals.score_folder(*job, strict=args.strict).awaitTermination()
    return scoring.score_folder(*job, strict=args.strict)


def serve(spark: SparkSession, args: Namespace) -> object:
    """Answer a Parquet table of prediction calls."""
    model = load_model(spark, args.model, args.version)
    return serving.serve_requests(spark.read.parquet(args.input), model, args.output)


def score_uploads(spark: SparkSession, args: Namespace) -> object:
    """Score a Parquet table of uploaded files, and export each with its predictions."""
    model = load_model(spark, args.model, args.version)
    return serving.score_uploads(spark.read.parquet(args.input), model, args.output)


def score_table(spark: SparkSession, args: Namespace) -> object:
    """Export a whole data set as CSV with its predictions, without logging them."""
    model = load_model(spark, args.model, args.version)
    if _is_parquet(args.input):
        rows = scoring.export_scored(
            spark.read.parquet(args.input), model, args.output
        ).count()
    else:
        rows = scoring.export_scored_files(
            read_csv_folder(spark, args.input), model, args.output
        )
    return f"{rows} rows"


def query(spark: SparkSession, args: Namespace) -> object:
    """Run a ready-made query over a folder of tables, and write its result as Parquet."""
    args.name(spark, args.input).write.parquet(args.output)
    return args.output


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"ordergate.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"there is no query {name}") from error


def _search_predictions(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Search]:
    wanted = Search(args.user, args.start, args.end, args.source, args.limit)
    if args.whole_end_day:
        wanted = wanted.through_end_day()
    return (
        PredictionLog(spark, args.input).predictions_between(wanted.start, wanted.end),
        wanted,
    )


def search(spark: SparkSession, args: Namespace) -> object:
    """Export the newest matching predictions of a log as CSV."""
    return f"{history.export_search(*_search_predictions(spark, args), args.output).count()} predictions"


def summarize(spark: SparkSession, args: Namespace) -> object:
    """Export the counts and daily reorder rate of a search's predictions as CSV."""
    export_csv(
        compute_dashboard_metrics(*_search_predictions(spark, args)).orderBy("period"),
        args.output,
    )
    return args.output


def train(spark: SparkSession, args: Namespace) -> object:
    """Train, evaluate and save a reorder model."""
    recipe = (
        training.USER_TRAINING_CONFIG
        if LAYOUTS[args.layout] == USER
        else training.PRODUCT_TRAINING_CONFIG
    )
    outcome = training.train(
        _read_dataset(spark, args.input, recipe.layout), args.output, recipe
    )
    return json.dumps({**outcome.report, "model": outcome.model_path}, indent=2)


def split(spark: SparkSession, args: Namespace) -> object:
    """Cut a CSV file into chunks, or into an exact number of files."""
    files = read_csv_folder(spark, args.input)
    stem = PurePosixPath(args.input).stem
    return (
        f"{datasets.split_csv(files, args.output, args.size, args.files, stem)} files"
    )


def corrupt(spark: SparkSession, args: Namespace) -> object:
    """Write one new CSV file: a copy of a user-level data set, damaged cell by cell."""
    damage = (args.output, args.probability, args.seed)
    if _is_parquet(args.input):
        datasets.write_corrupted_dataset(
            spark.read.parquet(args.input), USER.row_id, *damage
        )
    else:
        datasets.write_corrupted_csv_copy(read_csv_folder(spark, args.input), *damage)
    return args.output


def corrupt_files(spark: SparkSession, args: Namespace) -> object:
    """Copy a folder of product-level files, giving a share of them one error each."""
    damage = (args.output, args.share, args.seed)
    if _is_parquet(args.input):
        _, files, damaged = datasets.write_files_with_errors(
            spark.read.parquet(args.input), *damage
        )
    else:
        _, files, damaged = datasets.inject_csv_file_errors(
            read_csv_folder(spark, args.input), *damage
        )
    return f"{damaged} of {files} files damaged"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordergate", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        job: Callable[[SparkSession, Namespace], object], **options: dict
    ) -> None:
        added = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        added.set_defaults(job=job)
        added.add_argument("input")
        added.add_argument("output")
        for name, settings in options.items():
            added.add_argument(f"--{name.replace('_', '-')}", **settings)

    layout = {"choices": LAYOUTS, "default": USER.name}
    watch = {
        "action": "store_true",
        "help": "keep running, and take files as they arrive",
    }
    seed = {"type": int, "default": DEFAULT_SEED}
    moment = {
        "type": datetime.fromisoformat,
        "help": "in UTC; a date means its midnight",
    }
    saved_model = {
        "model": {"required": True, "help": "the path of a saved model"},
        "version": {"help": "which model, if the path holds several"},
    }
    filters = {
        "user": {"type": int},
        "start": moment,
        "end": moment,
        "whole_end_day": {
            "action": "store_true",
            "help": "include all of the end's day",
        },
        "source": {"default": "all"},
        "limit": {"type": int, "default": DEFAULT_LIMIT},
    }
    max_files = {"type": int, "help": "take at most this many files per run"}
    strict = {
        "action": "store_true",
        "help": "fail the run if any row cannot be scored",
    }
    upkeep = {
        "archive": {
            "help": "move each file to this folder once its results are stored"
        },
        "no_reports": {
            "action": "store_true",
            "help": "leave <output>/reports as it is",
        },
    }
    command(ingest, layout=layout, watch=watch, max_files=max_files, **upkeep)
    command(report)
    command(score, ledger={"required": True}, watch=watch, strict=strict, **saved_model)
    command(serve, **saved_model)
    command(score_uploads, **saved_model)
    command(score_table, **saved_model)
    command(
        query,
        name={"type": _ready_made, "required": True, "help": "as module.function"},
    )
    command(search, **filters)
    command(summarize, **filters)
    command(train, layout=layout)
    command(split, size={"type": int, "default": ROWS_PER_FILE}, files={"type": int})
    command(corrupt, probability={"type": float, "required": True}, seed=seed)
    command(
        corrupt_files,
        share={"type": float, "default": CORRUPT_FILE_FRACTION},
        seed=seed,
    )
    template = commands.add_parser(
        "template", help="Print a CSV file for senders to fill in."
    )
    template.add_argument("--layout", **layout)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "template":
        print(uploads.template(LAYOUTS[args.layout]), end="")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordergate").setLevel(logging.INFO)
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    print("Nothing to do" if result is None else result)
