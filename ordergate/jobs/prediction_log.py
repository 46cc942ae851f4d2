"""Persistent prediction log, which scheduled scoring, requests and uploads can share."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import named
from ordergate.functions.times import timestamp_literal
from ordergate.layouts import LABEL, USER, Layout
from ordergate.model.forest import ReorderModel
from ordergate.session import run_concurrently
from ordergate.sources.store import Run, RunStore

# Lineage columns for a prediction; each job populates the ones that apply to it.
_ORIGIN_SCHEMA = """file_name string, good_name string, upload_id bigint, line_no bigint,
    request_id bigint, record_no int, batch_count int"""
_RESULT_SCHEMA = """prediction_result int, probability decimal(6,4), source string, model_version string,
    created_at timestamp"""
_JSON_INPUTS_SCHEMA = "user_id bigint, input_features string"


def _table_name(layout: Layout) -> str:
    return f"{layout.name}_predictions"


def _schema(layout: Layout) -> str:
    input_schema = _JSON_INPUTS_SCHEMA if layout == USER else layout.feature_schema
    return f"id bigint, {input_schema}, {_RESULT_SCHEMA}, {_ORIGIN_SCHEMA}"


@dataclass(frozen=True)
class ScoringSummary:
    scored: int
    will_reorder: int
    model_version: str


class PredictionLog(RunStore):
    """Prediction store. User-level features are stored as JSON, product-level ones as columns."""

    def predictions(self, layout: Layout = USER) -> DataFrame:
        return self.read(_table_name(layout), _schema(layout))

    def predictions_between(
        self,
        start: date | datetime | None,
        end: date | datetime | None,
        layout: Layout = USER,
    ) -> DataFrame:
        """Read predictions created in this time range, without listing or opening other runs."""
        return self.read_runs(
            _table_name(layout), _schema(layout), self.runs_between(start, end)
        )

    def answers(self, layout: Layout = USER) -> DataFrame:
        """Return predictions in response format: typed features, `reordered` and `probability`."""
        df = self.predictions(layout)
        if layout == USER:
            df = df.withColumn(
                "features", F.from_json("input_features", USER.feature_schema)
            )
            df = df.select("*", "features.*").drop("features")
        will_reorder = F.col("prediction_result") == 1
        probability = F.col("probability").cast("double")
        return df.withColumns({LABEL: will_reorder, "probability": probability})

    def commit(
        self,
        run: Run,
        scored_df: DataFrame,
        model: ReorderModel,
        origin: Sequence[str],
        *other_writes: Callable[[], object],
    ) -> ScoringSummary:
        """Log scored rows, which must have a `source` column, and commit the run atomically.

        `origin` lists the lineage columns. `other_writes` write the run's other outputs and are
        executed concurrently.
        """
        layout = model.layout
        input_cols = layout.feature_names
        if layout == USER:
            input_cols = [
                "user_id",
                F.to_json(F.struct(*input_cols)).alias("input_features"),
            ]
        predictions_df = scored_df.select(
            run.new_ids().alias("id"),
            *input_cols,
            *named(
                prediction_result=F.col(LABEL).cast("int"),
                probability=F.col("probability").cast("decimal(6,4)"),
                source=F.col("source"),
                model_version=F.lit(model.version),
                created_at=timestamp_literal(run.started_at),
            ),
            *origin,
        )
        table = _table_name(layout)

        def write_and_count() -> tuple[int, int, int | None]:
            run.write(table, predictions_df)
            reorder_count = F.count_if(F.col("prediction_result") == 1)
            return run.read(table).agg(F.count("*"), reorder_count, F.max("id")).first()

        (row_count, reorder_count, last_id), *_ = run_concurrently(
            self.spark, write_and_count, *other_writes
        )
        summary = ScoringSummary(row_count, reorder_count, model.version)
        run.commit(last_id=last_id, **asdict(summary))
        return summary
