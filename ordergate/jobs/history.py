"""Jobs that derive exports and tables from the prediction log without modifying it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.model.forest import ReorderModel
from ordergate.operators import history, logged_features
from ordergate.session import freeze
from ordergate.sources.paths import escape_glob
from ordergate.sources.store import KeyedTable
from ordergate.sources.text_files import export_csv


def export_search(
    log_df: DataFrame, filters: history.Search, output_dir: str
) -> DataFrame:
    """Write matching rows, newest first, to a single CSV file in a new directory and return them."""
    matches_df = freeze(history.search_predictions(log_df, filters))
    export_csv(
        matches_df.coalesce(1).sortWithinPartitions("position").drop("position"),
        output_dir,
    )
    return matches_df


def write_partitioned_by_day(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the flattened log to a new directory, with one partition per day and one for null dates.

    The rebalance hint gives low-volume days a single file and splits skewed days across tasks.
    """
    flat_df = logged_features.flatten(log_df)
    flat_df.hint("rebalance", "created_date").write.partitionBy("created_date").parquet(
        str(output_dir)
    )
    return log_df.sparkSession.read.schema(flat_df.schema).parquet(
        escape_glob(output_dir)
    )


def rescore(log_df: DataFrame, model: ReorderModel, output_dir: str) -> DataFrame:
    """Upsert scores into a table keyed by id and model version, and return this version's rows."""
    scores_df = logged_features.rescore(log_df, model).withColumn(
        "model_version", F.lit(model.version)
    )
    table = KeyedTable(
        log_df.sparkSession, output_dir, ["id", "model_version"], scores_df.schema
    )
    table.upsert(scores_df)
    return table.read().where(F.col("model_version") == model.version)
