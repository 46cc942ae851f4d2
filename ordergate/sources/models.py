"""Model persistence: one Parquet row per model, holding its version, features, scaler and trees."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.layouts import Layout
from ordergate.model.forest import ReorderModel
from ordergate.model.scaler import Scaler
from ordergate.sources.paths import StoragePath, escape_glob

LIVE_VERSION = "v1.0"
CANDIDATE_VERSION = "v1.1"
PRODUCT_VERSION = "1.0.0"

_MODEL_SCHEMA = """
    model_version string, features array<string>, means array<double>, scales array<double>,
    trees array<array<struct<
        feature: int, threshold: double, low_child: int, high_child: int, positive_share: double
    >>>
"""


class ModelError(ValueError):
    """A saved model is missing, malformed, or trained on different features."""


def list_model_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        version for (version,) in _read(spark, path).select("model_version").collect()
    )


def load_model(
    spark: SparkSession,
    path: str,
    version: str | None = None,
    layout: Layout | None = None,
) -> ReorderModel:
    """Load and validate a model. `version` may be omitted if the path holds only one."""
    models = _read(spark, path)
    if version is not None:
        models = models.where(F.col("model_version") == version)
    matches = models.toArrow()
    if matches.num_rows != 1:
        expected = "one model" if version is None else f"one model {version}"
        raise ModelError(f"Expected {expected} at {path}, but found {matches.num_rows}")
    row = {
        name: column[0] for name, column in zip(matches.column_names, matches.columns)
    }
    version = row["model_version"].as_py()
    try:
        if not all(value.is_valid for value in row.values()):
            raise ValueError("a part is null")
        scaler = Scaler(
            *(tuple(row[name].as_py()) for name in ("features", "means", "scales"))
        )
        model = ReorderModel(version, scaler, row["trees"].values)
    except ValueError as exc:
        raise ModelError(f"Model {version} at {path} is malformed: {exc}") from exc
    if layout not in (None, model.layout):
        raise ModelError(
            f"Model {version} at {path} does not take the {layout.name} features"
        )
    return model


def model_to_dataframe(spark: SparkSession, model: ReorderModel) -> DataFrame:
    """Serialize a model to the single-row format that `load_model` reads."""
    row = {
        "model_version": [model.version],
        "features": [model.scaler.features],
        "means": pa.array([model.scaler.means], pa.list_(pa.float64())),
        "scales": pa.array([model.scaler.scales], pa.list_(pa.float64())),
        "trees": pa.ListArray.from_arrays([0, len(model.nodes)], model.nodes),
    }
    return spark.createDataFrame(pa.table(row))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a standalone scaler from its saved feature statistics."""
    return Scaler.from_statistics(spark.read.parquet(escape_glob(path)).collect())


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not StoragePath(spark, path).exists():
        raise ModelError(f"There is no model at {path}")
    return spark.read.schema(_MODEL_SCHEMA).parquet(escape_glob(path))
