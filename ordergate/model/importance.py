"""Permutation feature importance: the drop in ROC-AUC when a feature's values are permuted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.draws import DEFAULT_SEED, draw
from ordergate.functions.logic import named, coalesce_zero, make_struct, unpivot
from ordergate.layouts import LABEL
from ordergate.model import metrics
from ordergate.model.forest import ReorderModel
from ordergate.model.labelled import filter_usable_rows
from ordergate.operators.frames import num_cpu_bound_partitions
from ordergate.operators.ordering import rank_rows

_NO_FEATURE = ""


def permutation_importance(
    df: DataFrame, model: ReorderModel, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `rows_used`, `roc_auc`, `shuffled_roc_auc` and `importance` (AUC drop) per feature.

    Each feature is permuted by ordering the usable rows by id hash and circularly shifting its
    values by one row. The metrics are null unless both classes are present.
    """
    layout = model.layout
    features = layout.feature_names
    sort_key = draw(seed, "shuffle", layout.row_id).alias("lot")
    ranked_df, num_rows = rank_rows(
        filter_usable_rows(df, layout).select(sort_key, LABEL, *features), ["lot"]
    )
    next_position = F.col("position") % max(num_rows, 1) + 1
    shifted_df = ranked_df.select(
        *named(position=next_position, neighbour=F.struct(*features))
    )

    def permute_feature(feature: str) -> Column:
        values = {
            name: F.col(f"neighbour.{name}" if name == feature else name)
            for name in features
        }
        return make_struct(feature=F.lit(feature), **values)

    variants = unpivot(map(permute_feature, [_NO_FEATURE, *features]))
    permuted_df = ranked_df.join(shifted_df, "position").select(LABEL, variants)
    counts_df = metrics.count_labels(permuted_df, "feature", *features).repartition(
        num_cpu_bound_partitions(df), *features
    )
    metrics_df = metrics.quality(
        counts_df.withColumn("probability", model.probability()), ["feature"]
    )

    def get_roc_auc(feature: str) -> Column:
        return F.max(F.when(F.col("feature") == feature, F.col("roc_auc")))

    results = (
        make_struct(
            feature=F.lit(name),
            rows_used=coalesce_zero(F.max("rows_used")),
            roc_auc=get_roc_auc(_NO_FEATURE),
            shuffled_roc_auc=get_roc_auc(name),
            importance=get_roc_auc(_NO_FEATURE) - get_roc_auc(name),
        )
        for name in features
    )
    return metrics_df.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
