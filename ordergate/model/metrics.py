"""Exact classification metrics computed from aggregated label counts.

The `positives` and `negatives` columns count the rows of each label per group. Grouping by
feature values before scoring means that each distinct combination is scored only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.logic import named, coalesce_zero, make_struct, total, unpivot
from ordergate.layouts import LABEL
from ordergate.model.forest import ReorderModel, will_reorder
from ordergate.model.labelled import filter_usable_rows

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("Not Reordered", "Reordered")
CURVE_STEPS = 10_000

# Number of probability buckets for the two-level sort: within each bucket, then across buckets.
_BANDS = 4096


def count_labels(df: DataFrame, *keys: Column | str) -> DataFrame:
    label = F.col(LABEL)
    counts = named(positives=F.count_if(label == 1), negatives=F.count_if(label == 0))
    return df.groupBy(*keys).agg(*counts)


def scored_label_counts(df: DataFrame, model: ReorderModel) -> DataFrame:
    """Count labels per feature combination in the usable rows and add the model's `probability`."""
    counts_df = count_labels(
        filter_usable_rows(df, model.layout), *model.layout.feature_names
    )
    return counts_df.withColumn("probability", model.probability())


def _sum_label_counts(
    counts_df: DataFrame, keys: Sequence[Column | str], *extra_cols: str
) -> DataFrame:
    sums = (total(name).alias(name) for name in ("positives", "negatives", *extra_cols))
    return counts_df.groupBy(*keys).agg(*sums)


def quality(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute row count, reorder rate, mean probability, accuracy and ROC-AUC per group.

    ROC-AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counted as half. Cumulative sums count these pairs within and then across buckets.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    probability = F.col("probability")
    num_rows = positives + negatives

    def count_negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
        running_total = F.sum(negatives).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return (running_total - negatives).cast("double")

    metric_exprs = {
        "wins": positives
        * (count_negatives_below([*group_cols, "band"], "probability") + negatives / 2),
        "correct": F.when(will_reorder(probability), positives).otherwise(negatives),
        "probability_sum": probability * num_rows,
    }
    scores_df = (
        _sum_label_counts(counts_df, [*group_cols, probability])
        .withColumn("band", F.floor(probability * _BANDS))
        .withColumns(metric_exprs)
    )
    buckets_df = _sum_label_counts(
        scores_df, [*group_cols, "band"], *metric_exprs
    ).withColumn(
        "wins", F.col("wins") + positives * count_negatives_below(group_cols, "band")
    )
    return _sum_label_counts(buckets_df, group_cols, *metric_exprs).select(
        *group_cols,
        *named(
            rows_used=num_rows,
            correct=F.col("correct"),
            reorder_rate=F.try_divide(positives, num_rows),
            mean_probability=F.try_divide("probability_sum", num_rows),
            accuracy=F.try_divide("correct", num_rows),
            roc_auc=F.try_divide("wins", positives.cast("double") * negatives),
        ),
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    predicted = will_reorder(F.col("probability"))
    class_scores_df = counts_df.agg(
        _class_scores("negatives", ~predicted).alias("no"),
        _class_scores("positives", predicted).alias("yes"),
    )
    neg, pos = F.col("no"), F.col("yes")

    def average_scores(neg_weight: Column, pos_weight: Column) -> Column:
        total_weight = neg_weight + pos_weight
        scores = {
            name: coalesce_zero(
                F.try_divide(
                    neg[name] * neg_weight + pos[name] * pos_weight, total_weight
                )
            )
            for name in ("precision_score", "recall_score", "f1_score")
        }
        return make_struct(**scores, support=neg["support"] + pos["support"])

    report = {
        CLASS_NAMES[0]: neg,
        CLASS_NAMES[1]: pos,
        "macro avg": average_scores(F.lit(1), F.lit(1)),
        "weighted avg": average_scores(neg["support"], pos["support"]),
    }
    report_rows = unpivot(
        make_struct(class_name=F.lit(name), line=line) for name, line in report.items()
    )
    return class_scores_df.select(report_rows).select("class_name", "line.*")


def _class_scores(count_col: str, is_predicted: Column) -> Column:
    """Aggregate metrics for the class counted in `count_col`. Division by zero yields 0."""
    support = total(count_col)
    true_positives = total(F.when(is_predicted, F.col(count_col)))
    num_predicted = total(F.when(is_predicted, F.col("positives") + F.col("negatives")))
    return make_struct(
        precision_score=coalesce_zero(F.try_divide(true_positives, num_predicted)),
        recall_score=coalesce_zero(F.try_divide(true_positives, support)),
        f1_score=coalesce_zero(
            F.try_divide(2 * true_positives, num_predicted + support)
        ),
        support=support,
    )


def roc_curve(counts_df: DataFrame) -> DataFrame:
    """Compute true and false positives at each observed score, in steps of 1 / CURVE_STEPS.

    The unpartitioned window runs over thresholds, so it holds at most CURVE_STEPS + 1 rows.
    """
    threshold = (
        F.round(F.col("probability") * CURVE_STEPS).cast("int").alias("threshold")
    )
    cumulative_window = Window.orderBy(F.desc("threshold"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    return _sum_label_counts(counts_df, [threshold]).select(
        "threshold",
        *named(
            true_positives=tp,
            false_positives=fp,
            true_positive_rate=F.try_divide(tp, F.sum("positives").over(full_window)),
            false_positive_rate=F.try_divide(fp, F.sum("negatives").over(full_window)),
            precision_score=tp / (tp + fp),
        ),
    )


def compare_models(
    df: DataFrame, live: ReorderModel, candidate: ReorderModel
) -> DataFrame:
    """Summarize prediction agreement and probability differences between two models, per label."""
    live_prob = F.col("live")
    candidate_prob = F.col("candidate")
    num_orders = F.col("count")
    predictions = named(
        live_result=will_reorder(live_prob).cast("int"),
        candidate_result=will_reorder(candidate_prob).cast("int"),
    )
    prob_stats = {
        "live_mean": F.sum(live_prob * num_orders) / F.sum(num_orders),
        "candidate_mean": F.sum(candidate_prob * num_orders) / F.sum(num_orders),
        "largest_gap": F.max(F.abs(live_prob - candidate_prob)),
    }
    # The unpartitioned window is safe because it covers at most eight rows.
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy())
    return (
        filter_usable_rows(df, live.layout)
        .groupBy(LABEL, *live.layout.feature_names)
        .count()
        .withColumns({"live": live.probability(), "candidate": candidate.probability()})
        .groupBy(LABEL, *predictions)
        .agg(*named(orders=F.sum(num_orders), **prob_stats))
        .select(
            LABEL,
            "live_result",
            "candidate_result",
            "orders",
            share.alias("share"),
            *prob_stats,
        )
    )
