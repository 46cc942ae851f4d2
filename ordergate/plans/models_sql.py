"""DuckDB reference SQL for the results of `ordergate.plans.models`."""

from ordergate.plans.shared_sql import (
    PROBABILITY,
    PRODUCT_BOUNDS,
    USER_BOUNDS,
    in_bounds,
    scored,
    valid_labeled_rows,
)

_VALID_ORDERS = valid_labeled_rows("user_orders", USER_BOUNDS)
_VALID_PRODUCT_LINES = valid_labeled_rows("product_lines", PRODUCT_BOUNDS)
_LIVE_SCORES_CTE = scored(_VALID_ORDERS, "v1.0", USER_BOUNDS, into="live")
_CANDIDATE_SCORES_CTE = scored(_VALID_ORDERS, "v1.1", USER_BOUNDS, into="candidate")
_PRODUCT_SCORES_CTE = scored(
    _VALID_PRODUCT_LINES, "1.0.0", PRODUCT_BOUNDS, into="product"
)


def _quality_metrics_sql(relation: str, group_by: str) -> str:
    """Build SQL for per-group metrics, deriving ROC-AUC from the average ranks of positive rows."""
    return f"""
    SELECT {group_by}, count(*) AS rows_used, sum(reordered) AS positives,
        count(*) FILTER ((chance >= 0.5) = (reordered = 1)) AS correct,
        avg(reordered) AS reorder_rate, avg(chance) AS mean_probability,
        correct / rows_used AS accuracy,
        (sum(reordered * mean_rank) - positives * (positives + 1) / 2)
            / nullif(positives * (rows_used - positives), 0) AS roc_auc
    FROM (SELECT *, (rank() OVER by_chance + count(*) OVER by_chance) / 2 AS mean_rank FROM {relation}
          WINDOW by_chance AS (PARTITION BY {group_by} ORDER BY chance))
    GROUP BY {group_by}"""


SCORED_LINES = f"""WITH valid AS (FROM product_lines WHERE {in_bounds(PRODUCT_BOUNDS)}),
    {scored("valid", "1.0.0", PRODUCT_BOUNDS)}
    SELECT line_id, file_name, {PROBABILITY}, chance >= 0.5 AS predicted
    FROM product_lines LEFT JOIN scored USING (line_id, file_name)"""

MODEL_QUALITY = f"""WITH {_LIVE_SCORES_CTE}, {_CANDIDATE_SCORES_CTE}, {_PRODUCT_SCORES_CTE},
    every_model AS (
        SELECT 'v1.0' AS model_version, reordered, chance FROM live
        UNION ALL SELECT 'v1.1', reordered, chance FROM candidate
        UNION ALL SELECT '1.0.0', reordered, chance FROM product)
    SELECT model_version, if(len(features) = 3, 'user_orders', 'product_lines') AS data_set,
        coalesce(rows_used, 0) AS rows_used, coalesce(correct, 0) AS correct,
        round(accuracy, 4) AS accuracy, round(roc_auc, 4) AS roc_auc
    FROM saved_models
    LEFT JOIN ({_quality_metrics_sql("every_model", "model_version")}) USING (model_version)"""

CLASS_REPORT = f"""WITH {_PRODUCT_SCORES_CTE},
    classes AS (
        SELECT class_name,
            coalesce(avg((reordered = label)::INT) FILTER ((chance >= 0.5)::INT = label), 0)
                AS precision_score,
            coalesce(avg(((chance >= 0.5)::INT = label)::INT) FILTER (reordered = label), 0)
                AS recall_score,
            coalesce(2 * precision_score * recall_score
                / nullif(precision_score + recall_score, 0), 0) AS f1_score,
            count(*) FILTER (reordered = label) AS support
        FROM (VALUES ('Not Reordered', 0), ('Reordered', 1)) AS labels(class_name, label)
        LEFT JOIN product ON true GROUP BY class_name)
    FROM classes
    UNION ALL SELECT 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg',
        sum(COLUMNS('_score') * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM classes"""

ROC_CURVE = f"""WITH {_LIVE_SCORES_CTE}
    SELECT DISTINCT round(10000 * chance)::INT AS threshold,
        (sum(reordered) OVER above)::BIGINT AS true_positives,
        (sum(1 - reordered) OVER above)::BIGINT AS false_positives,
        true_positives / nullif(sum(reordered) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - reordered) OVER (), 0) AS false_positive_rate,
        true_positives / (true_positives + false_positives) AS precision_score
    FROM live WINDOW above AS (ORDER BY round(10000 * chance) DESC)"""

MODEL_COMPARISON = f"""WITH {_LIVE_SCORES_CTE}, {_CANDIDATE_SCORES_CTE}
    SELECT reordered, (live.chance >= 0.5)::INT AS live_result,
        (candidate.chance >= 0.5)::INT AS candidate_result, count(*) AS orders,
        count(*) / (SELECT count(*) FROM live) AS share, avg(live.chance) AS live_mean,
        avg(candidate.chance) AS candidate_mean,
        max(abs(live.chance - candidate.chance)) AS largest_gap
    FROM live JOIN candidate USING (row_no, reordered) GROUP BY 1, 2, 3"""

QUALITY_BY_AISLE = f"""WITH {_PRODUCT_SCORES_CTE},
    twice AS (FROM product UNION ALL SELECT * REPLACE (0 AS aisle_id) FROM product)
    SELECT * EXCLUDE (positives, correct) FROM ({_quality_metrics_sql("twice", "department_id, aisle_id")})"""
