"""DuckDB reference SQL for the expected final results of `ordergate.plans.streams`."""

from ordergate.plans.history_sql import LOG_CTES
from ordergate.plans.ingestion_sql import RAW_CTES
from ordergate.plans.scoring_sql import PENDING_CTES
from ordergate.plans.serving_sql import USER_REQUEST_CTES
from ordergate.plans.shared_sql import (
    TRUNCATED_CELLS_CTE,
    DECISION_COUNTS,
    PROBABILITY,
    REORDERED,
    USER_BOUNDS,
    USER_COLUMNS,
    grade,
    pivot_values,
    scored,
)

INGESTED_FILES = f"""{RAW_CTES}
    SELECT file_name, rows_total, criticality, rows_valid AS good_rows, rows_invalid AS bad_rows,
        (criticality IN ('Medium', 'High'))::BIGINT AS alerts
    FROM graded"""

SCORED_RAW_ROWS = f"""{RAW_CTES}, {TRUNCATED_CELLS_CTE},
    records AS (
        SELECT file_name, line_no, {pivot_values(USER_COLUMNS)}
        FROM cut_cells SEMI JOIN good USING (file_name, line_no)
        WHERE layout = 'user' GROUP BY file_name, line_no HAVING count(fault) = 0),
    {scored("records", "v1.0", USER_BOUNDS)}
    SELECT file_name, line_no, good_name, user_id, {PROBABILITY}, {REORDERED}
    FROM scored JOIN graded USING (file_name)"""

SCORES_ACROSS_MODEL_SWAP = f"""{PENDING_CTES},
    early AS (FROM listing WHERE timezone('UTC', arrived_at) < DATE '2025-03-15'),
    {scored("(FROM records SEMI JOIN early USING (file_name))", "v1.0", USER_BOUNDS, "live")},
    {scored("(FROM records ANTI JOIN early USING (file_name))", "v1.1", USER_BOUNDS, "candidate")}
    SELECT file_name, model_version, {DECISION_COUNTS}, avg(round(chance, 4)) AS mean_probability
    FROM (SELECT *, 'v1.0' AS model_version FROM live UNION ALL SELECT *, 'v1.1' FROM candidate)
    GROUP BY ALL"""

ANSWERED_REQUESTS = f"""{USER_REQUEST_CTES}, {scored("records", "v1.0", USER_BOUNDS)}
    SELECT request_id, count(chance) > 0 AS accepted, {DECISION_COUNTS},
        if(accepted, 'v1.0', NULL) AS model_version
    FROM lists LEFT JOIN scored USING (request_id) GROUP BY request_id"""

DAILY_RATE_BY_SOURCE = f"""{LOG_CTES}
    SELECT created_date, source, count(*) AS total, sum(prediction_result)::BIGINT AS will_reorder,
        will_reorder / total AS reorder_rate, max(created_at) AS last_created_at
    FROM timed GROUP BY created_date, source"""

LATEST_PREDICTIONS = """
    SELECT user_id, * EXCLUDE (user_id), count(*) OVER own AS predictions
    FROM predictions WINDOW own AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (own ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""

QUALITY_WINDOWS = f"""
    SELECT *, {grade()} AS criticality, criticality IN ('Medium', 'High') AS alert
    FROM (SELECT to_timestamp((floor(epoch(ingested_at) / 900) - back) * 900) AS window_start,
              count(*) AS runs, coalesce(sum(rows_total), 0)::BIGINT AS rows_total,
              coalesce(sum(rows_invalid), 0)::BIGINT AS rows_invalid
          FROM ingestion_stats, range(4) AS steps(back)
          WHERE ingested_at IS NOT NULL GROUP BY window_start)"""
