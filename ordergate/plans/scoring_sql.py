"""DuckDB reference SQL for the expected results of `ordergate.plans.scoring`."""

from ordergate.plans.shared_sql import (
    TRUNCATED_CELLS_CTE,
    DECISION_COUNTS,
    PROBABILITY,
    REORDERED,
    USER_BOUNDS,
    USER_COLUMNS,
    pivot_values,
    parse_csv_ctes,
    scored,
    text_lines_cte,
)

PENDING_CTES = rf"""WITH
    entries AS (
        SELECT regexp_replace(entry, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS file_name, entry_no
        FROM score_ledger WHERE file_name <> ''),
    folder AS (FROM good_files WHERE ends_with(file_name, '.csv')),
    listing AS (FROM folder ANTI JOIN entries USING (file_name)),
    {text_lines_cte("file_name")}, {parse_csv_ctes("file_name")}, {TRUNCATED_CELLS_CTE},
    taken AS (FROM files WHERE list_has_any(header, {list(USER_BOUNDS)})),
    judged AS (
        SELECT * REPLACE (
            if(column_name = 'user_id' AND NOT present, 0, value) AS value,
            if(column_name = 'user_id' AND NOT present, NULL, fault) AS fault)
        FROM cut_cells SEMI JOIN taken USING (file_name) WHERE layout = 'user'),
    records AS (
        SELECT file_name, line_no, {pivot_values(USER_COLUMNS)}
        FROM judged GROUP BY file_name, line_no HAVING count(fault) = 0)
"""
_SCORED_CTES = f"{PENDING_CTES}, {scored('records', 'v1.0', USER_BOUNDS)}"

NEW_PREDICTIONS = f"""{_SCORED_CTES}
    SELECT * EXCLUDE (chance), {PROBABILITY}, {REORDERED}, 'scheduled' AS source,
        'v1.0' AS model_version
    FROM scored"""

STORED_PER_FILE = f"""{_SCORED_CTES}
    SELECT file_name, {DECISION_COUNTS},
        (file_name IN (SELECT file_name FROM taken))::BIGINT AS ledger_entries
    FROM listing LEFT JOIN scored USING (file_name) GROUP BY file_name"""

QUEUE = f"""{PENDING_CTES}
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS queue_no,
        CASE WHEN NOT readable THEN 'unreadable'
            WHEN file_name NOT IN (SELECT file_name FROM taken) THEN 'no_features'
            WHEN rows_total = 0 THEN 'no_rows' ELSE 'ready' END AS status, rows_total
    FROM files"""

REQUESTS_PER_FILE = f"""{PENDING_CTES}
    SELECT file_name, count(*)::INT AS records, list(struct_pack(
        user_id, features := struct_pack({", ".join(USER_BOUNDS)}), source := 'scheduled')
        ORDER BY line_no) AS predictions
    FROM records GROUP BY file_name"""

REJECTS = f"""{PENDING_CTES}
    SELECT file_name, line_no, column_name, fault, cell_text FROM judged WHERE fault IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY file_name, line_no)"""

UPDATED_LEDGER = f"""{PENDING_CTES}
    SELECT file_name, false AS added, min(entry_no) AS first_entry_no FROM entries GROUP BY 1
    UNION ALL SELECT file_name, true, NULL FROM taken"""

LEDGER_AUDIT = f"""{PENDING_CTES}
    SELECT file_name,
        CASE WHEN count(entry_no) = 0 THEN 'pending' WHEN arrived_at IS NULL THEN 'gone'
            ELSE 'scored' END AS state,
        count(entry_no) AS entries, arrived_at,
        if(state = 'pending', floor((epoch(DATE '2025-04-01') - epoch(arrived_at)) / 3600),
            NULL)::BIGINT AS waiting_hours
    FROM folder FULL JOIN entries USING (file_name) GROUP BY file_name, arrived_at"""
