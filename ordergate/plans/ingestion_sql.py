"""DuckDB reference SQL for the results of `ordergate.plans.ingestion`."""

from ordergate.plans.shared_sql import (
    USER_COLUMNS,
    absent_columns,
    as_json,
    cut,
    grade,
    is_whole,
    json_field,
    number,
    parse_csv_ctes,
)

_DATA_COLUMNS = [*USER_COLUMNS, "reordered"]

RAW_CTES = f"""WITH
    listing AS (FROM raw_files WHERE ends_with(file_name, '.csv')),
    lines AS (FROM raw_lines SEMI JOIN listing USING (file_name)),
    {parse_csv_ctes("file_name")},
    positions AS (
        SELECT *, {number("cell_text")} AS amount,
            count(cell_text) OVER in_column = count(amount) OVER in_column AS is_numeric
        FROM (SELECT file_name, line_no, generate_subscripts(row_cells, 1) AS position,
                  unnest(row_cells) AS cell_text FROM csv_rows)
        WINDOW in_column AS (PARTITION BY file_name, position)),
    copies AS (
        SELECT file_name, line_no, min(line_no) OVER equal AS first_line_no,
            row_number() OVER (equal ORDER BY line_no) AS occurrence,
            count(*) OVER equal AS group_size
        FROM (SELECT file_name, line_no,
                  list(if(is_numeric, if(amount = 0, '0', amount::VARCHAR), cell_text)
                       ORDER BY position) AS compared
              FROM positions GROUP BY ALL)
        WINDOW equal AS (PARTITION BY file_name, compared)),
    checked AS (
        SELECT *, CASE WHEN NOT present THEN 'absent' WHEN cell_text IS NULL THEN 'missing'
            WHEN column_name = 'user_id' THEN NULL WHEN amount IS NULL THEN 'not_number'
            WHEN amount NOT BETWEEN low AND high THEN 'out_of_range' END AS fault
        FROM cells WHERE layout = 'user'),
    faults AS (
        SELECT file_name, line_no, place, column_name, fault FROM checked WHERE fault IS NOT NULL
        UNION ALL
        SELECT file_name, line_no, 99, 'row', 'duplicate' FROM copies WHERE occurrence > 1),
    good AS (FROM csv_rows ANTI JOIN faults USING (file_name, line_no)),
    graded AS (
        SELECT file_name, rows_total, coalesce(valid, 0) AS rows_valid,
            rows_total - rows_valid AS rows_invalid,
            NOT coalesce(list_has_all(header, {USER_COLUMNS}), false) AS missing_column,
            {grade("missing_column")} AS criticality,
            CASE WHEN rows_valid = 0 THEN NULL WHEN rows_invalid = 0 THEN file_name
                ELSE 'good_' || file_name END AS good_name,
            CASE WHEN rows_valid = 0 THEN file_name WHEN rows_invalid = 0 THEN NULL
                ELSE 'bad_' || file_name END AS bad_name
        FROM files LEFT JOIN (SELECT file_name, count(*) AS valid FROM good GROUP BY ALL)
            USING (file_name))
"""


def _cell(name: str) -> str:
    return f"row_cells[list_position(header, '{name}')]"


FILE_GRADES = f"{RAW_CTES} FROM graded"

RAW_ROWS = f"""{RAW_CTES}
    SELECT file_name, line_no, {", ".join(f"{_cell(name)} AS {name}" for name in _DATA_COLUMNS)},
        list_filter(row_cells, lambda c, i:
            NOT (header[i] IN {_DATA_COLUMNS} AND list_position(header, header[i]) = i)) AS other_cells
    FROM csv_rows"""

FILE_STATUSES = f"""{RAW_CTES}
    SELECT file_name, coalesce(status, 'ignored') AS status, problem_line_no,
        coalesce(rows_total, 0) AS rows_total, {absent_columns(USER_COLUMNS)} AS absent_columns
    FROM raw_files LEFT JOIN files USING (file_name)"""

COLUMN_TYPES = rf"""{RAW_CTES}
    SELECT file_name, position::INT AS position, column_name,
        count(line_no) - count(cell_text) AS missing_cells,
        count(cell_text) - count(amount) AS text_cells,
        CASE WHEN count(line_no) = 0 OR text_cells > 0 THEN 'string'
            WHEN missing_cells = 0
                AND bool_and(regexp_full_match(cell_text, '[ \t]*[+-]?[0-9]+[ \t]*')) THEN 'integer'
            ELSE 'double' END AS inferred_type
    FROM (SELECT file_name, generate_subscripts(header, 1) AS position,
              unnest(header) AS column_name FROM files)
    LEFT JOIN positions USING (file_name, position)
    GROUP BY file_name, position, column_name"""

ROW_VERDICTS = f"""{RAW_CTES}
    SELECT file_name, line_no, reasons IS NOT NULL AS is_bad, coalesce(reasons, []) AS reasons
    FROM csv_rows LEFT JOIN (
        SELECT file_name, line_no, list(column_name || ':' || fault ORDER BY place) AS reasons
        FROM faults GROUP BY ALL) USING (file_name, line_no)"""

EXPECTATION_RESULTS = f"""{RAW_CTES},
    counts AS (
        SELECT file_name, column_name, list_contains(header, column_name) AS there,
            count(line_no) AS size, count(cell_text) AS given,
            count(*) FILTER (fault IN ('not_number', 'out_of_range')) AS wrong
        FROM (SELECT file_name, header, unnest({USER_COLUMNS}) AS column_name
              FROM files WHERE readable)
        LEFT JOIN checked USING (file_name, column_name) GROUP BY ALL)
    SELECT file_name, expectation, column_name,
        if(there, CASE expectation WHEN 'not_null' THEN size WHEN 'between' THEN given END, NULL)
            AS evaluated,
        if(there, CASE expectation WHEN 'not_null' THEN size - given WHEN 'between' THEN wrong END,
            NULL) AS unexpected,
        100 * unexpected / nullif(evaluated, 0) AS unexpected_pct,
        there AND coalesce(unexpected, 0) = 0 AS success
    FROM counts, (VALUES ('exists'), ('not_null'), ('between')) AS kinds(expectation)
    WHERE expectation = 'exists' OR column_name <> 'user_id'"""

UNEXPECTED_VALUES = f"""{RAW_CTES}
    SELECT column_name, cell_text, fault, count(*) AS occurrences,
        count(DISTINCT file_name) AS files, min(file_name) AS first_file,
        first(line_no ORDER BY file_name, line_no) AS first_line_no
    FROM checked WHERE fault IN ('not_number', 'out_of_range') GROUP BY ALL"""

DUPLICATE_ROWS = f"{RAW_CTES} FROM copies WHERE occurrence > 1"

GOOD_ROWS = f"""{RAW_CTES}
    SELECT file_name, line_no, good_name,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
        {_cell("user_id")} AS user_id,
        {", ".join(f"{number(_cell(name))} AS {name}" for name in USER_COLUMNS[1:])},
        {_cell("reordered")} AS reordered
    FROM good JOIN graded USING (file_name)"""

QUARANTINED_LINES = f"""{RAW_CTES}
    SELECT file_name, line_no, bad_name, 'bad_row' AS cause, line_text
    FROM lines SEMI JOIN faults USING (file_name, line_no) JOIN graded USING (file_name)
    UNION ALL
    SELECT file_name, coalesce(line_no, 0), file_name, if(readable, 'no_rows', 'unreadable'),
        line_text
    FROM files LEFT JOIN lines USING (file_name) WHERE rows_total = 0"""

ALERTS = f"""{RAW_CTES},
    shares AS (
        SELECT *, greatest(rows_total, 1) AS size, 1000 * rows_invalid // size AS lower,
            2 * (1000 * rows_invalid % size) AS rest,
            lower + (rest > size OR rest = size AND lower % 2 = 1)::INT AS tenths
        FROM graded)
    SELECT file_name, criticality, missing_column, rows_invalid, rows_total,
        100 * rows_invalid / size AS invalid_pct,
        printf('%d/%d rows (%d.%d%%) failed validation',
            rows_invalid, rows_total, tenths // 10, tenths % 10) AS issues
    FROM shares WHERE criticality IN ('Medium', 'High')"""

_SUMMARIES_CTE = f"""summaries AS (
    SELECT *, {as_json("error_summary")} AS summary, {json_field("summary", "criticality")} AS sent,
        if(json_type(sent) = 'VARCHAR', sent ->> '$', NULL) AS criticality,
        {json_field("summary", "missing_column")}::VARCHAR = 'true' AS missing_column
    FROM ingestion_stats)"""

FILE_STATES = f"""{RAW_CTES}, {_SUMMARIES_CTE},
    target AS (
        FROM summaries WHERE file_name IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY ingested_at DESC NULLS LAST, id DESC) = 1)
    SELECT file_name, if(file_name IN (SELECT file_name FROM target), 'updated', 'inserted')
        AS action, rows_total, rows_invalid, criticality FROM graded
    UNION ALL
    SELECT file_name, 'kept', rows_total, rows_invalid, criticality
    FROM target ANTI JOIN graded USING (file_name)"""

DAILY_QUALITY = f"""WITH {_SUMMARIES_CTE}
    SELECT timezone('UTC', ingested_at)::DATE AS ingested_date, count(*) AS runs,
        count(DISTINCT file_name) AS files, coalesce(sum(rows_total), 0)::BIGINT AS rows_total,
        coalesce(sum(rows_invalid), 0)::BIGINT AS rows_invalid,
        coalesce(100 * sum(rows_invalid) / nullif(sum(rows_total), 0), 0) AS invalid_pct,
        count(*) FILTER (criticality = 'High') AS high_runs,
        count(*) FILTER (criticality = 'Medium') AS medium_runs,
        count(*) FILTER (criticality = 'Low') AS low_runs,
        count(*) FILTER (criticality = 'None') AS clean_runs,
        runs - high_runs - medium_runs - low_runs - clean_runs AS ungraded_runs,
        count(*) FILTER (missing_column) AS missing_column_runs
    FROM summaries WHERE ingested_at IS NOT NULL GROUP BY ingested_date"""

DAILY_FAULTS = f"""{RAW_CTES},
    dated AS (
        SELECT file_name, timezone('UTC', arrived_at)::DATE AS arrived_date,
            sum(rows_total) OVER (PARTITION BY arrived_date) AS day_rows
        FROM files)
    SELECT arrived_date, column_name, fault, count(*) AS faulty_rows,
        count(DISTINCT file_name) AS files, count(*) / max(day_rows) AS share
    FROM faults JOIN dated USING (file_name) GROUP BY ALL"""

HEADER_VARIANTS = f"""{RAW_CTES}
    SELECT * EXCLUDE (readable), {absent_columns(USER_COLUMNS)} AS absent_columns,
        list_filter(header, lambda c, i: c NOT IN {_DATA_COLUMNS} OR list_position(header, c) < i)
            AS unexpected_columns
    FROM (SELECT min(file_name) AS first_file, header, count(*) AS files,
              sum(rows_total)::BIGINT AS rows_total, min(arrived_at) AS first_seen,
              max(arrived_at) AS last_seen, readable
          FROM files WHERE readable GROUP BY ALL)"""

DUPLICATE_FILES = f"""{RAW_CTES}
    SELECT file_name, first(file_name) OVER alike AS original_name, rows_total,
        (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER alike)) // 1000000 AS seconds_later
    FROM files JOIN (
        SELECT file_name, list(row_cells ORDER BY line_no) AS content FROM csv_rows GROUP BY ALL)
        USING (file_name)
    WINDOW alike AS (PARTITION BY header, content ORDER BY arrived_at, file_name)
    QUALIFY original_name <> file_name"""

REJECTED_OR_TRUNCATED_CELLS = f"""{RAW_CTES}
    SELECT file_name, line_no, column_name,
        if({cut("amount")} IS NULL, 'refused', 'cut') AS problem,
        cell_text, ({cut("amount")})::BIGINT AS scored_as
    FROM checked SEMI JOIN good USING (file_name, line_no)
    WHERE whole AND NOT {is_whole("amount")}"""
