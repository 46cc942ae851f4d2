"""DuckDB reference SQL for the expected results of `ordergate.plans.serving`."""

from ordergate.plans.shared_sql import (
    TRUNCATED_CELLS_CTE,
    FIELDS_CTE,
    PROBABILITY,
    PRODUCT_BOUNDS,
    REORDERED,
    USER_BOUNDS,
    USER_COLUMNS,
    absent_columns,
    as_json,
    is_whole,
    json_number,
    json_field,
    pivot_values,
    parse_csv_ctes,
    scored,
    text_lines_cte,
)


def _request_fields_sql(parent: str, field_names: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT request_id, record_no, '{name}' AS column_name, {json_field(parent, name)} AS sent
            FROM elements WHERE json_type({parent}) = 'OBJECT'"""
        for name in field_names
    )


def _requests(layout: str, list_key: str, fields_sql: str, columns: list[str]) -> str:
    return f"""WITH {FIELDS_CTE},
    lists AS (
        SELECT *, {as_json("body")} AS document, {json_field("document", list_key)} AS sent,
            if(json_type(sent) = 'ARRAY', json_extract(sent, '$[*]'), NULL) AS items
        FROM (SELECT request_id, body, count(*) AS deliveries FROM predict_requests GROUP BY ALL)),
    elements AS (
        SELECT *, {json_field("item", "features")} AS features
        FROM (SELECT request_id, generate_subscripts(items, 1)::INT AS record_no,
                  unnest(items) AS item FROM lists)),
    checked AS (
        SELECT *, {json_number("sent")} AS value, CASE
            WHEN column_name = 'source' THEN if(json_type(sent) <> 'VARCHAR', 'wrong_type', NULL)
            WHEN sent IS NULL THEN 'absent'
            WHEN layout IS NULL THEN if(json_type(sent) <> 'OBJECT', 'wrong_type', NULL)
            WHEN value IS NULL THEN 'wrong_type'
            WHEN whole AND NOT {is_whole("value")} THEN 'not_whole'
            WHEN value NOT BETWEEN low AND high THEN 'out_of_range' END AS error
        FROM ({fields_sql} UNION ALL SELECT request_id, record_no, 'record', item FROM elements)
        LEFT JOIN (FROM fields WHERE layout = '{layout}') USING (column_name)),
    errors AS (FROM checked WHERE error IS NOT NULL),
    records AS (
        SELECT request_id, record_no, {pivot_values(columns)},
            coalesce(max(sent ->> '$') FILTER (column_name = 'source'), 'webapp') AS source
        FROM checked ANTI JOIN errors USING (request_id) GROUP BY request_id, record_no)"""


_USER_FIELDS = f"""{_request_fields_sql("item", ["user_id", "source", "features"])}
    UNION ALL {_request_fields_sql("features", list(USER_BOUNDS))}"""
USER_REQUEST_CTES = _requests("user", "predictions", _USER_FIELDS, USER_COLUMNS)
_PRODUCT_COLUMNS = list(PRODUCT_BOUNDS)
_PRODUCT_REQUEST_CTES = _requests(
    "product",
    "features",
    _request_fields_sql("item", _PRODUCT_COLUMNS),
    _PRODUCT_COLUMNS,
)

REQUEST_VERDICTS = f"""{USER_REQUEST_CTES}
    SELECT request_id, deliveries,
        CASE WHEN document IS NULL THEN 'not_json' WHEN items IS NULL THEN 'no_list'
            WHEN len(items) = 0 THEN 'empty_list' WHEN invalid > 0 THEN 'invalid_record'
            ELSE 'accepted' END AS verdict,
        len(items)::INT AS records,
        if(items IS NULL, NULL, coalesce(invalid, 0))::INT AS invalid_records, first_invalid
    FROM lists LEFT JOIN (
        SELECT request_id, count(DISTINCT record_no) AS invalid, min(record_no) AS first_invalid
        FROM errors GROUP BY ALL) USING (request_id)"""

FIELD_ERRORS = f"""{USER_REQUEST_CTES}
    SELECT request_id, record_no, column_name AS field, error FROM errors"""

USER_PREDICTIONS = f"""{USER_REQUEST_CTES}, {scored("records", "v1.0", USER_BOUNDS)}
    SELECT * EXCLUDE (chance), {PROBABILITY}, {REORDERED}, 'v1.0' AS model_version,
        (count(*) OVER (PARTITION BY request_id))::INT AS batch_count
    FROM scored"""

PRODUCT_PREDICTIONS = f"""{_PRODUCT_REQUEST_CTES}, {scored("records", "1.0.0", PRODUCT_BOUNDS)}
    SELECT * EXCLUDE (chance, source), {PROBABILITY}, {REORDERED}, source, '1.0.0' AS model_version
    FROM scored"""

_UPLOAD_CTES = f"""WITH listing AS (FROM uploads),
    {text_lines_cte("upload_id")}, {parse_csv_ctes("upload_id")}, {TRUNCATED_CELLS_CTE},
    failing AS (
        SELECT upload_id, layout, count(DISTINCT line_no) AS failing_rows
        FROM cut_cells WHERE fault IS NOT NULL GROUP BY ALL)"""

UPLOAD_VERDICTS = f"""{_UPLOAD_CTES},
    layouts AS (
        SELECT *, 'user' AS layout, {absent_columns(USER_COLUMNS)} AS absent_columns FROM files
        UNION ALL SELECT *, 'product', {absent_columns(_PRODUCT_COLUMNS)} FROM files)
    SELECT upload_id, layout,
        CASE WHEN NOT readable THEN 'unreadable' WHEN len(absent_columns) > 0 THEN 'absent_columns'
            WHEN rows_total = 0 THEN 'no_rows' WHEN failing_rows > 0 THEN 'invalid_rows'
            ELSE 'accepted' END AS status,
        absent_columns, rows_total, coalesce(failing_rows, 0) AS rows_invalid
    FROM layouts LEFT JOIN failing USING (upload_id, layout)"""

UPLOAD_PREVIEWS = f"""{_UPLOAD_CTES}
    SELECT upload_id, (row_number() OVER (upload ORDER BY line_no))::INT AS position, line_no,
        header, row_cells AS cells, count(*) OVER upload AS rows_total
    FROM csv_rows WINDOW upload AS (PARTITION BY upload_id) QUALIFY position <= 5"""


def _scored_uploads_sql(
    layout: str, version: str, columns: list[str], bounds: dict
) -> str:
    return f"""{_UPLOAD_CTES},
    records AS (
        SELECT upload_id, line_no, {pivot_values(columns)}
        FROM cut_cells ANTI JOIN failing USING (upload_id, layout)
        WHERE layout = '{layout}' GROUP BY upload_id, line_no),
    {scored("records", version, bounds)}
    SELECT * EXCLUDE (chance), {REORDERED}, {PROBABILITY} FROM scored"""


SCORED_USER_UPLOADS = _scored_uploads_sql("user", "v1.0", USER_COLUMNS, USER_BOUNDS)
SCORED_PRODUCT_UPLOADS = _scored_uploads_sql(
    "product", "1.0.0", _PRODUCT_COLUMNS, PRODUCT_BOUNDS
)
