"""DuckDB reference SQL for the deterministic results of `ordergate.plans.datasets`."""

from ordergate.plans.shared_sql import (
    PRODUCT_BOUNDS,
    USER_BOUNDS,
    USER_COLUMNS,
    grade,
    in_bounds,
)

_USER_DATA_COLUMNS = ", ".join([*USER_COLUMNS, "reordered"])
_PRODUCT_DATA_COLUMNS = ", ".join([*PRODUCT_BOUNDS, "reordered"])
_NUMBERED_CTE = """WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place FROM user_orders)"""

CHUNKS = f"""{_NUMBERED_CTE}
    SELECT row_no, printf('chunk_%04d.csv', place // 1000 + 1) AS file_name,
        (place % 1000 + 1)::INT AS position, {_USER_DATA_COLUMNS}
    FROM numbered"""

TEN_ROW_FILES = f"""{_NUMBERED_CTE}
    SELECT printf('user_orders_part%d.csv', slot // 10 + 1) AS file_name,
        (slot % 10 + 1)::INT AS position, (slot // size + 1)::INT AS pass_no, row_no, {_USER_DATA_COLUMNS}
    FROM (SELECT range AS slot, (SELECT nullif(count(*), 0) FROM numbered) AS size
          FROM range(12000))
    JOIN numbered ON place = slot % size"""

CHUNK_GRADES = f"""{_NUMBERED_CTE},
    flagged AS (
        SELECT *, user_id IS NULL OR NOT {in_bounds(USER_BOUNDS)}
            OR row_number() OVER (PARTITION BY place // 10, {_USER_DATA_COLUMNS} ORDER BY place) > 1 AS is_bad
        FROM numbered)
    SELECT printf('chunk_%04d.csv', place // 10 + 1) AS file_name, min(row_no) AS first_row_no,
        count(*) AS rows_total, count(*) FILTER (is_bad) AS rows_invalid, {grade()} AS criticality
    FROM flagged GROUP BY file_name"""

# Each error type adds and invalidates a known number of rows, whichever row is corrupted.
DETECTION_RATES = f"""WITH
    clean AS (
        SELECT file_name, count(*) AS size
        FROM (SELECT DISTINCT file_name, {_PRODUCT_DATA_COLUMNS} FROM product_lines
              WHERE {in_bounds(PRODUCT_BOUNDS)})
        GROUP BY ALL),
    damaged AS (
        SELECT error_type, size + (error_type = 'duplicate')::INT AS rows_total,
            CASE error_type WHEN 'schema_add' THEN 0 WHEN 'schema_drop' THEN size ELSE 1 END
                AS rows_invalid,
            {grade()} AS criticality
        FROM clean, unnest(['null', 'range', 'category', 'type', 'outlier', 'duplicate',
                            'schema_add', 'schema_drop']) AS kinds(error_type))
    SELECT error_type, criticality, count(*) AS files, sum(rows_total)::BIGINT AS rows_total,
        sum(rows_invalid)::BIGINT AS rows_invalid
    FROM damaged GROUP BY ALL"""

_FAILURE_EXPRS = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN 'not_null:{name}'
        WHEN {name} NOT BETWEEN {low} AND {high} THEN 'between:{name}' END"""
    for name, (low, high) in PRODUCT_BOUNDS.items()
)

PRODUCT_FILE_CHECKS = f"""WITH
    flagged AS (
        SELECT file_name, list_distinct([{_FAILURE_EXPRS}, if(
            row_number() OVER (PARTITION BY file_name, {_PRODUCT_DATA_COLUMNS} ORDER BY line_id) > 1,
            'unique_rows', NULL)]) AS failures
        FROM (SELECT * REPLACE (nullif(days_since_prior_order, 'NaN') AS days_since_prior_order)
              FROM product_lines))
    SELECT file_name, count(*) AS total_rows, count(*) FILTER (len(failures) = 0) AS valid_rows,
        total_rows - valid_rows AS invalid_rows, invalid_rows = 0 AS passed,
        nullif(array_to_string(list_sort(list_distinct(flatten(list(failures)))), ','), '')
            AS failed_expectations
    FROM flagged GROUP BY file_name"""
