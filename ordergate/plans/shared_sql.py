"""Shared fragments of the DuckDB reference SQL that tests compare the Spark queries against.

The SQL implements the rules as directly as possible and shares no code or constants with the
Spark jobs, so a bug in either implementation shows up as a mismatch.
"""

from __future__ import annotations

USER_BOUNDS = {
    "order_dow": (0, 6),
    "order_hour_of_day": (0, 23),
    "days_since_prior": (0, 30),
}
PRODUCT_BOUNDS = {
    "order_dow": (0, 6),
    "order_hour_of_day": (0, 23),
    "days_since_prior_order": (0, 30),
    "add_to_cart_order": (1, 100),
    "department_id": (1, 21),
    "aisle_id": (1, 134),
}
USER_COLUMNS = ["user_id", *USER_BOUNDS]

# Cell values that are parsed as null.
_NULL_TOKENS = """'', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_NUMBER_PATTERN = (
    r"(?i)[ \t]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)[ \t]*"
)
_QUOTED_CELL_PATTERN = '"(?:[^"]|"")*"'
_CELL_PATTERN = f'(?:{_QUOTED_CELL_PATTERN}|(?:[^",][^,]*)?)'


def number(text: str) -> str:
    value = f"TRY_CAST(trim({text}, ' ' || chr(9)) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN {value} END"


def cut(value: str) -> str:
    return f"CASE WHEN abs({value}) < 2 ** 53 THEN trunc({value}) END"


def is_whole(value: str) -> str:
    return f"coalesce({cut(value)} = {value}, false)"


def in_bounds(bounds: dict[str, tuple[int, int]]) -> str:
    condition = " AND ".join(
        f"{name} BETWEEN {low} AND {high}" for name, (low, high) in bounds.items()
    )
    return f"coalesce({condition}, false)"


def valid_labeled_rows(table: str, bounds: dict[str, tuple[int, int]]) -> str:
    return f"(FROM {table} WHERE {in_bounds(bounds)} AND reordered IN (0, 1))"


def grade(has_missing_column: str = "false") -> str:
    return f"""CASE
        WHEN {has_missing_column} THEN 'High'
        WHEN rows_total = 0 THEN 'None'
        WHEN 100 * rows_invalid / rows_total > 50 THEN 'High'
        WHEN 100 * rows_invalid / rows_total >= 10 THEN 'Medium'
        WHEN rows_invalid / rows_total > 0 THEN 'Low'
        ELSE 'None' END"""


def as_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_field(value: str, key: str) -> str:
    """Build SQL to extract a key's last value as JSON; DuckDB paths return the first duplicate."""
    keys = f"json_keys({value})"
    last_index = f"len({keys}) + 1 - list_position(list_reverse({keys}), '{key}')"
    return f"json_extract({value}, '$.*')[{last_index}]"


def json_number(value: str) -> str:
    return number(f"({value} ->> '$')")


def _field_rows(layout: str, bounds: dict) -> list[str]:
    return [
        f"('{layout}', '{name}', {index}, '{low}'::DOUBLE, '{high}'::DOUBLE, {'days' not in name})"
        for index, (name, (low, high)) in enumerate(bounds.items())
    ]


_FIELD_ROWS = [
    *_field_rows("user", {"user_id": ("-inf", "inf"), **USER_BOUNDS}),
    *_field_rows("product", PRODUCT_BOUNDS),
]
FIELDS_CTE = f"""fields(layout, column_name, place, low, high, whole) AS (
    VALUES {", ".join(_FIELD_ROWS)})"""


def text_lines_cte(key: str) -> str:
    """Build the `lines` CTE, which splits `listing.csv_text` into one row per line."""
    return f"""lines AS (
        SELECT {key}, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line_text
        FROM (SELECT {key}, string_split(csv_text, chr(10)) AS texts FROM listing))"""


def parse_csv_ctes(key: str) -> str:
    """Build the `files`, `csv_rows` and required-column `cells` CTEs from `listing` and `lines`."""
    return rf"""
    {FIELDS_CTE},
    filled AS (
        SELECT {key}, line_no,
            CASE WHEN regexp_full_match(content, '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*') THEN list_transform(
                regexp_extract_all(content || ',', '({_QUOTED_CELL_PATTERN}|[^,]*),', 1),
                lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)) END AS texts
        FROM (SELECT *, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS content FROM lines)
        WHERE NOT regexp_full_match(content, '[ \t]*')),
    headers AS (
        SELECT {key}, line_no AS header_line_no, texts AS header FROM filled
        QUALIFY line_no = min(line_no) OVER (PARTITION BY {key})),
    shapes AS (
        SELECT {key}, header, header_line_no, count(*) - 1 AS size,
            min(line_no) FILTER (texts IS NULL) AS misquoted,
            min(line_no) FILTER (len(texts) > len(header)) AS too_long
        FROM filled JOIN headers USING ({key}) GROUP BY ALL),
    files AS (
        SELECT listing.*, header_line_no, coalesce(misquoted, too_long) AS problem_line_no,
            CASE WHEN size IS NULL THEN 'empty' WHEN misquoted IS NOT NULL THEN 'broken_quotes'
                WHEN too_long IS NOT NULL THEN 'long_row' WHEN size = 0 THEN 'header_only'
                ELSE 'readable' END AS status,
            status IN ('header_only', 'readable') AS readable,
            if(readable, shapes.header, NULL) AS header, if(readable, size, 0) AS rows_total
        FROM listing LEFT JOIN shapes USING ({key})),
    csv_rows AS (
        SELECT {key}, line_no, header, list_transform(list_resize(texts, len(header)),
            lambda c: if(c IN ({_NULL_TOKENS}), NULL, c)) AS row_cells
        FROM filled JOIN files USING ({key}) WHERE readable AND line_no > header_line_no),
    cells AS (
        SELECT {key}, line_no, fields.*, list_contains(header, column_name) AS present,
            row_cells[list_position(header, column_name)] AS cell_text,
            {number("cell_text")} AS amount
        FROM csv_rows, fields)"""


def absent_columns(required: list[str]) -> str:
    return f"if(readable, list_filter({required}, lambda c: NOT list_contains(header, c)), NULL)"


# Extend `cells` with the values and validation errors used for scoring.
TRUNCATED_CELLS_CTE = f"""cut_cells AS (
    SELECT *, if(whole, {cut("amount")}, amount) AS value,
        CASE WHEN NOT present THEN 'absent' WHEN cell_text IS NULL THEN 'missing'
            WHEN value IS NULL THEN 'not_number'
            WHEN value NOT BETWEEN low AND high THEN 'out_of_range' END AS fault
    FROM cells)"""


def pivot_values(columns: list[str]) -> str:
    """Build aggregate expressions that pivot (`column_name`, `value`) rows into typed columns."""
    types = {
        "user_id": "BIGINT",
        "days_since_prior": "DOUBLE",
        "days_since_prior_order": "DOUBLE",
    }
    return ", ".join(
        f"""TRY_CAST(max(value) FILTER (column_name = '{name}') AS {types.get(name, "INT")})
            AS {name}"""
        for name in columns
    )


def scored(source: str, version: str, bounds: dict, into: str = "scored") -> str:
    """Build CTE `into`, adding a saved model's unrounded probability to `source` as `chance`."""
    features = f"[{', '.join(bounds)}]::DOUBLE[]"
    return f"""{into} AS (
        WITH RECURSIVE model AS (FROM saved_models WHERE model_version = '{version}'),
        nodes AS (
            SELECT tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node
            FROM (SELECT generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
                  FROM model)),
        walk AS (
            SELECT inputs, tree_no, node
            FROM (SELECT DISTINCT {features} AS inputs FROM {source}), nodes WHERE node_no = 0
            UNION ALL
            SELECT inputs, step.tree_no, nodes.node
            FROM (SELECT inputs, tree_no, node.feature + 1 AS f, if(
                      (inputs[f] - means[f]) / scales[f] <= node.threshold,
                      node.low_child, node.high_child) AS node_no
                  FROM walk, model) AS step
            JOIN nodes USING (tree_no, node_no)),
        chances AS (
            SELECT inputs, list_avg(list(node.positive_share ORDER BY tree_no)) AS chance
            FROM walk WHERE node.positive_share IS NOT NULL GROUP BY inputs)
        SELECT given.*, chance FROM {source} AS given JOIN chances ON inputs = {features})"""


PROBABILITY = "round(chance, 4) AS probability"
REORDERED = "chance >= 0.5 AS reordered"
DECISION_COUNTS = (
    "count(chance) AS predictions, count(*) FILTER (chance >= 0.5) AS will_reorder"
)
