"""DuckDB reference SQL for the results of `ordergate.plans.history`."""

from ordergate.plans.shared_sql import (
    FIELDS_CTE,
    USER_BOUNDS,
    as_json,
    in_bounds,
    json_number,
    json_field,
    scored,
)

LOG_CTES = """WITH
    log AS (SELECT *, timezone('UTC', created_at)::DATE AS created_date FROM predictions),
    timed AS (FROM log WHERE created_at IS NOT NULL)"""

_FEATURE_COLUMNS = ", ".join(USER_BOUNDS)
_DECODED_CTES = f"""{LOG_CTES},
    sent AS (
        SELECT *, {", ".join(f"{json_field('document', name)} AS sent_{name}" for name in USER_BOUNDS)}
        FROM (SELECT *, {as_json("input_features")} AS document FROM log)),
    decoded AS (
        SELECT *, {", ".join(f"{json_number(f'sent_{name}')} AS {name}" for name in USER_BOUNDS)}
        FROM sent)"""

_DECISION_AGGREGATES = """sum(prediction_result)::BIGINT AS will_reorder,
    total - will_reorder AS wont_reorder, will_reorder / total AS reorder_rate"""

LATE_MARCH_SEARCH = """
    SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS position, *
    FROM predictions
    WHERE source = 'scheduled'
        AND timezone('UTC', created_at) BETWEEN DATE '2025-03-10' AND DATE '2025-03-31'
    QUALIFY position <= 500"""

DASHBOARD = f"""{LOG_CTES}
    SELECT coalesce(created_date::VARCHAR, 'total') AS period, count(*) AS total, {_DECISION_AGGREGATES}
    FROM (FROM timed
          WHERE timezone('UTC', created_at) BETWEEN DATE '2025-03-24' AND DATE '2025-03-31'
          ORDER BY created_at DESC, id DESC LIMIT 500)
    GROUP BY ROLLUP (created_date) HAVING count(*) > 0"""

KPIS = f"""
    SELECT ['by_version', 'by_source', NULL, 'total'][grouping(source, model_version) + 1]
            AS breakdown,
        coalesce(source, '*') AS source, coalesce(model_version, '*') AS model_version,
        count(*) AS total, count(DISTINCT user_id) AS users, {_DECISION_AGGREGATES},
        avg(probability) AS mean_probability
    FROM predictions GROUP BY ROLLUP (source, model_version) HAVING count(*) > 0"""

DAILY_RATE = f"""{LOG_CTES}
    SELECT *, will_reorder / total AS reorder_rate, (sum(total) OVER week)::BIGINT AS week_total,
        sum(will_reorder) OVER week / sum(total) OVER week AS week_rate
    FROM (SELECT created_date, count(*) AS total, sum(prediction_result)::BIGINT AS will_reorder
          FROM timed GROUP BY ALL)
    WINDOW week AS (ORDER BY created_date RANGE INTERVAL 7 DAYS PRECEDING)"""

RECENT_PER_USER = f"""{LOG_CTES}
    SELECT id, user_id,
        (row_number() OVER (own ORDER BY created_at DESC, id DESC))::INT AS position,
        count(*) OVER own AS user_total, prediction_result, probability, source, created_at
    FROM timed WINDOW own AS (PARTITION BY user_id) QUALIFY position <= 500"""

_SAME_CALL_WINDOW = """WINDOW same AS (
    PARTITION BY user_id, input_features, prediction_result, probability, source, model_version
    ORDER BY created_at, id)"""

RETRIES = f"""{LOG_CTES},
    gaps AS (
        SELECT *, lag(id) OVER same AS previous_id,
            (epoch_us(created_at) - lag(epoch_us(created_at)) OVER same) / 1e6 AS gap_seconds
        FROM timed {_SAME_CALL_WINDOW}),
    chains AS (
        SELECT *, last_value(if(gap_seconds <= 180, NULL, id) IGNORE NULLS) OVER same AS original_id
        FROM gaps {_SAME_CALL_WINDOW})
    SELECT id, user_id, previous_id, original_id,
        row_number() OVER (PARTITION BY original_id ORDER BY created_at, id) AS retry_no,
        gap_seconds
    FROM chains WHERE gap_seconds <= 180"""

FLAT_LOG = f"""{_DECODED_CTES}
    SELECT id, user_id, {_FEATURE_COLUMNS},
        CASE order_dow WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
            WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' END AS weekday_name,
        if(prediction_result = 1, 'Will Reorder', 'Won''t Reorder') AS verdict,
        probability, source, model_version, created_date
    FROM decoded"""

RESCORED_LOG = f"""{_DECODED_CTES},
    valid AS (
        SELECT id, {_FEATURE_COLUMNS} FROM decoded WHERE {in_bounds(USER_BOUNDS)}
            AND order_dow = floor(order_dow) AND order_hour_of_day = floor(order_hour_of_day)),
    {scored("valid", "v1.1", USER_BOUNDS)}
    SELECT id, prediction_result AS old_result, probability AS old_probability,
        (chance >= 0.5)::INT AS new_result, round(chance, 4) AS new_probability,
        new_result <> old_result AS changed
    FROM predictions LEFT JOIN scored USING (id)"""

LOG_FAULTS = f"""{_DECODED_CTES}
    FROM (SELECT id, user_id, source, model_version, created_at, list_filter([
        if({in_bounds(USER_BOUNDS)} AND order_dow = floor(order_dow)
            AND order_hour_of_day = floor(order_hour_of_day), NULL, 'features'),
        if(probability < 0 OR probability > 1, 'probability', NULL),
        if(prediction_result NOT IN (0, 1) OR prediction_result = 1 AND probability < 0.5
            OR prediction_result = 0 AND probability > 0.5, 'decision', NULL),
        if(source IN ('webapp', 'scheduled'), NULL, 'source'),
        if(model_version IN (SELECT model_version FROM saved_models), NULL, 'version'),
        if(created_at IS NULL, 'time', NULL)], lambda fault: fault IS NOT NULL) AS faults
    FROM decoded) WHERE len(faults) > 0"""

RATES_BY_HOUR_OF_WEEK = f"""{_DECODED_CTES},
    observed AS (
        SELECT order_dow AS dow, order_hour_of_day AS hour, count(*) AS size, avg(reordered) AS rate
        FROM user_orders WHERE reordered IN (0, 1) GROUP BY ALL),
    predicted AS (
        SELECT order_dow AS dow, order_hour_of_day AS hour, count(*) AS size,
            avg(prediction_result) AS rate
        FROM decoded GROUP BY ALL)
    SELECT dow::INT AS order_dow, hour::INT AS order_hour_of_day,
        coalesce(observed.size, 0) AS orders, observed.rate AS observed_rate,
        coalesce(predicted.size, 0) AS predictions, predicted.rate AS predicted_rate
    FROM (FROM range(7) AS days(dow), range(24) AS hours(hour))
    LEFT JOIN observed USING (dow, hour) LEFT JOIN predicted USING (dow, hour)"""

FEATURE_DRIFT = f"""{_DECODED_CTES}, {FIELDS_CTE},
    fitted AS (
        SELECT unnest(features) AS feature, unnest(means) AS mean, unnest(scales) AS scale
        FROM saved_models WHERE model_version = 'v1.0')
    SELECT date_trunc('week', created_date)::DATE AS week_start, feature, count(*) AS value_count,
        avg(value) AS mean_value, stddev_pop(value) AS std_value,
        (mean_value - mean) / scale AS shift, std_value / scale AS spread_ratio
    FROM (SELECT created_date, unnest({list(USER_BOUNDS)}) AS feature,
              unnest([{_FEATURE_COLUMNS}]) AS value
          FROM decoded WHERE created_at IS NOT NULL)
    JOIN fitted USING (feature) JOIN fields ON layout = 'user' AND column_name = feature
    WHERE value BETWEEN low AND high GROUP BY week_start, feature, mean, scale"""
