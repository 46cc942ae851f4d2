"""DuckDB reference SQL for the `ordergate.plans.training` queries that involve no randomness."""

from ordergate.plans.shared_sql import (
    PRODUCT_BOUNDS,
    USER_BOUNDS,
    in_bounds,
    valid_labeled_rows,
)

_DATA_SETS = {"user_orders": USER_BOUNDS, "product_lines": PRODUCT_BOUNDS}

DATA_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{table}' AS data_set, count(*) AS rows_total,
        count(*) FILTER (sound AND labelled) AS rows_usable, count(*) FILTER (gap) AS null_feature,
        count(*) FILTER (NOT sound AND NOT gap) AS out_of_bounds,
        count(*) FILTER (sound AND NOT labelled) AS bad_label,
        count(*) FILTER (sound AND reordered = 1) AS positives,
        positives / nullif(rows_usable, 0) AS reorder_rate
    FROM (SELECT *, {in_bounds(bounds)} AS sound, coalesce(reordered IN (0, 1), false) AS labelled,
              {" OR ".join(f"coalesce(isnan({name}), true)" for name in bounds)} AS gap
          FROM {table})""" for table, bounds in _DATA_SETS.items())

SCALERS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS data_set, '{name}' AS feature, {position} AS position,
        count(*) AS rows_used, avg({name}) AS mean_value, stddev_pop({name}) AS std_value,
        if(count(DISTINCT {name}) = 1, 1, std_value) AS scale
    FROM {valid_labeled_rows(table, bounds)}"""
    for table, bounds in _DATA_SETS.items()
    for position, name in enumerate(bounds, start=1)
)

_STANDARD_SCORES = ", ".join(
    f"""({name} - avg({name}) OVER ())
        / if(min({name}) OVER () = max({name}) OVER (), 1, stddev_pop({name}) OVER ()) AS {alias}"""
    for name, alias in zip(USER_BOUNDS, ("z_dow", "z_hour", "z_days"), strict=True)
)

FEATURE_MATRIX = f"""
    SELECT row_no, {_STANDARD_SCORES}, reordered FROM {valid_labeled_rows("user_orders", USER_BOUNDS)}"""
