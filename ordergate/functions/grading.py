"""File severity grading based on the percentage of rows that fail validation.

The expressions read the `rows_invalid` and `rows_total` columns.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordergate.functions.logic import first_matching_label, coalesce_zero
from ordergate.functions.numbers import integer_divide

# Grades in descending severity, their thresholds as percentages of invalid rows, and the
# grades that trigger an alert.
GRADES = ("High", "Medium", "Low", "None")
HIGH_THRESHOLD = 50
MEDIUM_THRESHOLD = 10
ALERT_GRADES = ("High", "Medium")


@cache
def invalid_pct() -> Column:
    return _invalid_rate(100.0)


def _invalid_rate(scale: float) -> Column:
    return coalesce_zero(F.try_divide(F.col("rows_invalid") * scale, "rows_total"))


def criticality(has_missing_column: Column | bool = False) -> Column:
    pct = invalid_pct()
    grade_conditions = {
        "High": (pct > HIGH_THRESHOLD) | has_missing_column,
        "Medium": pct >= MEDIUM_THRESHOLD,
        "Low": pct > 0,
    }
    return first_matching_label(grade_conditions, otherwise="None")


def needs_alert(grade: Column) -> Column:
    return grade.isin(*ALERT_GRADES)


@cache
def issues_text() -> Column:
    """Such as `3/10 rows (30.0%) failed validation`.

    The share is rounded in tenths of a percent, where a half is exact and goes to the even digit.
    """
    per_mille = F.rint(_invalid_rate(1000.0)).cast("bigint")
    return F.format_string(
        "%d/%d rows (%d.%d%%) failed validation",
        "rows_invalid",
        "rows_total",
        integer_divide(per_mille, 10),
        per_mille % 10,
    )
