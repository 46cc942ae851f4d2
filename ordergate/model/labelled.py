"""Validate labelled rows for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import any_of, first_matching_label, named
from ordergate.functions.numbers import without_nan
from ordergate.layouts import LABEL, Layout, require_columns


def has_label() -> Column:
    return F.col(LABEL).isin(0, 1)


def filter_usable_rows(data: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows with all features in bounds and a label of 0 or 1."""
    require_columns(data, [*layout.feature_names, LABEL])
    return data.where(layout.in_bounds() & has_label())


def summarize(data: DataFrame, layout: Layout) -> DataFrame:
    """Return one row with the usable row count, rejection counts by reason and the reorder rate."""
    require_columns(data, [*layout.feature_names, LABEL])
    rejection_rules = {
        "null_feature": any_of(
            without_nan(name).isNull() for name in layout.feature_names
        ),
        "out_of_bounds": ~layout.in_bounds(),
        "bad_label": ~has_label().eqNullSafe(True),
    }
    rejection_reason = F.col("fault")
    counts = named(
        rows_total=F.count("*"),
        rows_usable=F.count_if(rejection_reason.isNull()),
        **{name: F.count_if(rejection_reason == name) for name in rejection_rules},
        positives=F.count_if(rejection_reason.isNull() & (F.col(LABEL) == 1)),
    )
    return (
        data.withColumn("fault", first_matching_label(rejection_rules))
        .agg(*counts)
        .withColumn("reorder_rate", F.try_divide("positives", "rows_usable"))
    )
