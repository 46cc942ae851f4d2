"""Reports based on the JSON features stored in the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.json_values import as_number, with_parsed_json
from ordergate.functions.logic import all_of, named, make_struct, unpivot
from ordergate.functions.numbers import is_whole
from ordergate.functions.times import week_start, utc_date
from ordergate.layouts import LABEL, ORDER_DOW, ORDER_HOUR, USER, Field
from ordergate.model.forest import DECISION_THRESHOLD, ReorderModel
from ordergate.model.labelled import has_label
from ordergate.model.scaler import Scaler
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.records import SCHEDULED, WEBAPP

# Display labels for weekdays 0 to 6 and the two decisions.
WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
WILL_REORDER = "Will Reorder"
WONT_REORDER = "Won't Reorder"

_CANONICAL_FIELD_PATTERNS = [
    rf'"{name}": ?((?:0|[1-9][0-9]*)(?:\.[0-9]+)?)' for name in USER.feature_names
]
_CANONICAL_FEATURES_PATTERN = rf"\A\{{{', ?'.join(_CANONICAL_FIELD_PATTERNS)}\}}\z"


def with_features(log: DataFrame) -> DataFrame:
    """Add a column per user feature from the `input_features` JSON, null if non-numeric.

    Nearly all payloads use the canonical format written by scoring, which a regex parses three
    times as fast as the JSON parser. All other payloads fall back to the JSON parser.
    """
    raw_json = F.col("input_features")
    regex_values = F.col("usual")
    captured_groups = F.split(
        F.regexp_replace(raw_json, _CANONICAL_FEATURES_PATTERN, "$1,$2,$3"), ","
    )
    matched = log.withColumn(
        "usual", F.when(raw_json.rlike(_CANONICAL_FEATURES_PATTERN), captured_groups)
    )
    with_fallback = matched.withColumn(
        "unusual", F.when(regex_values.isNull(), raw_json)
    )
    feature_columns = {
        name: F.coalesce(
            F.get(regex_values, index).try_cast("double"),
            as_number(F.col("sent")[name]),
        )
        for index, name in enumerate(USER.feature_names)
    }
    parsed = with_parsed_json(with_fallback, "unusual", "sent", USER.feature_names)
    return parsed.select(*log.columns, *named(**feature_columns))


def _is_valid(field: Field) -> Column:
    value = F.col(field.name)
    return field.within(value) & is_whole(value) if field.whole else field.within(value)


def flatten(log: DataFrame) -> DataFrame:
    """Flatten the log to one column per feature and add human-readable labels."""
    weekday = F.get(F.lit(WEEKDAYS), F.col(ORDER_DOW.name).try_cast("int"))
    labels = named(
        weekday_name=F.when(_is_valid(ORDER_DOW), weekday),
        verdict=F.when(F.col("prediction_result") == 1, WILL_REORDER).otherwise(
            WONT_REORDER
        ),
    )
    return with_features(log).select(
        "id",
        "user_id",
        *USER.feature_names,
        *labels,
        "probability",
        "source",
        "model_version",
        utc_date("created_at").alias("created_date"),
    )


def rescore(log: DataFrame, model: ReorderModel) -> DataFrame:
    """Compare each logged decision with the model's, which is null for invalid features."""
    has_valid_features = all_of(map(_is_valid, USER.features))
    old_result = F.col("prediction_result")
    new_result = F.col("decision").cast("int")
    logged = with_features(log).withColumnRenamed("probability", "old_probability")
    return model.predict(logged, "decision", only=has_valid_features).select(
        "id",
        old_result.alias("old_result"),
        "old_probability",
        *named(
            new_result=new_result,
            new_probability=F.col("probability"),
            changed=new_result != old_result,
        ),
    )


def audit_log(log: DataFrame, known_versions: Sequence[str]) -> DataFrame:
    """Return log rows that violate a service rule, listing every failed rule in `faults`."""
    result = F.col("prediction_result")
    probability = F.col("probability")
    # The decision is made before rounding, so either result is valid exactly at the threshold.
    allows_positive = probability >= DECISION_THRESHOLD
    allows_negative = probability <= DECISION_THRESHOLD
    rules = {
        "features": all_of(map(_is_valid, USER.features)),
        "probability": probability.between(0, 1),
        "decision": ((result == 1) & allows_positive)
        | ((result == 0) & allows_negative),
        "source": F.col("source").isin(WEBAPP, SCHEDULED),
        "version": F.col("model_version").isin(list(known_versions)),
        "time": F.isnotnull("created_at"),
    }
    violations = (
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    output_columns = ["id", "user_id", "source", "model_version", "created_at"]
    validated = with_features(log).select(
        *output_columns, F.concat_ws(",", *violations).alias("faults")
    )
    return filter_without_pushdown(validated, F.col("faults") != "").withColumn(
        "faults", F.split("faults", ",")
    )


def compute_feature_drift(log: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure each feature's weekly drift from the data the scaler was fitted on."""
    baseline_stats = dict(zip(scaler.features, zip(scaler.means, scaler.scales)))
    feature_structs = (
        make_struct(
            feature=F.lit(field.name),
            value=F.when(field.within(F.col(field.name)), F.col(field.name)),
            mean=F.lit(baseline_stats[field.name][0]),
            scale=F.lit(baseline_stats[field.name][1]),
        )
        for field in USER.features
    )
    mean = F.avg("value")
    stddev = F.stddev_pop("value")
    scale = F.first("scale")
    return (
        with_features(log.where(F.isnotnull("created_at")))
        .select(
            week_start(utc_date("created_at")).alias("week_start"),
            unpivot(feature_structs),
        )
        .where(F.isnotnull("value"))
        .groupBy("week_start", "feature")
        .agg(
            *named(
                value_count=F.count("*"),
                mean_value=mean,
                std_value=stddev,
                shift=(mean - F.first("mean")) / scale,
                spread_ratio=stddev / scale,
            )
        )
    )


def rates_by_hour_of_week(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the observed and predicted reorder rates for every hour of the week."""
    slot_columns = [
        F.col(field.name).cast("int").alias(field.name)
        for field in (ORDER_DOW, ORDER_HOUR)
    ]
    is_valid_slot = _is_valid(ORDER_DOW) & _is_valid(ORDER_HOUR)
    observed = orders.where(is_valid_slot & has_label()).select(*slot_columns, LABEL)
    predicted = filter_without_pushdown(with_features(log), is_valid_slot).select(
        *slot_columns, "prediction_result"
    )
    all_slots = orders.sparkSession.range(0, len(WEEKDAYS), numPartitions=1).select(
        F.col("id").cast("int").alias(ORDER_DOW.name),
        F.explode(F.sequence(*map(F.lit, ORDER_HOUR.bounds))).alias(ORDER_HOUR.name),
    )
    return (
        observed.unionByName(predicted, allowMissingColumns=True)
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy(ORDER_DOW.name, ORDER_HOUR.name)
        .agg(
            *named(
                orders=F.count(LABEL),
                observed_rate=F.avg(LABEL),
                predictions=F.count("prediction_result"),
                predicted_rate=F.avg("prediction_result"),
            )
        )
    )
