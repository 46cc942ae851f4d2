"""Validate logged scoring service requests. A request is rejected if any record is invalid.

Current clients send `{"predictions": [{"user_id", "features": {...}, "source"}]}` with the user
features. Legacy clients send `{"features": [{...}]}` with the product features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordergate.functions.json_values import (
    as_number,
    as_string,
    members,
    with_parsed_json,
)
from ordergate.functions.logic import (
    collect_in_order,
    first_matching_label,
    named,
    make_struct,
    unpivot,
)
from ordergate.functions.numbers import is_whole
from ordergate.layouts import LABEL, PRODUCT, USER, USER_ID, Field, Layout
from ordergate.operators.frames import filter_without_pushdown
from ordergate.operators.records import WEBAPP, typed_values


def deduplicate_requests(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per request with a `deliveries` count. Redeliveries are exact duplicates."""
    return deliveries_df.groupBy("request_id").agg(
        *named(deliveries=F.count("*"), body=F.first("body"))
    )


def validate_records(df: DataFrame, layout: Layout = USER) -> DataFrame:
    """Explode deduplicated requests into one row per record and validate each record.

    A request without records yields one row with a null `record_no`. Adds `is_json`, `records`
    (the array length), `<name>_value` per required column, `source`, `is_invalid`, and `errors`
    (a struct with each field's first error, or null for a valid field).

    `is_refused` is true if any record in the request is invalid. Its window covers one request
    body and needs no shuffle, since deduplication already partitioned the data by `request_id`.
    """
    validated_df = (
        _validate_user_records(df) if layout == USER else _validate_product_records(df)
    )
    errors = (F.col("errors")[name] for name in _error_fields(validated_df))
    return (
        validated_df.withColumn("is_invalid", F.coalesce(*errors).isNotNull())
        .drop("item")
        .withColumn(
            "is_refused", F.bool_or("is_invalid").over(Window.partitionBy("request_id"))
        )
    )


def _validate_user_records(df: DataFrame) -> DataFrame:
    item = F.col("item")
    parents = {USER_ID: "item"} | dict.fromkeys(USER.features, "features")
    values = {
        f"{field.name}_value": _parse_number(field, parent)
        for field, parent in parents.items()
    }
    values["source"] = F.when(item["source"].isNull(), WEBAPP).otherwise(
        as_string(item["source"])
    )
    features_errors = {
        "absent": item["features"].isNull(),
        "wrong_type": F.isnull("features"),
    }
    errors = make_struct(
        record=_record_error(),
        source=F.when(F.isnull("source"), "wrong_type"),
        features=F.when(item.isNotNull(), first_matching_label(features_errors)),
        **{
            field.name: _number_error(field, parent)
            for field, parent in parents.items()
        },
    )
    return (
        _explode_items(df, "predictions", ["user_id", "source", "features"])
        .withColumn("features", members(item["features"], USER.feature_names))
        .withColumns(values)
        .withColumn("errors", errors)
        .drop("features")
    )


def _validate_product_records(df: DataFrame) -> DataFrame:
    values = {
        f"{field.name}_value": _parse_number(field, "item")
        for field in PRODUCT.features
    }
    errors = {field.name: _number_error(field, "item") for field in PRODUCT.features}
    return (
        _explode_items(df, "features", PRODUCT.feature_names)
        .withColumns(values | {"source": F.lit(WEBAPP)})
        .withColumn("errors", make_struct(record=_record_error(), **errors))
    )


def _explode_items(df: DataFrame, list_key: str, item_keys: Sequence[str]) -> DataFrame:
    """Explode each body's JSON array. `item` holds an element's fields, or null for non-objects."""
    return (
        with_parsed_json(df, "body", "document", [list_key])
        .withColumn("list", F.col("document")[list_key].try_cast("array<variant>"))
        .withColumn("records", F.array_size("list"))
        .select("*", F.posexplode_outer("list").alias("index", "item"))
        .withColumns(
            {"record_no": F.col("index") + 1, "item": members(F.col("item"), item_keys)}
        )
        .drop("body", "document", "list", "index")
    )


def _record_error() -> Column:
    return F.when(F.isnotnull("record_no") & F.isnull("item"), "wrong_type")


@cache
def _parse_number(field: Field, parent: str) -> Column:
    return as_number(F.col(parent)[field.name])


@cache
def _number_error(field: Field, parent: str) -> Column:
    """Return the first validation error for a numeric field.

    Returns null if the parent is not a JSON object, so only the parent's error is reported.
    """
    value = F.col(f"{field.name}_value")
    errors = {
        "absent": F.col(parent)[field.name].isNull(),
        "wrong_type": value.isNull(),
    }
    if field.whole:
        errors["not_whole"] = ~is_whole(value)
    errors["out_of_range"] = ~field.within(value)
    return F.when(F.isnotnull(parent), first_matching_label(errors))


def _error_fields(validated_df: DataFrame) -> list[str]:
    return validated_df.schema["errors"].dataType.names


def field_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per invalid field of each record."""
    names = _error_fields(validated_df)
    errors = (
        make_struct(field=F.lit(name), error=F.col("errors")[name]) for name in names
    )
    return (
        filter_without_pushdown(validated_df, F.col("is_invalid"))
        .select("request_id", "record_no", unpivot(errors))
        .where(F.isnotnull("error"))
    )


def verdicts(validated_df: DataFrame) -> DataFrame:
    """Return each request's validation result: `accepted` or the first rejection reason."""
    rejection_reasons = {
        "not_json": ~F.col("is_json"),
        "no_list": F.isnull("records"),
        "empty_list": F.col("records") == 0,
        "invalid_record": F.col("invalid") > 0,
    }
    invalid_no = F.when(F.col("is_invalid"), F.col("record_no"))
    return (
        validated_df.groupBy("request_id", "deliveries", "is_json", "records")
        .agg(
            *named(
                invalid=F.count(invalid_no).cast("int"), first_invalid=F.min(invalid_no)
            )
        )
        .select(
            "request_id",
            "deliveries",
            first_matching_label(rejection_reasons, otherwise="accepted").alias(
                "verdict"
            ),
            "records",
            F.when(F.isnotnull("records"), F.col("invalid")).alias("invalid_records"),
            "first_invalid",
        )
    )


def accepted_records(validated_df: DataFrame, layout: Layout = USER) -> DataFrame:
    """Return the typed records of the accepted requests."""
    return (
        validated_df.where(~F.col("is_refused") & F.isnotnull("record_no"))
        .select("request_id", "record_no", *typed_values(layout), "source", "records")
        .withColumnRenamed("records", "batch_count")
    )


def build_responses(predictions_df: DataFrame) -> DataFrame:
    """Build each request's JSON response `body` from its logged predictions, in request order."""
    result = F.struct(
        "user_id", LABEL, "probability", "model_version", "source", "created_at"
    )
    results = collect_in_order("record_no", result)
    body = make_struct(
        predictions=results, count=F.count("*"), model_version=F.max("model_version")
    )
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return predictions_df.groupBy("request_id").agg(
        *named(
            predictions=F.count("*"),
            will_reorder=F.count_if(LABEL),
            body=F.to_json(body, json_options),
        )
    )
