"""Tests for prediction requests and uploads. All request bodies and files are synthetic."""

import csv as standard_csv
import json
from datetime import datetime, timezone

from ordergate.jobs import serving
from ordergate.jobs.prediction_log import PredictionLog
from ordergate.layouts import PRODUCT, USER
from ordergate.operators import requests, uploads
from ordergate.plans import serving as queries
from ordergate.plans.serving_sql import USER_PREDICTIONS
from ordergate.sources.tables import SCHEMAS
from tests.support import (
    NOON,
    csv,
    create_df,
    read_folder,
    run_sql,
    collect_sorted_tuples,
)

USER_FEATURES = {field.name: field.example for field in USER.features}
PRODUCT_FEATURES = {field.name: field.example for field in PRODUCT.features}


def create_requests_df(spark, *bodies):
    rows = [
        (request_id, NOON, json.dumps(body)) for request_id, body in enumerate(bodies)
    ]
    return create_df(spark, rows, SCHEMAS["predict_requests"])


def sent(spark, *contents):
    rows = [
        (upload_id, "upload.csv", NOON, text) for upload_id, text in enumerate(contents)
    ]
    return create_df(spark, rows, SCHEMAS["uploads"])


def test_product_feature_bounds_are_inclusive(spark):
    boundaries = [
        (f.name, boundary)
        for f in PRODUCT.features
        for boundary in zip(f.bounds, (-1, 1))
    ]
    in_range = [{**PRODUCT_FEATURES, name: bound} for name, (bound, _) in boundaries]
    out_of_range = [
        {**PRODUCT_FEATURES, name: bound + offset}
        for name, (bound, offset) in boundaries
    ]
    incomplete = {
        name: value for name, value in PRODUCT_FEATURES.items() if name != "aisle_id"
    }
    record_lists = [in_range, out_of_range, [PRODUCT_FEATURES, incomplete], []]
    deduplicated_df = requests.deduplicate_requests(
        create_requests_df(spark, *({"features": records} for records in record_lists))
    )
    validated = requests.validate_records(deduplicated_df, PRODUCT)
    assert collect_sorted_tuples(requests.verdicts(validated).drop("deliveries")) == [
        (0, "accepted", 12, 0, None),
        (1, "invalid_record", 12, 12, 1),
        (2, "invalid_record", 2, 1, 2),
        (3, "empty_list", 0, 0, None),
    ]
    assert collect_sorted_tuples(requests.field_errors(validated)) == [
        *(
            (1, record_no, name, "out_of_range")
            for record_no, (name, _) in enumerate(boundaries, start=1)
        ),
        (2, 2, "aisle_id", "absent"),
    ]


def test_requests_are_logged_atomically_and_exactly_once_to_shared_log(
    spark, tmp_path, live, product
):
    record = {"user_id": 5, "features": USER_FEATURES}
    bodies = [
        {"predictions": [record] * 2},
        {"predictions": [record, {}]},
        {"features": [PRODUCT_FEATURES]},
    ]
    requests_df = create_requests_df(spark, *bodies)
    log = PredictionLog(spark, tmp_path)
    assert (
        serving.serve_requests(requests_df.union(requests_df), live, log.root).scored
        == 2
    )
    assert serving.serve_requests(requests_df, live, log.root) is None
    assert serving.serve_requests(requests_df, product, log.root).scored == 1

    assert collect_sorted_tuples(
        log.predictions(), "request_id", "record_no", "source"
    ) == [
        (0, 1, "webapp"),
        (0, 2, "webapp"),
    ]
    assert collect_sorted_tuples(log.predictions(PRODUCT), *PRODUCT_FEATURES) == [
        tuple(PRODUCT_FEATURES.values())
    ]
    statuses = collect_sorted_tuples(
        serving.read_request_statuses(log, USER), "request_id", "verdict"
    )
    assert statuses == [(0, "accepted"), (1, "invalid_record"), (2, "no_list")]
    assert (
        len(
            {
                *collect_sorted_tuples(log.predictions(), "id"),
                *collect_sorted_tuples(log.predictions(PRODUCT), "id"),
            }
        )
        == 3
    )


def test_responses_list_predictions_in_record_order(spark, awkward_dir):
    expected = {}
    started_at = datetime.now(timezone.utc)
    response_fields = ["user_id", "reordered", "probability", "model_version", "source"]
    for row in run_sql(
        f"{USER_PREDICTIONS} ORDER BY record_no", awkward_dir
    ).to_pylist():
        expected.setdefault(row["request_id"], []).append(
            {name: row[name] for name in response_fields}
        )
    responses = queries.build_prediction_responses(spark, awkward_dir).collect()
    bodies = {row.request_id: json.loads(row.body) for row in responses}
    timestamps = {
        prediction.pop("created_at")
        for body in bodies.values()
        for prediction in body["predictions"]
    }
    (created_at,) = map(datetime.fromisoformat, timestamps)
    assert started_at <= created_at <= datetime.now(timezone.utc)
    assert bodies == {
        request_id: {
            "predictions": predictions,
            "count": len(predictions),
            "model_version": "v1.0",
        }
        for request_id, predictions in expected.items()
    }


def test_user_upload_export_includes_all_input_columns(spark, tmp_path, live):
    header = "note,reordered,user_id,order_dow,order_hour_of_day,days_since_prior,extra"
    uploads_df = sent(
        spark,
        csv('"a, ""b""",9,1,2.5,14,7.0,x', "NA,,2,0,3,30", header=header),
        csv("1,2", header="user_id,order_dow"),
        csv("1,2,14,7,1", "1,2,24,7,1"),
        uploads.template(USER),
    )
    log = PredictionLog(spark, tmp_path)
    assert serving.score_uploads(uploads_df, live, log.root).scored == 3
    assert serving.score_uploads(uploads_df, live, log.root) is None

    exports = read_folder(serving.get_export_folder(log, USER))
    assert list(exports) == ["predictions_0.csv", "predictions_3.csv"]
    predictions = log.answers().where("upload_id = 0").orderBy("line_no").collect()
    labels = [str(row.reordered).lower() for row in predictions]
    probabilities = [f"{row.probability:.4f}" for row in predictions]
    assert list(standard_csv.reader(exports["predictions_0.csv"].splitlines())) == [
        [*header.split(","), "probability"],
        ['a, "b"', labels[0], "1", "2.5", "14", "7.0", "x", probabilities[0]],
        ["", labels[1], "2", "0", "3", "30", "", probabilities[1]],
    ]
    assert {row.source for row in predictions} == {"webapp"}
    rejected_df = serving.read_upload_statuses(log, USER).where("status <> 'accepted'")
    assert collect_sorted_tuples(
        rejected_df, "upload_id", "status", "absent_columns"
    ) == [
        (1, "absent_columns", ["order_hour_of_day", "days_since_prior"]),
        (2, "invalid_rows", []),
    ]


def test_product_upload_export_includes_only_features_and_predictions(
    spark, tmp_path, product
):
    text = csv("x,2.9,14,7.5,3,4,24", header=",".join(["note", *PRODUCT.required]))
    log = PredictionLog(spark, tmp_path)
    serving.score_uploads(sent(spark, text), product, log.root)
    (prediction,) = log.answers(PRODUCT).collect()
    row = f"2,14,7.5,3,4,24,{str(prediction.reordered).lower()},{prediction.probability:.4f}"
    header = ",".join([*PRODUCT.required, "reordered", "probability"])
    exports = read_folder(serving.get_export_folder(log, PRODUCT))
    assert exports == {"predictions_0.csv": csv(row, header=header)}
