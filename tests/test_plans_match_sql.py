"""Check that each predefined query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordergate.plans import (
    datasets,
    datasets_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    ingestion.ingest_raw_files: ingestion_sql.FILE_GRADES,
    ingestion.grade_raw_files: ingestion_sql.FILE_GRADES,
    ingestion.read_raw_rows: ingestion_sql.RAW_ROWS,
    ingestion.raw_file_status: ingestion_sql.FILE_STATUSES,
    ingestion.infer_file_schemas: ingestion_sql.COLUMN_TYPES,
    ingestion.validate_rows: ingestion_sql.ROW_VERDICTS,
    ingestion.expectation_results: ingestion_sql.EXPECTATION_RESULTS,
    ingestion.unexpected_values: ingestion_sql.UNEXPECTED_VALUES,
    ingestion.repeated_rows: ingestion_sql.DUPLICATE_ROWS,
    ingestion.route_good_rows: ingestion_sql.GOOD_ROWS,
    ingestion.quarantine_bad_rows: ingestion_sql.QUARANTINED_LINES,
    ingestion.quality_alerts: ingestion_sql.ALERTS,
    ingestion.merge_ingestion_stats: ingestion_sql.FILE_STATES,
    ingestion.daily_ingestion_quality: ingestion_sql.DAILY_QUALITY,
    ingestion.daily_fault_breakdown: ingestion_sql.DAILY_FAULTS,
    ingestion.header_variants: ingestion_sql.HEADER_VARIANTS,
    ingestion.redelivered_files: ingestion_sql.DUPLICATE_FILES,
    ingestion.good_rows_unfit_for_scoring: ingestion_sql.REJECTED_OR_TRUNCATED_CELLS,
    scoring.score_new_files: scoring_sql.NEW_PREDICTIONS,
    scoring.resume_scoring_after_failure: scoring_sql.STORED_PER_FILE,
    scoring.pending_files: scoring_sql.QUEUE,
    scoring.build_scoring_requests: scoring_sql.REQUESTS_PER_FILE,
    scoring.scoring_rejects: scoring_sql.REJECTS,
    scoring.update_score_ledger: scoring_sql.UPDATED_LEDGER,
    scoring.audit_score_ledger: scoring_sql.LEDGER_AUDIT,
    serving.validate_prediction_requests: serving_sql.REQUEST_VERDICTS,
    serving.request_field_errors: serving_sql.FIELD_ERRORS,
    serving.serve_prediction_requests: serving_sql.USER_PREDICTIONS,
    serving.serve_product_requests: serving_sql.PRODUCT_PREDICTIONS,
    serving.check_uploads: serving_sql.UPLOAD_VERDICTS,
    serving.preview_uploads: serving_sql.UPLOAD_PREVIEWS,
    serving.score_user_uploads: serving_sql.SCORED_USER_UPLOADS,
    serving.score_product_uploads: serving_sql.SCORED_PRODUCT_UPLOADS,
    history.search_past_predictions: history_sql.LATE_MARCH_SEARCH,
    history.history_dashboard: history_sql.DASHBOARD,
    history.history_kpis: history_sql.KPIS,
    history.daily_reorder_rate: history_sql.DAILY_RATE,
    history.user_prediction_history: history_sql.RECENT_PER_USER,
    history.retried_predictions: history_sql.RETRIES,
    history.flatten_prediction_log: history_sql.FLAT_LOG,
    history.rescore_history: history_sql.RESCORED_LOG,
    history.reorder_rate_by_slot: history_sql.RATES_BY_HOUR_OF_WEEK,
    history.feature_drift: history_sql.FEATURE_DRIFT,
    history.audit_prediction_log: history_sql.LOG_FAULTS,
    datasets.split_into_chunks: datasets_sql.CHUNKS,
    datasets.split_into_n_files: datasets_sql.TEN_ROW_FILES,
    datasets.split_and_ingest: datasets_sql.CHUNK_GRADES,
    datasets.validator_detection_rates: datasets_sql.DETECTION_RATES,
    datasets.validate_product_files: datasets_sql.PRODUCT_FILE_CHECKS,
    models.score_product_lines: models_sql.SCORED_LINES,
    models.evaluate_saved_models: models_sql.MODEL_QUALITY,
    models.classification_report: models_sql.CLASS_REPORT,
    models.roc_curve: models_sql.ROC_CURVE,
    models.compare_model_versions: models_sql.MODEL_COMPARISON,
    models.model_quality_by_aisle: models_sql.QUALITY_BY_AISLE,
    training.training_data_summary: training_sql.DATA_SUMMARY,
    training.fit_scaler: training_sql.SCALERS,
    training.standardize_features: training_sql.FEATURE_MATRIX,
    streams.stream_ingest_files: streams_sql.INGESTED_FILES,
    streams.stream_ingest_and_score: streams_sql.SCORED_RAW_ROWS,
    streams.stream_score_with_model_swap: streams_sql.SCORES_ACROSS_MODEL_SWAP,
    streams.stream_serve_requests: streams_sql.ANSWERED_REQUESTS,
    streams.stream_daily_reorder_rate: streams_sql.DAILY_RATE_BY_SOURCE,
    streams.stream_latest_prediction: streams_sql.LATEST_PREDICTIONS,
    streams.stream_quality_windows: streams_sql.QUALITY_WINDOWS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons four at a time, since a single one leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), REFERENCE_QUERIES[query], data_dir)

    selected = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    cases = [(case.params["query"], case.params["tables"]) for case in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, tables): pool.submit(compare, query, request.getfixturevalue(tables))
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shop_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
