"""Scalability tests for large and skewed data: partition balance, pushdown and size thresholds."""

import random
import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordergate.jobs.ingestion import IngestionStore, ingest
from ordergate.operators import (
    cell_noise,
    csv_damage,
    frames,
    history,
    lanes,
    ordering,
    requests,
    validation,
)
from ordergate.operators.parsing import ParsedLines, parse_lines
from ordergate.operators.profiling import count_daily_faults
from ordergate.plans import datasets, ingestion, ingestion_sql, models, serving
from ordergate.plans import history as history_queries
from ordergate.sources.csv_files import MAX_PUSHDOWN_NAMES, CsvLines
from ordergate.sources.tables import read_raw_files, read_table
from tests.support import (
    HEADER,
    as_lines,
    assert_matches_sql,
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Simulate large inputs by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingestion.validate_rows, ingestion_sql.ROW_VERDICTS),
        (ingestion.quarantine_bad_rows, ingestion_sql.QUARANTINED_LINES),
    ],
    ids=["validate", "quarantine"],
)
def test_large_file_listing_uses_shuffle_join(
    spark, awkward_dir, as_if_large, plan_of, query, sql
):
    result = query(spark, awkward_dir)
    assert "Broadcast" not in plan_of(result)
    assert_matches_sql(result, sql, awkward_dir)


def test_file_of_duplicate_rows_does_not_skew_partitions(spark, as_if_large):
    text = F.when(F.col("id") == 0, HEADER).otherwise("1,2,3,4,1")
    lines = spark.range(400_001).select(F.lit("hot.csv"), "id", text)
    listing = create_df(spark, [("hot.csv",)], "file_name string")
    parsed = parse_lines(
        CsvLines(listing, lines.toDF("file_name", "line_no", "line_text")), True
    )
    flagged_df = validation.flag_rows(validation.validate_cells(parsed))
    assert collect_sorted_tuples(flagged_df.where("NOT is_bad"), "line_no") == [(1,)]
    assert largest_partition_fraction(flagged_df.where("is_bad")) < 0.3


def test_group_aggregates_keep_hot_key_distributed(spark, as_if_large):
    df = spark.range(400_000).withColumn("group", F.least(F.col("id"), F.lit(5)))
    result = lanes.with_group_aggregates(df, ["group"], "id", size=F.count("*"))
    assert collect_sorted_tuples(result.select("size").distinct()) == [(1,), (399_995,)]
    assert largest_partition_fraction(result) < 0.3


def test_row_numbers_match_window_row_number(spark, as_if_large):
    rng = random.Random(1)
    keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 17, 41, 63)
        for _ in range(500)
    }
    df = create_df(
        spark, [(key, rng.choice("aab")) for key in keys], "key bigint, group string"
    )

    def number_with_window(*partition_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("key")
        )
        return collect_sorted_tuples(df.withColumn("position", row_number))

    assert collect_sorted_tuples(
        ordering.number_rows(df, "key", ["group"])
    ) == number_with_window("group")
    assert (
        collect_sorted_tuples(ordering.number_rows(df, "key")) == number_with_window()
    )
    ranked = ordering.rank_rows(df, ["key"])
    assert (collect_sorted_tuples(ranked.rows), ranked.total) == (
        number_with_window(),
        len(keys),
    )
    assert largest_partition_fraction(ranked.rows) < 0.3


def test_global_row_numbering_is_distributed(spark, as_if_large):
    numbered_df = ordering.number_rows(spark.range(0, 40_000_000, 1000), "id")
    assert largest_partition_fraction(numbered_df) < 0.3


def test_dataset_corruption_is_distributed(spark, as_if_large):
    df = spark.range(40_000).withColumn("order_dow", F.col("id") % 7)
    assert (
        largest_partition_fraction(cell_noise.corrupt(df, "id", probability=1.0).rows)
        < 0.3
    )


def test_repeat_rows_distributes_large_copy_counts(spark):
    copies_df = frames.repeat_rows(
        spark.range(1), ["id"], F.lit(3_000_001), into="copy"
    )
    assert copies_df.agg(F.count("*"), F.min("copy"), F.max("copy")).first() == (
        3_000_001,
        0,
        3e6,
    )
    assert largest_partition_fraction(copies_df) < 0.6


def test_file_name_filter_is_pushed_down_for_small_batches(spark, shop_dir, plan_of):
    files = read_raw_files(spark, shop_dir)
    name = "orders_backfill.csv"
    parsed = parse_lines(files.without(files.listing.where(F.col("file_name") != name)))
    assert f"EqualTo(file_name,{name})" in plan_of(parsed.lines())
    assert (
        parsed.lines().count() == files.lines.where(F.col("file_name") == name).count()
    )


def test_requests_are_deduplicated_and_validated_with_one_shuffle(
    spark, shop_dir, plan_of
):
    requests_df = requests.deduplicate_requests(
        read_table(spark, shop_dir, "predict_requests")
    )
    assert (
        plan_of(
            requests.accepted_records(requests.validate_records(requests_df))
        ).count("Exchange")
        == 1
    )


def test_search_uses_predicate_pushdown_and_top_k_sort(spark, shop_dir, plan_of):
    filters = history.Search(user_id=1, start=date(2025, 3, 1), source="webapp")
    plan = plan_of(
        history.search_predictions(read_table(spark, shop_dir, "predictions"), filters)
    )
    for predicate in (
        "EqualTo(user_id,1)",
        "GreaterThanOrEqual(created_at",
        "EqualTo(source,webapp)",
    ):
        assert predicate in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        ingestion.grade_raw_files,
        ingestion.validate_rows,
        ingestion.daily_fault_breakdown,
        serving.check_uploads,
        serving.preview_uploads,
        serving.build_prediction_responses,
        history_queries.user_prediction_history,
        history_queries.daily_reorder_rate,
        datasets.inject_duplicate_rows,
        datasets.validator_detection_rates,
        models.model_quality_by_aisle,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_row_wise_udf(
    spark, shop_dir, plan_of, query
):
    plan = plan_of(query(spark, shop_dir))
    for node in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
    ):
        assert node not in plan


@pytest.mark.parametrize(
    "query",
    [
        serving.validate_prediction_requests,
        serving.request_field_errors,
        history_queries.feature_drift,
        history_queries.reorder_rate_by_slot,
        ingestion.daily_ingestion_quality,
    ],
    ids=lambda query: query.__name__,
)
def test_json_is_parsed_once(spark, shop_dir, plan_of, query):
    assert plan_of(query(spark, shop_dir)).count("parseJson") == 1


def test_very_long_line_is_parsed_in_linear_space(spark):
    parsed = parse_lines(
        as_lines(spark, {"f.csv": csv("some text," * 100_000)}), typed=True
    )
    assert collect_sorted_tuples(parsed.files, "status", "lines_total") == [
        ("long_row", 2)
    ]


def test_partition_count_scales_with_input_and_join_avoids_sort(
    spark, as_if_large, monkeypatch, plan_of
):
    monkeypatch.setattr(frames, "TASK_BYTES", 100_000)
    cores = spark.sparkContext.defaultParallelism
    files = {f"{i}.csv": csv(*["1,2,3,4,1"] * 99) for i in range(10 * cores)}
    plan = plan_of(parse_lines(as_lines(spark, files)).rows())
    assert re.search(rf"hashpartitioning\(file_name#\d+, lane#\d+, {3 * cores}\)", plan)
    assert "Sort" not in plan


def test_batch_is_materialized_only_when_it_is_a_minority_of_lines(spark):
    files = as_lines(
        spark, {f"{i:04d}.csv": "a\n" for i in range(4 * MAX_PUSHDOWN_NAMES)}
    )

    def count_isolated_lines(batch_size: int) -> int:
        batch_df = files.listing.where(F.col("file_name") < f"{batch_size:04d}")
        return CsvLines(batch_df, files.lines, partial=True).isolated().lines.count()

    assert count_isolated_lines(MAX_PUSHDOWN_NAMES + 1) == MAX_PUSHDOWN_NAMES + 1
    assert count_isolated_lines(3 * MAX_PUSHDOWN_NAMES) == 4 * MAX_PUSHDOWN_NAMES


def test_ingested_file_metadata_is_reused_without_rescanning_lines(spark, tmp_path):
    store = IngestionStore(spark, tmp_path)
    ingest(
        as_lines(spark, {"a.csv": "\n" + csv("1,2,3,4,1", "1,9,3,4,1", "2,2,3,4,1")}),
        store,
    )
    good_files = store.good_files(store.table("files"), [1])
    columns = [
        "file_name",
        "good_name",
        "status",
        "header",
        "header_line_no",
        "rows_total",
    ]
    expected = collect_sorted_tuples(
        parse_lines(replace(good_files, sound=False)).files, *columns
    )
    metadata_only = replace(good_files, lines=good_files.lines.limit(0))
    assert collect_sorted_tuples(parse_lines(metadata_only).files, *columns) == expected


def extract_grouping_keys(plan: str) -> set[str]:
    key_exprs = " ".join(re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan))
    return set(re.findall(r"(\w+)#", key_exprs))


def test_fault_counts_avoid_row_level_grouping(spark, plan_of):
    files = as_lines(spark, {"a.csv": csv("1,9,3,4,1", "1,9.0,3,4,1", "2,2,3,4,1")})
    faults_df = count_daily_faults(parse_lines(files, typed=True))
    assert extract_grouping_keys(plan_of(faults_df)) == {
        "arrived_date",
        "column_name",
        "fault",
        "file_name",
    }
    counts = collect_sorted_tuples(
        faults_df, "column_name", "fault", "faulty_rows", "files"
    )
    assert counts == [("order_dow", "out_of_range", 2, 1), ("row", "duplicate", 1, 1)]


def test_good_rows_are_deduplicated_without_row_level_grouping(spark, plan_of):
    rows = [f"{i % 3},2,3,4,1" for i in range(2 << lanes.LANE_BITS)]
    files = as_lines(spark, {"long.csv": csv(*rows), "short.csv": csv(*rows[:1] * 2)})
    good_df = validation.good_rows(parse_lines(files, typed=True))
    assert not extract_grouping_keys(plan_of(good_df))
    first_occurrences = [
        ("long.csv", 2),
        ("long.csv", 3),
        ("long.csv", 4),
        ("short.csv", 2),
    ]
    assert collect_sorted_tuples(good_df, "file_name", "line_no") == first_occurrences


def test_small_file_routing_skips_join_and_handles_name_collisions(
    spark, tmp_path, monkeypatch, as_if_large
):
    original_describe = ParsedLines.describe
    joined_files = set()

    def describe_spy(parsed, rows):
        if "is_bad" in rows.columns:
            joined_files.update(collect_sorted_tuples(rows, "file_name"))
        return original_describe(parsed, rows)

    monkeypatch.setattr(ParsedLines, "describe", describe_spy)
    good_row, bad_row = "1,2,3,4,1", "1,9,3,4,1"
    files = {
        "a.csv": csv(good_row, bad_row),
        "good_a.csv": csv(good_row),
        "bad_a.csv": csv(bad_row, ""),
    }
    store = IngestionStore(spark, tmp_path)
    ingest(as_lines(spark, files | {"gap.csv": csv(good_row, "", bad_row)}), store)
    assert joined_files == {("bad_a.csv",), ("gap.csv",)}
    names = ["good_a.csv", "good_a~2.csv", "good_gap.csv"]
    assert read_folder(store.good_folder) == dict.fromkeys(names, csv(good_row))
    assert sorted(read_folder(store.bad_folder).values()) == [
        csv(bad_row),
        csv(bad_row),
        csv(bad_row, ""),
    ]


def test_corrupt_files_materializes_only_appended_rows(spark, monkeypatch):
    original_freeze = csv_damage.freeze
    materialized_dfs = []

    def freeze_spy(df):
        materialized_dfs.append(original_freeze(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(csv_damage, "freeze", freeze_spy)
    files = as_lines(
        spark, {"a.csv": csv(*(f"{n},{n}" for n in range(40)), header="a,b")}
    )
    lines = csv_damage.corrupt_files(parse_lines(files, typed=True), probability=1.0)
    output_lines = collect_sorted_tuples(lines, "line_no", "line_text")
    assert (len(output_lines), len(set(output_lines))) == (61, 41)
    assert sum(df.count() for df in materialized_dfs) == 20
