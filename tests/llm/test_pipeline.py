from collections import Counter

import corpus_pipeline
from ordergate.sources.tables import read_table
from tests.llm.test_near_dedup import brute_force_clusters


def test_each_stage_consumes_previous_stage_output(
    spark, shop_dir, documents, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, shop_dir, str(tmp_path))
    stage_dfs = [
        read_table(spark, str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    clean, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )

    labels = dict(
        read_table(spark, shop_dir, "labels").select("doc_id", "toxic").collect()
    )
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(doc_id) for doc_id, _ in clean)
    assert (
        counts_after[0] > 0.98 * counts_before[0]
        and counts_after[1] < 0.2 * counts_before[1]
    )

    max_id_by_text = {text.encode().lower(): doc_id for doc_id, text in sorted(clean)}
    assert sorted(doc_id for doc_id, _ in exact_deduped) == sorted(
        max_id_by_text.values()
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        set(brute_force_clusters(exact_deduped).values())
    )

    doc_counts = Counter(doc_id for doc_id, _ in mixed)
    assert (
        doc_counts.keys() < dict(near_deduped).keys() and max(doc_counts.values()) == 2
    )
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 10
    assert (
        Counter(row.doc_id for row in encoded_df.select("doc_id").collect())
        == doc_counts
    )


def test_pipeline_handles_edge_case_rows(spark, odd, tmp_path):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert 6 in doc_ids and doc_ids <= {4, 6, 7, 8}


def test_each_stage_handles_empty_input(spark, shop_dir, nothing):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, shop_dir).count() == 0
