import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordergate.llm import plans
from ordergate.llm.mixing import assign_cyclic_weights, mix_sources, permute
from tests.llm.corpora import collect_by_doc_id, uses_python_workers, table, split_words


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_sources_meet_targets_regardless_of_partitioning(spark, shop_dir, documents):
    usage_df = plans.source_mix(spark, shop_dir)
    usage_by_id = collect_by_doc_id(usage_df)
    assert_meets_targets(usage_by_id.values())
    assert all(
        usage_by_id[row.doc_id].size == len(split_words(row.text))
        for row in documents.collect()
    )
    assert (
        collect_by_doc_id(plans.build_training_mix(documents.repartition(7)).usage())
        == usage_by_id
    )
    assert not uses_python_workers(usage_df)


def test_blocks_are_full_and_source_counts_are_multinomial(spark):
    rng = random.Random(5)
    texts = [" ".join(f"{n}.{i}" for i in range(rng.randrange(60))) for n in range(900)]
    docs_df = table(spark, [(n, text, "aab"[n % 3]) for n, text in enumerate(texts)])
    mix = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, (1, 1)), block_words=8, shard_blocks=32
    )
    blocks = mix.blocks().collect()
    assert sum(len(block.words) != 8 for block in blocks) <= 3
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)

    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    assert (
        Counter(word for row in mix.documents().collect() for word in row.text.split())
        == word_counts
    )
    sampled_words = Counter({row.doc_id: row.taken for row in mix.usage().collect()})
    assert (
        Counter(int(word.split(".")[0]) for word in word_counts.elements())
        == +sampled_words
    )

    counts = np.bincount([block.shard for block in blocks if block.source == "a"])[:90]
    assert counts.mean() == pytest.approx(16, abs=1) and counts.var() == pytest.approx(
        8, abs=3.5
    )


def test_permute_is_bijective_for_each_size(spark):
    positions_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted = positions_df.select(
        "id", "col", permute(F.col("col"), F.col("id"), F.lit(9))
    ).collect()
    assert {(size, after) for size, _, after in permuted} == {
        (size, before) for size, before, _ in permuted
    }
    assert np.mean([before == after for _, before, after in permuted]) < 0.06


def test_handles_edge_case_rows_and_weights(spark, odd, nothing):
    rows = plans.build_training_mix(odd).usage().collect()
    assert sorted(row.doc_id for row in rows) == [-(2**63), *range(1, 9)]
    assert_meets_targets(rows)
    assert plans.build_training_mix(nothing).documents().count() == 0

    weights_df = spark.createDataFrame(
        [(None, 1.0), ("c", -1.0), ("a", None)], "source string, weight double"
    )
    mixed_df = mix_sources(odd, weights_df).documents()
    assert mixed_df.columns == odd.columns and [
        row.doc_id for row in mixed_df.collect()
    ] == [4, 4]
