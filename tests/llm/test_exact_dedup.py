import hashlib

import numpy as np
from pyspark.sql import functions as F

from ordergate.llm import exact_dedup, plans
from ordergate.llm.cuckoo import CuckooFilter, DigestIndex, Shard
from ordergate.llm.exact_dedup import (
    find_existing_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digests,
)
from ordergate.llm.plans_sql import EXACT_COPIES
from tests.llm.corpora import run_reference_sql, table


def digests(numbers):
    return np.array(
        [hashlib.sha256(str(number).encode()).digest() for number in numbers], "S32"
    )


def test_shard_resizes_on_overflow_and_deletes_only_requested_keys():
    shard = Shard(CuckooFilter.empty(), digests([]))
    hits = shard.insert(digests([*range(30_000), *range(100), *[7] * 50]))
    assert np.isin(digests(range(100)), hits).all() and len(hits) < 120
    assert len(shard.keys) == np.count_nonzero(shard.filter.slots) == 30_000
    assert shard.filter.slots.size <= 1 << 16

    assert len(shard.delete(digests(range(20_000, 90_000)))) == 10_000
    assert shard.filter.contains(digests(range(20_000))).all()
    assert shard.filter.contains(digests(range(20_000, 60_000))).sum() < 20
    assert np.count_nonzero(shard.filter.slots) == 20_000


def test_exact_duplicates_match_reference_sql(spark, shop_dir):
    actual = plans.exact_copies(spark, shop_dir).collect()
    assert sorted(map(tuple, actual)) == run_reference_sql(EXACT_COPIES, shop_dir)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    actual = sorted(tuple(row[:3]) for row in find_exact_duplicates(odd)[0].collect())
    expected_prefix = [
        (-(2**63), 7, 3),
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
    ]
    assert actual == [*expected_prefix, (7, 7, 3), (7, 7, 3), (8, 8, 1), (8, 8, 1)]
    deduplicated_df = drop_exact_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 4, 6, 7, 8]
    assert find_exact_duplicates(nothing)[0].count() == 0


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    def make_colliding_digests(docs, with_content=False):
        return text_digests(docs, with_content).withColumn(
            "digest", F.lit(b"\1" + bytes(31))
        )

    monkeypatch.setattr(exact_dedup, "text_digests", make_colliding_digests)
    result_df, _ = find_exact_duplicates(
        table(spark, [(1, "Ab"), (2, "aB"), (3, "É"), (4, "é")])
    )
    assert {row.doc_id: row.keep_id for row in result_df.collect()} == {
        1: 2,
        2: 2,
        3: 3,
        4: 4,
    }


def test_saved_index_reflects_deletions_and_finds_incoming_duplicates(spark, tmp_path):
    corpus_df = table(spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)])
    index = find_exact_duplicates(corpus_df)[1].delete(
        text_digests(corpus_df.where("doc_id >= 100"))
    )
    index.shards.write.parquet(str(tmp_path / "index"))
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")), index.shard_count)
    assert 100 <= index.probe(text_digests(corpus_df)).count() <= 102

    incoming_df = table(
        spark, [(1000, "TEXT 5"), (1001, "text 300"), (1002, "new"), (1003, "text 5")]
    )
    existing_df = text_digests(corpus_df.where("doc_id < 100"), with_content=True)
    assert sorted(
        map(tuple, find_existing_duplicates(incoming_df, index, existing_df).collect())
    ) == [(1000, 5), (1003, 5)]
