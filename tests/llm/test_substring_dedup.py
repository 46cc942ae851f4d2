import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordergate.llm import plans
from ordergate.llm.arrays import run_start_mask, hash_uint64
from ordergate.llm.plans_sql import REPEATED_PASSAGES
from ordergate.llm.recompression import anchors, hash_windows
from ordergate.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    collect_by_doc_id,
    prose,
    run_reference_sql,
    table,
    split_words,
)

RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([1, 1, 1, 1, 2, 3, 20])), max_size=90
)


@given(
    RUNS_STRATEGY, RUNS_STRATEGY, st.sampled_from([1, 2, 5, 13, 50]), st.integers(0, 99)
)
@settings(max_examples=300, deadline=None, database=None)
def test_identical_windows_share_anchors_regardless_of_context(
    passage_runs, filler_runs, window, salt
):
    words = [
        word + salt
        for word, run_length in passage_runs + filler_runs + passage_runs
        for _ in range(run_length)
    ]
    word_hashes = hash_uint64(np.array(words, np.uint64))
    starts = np.arange(max(len(words) - window + 1, 0))
    passages = [tuple(words[start : start + window]) for start in starts]
    assert len(set(zip(passages, anchors(word_hashes, starts, window)))) == len(
        set(passages)
    )
    window_hashes = hash_windows(word_hashes, starts, window)[0]
    assert (
        len(set(zip(passages, window_hashes)))
        == len(set(passages))
        == len(set(window_hashes))
    )


def test_produces_fewer_anchors_than_windows():
    word_hashes = hash_uint64(np.arange(1, 20_000, dtype=np.uint64))
    assert run_start_mask(anchors(word_hashes, np.arange(19_000), 13)).mean() < 0.45
    assert run_start_mask(anchors(word_hashes, np.arange(19_000), 50)).mean() < 0.2


def test_repeated_passages_match_reference_sql_with_single_file_scan(spark, shop_dir):
    result_df = plans.repeated_passages(spark, shop_dir)
    assert sorted(map(tuple, result_df.collect())) == run_reference_sql(
        REPEATED_PASSAGES, shop_dir
    )
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("window, vocabulary", [(13, 2), (3, 30)])
def test_repetitive_texts_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (n, prose(n, rng.randrange(70), vocabulary) + " w0" * rng.randrange(18))
        for n in range(300)
    ]
    actual = collect_by_doc_id(
        remove_repeated_passages(table(spark, rows[::-1]), window, parcel_bytes=1500)
    )
    seen = set()
    for doc_id, text in rows:
        words = split_words(text)
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + k
            for i, passage in enumerate(windows)
            if passage in seen
            for k in range(window)
        }
        seen.update(windows)
        row = actual[doc_id]
        assert row.text == " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        assert {
            span.start + k for span in row.removed for k in range(span.length)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_handles_edge_cases_and_empty_input(odd, nothing):
    actual = sorted(tuple(row[:3]) for row in remove_repeated_passages(odd).collect())
    expected_prefix = [(-(2**63), 2, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 5, 0)]
    assert actual == [
        *expected_prefix,
        (5, 60_000, 0),
        (6, 60_000, 60_000),
        (7, 2, 0),
        (8, 2, 0),
    ]
    assert remove_repeated_passages(nothing).count() == 0
