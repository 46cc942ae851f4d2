import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ordergate.llm import plans
from ordergate.llm.bagminhash import ShingleBags
from ordergate.llm.components import EDGE_SCHEMA, connected_components
from ordergate.llm.near_dedup import NearDedupSettings, cluster_near_duplicates
from tests.llm.corpora import prose, table, split_words


def min_node_per_component(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_words(text.lower())
        bags[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)

    def is_near_duplicate(left, right):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return 5 * overlap >= 4 * (left.total() + right.total() - overlap)

    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return min_node_per_component(
        bags,
        [(a, b) for a, b in candidate_pairs if is_near_duplicate(bags[a], bags[b])],
    )


def collect_class_ids(df):
    rows = df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize(
    "weights", [[(1, 1), (1, 0)], [(3, 5), (1, 1)], [(100, 37), (6, 9), (0, 20)]]
)
def test_signature_match_rate_estimates_weighted_jaccard(weights):
    texts = [
        "".join(f"w{n} " * pair[side] for n, pair in enumerate(weights))
        for side in (0, 1)
    ]
    left, right = ShingleBags.of(pa.array(texts), 1).signatures(20_000)
    assert np.mean(left == right) == pytest.approx(
        sum(map(min, weights)) / sum(map(max, weights)), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    texts = [prose(n, count, 3) for n, count in enumerate([0, 3, 40, 90_000])]
    batch_signatures = ShingleBags.of(pa.array(texts), 5).signatures(160)
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            ShingleBags.of(pa.array([text]), 5).signatures(160)[0], signature
        )


def test_sample_document_clusters_match_brute_force(spark, shop_dir, documents):
    expected = brute_force_clusters(documents.select("doc_id", "text").collect())
    assert collect_class_ids(plans.near_copies(spark, shop_dir)) == expected


def test_finds_all_near_duplicates_in_oversized_buckets(spark):
    rng = random.Random(4)
    variants = [prose("first", 100).split()]
    for i in range(220):
        words = list(rng.choice([variants[0], rng.choice(variants)]))
        for position in rng.sample(range(100), rng.choice([1, 2, 3, 4])):
            words[position] = f"edit{i}"
        variants.append(words)
    texts = [" ".join(words) for words in variants]
    texts += [f"{prose('passage', 60)} {prose(i // 2 * 3, 14)} {i}" for i in range(60)]
    texts += [f"{prose('passage', 60)} {prose(-i, 14)}" for i in range(1000, 1060)]
    texts += ["a b c d e " * 10, "a b c d e " * 11, "a b c d e " * 30]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        table(spark, rows), NearDedupSettings(block_documents=16)
    )
    assert collect_class_ids(clusters_df) == brute_force_clusters(rows)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    min_id = -(2**63)
    expected = {min_id: min_id, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: min_id, 8: 8}
    assert collect_class_ids(cluster_near_duplicates(odd)) == expected
    assert collect_class_ids(cluster_near_duplicates(nothing)) == {}


def test_finds_connected_components_across_tasks(spark):
    shuffled_nodes = random.Random(6).sample(range(1000, 1300), 300)
    edges = [*zip(range(300), range(1, 301)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(2999, leaf) for leaf in range(2000, 2300)] + [(5000, 5000)]
    roots_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=300
    )
    expected = min_node_per_component({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, roots_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
