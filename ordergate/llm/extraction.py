"""Main text extraction from web pages, using a conditional random field over the DOM tree.

Each node has a binary label: a text block is content if it belongs to the article, and an element
if it contains such a block. A node's features define a unary potential, and a pairwise potential
that applies when both it and its parent are content. An upward and a downward pass of sum-product
message passing give exact marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import to_list_array, sizes_to_offsets
from ordergate.llm.descent import minimize, sigmoid
from ordergate.llm.html_tree import HASHED_FEATURES, DomForest
from ordergate.operators.frames import repartition_small_scan

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ContentModel:
    """CRF weights by hashed feature: one row for unary potentials and one for pairwise."""

    weights: np.ndarray


def compute_marginals(
    forest: DomForest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(node is content) and P(node and its parent are both content) for each node."""
    belief = unary.copy()
    for level in reversed(forest.levels[1:]):
        messages = np.logaddexp(0, belief[level] + pairwise[level]) - np.logaddexp(
            0, belief[level]
        )
        np.add.at(belief, forest.parents[level], messages)
    prob_given_boilerplate = sigmoid(belief)
    prob_given_content = sigmoid(belief + pairwise)
    node_probs = prob_given_boilerplate.copy()
    edge_probs = np.zeros(len(unary))
    for level in forest.levels[1:]:
        parent_probs = node_probs[forest.parents[level]]
        edge_probs[level] = parent_probs * prob_given_content[level]
        node_probs[level] = (
            edge_probs[level] + (1 - parent_probs) * prob_given_boilerplate[level]
        )
    return node_probs, edge_probs


def fit_content_model(
    labeled_pages: DataFrame, max_pages: int = 1000, steps: int = 80, ridge: float = 0.1
) -> ContentModel:
    """Fit the model by maximum likelihood on up to `max_pages` labeled pages, sampled by hash.

    Each page has `html` and its main `text`, with blocks joined as in `extract_main_text`.
    Nulls are treated as empty. Raises ValueError if there are no pages.
    """
    pages = labeled_pages.select(
        frames.sanitize_text("html").alias("html"), frames.sanitize_text().alias("text")
    )
    sample = pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    forest = DomForest.of(page.html for page in sample)
    content_blocks = [set(page.text.split(BLOCK_SEPARATOR)) for page in sample]
    labels = np.zeros(len(forest.parents))
    leaf_pages = forest.pages[forest.leaves]
    labels[forest.leaves] = [
        block in content_blocks[page] for block, page in zip(forest.blocks, leaf_pages)
    ]
    for level in reversed(forest.levels[1:]):
        np.maximum.at(labels, forest.parents[level], labels[level])
    has_parent = forest.parents != np.arange(len(labels))
    # Many nodes have identical features, so compute potentials once per distinct feature set.
    feature_sets, feature_set_idx = np.unique(
        forest.features, axis=1, return_inverse=True
    )

    def sum_by_feature(errors: np.ndarray) -> np.ndarray:
        error_sums = np.bincount(feature_set_idx, errors)
        return np.bincount(
            feature_sets.ravel(),
            np.tile(error_sums, len(feature_sets)),
            HASHED_FEATURES,
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        node_probs, edge_probs = compute_marginals(
            forest, *_potentials(weights, feature_sets)[:, feature_set_idx]
        )
        gradients = [
            sum_by_feature(node_probs - labels),
            sum_by_feature(edge_probs - labels * has_parent),
        ]
        return np.array(gradients) + ridge * weights

    return ContentModel(
        minimize(compute_gradient, np.zeros((2, HASHED_FEATURES)), steps, rate=0.15)
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Return `page_id`, `url`, main `text` and `n_chars` for each (`page_id`, `url`, `html`) row.

    Blocks with a content probability of at least 0.5 are joined by blank lines, in page order.
    Character references are decoded, and whitespace within a block collapses to one space. Malformed
    and deeply nested markup is supported. Null or empty HTML yields empty text. Null and duplicate
    ids and URLs are passed through, and other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        forest = DomForest.of(batch["html"].to_pylist())
        node_probs, _ = compute_marginals(
            forest, *_potentials(model.weights, forest.features)
        )
        is_content = node_probs[forest.leaves] >= 0.5
        counts = np.bincount(
            forest.pages[forest.leaves[is_content]], minlength=len(batch)
        )
        blocks = to_list_array(
            sizes_to_offsets(counts),
            pa.array(forest.blocks, pa.string()).filter(is_content),
        )
        text = pc.binary_join(blocks, BLOCK_SEPARATOR)
        return {"page_id": batch["page_id"], "url": batch["url"], "text": text}

    input_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        frames.sanitize_text("html").alias("html"),
    )
    extracted = frames.map_batches(
        repartition_small_scan(input_df),
        extract_batch,
        "page_id bigint, url string, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array([row[features].sum(axis=0) for row in weights])
