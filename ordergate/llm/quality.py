"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on each document. Expectation-maximisation estimates their
reliability from their agreement (Dawid and Skene, 1979) and yields a posterior for each document.
These soft labels train a linear classifier over hashed words and word shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordergate.llm import frames
from ordergate.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    run_start_mask,
    hash_strings,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from ordergate.llm.descent import sigmoid
from ordergate.operators.frames import repartition_small_scan
from ordergate.session import freeze

BAD, ABSTAIN, GOOD = 0, 1, 2
HASHED_FEATURES = 1 << 16

# A word shape collapses each run of uppercase letters, other letters or digits to one character.
_SHAPES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"), (r"\p{N}+", "0"))
# Each measure is the fraction of words whose shape matches the pattern.
_SHAPE_MEASURES = {
    "plain": r"^[(\"'“]?A?a(['’-]A?a)*[)\"'”]?[.,;:?!]?$",
    "symbols": r"[#$%&*|<>{}=~^_@\\]|[!?]{2}",
    "capitals": r"^[^a]*A[^a]*$",
    "letterless": r"^[^Aa]*$",
    "sentence_ends": r"[Aa][)\"'”]?[.?!。]$",
}


@dataclass(frozen=True)
class LabellingFunction:
    """Votes BAD or GOOD when a measure is at or beyond that threshold, and abstains in between."""

    measure: str
    bad: float
    good: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.bad) / (self.good - self.bad)
        return np.select([scaled <= 0, scaled >= 1], [BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", bad=0.6, good=0.85),
    LabellingFunction("symbols", bad=0.25, good=0.03),
    LabellingFunction("capitals", bad=0.5, good=0.1),
    LabellingFunction("letterless", bad=0.35, good=0.1),
    LabellingFunction("sentence_ends", bad=0.01, good=0.04),
    LabellingFunction("stutter", bad=0.3, good=0.05),
    LabellingFunction("fresh_pairs", bad=0.3, good=0.7),
    LabellingFunction("variety", bad=0.65, good=0.8),
    LabellingFunction("words", bad=2, good=20),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    `prior` is P(good) and `chances[label, labeller, vote]` is P(vote | label); label 1 is good.
    """

    labellers: Sequence[LabellingFunction]
    prior: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))

    def accuracies(self) -> dict[LabellingFunction, float]:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        p_bad = (1 - self.prior) * self.chances[0]
        p_good = self.prior * self.chances[1]
        correct = p_bad[:, BAD] + p_good[:, GOOD]
        incorrect = p_bad[:, GOOD] + p_good[:, BAD]
        return dict(zip(self.labellers, (correct / (correct + incorrect)).tolist()))


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    bias: float


def fit_label_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    steps: int = 100,
) -> LabelModel:
    """Fit the label model to the votes on all documents using expectation-maximisation.

    Spark counts the documents per vote pattern. These counts are sufficient statistics, so at
    most `3 ** len(labellers)` rows are collected to the driver.
    """

    def encode_votes(batch: pa.RecordBatch) -> dict:
        return {
            "pattern": _apply_labelling_functions(
                _WordBatch.of(batch["text"]), labellers
            )
            @ place_values
        }

    place_values = 3 ** np.arange(len(labellers))
    patterns_df = frames.map_batches(
        repartition_small_scan(frames.texts(docs)), encode_votes, "pattern bigint"
    )
    histogram = np.array(
        sorted(patterns_df.groupBy("pattern").count().collect()), np.int64
    ).reshape(-1, 2)
    votes = histogram[:, :1] // place_values % 3
    counts = histogram[:, 1]
    one_hot_votes = votes[:, :, None] == np.arange(3)
    # One pseudo-document per label, with mostly correct votes, prevents label switching.
    pseudo_counts = np.array([[0.6, 0.2, 0.2], [0.05, 0.2, 0.75]])[:, None, :]
    posterior = 0.2 ** (votes == BAD).sum(axis=1)
    for _ in range(steps):
        label_counts = np.stack([1 - posterior, posterior]) * counts
        vote_counts = (
            np.einsum("yp,plv->ylv", label_counts, one_hot_votes) + pseudo_counts
        )
        prior = (label_counts[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers, prior, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        posterior = model.posterior(votes)
    return model


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_rows: int = 20_000,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a hash-based sample.

    The sample has at most `max_rows` rows. Rows with a null `doc_id` contribute to the label model
    but are not sampled. If the sample is empty, the classifier always outputs 0.5.
    """
    label_model = fit_label_model(docs, labellers)

    def build_examples(batch: pa.RecordBatch) -> dict:
        texts = _WordBatch.of(batch["text"])
        return {
            "good": label_model.posterior(_apply_labelling_functions(texts, labellers)),
            "features": _to_sparse_vectors(texts),
        }

    texts_df = frames.texts(docs)
    sampled_df = texts_df.join(
        frames.sample_ids(texts_df.select("doc_id"), max_rows), "doc_id", "semi"
    )
    deduplicated_df = frames.deduplicate_by_id(sampled_df).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    schema = StructType().add("good", "double").add("features", VectorUDT())
    examples_df = freeze(frames.map_batches(deduplicated_df, build_examples, schema))
    if examples_df.isEmpty():
        return QualityModel(label_model, np.zeros(HASHED_FEATURES), 0.0)
    # Represent each soft label as one row per class, weighted by the posterior.
    soft_labels = F.posexplode(F.array(1 - F.col("good"), "good")).alias(
        "label", "weight"
    )
    weighted_df = examples_df.select("features", soft_labels).withColumn(
        "weight", F.col("weight") + 1e-3
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=40
    )
    classifier = estimator.fit(weighted_df)
    return QualityModel(
        label_model, classifier.coefficients.toArray(), classifier.intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` and `posterior` for each input row.

    `score` is the classifier's probability that the whole text is good, and `posterior` is the
    label model's. Both are 0 if the text is null or has no words. `predicted` is 1 when
    `score` >= 0.5. Null and duplicate ids pass through unchanged, and other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        texts = _WordBatch.of(batch["text"])
        row_indices, feature_indices, values = _extract_features(texts)
        logits = model.bias + np.bincount(
            row_indices, model.weights[feature_indices] * values, len(batch)
        )
        posterior = model.label_model.posterior(
            _apply_labelling_functions(texts, model.label_model.labellers)
        )
        scores = sigmoid(logits) * (texts.words.counts > 0)
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "posterior": posterior * (texts.words.counts > 0),
        }

    schema = "doc_id bigint, score double, predicted int, posterior double"
    return frames.map_batches(
        repartition_small_scan(frames.texts(docs)), score_batch, schema
    )


@dataclass(frozen=True)
class _WordBatch:
    """Tokenized texts with each word's row index, shape and consecutive-repeat flag."""

    words: TokenizedTexts
    owners: np.ndarray
    shapes: pa.Array
    shape_codes: np.ndarray
    stutters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordBatch:
        words = TokenizedTexts.of(texts)
        shapes = words.vocabulary
        codes = np.arange(len(words.vocabulary))
        # Replace lowercase runs first to leave few distinct strings for the other patterns.
        for pattern, replacement in sorted(
            _SHAPES, key=lambda shape: shape[1], reverse=True
        ):
            encoded = pc.replace_substring_regex(
                shapes, pattern, replacement
            ).dictionary_encode()
            shapes = encoded.dictionary
            codes = encoded.indices.to_numpy()[codes]
        row_indices = offsets_to_row_indices(words.offsets)
        is_repeat = ~(run_start_mask(words.codes) | run_start_mask(row_indices))
        return cls(words, row_indices, shapes, codes[words.codes], is_repeat)


def _apply_labelling_functions(
    texts: _WordBatch, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labelling function."""
    counts = texts.words.counts
    codes = texts.words.codes.astype(np.int64)
    safe_counts = np.maximum(counts, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(texts.owners[mask], minlength=len(counts)) / safe_counts

    def count_distinct(values: np.ndarray, cardinality: int) -> np.ndarray:
        keys = np.sort(texts.owners * cardinality + values)
        return np.bincount(
            keys[run_start_mask(keys)] // cardinality, minlength=len(counts)
        )

    num_codes = len(texts.words.vocabulary) + 1
    prev_codes = np.where(
        run_start_mask(texts.owners), num_codes - 1, np.roll(codes, 1)
    )
    measures = {
        "words": counts,
        "stutter": word_fraction(texts.stutters),
        "fresh_pairs": count_distinct(prev_codes * num_codes + codes, num_codes**2)
        / safe_counts,
        "variety": np.log1p(count_distinct(codes, num_codes)) / np.log1p(safe_counts),
    }
    for name, pattern in _SHAPE_MEASURES.items():
        matches = pc.match_substring_regex(texts.shapes, pattern).to_numpy(
            zero_copy_only=False
        )
        measures[name] = word_fraction(matches[texts.shape_codes])
    return np.stack(
        [labeller.vote(measures[labeller.measure]) for labeller in labellers], axis=1
    )


def _extract_features(texts: _WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed word and shape features as sorted (row index, feature index, value) arrays.

    Values are square roots of relative term frequencies. A word that repeats the previous word
    maps to feature 0 instead of its hashed index.
    """
    word_hashes = np.where(texts.stutters, 0, texts.words.names())
    shape_hashes = hash_strings(texts.shapes)[texts.shape_codes] >> 32
    feature_indices = (np.stack([word_hashes, shape_hashes]) % HASHED_FEATURES).astype(
        np.int64
    )
    keys, counts = np.unique(
        texts.owners * HASHED_FEATURES + feature_indices, return_counts=True
    )
    row_indices, feature_indices = np.divmod(keys, HASHED_FEATURES)
    return (
        row_indices,
        feature_indices,
        np.sqrt(counts / texts.words.counts[row_indices]),
    )


def _to_sparse_vectors(texts: _WordBatch) -> pa.StructArray:
    """Return the features as Spark ML sparse vectors in Arrow format."""
    row_indices, feature_indices, values = _extract_features(texts)
    num_rows = len(texts.words.counts)
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
    fields = [
        np.zeros(num_rows, np.int8),
        np.full(num_rows, HASHED_FEATURES, np.int32),
        to_list_array(offsets, feature_indices.astype(np.int32)),
        to_list_array(offsets, values),
    ]
    vector_type = to_arrow_type(VectorUDT.sqlType())
    return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)
