"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. A text's logit sums the term weights and all
pairwise dot products, so an insult combined with a group name can score higher than the two do
separately. Term frequencies are square-root scaled. Linear weights are non-negative, so benign
words cannot offset an insult; only pairwise interactions can lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    run_start_mask,
    find_in_sorted,
    hash_strings,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from ordergate.llm.descent import minimize, sigmoid
from ordergate.operators.frames import repartition_small_scan
from ordergate.session import freeze

# Each word also emits its prefixes of these lengths, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)
# Interactions grow quadratically with term count, so latent vectors get a stronger L1 penalty.
_VECTOR_PENALTY = 8
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}\s]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `parameters` has one row per term (weight, latent vector) plus a bias row."""

    terms: np.ndarray
    parameters: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. `text` must not be null."""

        @F.arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(_vectorize_texts(batch, self.terms).logits(self.parameters)[0])
            )

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 2048,
    rank: int = 4,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `toxic` 0 or 1) and the full text of those documents.

    Samples at most `max_rows` labelled documents by hash. Spark selects the `max_terms` terms
    with the highest mutual information with the label, and only those features are collected to
    the driver. `rank` is the latent dimension and `l1_penalty` the regularization strength.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Conflicting
    labels resolve to 1. With no labels, every text scores just under 0.5.
    """
    valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labelled_df = frames.texts(docs).join(
        frames.sample_ids(doc_labels, max_rows), "doc_id"
    )
    sample_df = freeze(frames.deduplicate_by_id(labelled_df))
    terms = _select_informative_terms(sample_df, max_terms)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        features = _vectorize_texts(batch["text"], terms)
        slots = to_list_array(features.offsets, features.slots.astype(np.int32))
        passthrough = {name: batch[name] for name in ("doc_id", "toxic")}
        return {
            **passthrough,
            "slots": slots,
            "values": to_list_array(features.offsets, features.values),
        }

    schema = "doc_id bigint, toxic int, slots array<int>, values array<float>"
    encoded = (
        frames.map_batches(sample_df, encode_batch, schema).toArrow().sort_by("doc_id")
    )
    slots = encoded["slots"].combine_chunks()
    examples = _TermFeatures(
        sizes_to_offsets(pc.list_value_length(slots).to_numpy()),
        slots.flatten().to_numpy(),
        encoded["values"].combine_chunks().flatten().to_numpy(),
    )
    return ToxicityModel(
        terms, _fit(examples, encoded["toxic"].to_numpy(), len(terms), rank, l1_penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1] and `predicted` (1 if score >= 0.5) for each input row.

    Scores depend only on the full text. Null or empty text gets the model's base rate. Null and
    duplicate ids pass through unchanged, and other columns are ignored.
    """
    frames.limit_arrow_batches(docs.sparkSession)
    scored_df = repartition_small_scan(frames.texts(docs)).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    frames.limit_arrow_batches(docs.sparkSession)
    return docs.where(model.score(frames.sanitize_text()) < threshold)


@dataclass(frozen=True)
class _TermFeatures:
    """A sparse document-term matrix in CSR format, with term indices in `slots`."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def logits(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return logits and the per-text vector sums that give the interactions in linear time."""
        row_indices = offsets_to_row_indices(self.offsets)

        def sum_by_text(per_term: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                row_indices, per_term[self.slots] * values, len(self.offsets) - 1
            )

        linear, *factor_sums = (
            sum_by_text(column, self.values) for column in parameters.T
        )
        sum_of_squares = sum_by_text(
            (parameters[:, 1:] ** 2).sum(axis=1), self.values**2
        )
        interactions = 0.5 * (sum(x**2 for x in factor_sums) - sum_of_squares)
        return parameters[-1, 0] + linear + interactions, np.array(factor_sums)


def _hash_terms(batch: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased tokens and one row of word and stem hashes per distinct token."""
    tokens = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(batch), _NON_WORD_PATTERN, " ")
    )
    term_hashes = [hash_strings(tokens.vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            tokens.vocabulary, 0, length
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
        term_hashes.append(stem_hashes + (stem_hashes != term_hashes[0]))
    return tokens, np.stack(term_hashes, axis=1).view(np.int64)


def _count_slots_by_text(
    tokens: TokenizedTexts, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text, slot) pairs and their counts from each token's slots (-1 if none)."""
    # A short word equals its own stems, so mask those to count it only once.
    slots = np.column_stack(
        [slots[:, 0], np.where(slots[:, 1:] == slots[:, :1], -1, slots[:, 1:])]
    )
    has_slot = (slots >= 0).any(axis=1)[tokens.codes]
    token_slots = slots[tokens.codes[has_slot]]
    pairs = np.sort(
        (offsets_to_row_indices(tokens.offsets)[has_slot, None] << 32 | token_slots)[
            token_slots >= 0
        ]
    )
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _vectorize_texts(batch: pa.Array, terms: np.ndarray) -> _TermFeatures:
    tokens, term_hashes = _hash_terms(batch)
    row_indices, slots, counts = _count_slots_by_text(
        tokens, find_in_sorted(terms, term_hashes)
    )
    # Normalize for length, since longer texts match more terms by chance.
    length_norms = (1 + tokens.counts / 200) ** -0.25
    values = (np.sqrt(counts) * length_norms[row_indices]).astype(np.float32)
    return _TermFeatures(
        sizes_to_offsets(np.bincount(row_indices, minlength=len(batch))), slots, values
    )


def _select_informative_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms with the highest mutual information with the label."""

    def count_terms(batch: pa.RecordBatch) -> dict:
        tokens, term_hashes = _hash_terms(batch["text"])
        terms, slots = np.unique(term_hashes, return_inverse=True)
        row_indices, slots, _ = _count_slots_by_text(
            tokens, slots.reshape(term_hashes.shape)
        )
        toxic_freq = np.bincount(
            slots[batch["toxic"].to_numpy()[row_indices] == 1], minlength=len(terms)
        )
        return {
            "term": terms,
            "toxic": toxic_freq,
            "seen": np.bincount(slots, minlength=len(terms)),
        }

    def weighted_entropy(positives: Column, total: Column) -> Column:
        total_term, *class_terms = (
            n * F.log(F.greatest(n, F.lit(1)))
            for n in (total, positives, total - positives)
        )
        return total_term - class_terms[0] - class_terms[1]

    num_docs, num_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    toxic_freq = F.col("toxic")
    doc_freq = F.col("seen")
    top_terms_df = (
        frames.map_batches(
            sample_df, count_terms, "term bigint, toxic bigint, seen bigint"
        )
        .groupBy("term")
        .agg(F.sum(toxic_freq).alias("toxic"), F.sum(doc_freq).alias("seen"))
        .where(doc_freq > 1)
        .orderBy(
            weighted_entropy(toxic_freq, doc_freq)
            + weighted_entropy(num_toxic - toxic_freq, num_docs - doc_freq),
            "term",
        )
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms_df.collect()], np.int64))


def _fit(
    features: _TermFeatures,
    labels: np.ndarray,
    num_terms: int,
    rank: int,
    l1_penalty: float,
) -> np.ndarray:
    row_indices = offsets_to_row_indices(features.offsets)
    odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    # Upweight the minority class only partially; full balancing gives too many false positives.
    sample_weights = np.where(labels == 1, odds ** (-2 / 3), 1.0)

    def sum_by_term(
        per_text: np.ndarray, values: np.ndarray = features.values
    ) -> np.ndarray:
        return np.bincount(
            features.slots, per_text[row_indices] * values, num_terms + 1
        ).astype(float)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        logits, factor_sums = features.logits(parameters)
        errors = (sigmoid(logits) - labels) * sample_weights
        grad = np.stack(
            [sum_by_term(errors), *(sum_by_term(errors * x) for x in factor_sums)],
            axis=1,
        )
        grad[:, 1:] -= (
            sum_by_term(errors, features.values**2)[:, None] * parameters[:, 1:]
        )
        # An empty pseudo-example with a soft label of 0.45 keeps the bias finite.
        grad[-1, 0] = errors.sum() + sigmoid(parameters[-1, 0]) - 0.45
        return grad

    initial_params = np.random.default_rng(0).normal(0, 0.05, (num_terms + 1, rank + 1))
    l1_weights = np.tile(
        [l1_penalty, *[_VECTOR_PENALTY * l1_penalty] * rank], (num_terms + 1, 1)
    )
    initial_params[-1, 0], l1_weights[-1, 0] = np.log(odds), 0
    lower_bounds = np.full(initial_params.shape, -np.inf)
    lower_bounds[:-1, 0] = 0
    # Warm up without L1 so the latent vectors can grow; their gradient vanishes at zero.
    warm_params = minimize(compute_gradient, initial_params, steps=20, rate=0.05)
    return minimize(
        compute_gradient,
        warm_params,
        steps=150,
        rate=0.3,
        lasso=l1_weights,
        floor=lower_bounds,
    )
