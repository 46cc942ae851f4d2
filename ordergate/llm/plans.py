"""Predefined queries over the corpus tables in `data_dir`, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import bpe, mixing
from ordergate.llm.exact_dedup import find_exact_duplicates
from ordergate.llm.extraction import extract_main_text, fit_content_model
from ordergate.llm.merge_replay import Vocabulary
from ordergate.llm.near_dedup import cluster_near_duplicates
from ordergate.llm.page_layouts import generate_synthetic_pages
from ordergate.llm.quality import fit_quality, score_quality
from ordergate.llm.substring_dedup import remove_repeated_passages
from ordergate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ordergate.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~is_held_out()))


def build_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two epochs each."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def compute_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's token `ids`, token count, and SHA-256 of the ids and decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.encode(docs, Vocabulary.from_rank_file(path), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    model = fit_content_model(generate_synthetic_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    dedup_df, _ = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a text digest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return compute_token_digests(read_table(spark, data_dir, "documents")).drop("ids")
