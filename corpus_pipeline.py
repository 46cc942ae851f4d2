"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables.
All stages except the last preserve the input columns. Null text is treated as empty, and empty
input produces empty output. Exact deduplication also drops duplicate rows and rows with a null
`doc_id`. Mixing then emits a document once per pass that selects it, under the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import plans
from ordergate.llm.exact_dedup import drop_exact_duplicates
from ordergate.llm.near_dedup import drop_near_duplicates
from ordergate.llm.toxicity import drop_toxic
from ordergate.session import unique_work_folder
from ordergate.sources.tables import read_table, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, plans.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, in which each document is dropped, truncated, kept or duplicated."""
    mixed_df = plans.build_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return plans.compute_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each to `<output_dir>/<stage>.parquet`.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or unique_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = read_table(spark, output_dir, name)
    return docs
