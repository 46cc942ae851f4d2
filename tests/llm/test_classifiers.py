import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordergate.llm import plans
from ordergate.llm.quality import (
    LabellingFunction,
    fit_label_model,
    fit_quality,
    score_quality,
)
from ordergate.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from ordergate.sources.tables import read_table
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, prose, table


@pytest.fixture(scope="module")
def labels(spark, shop_dir):
    return read_table(spark, shop_dir, "labels")


def recall_per_class(rows, label_col):
    return [
        np.mean([row.predicted == value for row in rows if row[label_col] == value])
        for value in (0, 1)
    ]


def test_quality_predictions_match_unseen_labels(documents, labels, odd):
    model = fit_quality(documents)
    bad_recall, good_recall = recall_per_class(
        score_quality(documents, model).join(labels, "doc_id").collect(), "quality"
    )
    assert bad_recall > 0.9 and good_recall > 0.97

    rows = score_quality(odd, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(3)
    true_accuracies = {"symbols": 0.95, "capitals": 0.8, "letterless": 0.65}

    def make_text(is_good):
        markers = zip(["a$", "AA", "12"], true_accuracies.values())
        return " ".join(
            marker if (rng.random() < accuracy) != is_good else "word"
            for marker, accuracy in markers
        )

    docs_df = table(spark, [(n, make_text(rng.random() < 0.7)) for n in range(8000)])
    model = fit_label_model(
        docs_df,
        [LabellingFunction(name, bad=0.3, good=0.1) for name in true_accuracies],
        steps=500,
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert list(model.accuracies().values()) == pytest.approx(
        list(true_accuracies.values()), abs=0.04
    )


def test_quality_model_fits_edge_cases_and_empty_input(odd, nothing):
    assert score_quality(nothing, fit_quality(odd)).count() == 0
    assert {
        row.score for row in score_quality(odd, fit_quality(nothing)).collect()
    } == {0, 0.5}


def test_detects_toxicity_in_held_out_documents(spark, shop_dir):
    larger_dir = shop_dir.replace("sf0.01", "sf0.1")
    scored_df = plans.toxicity_scores(spark, larger_dir).join(
        read_table(spark, larger_dir, "labels"), "doc_id"
    )
    held_out = [row for row in scored_df.collect() if row.held_out]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    clean_recall, toxic_recall = recall_per_class(held_out, "toxic")
    assert clean_recall > 0.98 and toxic_recall > 0.9


def test_held_out_labels_do_not_leak_into_training(
    documents, labels, shop_dir, tmp_path
):
    flipped_label = F.when(plans.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline_model = plans.train_toxicity_model(documents, shop_dir)
    flipped_model = plans.train_toxicity_model(documents.repartition(5), str(tmp_path))
    assert np.array_equal(baseline_model.parameters, flipped_model.parameters)


def test_learns_word_interactions_that_linear_model_cannot(spark):
    # Synthetic slurs: each is toxic when paired with one group and harmless with the other.
    cases = [
        ("grik", "elves", 1),
        ("grik", "trolls", 0),
        ("snub", "elves", 0),
        ("snub", "trolls", 1),
    ]
    rows = [(n, *cases[n % 4]) for n in range(1200)]
    docs_df = table(
        spark, [(n, f"{slur} {prose(n, 8, 60)} {group}") for n, slur, group, _ in rows]
    )
    labels_df = spark.createDataFrame(
        [(row[0], row[3]) for row in rows], "doc_id long, toxic int"
    )

    def evaluate_accuracy(rank):
        model = fit_toxicity(docs_df, labels_df.where("doc_id < 800"), rank=rank)
        scored_df = score_toxicity(docs_df.where("doc_id >= 800"), model).join(
            labels_df, "doc_id"
        )
        return np.mean(recall_per_class(scored_df.collect(), "toxic"))

    assert evaluate_accuracy(rank=4) > 0.97
    assert evaluate_accuracy(rank=0) < 0.76


def test_learns_toxicity_from_term_frequency(spark):
    # A synthetic insult appears once in each clean text and six times in each toxic text.
    texts = [
        f"{'grik ' * (1 + n % 2 * 5)}{prose(n, 30 - n % 2 * 5, 60)}" for n in range(600)
    ]
    docs_df = table(spark, list(enumerate(texts)))
    labels_df = spark.range(600).selectExpr("id AS doc_id", "id % 2 AS toxic")
    model = fit_toxicity(docs_df, labels_df.where("doc_id < 400"))
    scored_df = score_toxicity(docs_df.where("doc_id >= 400"), model).join(
        labels_df, "doc_id"
    )
    assert min(recall_per_class(scored_df.collect(), "toxic")) > 0.97
    assert model.parameters[:-1, 0].min() >= 0


def test_toxicity_handles_edge_cases_and_missing_labels(spark, odd, nothing):
    label_rows = [
        (5, 1),
        (5, 0),
        (6, 1),
        (1, 0),
        (7, None),
        (8, 3),
        (None, 1),
        (99, 1),
        (4, 0),
        (2, 0),
    ]
    # Two examples are too few to train on, so add more labelled copies of the long text.
    training_rows = [(n, LONG_TEXT if n % 2 else "kind words") for n in range(100, 160)]
    label_rows += [(n, n % 2) for n, _ in training_rows]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity(odd.union(table(spark, training_rows)), labels_df)
    rows = score_toxicity(odd, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in rows if row.predicted} == {5, 6}
    clean_df = drop_toxic(odd, model)
    assert (
        clean_df.columns == odd.columns and clean_df.count() == len(EDGE_CASE_ROWS) - 2
    )

    empty_model = fit_toxicity(nothing, labels_df)
    assert {row.predicted for row in score_toxicity(odd, empty_model).collect()} == {0}
    assert score_toxicity(nothing, empty_model).count() == 0
