import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.samples import create_test_df, edge_case_rows, generate_prose
from tillworks.llm import queries
from tillworks.llm.linear import SparseRows, sample_training_rows
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.toxicity import (
    NUM_FEATURES,
    drop_toxic,
    fit_cumulative_link,
    fit_severity_model,
    score_toxicity,
)
from tillworks.llm.words import PUNCTUATION

LABELS_SCHEMA = "doc_id long, toxic long"
# Placeholders for toxic language, in increasing order of severity.
TOXIC_PHRASES = ["", "Grumble!", "grumble, snarl", "grumble snarl ROAR"]


def generate_graded_text(seed: int) -> str:
    return f"{generate_prose(seed, 40)} {TOXIC_PHRASES[max(seed % 8 - 4, 0)]}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, generate_graded_text(n)) for n in range(800)] + [
        (800, None),
        (0, generate_graded_text(0)),
    ]
    labels = [(n, max(n % 8 - 4, 0)) for n in range(801)] + [
        (7, 0),
        (1, None),
        (None, 3),
        (999, 3),
    ]
    return fit_severity_model(
        create_test_df(spark, docs), create_test_df(spark, labels, LABELS_SCHEMA)
    )


def test_recovers_weights_and_thresholds_from_simulated_grades():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.5]
    thresholds = [-1.0, 0.5, 3.0]
    x = rng.normal(size=(30_000, 3))
    grades = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    rows = SparseRows(
        RaggedArray.from_lengths(np.tile(range(3), len(x)), [3] * len(x)), x.ravel()
    )
    fitted_params = np.concatenate(fit_cumulative_link(rows, 3, grades, l2=0.01))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.08)


def test_predicts_grades_for_unseen_texts(spark, model):
    assert (
        list(model.thresholds) == sorted(model.thresholds)
        and len(model.thresholds) == 3
    )
    docs = create_test_df(
        spark, [(n, generate_graded_text(n)) for n in range(1004, 1008)]
    )
    scored = sorted(score_toxicity(docs, model).collect())
    assert [(row.grade, row.toxic) for row in scored] == [(n, n > 0) for n in range(4)]
    assert [row.expected_severity for row in scored] == pytest.approx(range(4), abs=0.2)


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    non_toxic_rows = edge_case_rows(long_words=100)
    docs = create_test_df(spark, [*non_toxic_rows, (99, generate_graded_text(7))])
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in docs.exceptAll(filtered).collect()] == [99]


def test_long_texts_are_scored_without_truncation(spark, model):
    rows = [
        (1, generate_prose(0, 50_000) + " a b c"),
        (2, f"{generate_prose(0, 50_000)} {TOXIC_PHRASES[3]}"),
    ]
    benign, abusive = sorted(
        score_toxicity(create_test_df(spark, rows), model).collect()
    )
    assert abusive.expected_severity > benign.expected_severity and not benign.toxic


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_fit_without_toxic_examples_flags_nothing(spark, labels):
    docs = create_test_df(spark, [(1, TOXIC_PHRASES[3])])
    model = fit_severity_model(
        docs, create_test_df(spark, labels, LABELS_SCHEMA), split_flagged_into=3
    )
    assert score_toxicity(docs, model).collect() == [(1, 0.0, 0, 0.0, False)]
    assert score_toxicity(create_test_df(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    def sample(num_partitions):
        ids = corpus().select(col("doc_id").alias("id")).repartition(num_partitions)
        return sorted(
            sample_training_rows(corpus(), ids, 50, "doc_id", "text").collect()
        )

    assert 30 < len(sample(1)) <= 50 and sample(1) == sample(5)


def test_held_out_accuracy_on_corpus_labels(corpus):
    docs = corpus(size="sf0.1")
    labels = corpus("labels", "sf0.1")
    model = fit_severity_model(
        docs, labels.where("doc_id % 4 > 0"), split_flagged_into=3
    )
    held_out = labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS label")
    scored = score_toxicity(docs.join(held_out, "doc_id"), model).join(
        held_out, "doc_id"
    )
    flag_rate_by_label = dict(
        scored.selectExpr("label", "int(toxic)").groupBy("label").avg("toxic").collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.01


def test_toxicity_severities_query_matches_reference(spark, folders, corpus):
    model = queries.severity_model(spark, folders["sf0.001"])
    weights = dict(zip(model.weights.features.tolist(), model.weights.values.tolist()))

    def reference_severity(text: str) -> float:
        words = [
            word.decode().lower().strip(PUNCTUATION) for word in text.encode().split()
        ]
        bucket_counts = Counter(
            xxh64_intdigest(word.encode()) % (NUM_FEATURES - 1) + 1 for word in words
        )
        score = sum(
            weights.get(bucket, 0) * math.log2(1 + count)
            for bucket, count in bucket_counts.items()
        )
        score += weights[0] * len(words) / 300
        return sum(
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )

    actual = queries.toxicity_severities(spark, folders["sf0.001"])
    expected = {doc.doc_id: reference_severity(doc.text) for doc in corpus().collect()}
    scores = dict(actual.select("doc_id", "expected_severity").collect())
    assert scores == pytest.approx(expected) and len(set(scores.values())) > 20
