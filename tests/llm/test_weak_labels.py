import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.samples import create_test_df, edge_case_rows, generate_prose
from tillworks.llm import queries
from tillworks.llm.labellers import (
    ABSTAIN,
    BAD,
    DEFAULT_LABELLERS,
    GOOD,
    text_statistics,
)
from tillworks.llm.linear import BYTES_PER_FEATURE, collect_examples
from tillworks.llm.weak_labels import (
    FEATURE_BITS,
    fit_label_model,
    fit_quality_scorer,
    score_quality,
    surface_features,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.65, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracy) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < [0.5, 0.1, 0.3, 0, 0.2]] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracy, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)

    prior_log_odds, vote_log_odds = model.evidence()
    posterior_preds = (
        prior_log_odds + vote_log_odds[np.arange(5), votes].sum(axis=1, keepdims=True)
        > 0
    )
    majority_preds = votes.mean(axis=1, keepdims=True) >= ABSTAIN
    assert (posterior_preds == is_good).mean() > (
        majority_preds == is_good
    ).mean() + 0.03


def test_text_statistics_counts_words_and_lines(spark):
    docs = create_test_df(spark, [(1, "the cat, the DOG. \n\n$5 off\nthe end!")])
    counts = docs.select(text_statistics("text")).first()[0]
    assert (counts.n_words, counts.n_plain_words, counts.n_shouted_words) == (8, 7, 1)
    assert (counts.n_function_words, counts.n_equal_word_pairs) == (3, 3)
    assert (counts.n_lines, counts.n_closed_lines) == (3, 2)


def test_held_out_predictions_match_ground_truth_labels(corpus):
    docs = corpus(size="sf0.01")
    scorer = fit_quality_scorer(docs.where("doc_id % 3 > 0"))
    scored = score_quality(docs.where("doc_id % 3 = 0"), scorer)
    labelled = scored.join(corpus("labels", "sf0.01"), "doc_id").selectExpr(
        "quality", "int(kept)"
    )
    keep_rate_by_label = dict(labelled.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.15
    assert set(scorer.labeller_accuracies) == set(DEFAULT_LABELLERS)


def test_fit_with_row_limit_is_independent_of_partitioning(corpus):
    scorer_a, scorer_b = (
        fit_quality_scorer(corpus().repartition(n), max_training_rows=50)
        for n in (1, 4)
    )
    assert np.array_equal(scorer_a.weights.values, scorer_b.weights.values)


def test_scores_all_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = create_test_df(spark, rows)
    scored = score_quality(docs, fit_quality_scorer(docs)).collect()
    scores = {row.doc_id: row.quality_score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]


def test_empty_training_set_produces_neutral_scores(spark):
    scorer = fit_quality_scorer(create_test_df(spark, []))
    assert score_quality(create_test_df(spark, []), scorer).collect() == []
    assert score_quality(create_test_df(spark, [(1, "a")]), scorer).collect() == [
        (1, 0.5, True)
    ]


def reference_features(text: str) -> dict[int, float]:
    """Return the square root of each hashed feature's relative frequency, computed word by word."""
    keys, prev_word, prev_shape = [], None, 0
    for word in text.encode().split():
        boundary_bytes = bytes([word[0], word[max(len(word) - 2, 0)], word[-1]])
        for char_class, replacement in [
            (rb"[a-z\x80-\xff]", b"a"),
            (rb"[A-Z]", b"A"),
            (rb"[0-9]", b"0"),
        ]:
            boundary_bytes = re.sub(char_class, replacement, boundary_bytes)
        shape = int.from_bytes(boundary_bytes)
        keys += [
            xxh64_intdigest(word),
            (1 if word == prev_word else prev_shape) << 32 | shape,
        ]
        prev_word, prev_shape = word, shape
    bucket_counts = Counter(
        key * 0x9E3779B97F4A7C15 % 2**64 >> 64 - FEATURE_BITS for key in keys
    )
    return {
        bucket: math.sqrt(count / len(keys)) for bucket, count in bucket_counts.items()
    }


def test_quality_scores_query_matches_reference(spark, folders, corpus):
    scorer = fit_quality_scorer(corpus())

    def reference_score(text: str) -> float:
        terms = (
            scorer.weights.values[bucket] * x
            for bucket, x in reference_features(text).items()
        )
        return 1 / (1 + math.exp(-scorer.bias - sum(terms)))

    actual = queries.quality_scores(spark, folders["sf0.001"]).select(
        "doc_id", "quality_score"
    )
    expected = {doc.doc_id: reference_score(doc.text) for doc in corpus().collect()}
    assert dict(actual.collect()) == pytest.approx(expected)


def test_sample_respects_byte_limit_without_truncating_texts(spark):
    def collect_example_sizes(num_partitions, max_bytes):
        docs = create_test_df(
            spark,
            [(n, generate_prose(n, 2000)) for n in range(12)],
            partitions=num_partitions,
        )
        rows, ids = collect_examples(
            docs, surface_features, "text", col("doc_id"), max_bytes
        )
        return dict(
            zip(ids.tolist(), (rows.features.lengths() * BYTES_PER_FEATURE).tolist())
        )

    unbounded = collect_example_sizes(3, None)
    bounded = collect_example_sizes(3, 60_000)
    assert bounded.items() < unbounded.items()
    assert 60_000 - max(unbounded.values()) < sum(bounded.values()) <= 60_000
    assert collect_example_sizes(1, 60_000) == bounded
