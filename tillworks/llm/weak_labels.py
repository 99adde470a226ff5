"""A quality classifier trained with weak supervision instead of hand labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement (Dawid and Skene, 1979). The resulting posterior labels train a linear
model over hashed features, which can also score the texts that the labellers abstain on.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from tillworks.llm.labellers import (
    ABSTAIN,
    BAD,
    DEFAULT_LABELLERS,
    GOOD,
    Labeller,
    text_statistics,
)
from tillworks.llm.linear import (
    SparseRows,
    Weights,
    collect_examples,
    logistic,
    minimize,
    sigmoid,
    sample_training_rows,
)
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.words import split_words, stable_hashes

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 64 << 20

_VOTE_VALUES = (BAD, ABSTAIN, GOOD)
# The odd 64-bit multiplier used for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's confusion matrix.

    `chances[true_label, labeller, vote]` is P(vote | true_label), where label 1 is good.
    """

    prior: float
    chances: np.ndarray

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        p_bad = (1 - self.prior) * self.chances[0]
        p_good = self.prior * self.chances[1]
        return (p_bad[:, BAD] + p_good[:, GOOD]) / (1 - (p_bad + p_good)[:, ABSTAIN])

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good text and each vote's log-likelihood ratio."""
        return np.log(self.prior / (1 - self.prior)), np.log(
            self.chances[1] / self.chances[0]
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        prior_log_odds, log_ratios = self.evidence()
        terms = (
            lit(row)[votes[labeller]]
            for labeller, row in enumerate(log_ratios.tolist())
        )
        return logistic(sum(terms, lit(float(prior_log_odds))))


@dataclass(frozen=True)
class QualityScorer:
    """A linear quality model, with the estimated accuracy of each labeller used to train it."""

    weights: Weights
    bias: float
    labeller_accuracies: dict[str, float]


def fit_quality_scorer(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = DEFAULT_LABELLERS,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    l2: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityScorer:
    """Fit the label model on all documents, and the scorer on at most `max_training_rows` of them.

    Long texts are not truncated; fewer are sampled so that their features fit `max_training_bytes`.
    The label model collects only one count per vote pattern, at most 3 ** len(labellers) rows.
    Null texts are treated as empty. Duplicate rows all contribute votes, but each id is sampled at
    most once and null ids are never sampled. With no documents, every score is 0.5.
    """
    stats = text_statistics(text_col)
    patterns = (
        docs.groupBy(_apply_labellers(stats, labellers).alias("votes"))
        .count()
        .collect()
    )
    label_model = fit_label_model(
        np.array([votes for votes, _ in sorted(patterns)], int).reshape(
            -1, len(labellers)
        ),
        np.array([count for _, count in sorted(patterns)], float),
    )

    sample = sample_training_rows(
        docs, docs.select(col(id_col).alias("id")), max_training_rows, id_col, text_col
    )
    posterior = label_model.posterior(
        _apply_labellers(text_statistics("text"), labellers)
    )
    features, targets = collect_examples(
        sample, surface_features, "text", posterior, max_training_bytes
    )
    n_features = 1 << FEATURE_BITS
    weights, bias = fit_logistic(features, n_features, targets, l2)
    accuracies = dict(zip(labellers, label_model.accuracies().tolist()))
    return QualityScorer(
        Weights(n_features, np.arange(n_features), weights), bias, accuracies
    )


def score_quality(
    docs: DataFrame,
    scorer: QualityScorer,
    min_score: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column, a `quality_score` from 0 to 1, and `kept` (score >= `min_score`).

    Null or empty texts have no features and are scored by the bias alone; long texts are not
    truncated. There is exactly one output row per input row, including duplicates and null ids.
    """
    weighted_sum = scorer.weights.score(docs.sparkSession, surface_features, text_col)
    score = logistic(weighted_sum + scorer.bias)
    return docs.select(
        id_col, score.alias("quality_score"), (score >= min_score).alias("kept")
    )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> LabelModel:
    """Fit the label model by expectation-maximisation over vote `patterns` and their `counts`.

    Initialising from the fraction of good votes determines which latent class is the good one.
    Add-one (Laplace) smoothing keeps any single vote from being conclusive.
    """
    one_hot = patterns[:, :, None] == np.array(_VOTE_VALUES)
    p_good = (one_hot[:, :, GOOD].sum(axis=1) + 0.5) / (
        (patterns != ABSTAIN).sum(axis=1) + 1
    )
    for _ in range(max_iter):
        vote_counts = (
            np.einsum("tp,plv->tlv", counts * np.array([1 - p_good, p_good]), one_hot)
            + 1
        )
        model = LabelModel(
            (counts @ p_good + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prior_log_odds, log_ratios = model.evidence()
        previous = p_good
        p_good = sigmoid(prior_log_odds + np.einsum("plv,lv->p", one_hot, log_ratios))
        if np.allclose(p_good, previous, rtol=0, atol=1e-9):
            break
    return model


def fit_logistic(
    features: SparseRows, n_features: int, targets: np.ndarray, l2: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression to soft labels, returning the weights and bias."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.dot(params) + params[-1]
        error = sigmoid(logits) - targets
        loss = (np.logaddexp(0, logits) - targets * logits).sum() + l2 * (
            params @ params
        ) / 2
        return (
            loss,
            np.append(features.column_sums(error, n_features), error.sum())
            + l2 * params,
        )

    solution = minimize(objective, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def surface_features(texts: pa.Array) -> SparseRows:
    """Hash words and word-shape bigrams into features weighted by sqrt(relative frequency).

    Identical adjacent words get a dedicated shape, capturing repetition without longer n-grams.
    """
    words = split_words(texts)
    ids = words.ids.values
    is_first_word = np.diff(words.ids.owners(), prepend=-1) > 0
    shapes = _word_shapes(words.distinct)[ids]
    prev_shapes = np.where(
        is_first_word, 0, np.where(ids == np.roll(ids, 1), 1, np.roll(shapes, 1))
    )
    keys = np.column_stack(
        [stable_hashes(words.distinct)[ids], prev_shapes << np.uint64(32) | shapes]
    )
    buckets = (keys.ravel() * _HASH_MULTIPLIER) >> np.uint64(64 - FEATURE_BITS)
    feature_ids = RaggedArray(buckets.astype(np.int64), 2 * words.ids.bounds)
    indices, counts = feature_ids.tally()
    return SparseRows(
        indices, np.sqrt(counts / feature_ids.lengths()[indices.owners()])
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's shape as the character classes of its first byte and last two bytes.

    Lowercase letters, uppercase letters and digits each collapse to a single class.
    """
    byte_class = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        byte_class[ord(first) : ord(last) + 1] = ord(first)
    byte_class[0x80:] = ord("a")
    utf8 = RaggedArray.from_binary(words)
    starts, ends = utf8.bounds[:-1], utf8.bounds[1:]
    first, second, third = byte_class[
        utf8.values[[starts, np.maximum(starts, ends - 2), ends - 1]]
    ]
    return (first * 256 + second) * 256 + third


def _apply_labellers(stats: Column, labellers: Mapping[str, Labeller]) -> Column:
    return array(
        *(coalesce(labeller(stats), lit(ABSTAIN)) for labeller in labellers.values())
    )
