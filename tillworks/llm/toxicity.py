"""Grade toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to grades:
P(grade > k) = sigmoid(score - threshold k). Grade 0 is non-toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, greatest, lit, log, struct

from tillworks.llm.linear import (
    SparseRows,
    Weights,
    collect_examples,
    extract_sparse_features,
    logistic,
    minimize,
    sigmoid,
    sample_training_rows,
)
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.words import PUNCTUATION, split_words, stable_hashes
from tillworks.session import stage

NUM_FEATURES = 1 << 22
MAX_TRAINING_ROWS = 20_000

_LENGTH_FEATURE = 0
_WORDS_PER_PAGE = 300
# Minimum z-score for a word to be considered associated with toxicity.
_SIGNIFICANCE_THRESHOLD = 3.0


@dataclass(frozen=True)
class SeverityModel:
    """The `weights` shared by all grades, and ascending `thresholds`, one per grade above 0."""

    weights: Weights
    thresholds: tuple[float, ...]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    split_flagged_into: int | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    l2: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "toxic",
) -> SeverityModel:
    """Fit the model on a sample of at most `max_training_rows` labeled documents.

    Grades are non-negative integers. For binary labels, `split_flagged_into` bins the flagged
    documents into that many equal-sized grades by their weighted toxic word counts.

    Null or negative grades and labels with no matching document are ignored. Duplicate labels
    resolve to the maximum grade, and duplicate documents to the maximum text. With no toxic
    examples, the model classifies everything as non-toxic.
    """
    max_grades = (
        labels.where(col(grade_col) >= 0)
        .groupBy(col(id_col).alias("id"))
        .agg(F.max(grade_col).cast("long").alias("grade"))
    )
    sample = stage(
        sample_training_rows(docs, max_grades, max_training_rows, id_col, text_col)
    )
    if sample.where("grade > 0").isEmpty():
        return SeverityModel(
            Weights(NUM_FEATURES, np.zeros(1, int), np.zeros(1)), (float("inf"),)
        )

    features, scales = _select_toxic_features(sample)
    rows, grades = collect_examples(
        sample,
        lambda texts: word_features(texts).select(features, scales),
        "text",
        col("grade"),
    )
    if split_flagged_into:
        toxic_word_scores = rows.dot((features != _LENGTH_FEATURE).astype(float))
        grades = _split(grades > 0, toxic_word_scores, split_flagged_into)
    weights, thresholds = fit_cumulative_link(rows, len(features), grades, l2)
    return SeverityModel(
        Weights(NUM_FEATURES, features, weights * scales), tuple(thresholds.tolist())
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column, `expected_severity`, median `grade`, `toxic_probability` and `toxic`.

    `toxic_probability` is P(grade > 0), and `toxic` is true if it is strictly greater than
    `max_probability`. Null or empty text is scored as having no words, and long text is not
    truncated. Returns one row per input row, including duplicates and null ids. Empty input gives
    an empty result.
    """
    prediction = _toxicity_scores(docs, model, max_probability, text_col)
    return docs.select(id_col, prediction.alias("verdict")).select(id_col, "verdict.*")


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    max_probability: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that `score_toxicity` flags, without a shuffle. Other rows are unchanged."""
    return docs.where(
        ~_toxicity_scores(docs, model, max_probability, text_col)["toxic"]
    )


def word_features(texts: pa.Array) -> SparseRows:
    """Extract log-scaled hashed word counts and a text length feature.

    Words are lowercased and stripped of surrounding punctuation. Chance occurrences of toxic words
    grow in proportion to text length, and the length feature's weight corrects for this.
    """
    words = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), PUNCTUATION)
    buckets = (stable_hashes(normalized) % (NUM_FEATURES - 1) + 1).astype(np.int64)
    active_features, counts = RaggedArray(
        buckets[words.ids.values], words.ids.bounds
    ).tally()
    row_starts = active_features.bounds[:-1]
    features = np.insert(active_features.values, row_starts, _LENGTH_FEATURE)
    values = np.insert(
        np.log2(1 + counts), row_starts, words.ids.lengths() / _WORDS_PER_PAGE
    )
    return SparseRows(
        RaggedArray.from_lengths(features, active_features.lengths() + 1), values
    )


def fit_cumulative_link(
    rows: SparseRows, num_features: int, grades: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the L2-penalized likelihood.

    A grade between thresholds a and b has probability
    sigmoid(score - a) * sigmoid(b - score) * (1 - exp(a - b)). Its logarithm is concave and tends
    to negative infinity as the thresholds converge, which keeps them ordered.
    """
    max_grade = int(grades.max())
    # Add one featureless pseudo-observation per grade so empty grades get finite thresholds.
    grades = np.concatenate([grades, np.arange(max_grade + 1)])
    interior_counts = np.bincount(grades)[1:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = params[num_features:]
        gaps = np.diff(thresholds)
        if (gaps <= 0).any():
            return np.inf, params
        score = np.pad(rows.dot(weights), (0, max_grade + 1))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        logit_below = cutpoints[grades] - score
        logit_above = score - cutpoints[grades + 1]
        loss = np.logaddexp(
            0, [logit_below, logit_above]
        ).sum() - interior_counts @ np.log(-np.expm1(-gaps))

        prob_below = sigmoid(logit_below)
        prob_above = sigmoid(logit_above)
        weight_grad = (
            rows.column_sums((prob_above - prob_below)[: -max_grade - 1], num_features)
            + l2 * weights
        )
        threshold_grad = (
            np.bincount(grades, prob_below)[1:] - np.bincount(grades, prob_above)[:-1]
        )
        threshold_grad += np.diff(
            interior_counts * np.exp(-gaps) / -np.expm1(-gaps), prepend=0, append=0
        )
        return loss + l2 * (weights @ weights) / 2, np.concatenate(
            [weight_grad, threshold_grad]
        )

    solution = minimize(
        objective,
        np.concatenate([np.zeros(num_features), np.arange(max_grade)]),
        steps=500,
    )
    return solution[:num_features], solution[num_features:]


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scales of the length feature and the words associated with toxicity.

    A word's scale is the log ratio of its rates in toxic and non-toxic documents. Words must pass
    a likelihood-ratio test, which remains valid for small counts.
    """
    active_features = extract_sparse_features(word_features, "text")["at"]
    counts = stage(
        sample.select("grade", explode_outer(active_features).alias("feature"))
        .groupBy("feature")
        .agg(expr("count_if(grade > 0) AS toxic"), expr("count_if(grade = 0) AS other"))
    )
    toxic_prior = counts.selectExpr(
        "(sum(toxic) + 1) / (sum(toxic + other) + 2)"
    ).first()[0]
    classes = [(col("toxic"), toxic_prior), (col("other"), 1 - toxic_prior)]
    doc_freq = col("toxic") + col("other")
    deviance = 2 * sum(
        n * log(greatest(n, lit(1)) / (doc_freq * prior)) for n, prior in classes
    )
    toxic_log_rate, other_log_rate = (log(1 + n / prior) for n, prior in classes)
    toxic_words = counts.where(
        (deviance >= _SIGNIFICANCE_THRESHOLD**2)
        & (toxic_log_rate > other_log_rate)
        & (counts.feature != _LENGTH_FEATURE)
    )
    selected = toxic_words.select("feature", toxic_log_rate - other_log_rate).collect()
    features, scales = zip(*sorted([(_LENGTH_FEATURE, 1.0), *selected]))
    return np.array(features), np.array(scales)


def _split(is_flagged: np.ndarray, scores: np.ndarray, num_grades: int) -> np.ndarray:
    cutpoints = np.quantile(scores[is_flagged], np.arange(1, num_grades) / num_grades)
    return np.where(is_flagged, 1 + np.searchsorted(cutpoints, scores), 0)


def _toxicity_scores(
    docs: DataFrame, model: SeverityModel, max_probability: float, text_col: str
) -> Column:
    score = model.weights.score(docs.sparkSession, word_features, text_col)
    exceedance_probs = [logistic(score - threshold) for threshold in model.thresholds]
    return struct(
        sum(exceedance_probs).alias("expected_severity"),
        sum((prob > 0.5).cast("int") for prob in exceedance_probs).alias("grade"),
        exceedance_probs[0].alias("toxic_probability"),
        (exceedance_probs[0] > max_probability).alias("toxic"),
    )
