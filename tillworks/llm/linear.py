"""Shared utilities for linear text models: sparse features, bounded sampling and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, pmod, size, xxhash64

from tillworks.llm.ragged import RaggedArray
from tillworks.llm.tasks import cache_per_worker, make_text_udf
from tillworks.session import stage_and_aggregate

# A feature is collected as a 32-bit index and a 32-bit value.
BYTES_PER_FEATURE = 8


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix with one row per text: column indices in `features`, data in `values`."""

    features: RaggedArray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.features.total(self.values * weights[self.features.values])

    def column_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        weighted = self.values * np.repeat(row_weights, self.features.lengths())
        return np.bincount(self.features.values, weighted, num_features).astype(float)

    def select(self, columns: np.ndarray, scales: np.ndarray) -> Self:
        """Select `columns` (sorted ascending), reindex them from 0 and multiply by `scales`."""
        mask = np.isin(self.features.values, columns)
        selected = self.features.where(mask)
        new_indices = np.searchsorted(columns, selected.values)
        return type(self)(
            RaggedArray(new_indices, selected.bounds),
            self.values[mask] * scales[new_indices],
        )


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class Weights:
    """A sparse weight vector over `width` hashed features. Unlisted features have zero weight."""

    width: int
    features: np.ndarray
    values: np.ndarray

    def score(
        self, spark: SparkSession, featurize: Featurizer, text: str | Column
    ) -> Column:
        """Return the weighted sum of each text's features."""
        get_dense_weights = cache_per_worker(
            spark, lambda: np.bincount(self.features, self.values, self.width)
        )
        return make_text_udf(
            lambda texts: {"sum": featurize(texts).dot(get_dense_weights())},
            "sum double",
        )(text)["sum"]


def sample_training_rows(
    docs: DataFrame, eligible: DataFrame, max_rows: int, id_col: str, text_col: str
) -> DataFrame:
    """Sample up to `max_rows` of the `eligible` rows and join each to its document `text` on `id`.

    Rows are sampled by a hash of the id, so the result does not depend on partitioning. If several
    documents share an id, the lexicographically greatest text is used.
    """
    if (total := eligible.count()) > max_rows:
        hash_bucket = pmod(xxhash64("id"), lit(total))
        eligible = (
            eligible.where(hash_bucket < max_rows)
            .orderBy(hash_bucket, "id")
            .limit(max_rows)
        )
    return (
        docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(broadcast(eligible.distinct()), "id")
        .groupBy(eligible.columns)
        .agg(F.max("text").alias("text"))
    )


def extract_sparse_features(featurize: Featurizer, text_col: str) -> Column:
    """Return a struct of each text's feature indices (`at`) and feature values (`x`)."""

    def featurize_batch(texts: pa.Array) -> dict[str, pa.Array]:
        rows = featurize(texts)
        columns = {
            "at": rows.features.values.astype(np.int32),
            "x": rows.values.astype(np.float32),
        }
        return {
            name: RaggedArray(v, rows.features.bounds).to_lists()
            for name, v in columns.items()
        }

    return make_text_udf(featurize_batch, "at array<int>, x array<float>")(text_col)


def collect_examples(
    sample: DataFrame,
    featurize: Featurizer,
    text_col: str,
    target: Column,
    max_bytes: int | None = None,
) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and targets, in an order independent of partitioning.

    If the features would exceed `max_bytes`, only as many whole texts as fit are collected.
    """
    features = extract_sparse_features(featurize, text_col)
    examples = sample.select(
        features.alias("row"), target.alias("y"), xxhash64(text_col).alias("order")
    )
    examples = examples.select("row.*", "y", "order")
    table = (
        examples if max_bytes is None else _limit_to_max_bytes(examples, max_bytes)
    ).toArrow()
    table = table.sort_by([("order", "ascending"), ("y", "ascending")])
    indices, data = (
        RaggedArray.from_lists(table[name].combine_chunks()) for name in ("at", "x")
    )
    return SparseRows(indices, data.values), table["y"].to_numpy()


def _limit_to_max_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily keep examples that fit, in hash order. Duplicates are kept or dropped together."""
    size_bytes = F.sum(size("at")) * BYTES_PER_FEATURE
    examples, total_bytes = stage_and_aggregate(examples, size_bytes)
    if (total_bytes or 0) <= max_bytes:
        return examples
    selected_hashes, remaining_bytes = [], max_bytes
    for text_hash, group_bytes in sorted(
        examples.groupBy("order").agg(size_bytes).collect()
    ):
        if group_bytes <= remaining_bytes:
            selected_hashes.append(text_hash)
            remaining_bytes -= group_bytes
    return examples.where(col("order").isin(selected_hashes))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def logistic(x: Column) -> Column:
    return 1 / (1 + exp(-x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if value - new_value <= 1e-7 * abs(value) or delta_x @ delta_grad <= 0:
            break
        history.append((delta_x, delta_grad))
        x = x + delta_x
        value = new_value
        gradient = new_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ result / (delta_x @ delta_grad))
        result -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    result *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        result += (alpha - delta_grad @ result / (delta_x @ delta_grad)) * delta_x
    return result
