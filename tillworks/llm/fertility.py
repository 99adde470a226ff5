"""Text quality filters based on tokenization statistics from public vocabularies.

Prose in a given language has a stable number of characters per token, rarely needs byte fallback,
and uses many distinct tokens. Encoded data and mojibake fail the first two checks; menus, tables
and spam, which are dominated by a few tokens, fail the third.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    lit,
    lower,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillworks.llm.ragged import RaggedArray
from tillworks.llm.sentence_pieces import LibraryPieceCodec
from tillworks.llm.tasks import cache_per_worker, make_text_udf
from tillworks.llm.vocabularies import (
    BYTE_RANKS_FILE,
    SENTENCEPIECE_FILE,
    TiktokenEncoder,
    read_vocabulary,
)
from tillworks.llm.words import COUNT_FIELDS, compute_basic_counts, split_words
from tillworks.session import stage


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted metric ranges for one language or script. Entropies are in bits."""

    min_chars_per_token: float = 1.6
    max_chars_per_token: float = 8.0
    max_fallback_share: float = 0.3
    min_entropy: float = 5.0
    max_entropy: float = 13.0


LANGUAGE_THRESHOLDS = {
    "de": QualityThresholds(
        min_chars_per_token=2.0, max_fallback_share=0.15, min_entropy=5.7
    ),
    "en": QualityThresholds(
        min_chars_per_token=2.0, max_fallback_share=0.1, min_entropy=5.7
    ),
    "es": QualityThresholds(
        min_chars_per_token=1.8, max_fallback_share=0.2, min_entropy=5.4
    ),
    "fr": QualityThresholds(
        min_chars_per_token=1.8, max_fallback_share=0.2, min_entropy=5.6
    ),
}

# The default vocabularies cover non-Latin scripts less well, and use byte fallback for some.
OTHER_SCRIPT = "other"
SCRIPT_THRESHOLDS = {
    "latin": QualityThresholds(),
    "cyrillic": QualityThresholds(min_chars_per_token=1.2, min_entropy=4.5),
    "greek": QualityThresholds(min_chars_per_token=0.7, min_entropy=3.0),
    "hebrew": QualityThresholds(min_chars_per_token=0.7, min_entropy=3.0),
    "arabic": QualityThresholds(min_chars_per_token=0.7, min_entropy=3.0),
    "cjk": QualityThresholds(
        min_chars_per_token=0.5, max_fallback_share=0.6, min_entropy=3.0
    ),
    OTHER_SCRIPT: QualityThresholds(
        min_chars_per_token=0.3, max_fallback_share=1.0, min_entropy=2.0
    ),
}

# Inclusive Unicode code point ranges for each script's letters.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
    OTHER_SCRIPT: [(0x530, 0x58F), (0x700, 0x1CFF)],
}

_METRICS_SCHEMA = (
    f"{COUNT_FIELDS}, script string, vocabulary string, n_tokens long, chars_per_token double, "
    "fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for `evaluate_quality`. Vocabulary paths default to files in `TOKENIZER_DIR`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    language_bands: Mapping[str, QualityThresholds] | None = None
    script_bands: Mapping[str, QualityThresholds] | None = None
    sentencepiece_path: str | None = None
    byte_ranks_path: str | None = None


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Compute quality metrics for each text, along with a `kept` flag and a `reject_reason`.

    A text is `base_failed` if it has too few words or too many repeated words, as counted by
    `compute_basic_counts`. Otherwise it is checked against the thresholds for its language, falling
    back to those for its dominant `script`, using the `vocabulary` that encodes it in the fewest
    tokens. The metrics are `chars_per_token`, `fallback_share` (the fraction of tokens that encode
    only part of a character) and `token_entropy`. The last is collision entropy, whose estimate,
    unlike Shannon entropy's, does not grow with text length; its thresholds are widened by
    2 / sqrt(tokens) bits to allow for sampling error.

    Null or empty texts have zero counts and null metrics. A null language uses the script
    thresholds. Each input row produces one output row, including long texts, duplicates and null
    ids. Ties resolve to the first script or vocabulary. Empty input produces empty output.
    """
    result = _quality_result(docs, rules, text_col, lang_col)
    return docs.select(id_col, result.alias("verdict")).select(id_col, "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged and without a shuffle."""
    return docs.where(_quality_result(docs, rules, text_col, lang_col)["kept"])


def fit_thresholds(
    reference_docs: DataFrame,
    languages: Collection[str] = tuple(LANGUAGE_THRESHOLDS),
    rules: QualityRules = QualityRules(),
    *,
    tail: float = 0.005,
    margin: float = 0.05,
    min_texts: int = 100,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> QualityRules:
    """Return `rules` with thresholds for `languages` and all scripts fitted on known-good texts.

    Thresholds exclude the `tail` fraction of texts at each end of a metric, and are then widened by
    `margin`. The margin is relative for characters per token and for perplexity (2 ** entropy), and
    absolute for the byte fallback share. Quantiles are approximated with sketches over all texts,
    so the input may be heavily skewed towards one language.

    Texts that are `base_failed`, including null and empty ones, are excluded; duplicates count each
    time. A language or script with fewer than `min_texts` texts keeps its existing thresholds.
    """
    result = _quality_result(reference_docs, rules, text_col, lang_col).alias("verdict")
    metrics_df = stage(
        reference_docs.select(
            _normalize_language(lang_col).alias("language"), result
        ).select("language", "verdict.*")
    )

    def quantile(metric: str, probability: float) -> Column:
        return approx_percentile(metric, probability)

    limits = {
        "min_chars_per_token": quantile("chars_per_token", tail) * (1 - margin),
        "max_chars_per_token": quantile("chars_per_token", 1 - tail) * (1 + margin),
        "max_fallback_share": quantile("fallback_share", 1 - tail) + margin,
        "min_entropy": quantile("token_entropy", tail) + log2(1 - margin),
        "max_entropy": quantile("token_entropy", 1 - tail) + log2(1 + margin),
    }

    def fit_by(key: str, names: Collection[str]) -> dict[str, QualityThresholds]:
        thresholds = struct(*(limit.alias(name) for name, limit in limits.items()))
        fitted_df = (
            metrics_df.where(
                ~col("base_failed") & col(key).isin([n.lower() for n in names])
            )
            .groupBy(key)
            .agg(thresholds.alias("band"), count("*").alias("texts"))
            .where(col("texts") >= min_texts)
        )
        return {
            row[key]: QualityThresholds(**row.band.asDict())
            for row in fitted_df.collect()
        }

    return replace(
        rules,
        language_bands=dict(rules.language_bands or {}) | fit_by("language", languages),
        script_bands=dict(rules.script_bands or {})
        | fit_by("script", SCRIPT_THRESHOLDS),
    )


def _normalize_language(lang_col: str | None) -> Column:
    return lower(lang_col) if lang_col else lit("")


def _quality_result(
    docs: DataFrame, rules: QualityRules, text_col: str, lang_col: str | None
) -> Column:
    piece_model = read_vocabulary(rules.sentencepiece_path, SENTENCEPIECE_FILE)
    byte_ranks = read_vocabulary(rules.byte_ranks_path, BYTE_RANKS_FILE)
    get_calculator = cache_per_worker(
        docs.sparkSession, lambda: _MetricsCalculator(piece_model, byte_ranks)
    )
    metrics = make_text_udf(
        lambda texts: get_calculator().measure(texts), _METRICS_SCHEMA
    )(text_col)

    by_script = SCRIPT_THRESHOLDS | dict(rules.script_bands or {})
    by_language = LANGUAGE_THRESHOLDS | dict(rules.language_bands or {})
    thresholds = coalesce(
        _lookup_thresholds(_normalize_language(lang_col), by_language),
        _lookup_thresholds(metrics["script"], by_script),
    )
    tolerance = try_divide(lit(2), sqrt(metrics["n_tokens"]))
    too_short = metrics["n_words"] < rules.min_words
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        when(too_short, "too few words")
        .when(too_repetitive, "repeated words")
        .when(
            metrics["fallback_share"] > thresholds["max_fallback_share"],
            "byte fallback",
        )
        .when(
            metrics["chars_per_token"] < thresholds["min_chars_per_token"],
            "short tokens",
        )
        .when(
            metrics["chars_per_token"] > thresholds["max_chars_per_token"],
            "long tokens",
        )
        .when(
            metrics["token_entropy"] < thresholds["min_entropy"] - tolerance,
            "low entropy",
        )
        .when(
            metrics["token_entropy"] > thresholds["max_entropy"] + tolerance,
            "high entropy",
        )
    )
    return (
        metrics.withField("base_failed", too_short | too_repetitive)
        .withField("kept", reason.isNull())
        .withField("reject_reason", reason)
    )


def _lookup_thresholds(
    key: Column, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return struct(
            *(
                lit(float(limit)).alias(name)
                for name, limit in asdict(thresholds).items()
            )
        )

    return coalesce(
        *(
            when(key == name, to_struct(thresholds))
            for name, thresholds in thresholds_by_key.items()
        )
    )


class _MetricsCalculator:
    """Computes quality metrics for a batch of texts."""

    def __init__(self, sentencepiece: bytes, byte_ranks: bytes):
        encoders = {
            "sentencepiece": LibraryPieceCodec(sentencepiece),
            "byte_bpe": TiktokenEncoder(byte_ranks),
        }
        self._names = pa.array(list(encoders))
        self._encoders = [
            (encoder, encoder.fallback_ids()) for encoder in encoders.values()
        ]
        self._script_of = np.full(0x110000, len(SCRIPT_RANGES), np.uint8)
        for script_idx, ranges in enumerate(SCRIPT_RANGES.values()):
            for first, last in ranges:
                self._script_of[first : last + 1] = script_idx

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        counts = np.array(
            [
                _token_counts(e.encode(texts), is_fallback)
                for e, is_fallback in self._encoders
            ]
        )
        best_encoder = counts[:, 0].argmin(axis=0)
        n_tokens, n_fallbacks, n_collisions = counts[
            best_encoder, :, np.arange(len(texts))
        ].T

        def null_if_empty(metric: np.ndarray) -> pa.Array:
            return pa.array(metric, mask=n_tokens == 0)

        n_pairs = n_tokens * (n_tokens - 1) // 2
        return compute_basic_counts(texts, split_words(texts)) | {
            "script": pa.array(list(SCRIPT_RANGES)).take(
                self._main_scripts(texts.to_pylist())
            ),
            "vocabulary": self._names.take(best_encoder),
            "n_tokens": n_tokens,
            "chars_per_token": null_if_empty(
                pc.utf8_length(texts).to_numpy() / np.maximum(n_tokens, 1)
            ),
            "fallback_share": null_if_empty(n_fallbacks / np.maximum(n_tokens, 1)),
            "token_entropy": null_if_empty(np.log2((n_pairs + 1) / (n_collisions + 1))),
        }

    def _main_scripts(self, texts: Sequence[str]) -> list[int]:
        code_points = (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts)
        n_scripts = len(SCRIPT_RANGES)
        return [
            np.bincount(self._script_of[p], minlength=n_scripts)[:n_scripts].argmax()
            for p in code_points
        ]


def _token_counts(ids: RaggedArray, is_fallback: np.ndarray) -> list[np.ndarray]:
    """Count the tokens, fallback tokens and collisions (pairs of equal tokens) in each text."""
    distinct_ids, frequencies = ids.tally()
    n_collisions = distinct_ids.total(frequencies * (frequencies - 1) // 2)
    return [ids.lengths(), ids.total(is_fallback[ids.values]), n_collisions]
