"""Heuristic labelling functions that vote on text quality. They overlap and may be noisy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from tillworks.llm.ragged import RaggedArray
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.words import COUNT_FIELDS, compute_basic_counts, split_words

BAD, ABSTAIN, GOOD = 0, 1, 2

# Maps the struct returned by `text_statistics` to a vote.
Labeller = Callable[[Column], Column]

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with as
    der die und den von zu das mit sich des
    de la le et les en un du une que
    el y los se del las por con
""".split()

_STATISTICS_SCHEMA = (
    f"{COUNT_FIELDS}, n_plain_words long, n_shouted_words long, n_function_words long, "
    "n_equal_word_pairs long, n_lines long, n_closed_lines long"
)


def text_statistics(text: str | Column) -> Column:
    """Return a struct of the counts used by the labellers, computed over the full text."""
    return make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)(text)


def _make_ratio_labeller(
    numerator: str,
    denominator: str,
    *,
    good: tuple[float, float] | None,
    bad: tuple[float, float],
) -> Labeller:
    """Create a labeller that checks the ratio of two counts against the `good` and `bad` ranges."""

    def vote(counts: Column) -> Column:
        ratio = try_divide(counts[numerator], counts[denominator])
        return _vote(ratio.between(*good) if good else lit(False), ratio.between(*bad))

    return vote


def _vote(good: Column, bad: Column) -> Column:
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _vote_on_diversity(counts: Column) -> Column:
    """Vote on Simpson's index, the probability that two words sampled from the text are equal."""
    n_words = counts["n_words"]
    simpson_index = try_divide(
        2 * counts["n_equal_word_pairs"], n_words * (n_words - 1)
    )
    return _vote(simpson_index < 0.03, simpson_index > 0.05)


def _vote_on_length(counts: Column) -> Column:
    return _vote(counts["n_words"] >= 200, counts["n_words"] < 10)


DEFAULT_LABELLERS: dict[str, Labeller] = {
    "symbols": _make_ratio_labeller(
        "n_symbols", "word_chars", good=(0, 0.002), bad=(0.02, 1)
    ),
    "plain_words": _make_ratio_labeller(
        "n_plain_words", "n_words", good=(0.9, 1), bad=(0, 0.7)
    ),
    "shouting": _make_ratio_labeller(
        "n_shouted_words", "n_words", good=None, bad=(0.3, 1)
    ),
    "function_words": _make_ratio_labeller(
        "n_function_words", "n_words", good=(0.12, 0.5), bad=(0, 0.05)
    ),
    "repeated_words": _make_ratio_labeller(
        "n_repeat_words", "n_words", good=(0, 0.2), bad=(0.5, 1)
    ),
    "repeated_lines": _make_ratio_labeller(
        "n_dup_lines", "n_lines", good=None, bad=(0.3, 1)
    ),
    "sentence_ends": _make_ratio_labeller(
        "n_closed_lines", "n_lines", good=(0.9, 1), bad=(0, 0.6)
    ),
    "variety": _vote_on_diversity,
    "length": _vote_on_length,
}


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    distinct_ids, frequencies = words.ids.tally()

    def count_words(mask: pa.Array) -> np.ndarray:
        return distinct_ids.total(
            frequencies * mask.to_numpy(zero_copy_only=False)[distinct_ids.values]
        )

    lines_per_text = pc.split_pattern(texts, "\n")
    lines = RaggedArray.from_binary(pc.ascii_rtrim_whitespace(lines_per_text.flatten()))
    line_ends = RaggedArray.from_lengths(
        lines.bounds[1:], lines_per_text.value_lengths()
    ).where(lines.lengths() > 0)
    is_plain_word = pc.match_substring_regex(words.distinct, r"^\pL[\pL'-]*[.,;:!?]?$")
    return compute_basic_counts(texts, words) | {
        "n_plain_words": count_words(is_plain_word),
        "n_shouted_words": count_words(pc.utf8_is_upper(words.distinct)),
        "n_function_words": count_words(
            pc.is_in(words.distinct, pa.array(FUNCTION_WORDS))
        ),
        "n_equal_word_pairs": distinct_ids.total(frequencies * (frequencies - 1) // 2),
        "n_lines": line_ends.lengths(),
        "n_closed_lines": line_ends.total(
            np.isin(lines.values[line_ends.values - 1], list(b'.!?"'))
        ),
    }
