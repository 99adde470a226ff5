"""Split texts into overlapping segments so that identical windows get the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al.,
2004). It depends only on the window's bytes, and adjacent windows usually share it, so a run of
windows can be shuffled as a single segment.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillworks.llm.bucket_refinement import GRAM_BYTES, encode_grams
from tillworks.llm.ragged import RaggedArray, concat_ranges

_WINDOWS_PER_BLOCK = 1 << 16
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Spans of texts. A segment can contain duplicate windows only if `echoes` is true."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def iter_segments(
    texts: RaggedArray, window: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield blocks of segments, each shorter than two windows, covering every window once."""
    for block_start in range(0, len(texts.values) - window + 1, _WINDOWS_PER_BLOCK):
        block = texts.values[
            block_start : block_start + _WINDOWS_PER_BLOCK + window - 1
        ]
        hashes = _rolling_hashes(block, anchor_length)
        anchors = _widen_by_doubling(
            hashes, anchor_length, window, np.minimum, first_step=1
        )
        bounds = texts.bounds - block_start
        run_bounds = _run_boundaries(
            anchors, np.concatenate([bounds, bounds - window + 1]), window
        )
        starts = run_bounds[:-1]

        # If a window starts with its anchor and the next window shares it, the anchor occurs twice.
        starts_with_anchor = hashes[: len(anchors)] == anchors
        starts_with_anchor[run_bounds[1:] - 1] = False
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        segments = Segments(
            text_idx,
            starts - bounds[text_idx],
            np.diff(run_bounds) + window - 1,
            anchors[starts].view(np.int64),
            np.logical_or.reduceat(starts_with_anchor, starts),
        )
        within_text = starts + window <= bounds[text_idx + 1]
        yield Segments(*(field[within_text] for field in segments))


def _run_boundaries(
    anchors: np.ndarray, split_points: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the start of each run of equal anchors, followed by the end of the last run.

    Runs are split at `split_points` and capped at `max_length`.
    """
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.clip(split_points, 0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    n_chunks = -(-np.diff(boundaries) // max_length)
    starts = np.repeat(boundaries[:-1], n_chunks) + max_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return np.append(starts, len(anchors))


def _rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        mixed = values * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        return mixed

    gram_hashes = mix_bits(encode_grams(text)[: len(text) - GRAM_BYTES + 1])
    return _widen_by_doubling(
        gram_hashes,
        GRAM_BYTES,
        length,
        lambda head, tail: mix_bits(head) + tail,
        GRAM_BYTES,
    )


def _widen_by_doubling(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable,
    first_step: int,
) -> np.ndarray:
    """Combine values for `width`-byte substrings into values for `target_width`, by doubling."""
    step = first_step
    while width < target_width:
        step = min(step, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
        step = 2 * step
    return values
