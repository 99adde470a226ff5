"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading `GRAM_BYTES` bytes, and every position points to its
bucket. A bucket with an n-byte common prefix is split by sorting on the pointers n bytes ahead.
Pointers are updated in place, so each bucket benefits from all earlier refinements.
"""

import numpy as np

from tillworks.llm.ragged import RaggedArray

GRAM_BYTES = 8

# Number of refinement batches. More batches reuse more pointer updates, but make each sort smaller.
_NUM_BATCHES = 24


def encode_grams(text: np.ndarray) -> np.ndarray:
    """Pack the `GRAM_BYTES` bytes at each position into a zero-padded, order-preserving integer."""
    return np.ndarray(
        len(text), ">u8", text.tobytes() + bytes(GRAM_BYTES), strides=1
    ).astype(np.uint64)


class SuffixArray:
    """A suffix array whose `order` sorts the suffixes by at least their first `depth` bytes.

    `pointers` maps each position to the first index of its bucket in `order`. Suffixes that end up
    in the same bucket share a prefix of at least `depth` bytes.
    """

    def __init__(self, text: np.ndarray, depth: int):
        size = len(text)
        self.depth = depth
        self._grams = encode_grams(text)
        self.order = np.argsort(self._grams)
        # Negative sentinels past the end of the text make the shorter suffix sort first.
        self.pointers = np.concatenate(
            [np.empty(size, np.int64), -1 - np.arange(depth)]
        )
        self._agreed = np.empty(size, np.int64)

        indices = self._split(
            np.arange(size), self._grams[self.order], np.full(size, GRAM_BYTES)
        )
        batch_starts = self.pointers[
            self.order[indices[:: len(indices) // _NUM_BATCHES + 1]]
        ]
        for batch in np.split(indices, np.searchsorted(indices, batch_starts)):
            while len(batch):
                batch = self._refine(batch)

    def equal_to_next(self, starts: np.ndarray) -> np.ndarray:
        """Return whether each suffix shares its first `depth` bytes with the next one.

        `starts` must be in suffix order, and each suffix must be at least `depth` bytes long.
        """
        equal = self.pointers[starts[:-1]] == self.pointers[starts[1:]]
        # A reused pointer can separate suffixes that differ only beyond `depth`, so recheck those.
        candidates = np.flatnonzero(~equal)
        for offset in (*range(self.depth - GRAM_BYTES, 0, -GRAM_BYTES), 0):
            left, right = (
                self._grams[starts[idx] + offset]
                for idx in (candidates, candidates + 1)
            )
            candidates = candidates[left == right]
        equal[candidates] = True
        return equal

    def _refine(self, indices: np.ndarray) -> np.ndarray:
        """Sort the suffixes of whole buckets by the bucket pointer after their common prefix."""
        suffixes = self.order[indices]
        offsets = self._agreed[indices]
        next_pointers = self.pointers[suffixes + offsets]
        keys = self.pointers[suffixes] * len(self.pointers) + next_pointers
        prefix_lengths = np.minimum(
            offsets + self._agreed[np.maximum(next_pointers, 0)], self.depth
        )
        sort_order = np.argsort(keys)
        self.order[indices] = suffixes[sort_order]
        return self._split(indices, keys[sort_order], prefix_lengths[sort_order])

    def _split(
        self, indices: np.ndarray, keys: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Create a bucket per run of equal keys, and return the indices that still need sorting."""
        is_start = np.ones(len(indices) + 1, bool)
        is_start[1:-1] = keys[1:] != keys[:-1]
        self.pointers[self.order[indices]] = np.maximum.accumulate(
            indices * is_start[:-1]
        )
        self._agreed[indices] = prefix_lengths
        return indices[~(is_start[:-1] & is_start[1:]) & (prefix_lengths < self.depth)]


def mark_repeated_windows(
    texts: RaggedArray, copy_counts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions whose `window`-byte substring occurs more than once.

    Substrings never cross text boundaries. `copy_counts` gives the number of copies of each text.
    """
    suffix_array = SuffixArray(texts.values, window)
    text_idx = texts.owners()
    within_text = (
        np.arange(window, len(text_idx) + window) <= texts.bounds[1:][text_idx]
    )
    starts = suffix_array.order[within_text[suffix_array.order]]
    equal = suffix_array.equal_to_next(starts)
    repeated = within_text & (copy_counts > 1)[text_idx]
    repeated[starts[:-1][equal]] = repeated[starts[1:][equal]] = True
    return repeated
