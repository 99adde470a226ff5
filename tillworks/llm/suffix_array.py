"""Find all occurrences of many short patterns using a suffix array of the text."""

import numpy as np

from tillworks.llm.ragged import concat_ranges

# Bytes that never occur in UTF-8: a text separator, and a sentinel that sorts after all others.
SEPARATOR = b"\xfe"
_MAX_BYTE = b"\xff"


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Uses prefix doubling: suffixes are ranked by their first eight bytes, and each further pass
    doubles the prefix length.
    """
    size, keys = len(text), _suffix_prefix_keys(text)
    order, prefix_length = np.argsort(keys), 8
    while prefix_length < min(depth, size):
        sorted_keys = keys[order]
        rank = np.zeros(size + prefix_length, np.int64)
        rank[order] = np.cumsum(
            np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
        )
        if rank[order[-1]] == size:
            break
        keys = rank[:size] * (size + 1) + rank[prefix_length:]
        order = order[np.argsort(keys[order], kind="stable")]
        prefix_length = 2 * prefix_length
    return order


def _suffix_prefix_keys(text: bytes) -> np.ndarray:
    """Pack the first eight bytes of each suffix into an order-preserving integer key."""
    return np.ndarray(len(text), ">u8", text + bytes(8), strides=1).astype(np.uint64)


class PatternSet:
    """A fixed set of non-empty UTF-8 search patterns."""

    def __init__(self, patterns: list[bytes]):
        self._width = max(map(len, patterns)) + 1
        self._lengths = np.array([len(pattern) for pattern in patterns])
        self._least = np.array(patterns, f"S{self._width}")
        self._beyond = np.array(
            [pattern + _MAX_BYTE for pattern in patterns], self._least.dtype
        )
        self._rising = np.argsort(self._least)
        self._least_heads, self._beyond_heads = (
            keys[self._rising].astype("S8").view(">u8").astype(np.uint64)
            for keys in (self._least, self._beyond)
        )

    def occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        order = build_suffix_array(text, self._width)
        suffixes = np.ndarray(
            len(text), self._least.dtype, text + bytes(self._width), strides=1
        )

        def lower_bound(
            keys: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            low, high = low.copy(), high.copy()
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                is_below = suffixes[order[middle]] < keys[active]
                low[active[is_below]] = middle[is_below] + 1
                high[active[~is_below]] = middle[~is_below]
            return low

        # Search on the eight-byte integer prefix first, which fully resolves most patterns.
        prefix_keys = _suffix_prefix_keys(text)[order]
        low, high = np.empty((2, len(self._lengths)), np.int64)
        low[self._rising] = np.searchsorted(prefix_keys, self._least_heads, "left")
        high[self._rising] = np.searchsorted(prefix_keys, self._beyond_heads, "right")
        is_long = self._lengths > 8
        low = lower_bound(self._least, low, np.where(is_long, high, low))
        counts = lower_bound(self._beyond, np.where(is_long, low, high), high) - low
        starts = order[concat_ranges(low, counts)]
        pattern_indices = np.repeat(np.arange(len(counts)), counts)
        in_bounds = starts + self._lengths[pattern_indices] <= len(text)
        return starts[in_bounds], pattern_indices[in_bounds]
