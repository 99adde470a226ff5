"""Path selection over a tokenization lattice, whose edges are the pieces that occur in a text.

Positions that no edge spans split the lattice into independent segments (stretches). Edge
relaxation is vectorized across segments with NumPy, one position at a time. Once only a few
segments remain, such as a long run of one letter, vectorization is no longer worth the overhead
and the remaining edges are relaxed sequentially, with the same result.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple, Self

import numpy as np

# Sentinel piece id for a word boundary.
BREAK = -1

FEWEST_STRETCHES = 12
MAX_CACHED_PAIRS = 20_000
PAIR_SLOTS = 2_097_143


class Edges(NamedTuple):
    """Lattice edges, one per occurrence of a piece.

    `depths` is each edge's end offset within its segment, and `closes` marks a segment's last edge.
    """

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    depths: np.ndarray
    closes: np.ndarray

    @classmethod
    def by_position(
        cls, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> Self:
        """Build the edges that cover a text, sorted by end and then by start."""
        order = np.argsort(ends * ends.max() + starts)
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        suffix_min_starts = np.minimum.accumulate(starts[::-1])[::-1]
        is_segment_end = np.append(suffix_min_starts[1:] >= ends[:-1], True)
        segment_starts = np.maximum.accumulate(
            np.append(0, (ends * is_segment_end)[:-1])
        )
        return cls(starts, ends, pieces, ends - segment_starts, is_segment_end)

    def take(self, indices: np.ndarray | slice) -> Self:
        return type(self)(*(column[indices] for column in self))

    def shifted(self, offset: int) -> Self:
        return self._replace(starts=self.starts + offset, ends=self.ends + offset)

    def one_by_one(self) -> Iterator[tuple[int, int, int, int, bool]]:
        return zip(*map(memoryview, self))


class Paths:
    """Backpointer table with the selected path's `last` piece, its start and `score` per position.

    Scores accumulate from the start of each segment.
    """

    def __init__(self, size: int):
        self.last = np.full(size + 1, BREAK, np.int32)
        self.last_start = np.zeros(size + 1, np.int32)
        self.score = np.zeros(size + 1)

    def extend(self, edges: Edges, indices: np.ndarray) -> None:
        ends = edges.ends[indices]
        self.last[ends], self.last_start[ends] = (
            edges.pieces[indices],
            edges.starts[indices],
        )

    def leading_to(self, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the positions on the paths to `ends`, found by pointer doubling."""
        visited = np.zeros(len(self.last), bool)
        backpointers = self.last_start
        visited[ends] = True
        while not visited[reached := backpointers[visited]].all():
            visited[reached] = True
            backpointers = backpointers.take(backpointers)
        return visited


class PathRule(ABC):
    """Model-specific strategy for selecting one of the edges that end at a position."""

    def relax(self, windows: Iterable[Edges], size: int) -> Paths:
        """Compute the paths through a text of `size` bytes from consecutive windows of edges."""
        paths = Paths(size)
        for edges in windows:
            segment_lengths = np.sort(edges.depths[edges.closes])
            vectorized_depth = (
                segment_lengths[-FEWEST_STRETCHES]
                if len(segment_lengths) >= FEWEST_STRETCHES
                else 0
            )
            levels = np.minimum(edges.depths, vectorized_depth + 1).astype(
                np.min_scalar_type(vectorized_depth + 1)
            )
            edges = edges.take(np.argsort(levels, kind="stable"))
            bounds = np.cumsum(np.bincount(levels))[: vectorized_depth + 1]
            for start, stop in pairwise(np.unique(bounds).tolist()):
                self._relax_level(edges.take(slice(start, stop)), paths)
            self._relax_in_turn(edges.take(slice(bounds[-1], None)), paths)
        return paths

    @abstractmethod
    def _relax_level(self, edges: Edges, paths: Paths) -> None:
        """Relax a batch of mutually independent edges of the same depth."""

    @abstractmethod
    def _relax_in_turn(self, edges: Edges, paths: Paths) -> None:
        """Relax edges sequentially, in position order."""


class ViterbiPathRule(PathRule):
    """Viterbi decoding for unigram models: select the path with the highest log probability."""

    def __init__(self, scores: Sequence[float]):
        self._scores = np.array(
            [*scores, 0.0]
        )  # The trailing score is for `BREAK` (index -1).

    def _relax_level(self, edges: Edges, paths: Paths) -> None:
        scores = paths.score[edges.starts] + self._scores[edges.pieces]
        group_starts = np.flatnonzero(np.diff(edges.ends, prepend=0))
        best_scores = np.maximum.reduceat(scores, group_starts)
        best_indices = np.flatnonzero(
            scores == np.repeat(best_scores, np.diff(group_starts, append=len(scores)))
        )
        paths.extend(edges, best_indices[np.searchsorted(best_indices, group_starts)])
        paths.score[edges.ends[group_starts]] = best_scores
        paths.score[edges.ends[edges.closes]] = 0.0

    def _relax_in_turn(self, edges: Edges, paths: Paths) -> None:
        last_piece, last_start, path_scores = map(
            memoryview, (paths.last, paths.last_start, paths.score)
        )
        piece_scores = memoryview(self._scores)
        position = 0
        best_score = -inf
        for start, end, piece, _, is_segment_end in edges.one_by_one():
            score = path_scores[start] + piece_scores[piece]
            if end > position or score > best_score:
                position, best_score = end, score
                last_piece[end], last_start[end], path_scores[end] = piece, start, score
            if is_segment_end:
                path_scores[end] = 0.0


class BpePathRule(PathRule):
    """Path selection for BPE models: select the path that merging in score order would produce.

    This is the unique path on which every adjacent pair of pieces is compatible, meaning that
    encoding the pair on its own yields the same two pieces (Berglund and van der Merwe, 2023). An
    edge is therefore valid only if its piece is compatible with the one that ends at its start.
    Exactly one of the edges ending at a position is valid.
    """

    def __init__(self, pieces: Mapping[int, str], scores: Sequence[float]):
        self._pieces = pieces
        self._scores = {text: scores[piece] for piece, text in pieces.items()}
        self._history = cache(self._merges_within)
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
        self._radix = len(scores) + 2

    @cached_property
    def _slots(self) -> np.ndarray:
        """Direct-mapped cache whose slots hold `(pair_id << 1) | is_valid` for the latest pair."""
        return np.zeros(PAIR_SLOTS, np.int64)

    def _relax_level(self, edges: Edges, paths: Paths) -> None:
        left_pieces = paths.last[edges.starts].astype(np.int64)
        pair_ids = (left_pieces + 2) * self._radix + edges.pieces
        is_valid = self._slots[pair_ids % PAIR_SLOTS] ^ (pair_ids << 1)
        if len(cache_misses := np.flatnonzero(is_valid > 1)):
            new_ids, indices, inverse = np.unique(
                pair_ids[cache_misses], return_index=True, return_inverse=True
            )
            pair_pieces = (
                left_pieces[cache_misses[indices]].tolist(),
                edges.pieces[cache_misses[indices]].tolist(),
            )
            is_compatible = np.fromiter(
                map(self._stay_apart, *pair_pieces), bool, len(new_ids)
            )
            self._slots[new_ids % PAIR_SLOTS] = (new_ids << 1) | is_compatible
            is_valid[cache_misses] = is_compatible[inverse]
        paths.extend(edges, np.flatnonzero(is_valid))

    def _relax_in_turn(self, edges: Edges, paths: Paths) -> None:
        last_piece = memoryview(paths.last)
        last_start = memoryview(paths.last_start)
        is_compatible, position = self._may_follow, 0
        for start, end, piece, _, _ in edges.one_by_one():
            if end > position and is_compatible(last_piece[start], piece):
                position, last_piece[end], last_start[end] = end, piece, start

    def _merges_within(self, piece: int) -> list[tuple[float, str, str]]:
        """Return the merge steps that build a piece from its characters; empty if unreachable.

        Each step holds the score of the next merge and the first and last symbols before it.
        """
        symbols, steps = list(self._pieces[piece]), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            index = scores.index(max(scores))
            if scores[index] == -inf:
                return []
            steps.append((scores[index], symbols[0], symbols[-1]))
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (-inf, symbols[0], symbols[0])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent pieces both form before any merge crosses their boundary."""
        if right not in self._pieces:
            return True
        if left not in self._pieces or not self._history(right):
            return bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, tail), (right_score, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if (
                boundary_score > left_score and boundary_score >= right_score
            ):  # Ties go to the leftmost merge.
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)
