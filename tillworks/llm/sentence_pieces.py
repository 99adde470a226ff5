"""SentencePiece encoding (by suffix-array matching) and decoding.

The uncached words of a batch are concatenated and indexed. Binary search finds the occurrences of
each piece, which form the edges of a lattice; the edges are sorted by position and relaxed. The
`sentencepiece` library is used only to load the model and normalize the text.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillworks.llm.lattice import BREAK, Edges, ViterbiPathRule, BpePathRule
from tillworks.llm.ragged import RaggedArray, concat_ranges
from tillworks.llm.suffix_array import SEPARATOR, PatternSet
from tillworks.llm.tasks import cache_per_worker, make_text_udf
from tillworks.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    WordCache,
    find_candidate_splits,
    read_vocabulary,
)

# SentencePiece conventions: the space marker, and the unknown piece's text and score penalty.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

# A lattice can have a dozen edges per byte, so long text is indexed in overlapping windows.
WINDOW_BYTES = 1 << 17

# A model file is a protobuf message, where later fields override earlier ones. Appending these
# bytes sets `add_dummy_prefix` and `remove_extra_whitespaces` to false in its `normalizer_spec`.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, returning the id column, `piece_ids` and `round_trip`.

    The ids match the `sentencepiece` library for unigram and BPE models. `round_trip` is true if
    decoding them reproduces the text. It is false only where the model is lossy, such as when it
    treats U+2581 as a space.

    Null or empty text has no piece ids, and long text is not truncated. Ties between equally
    likely paths go to the longer last piece. Returns one row per input row, including duplicates
    and null ids. Empty input gives an empty result.
    """
    model = read_vocabulary(model_path, SENTENCEPIECE_FILE)
    get_codec = cache_per_worker(docs.sparkSession, lambda: PieceCodec(model))

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_codec().encode(texts)
        return {
            "piece_ids": ids.to_lists(),
            "round_trip": pc.equal(get_codec().decode(ids), texts),
        }

    encoded = make_text_udf(encode, "piece_ids array<int>, round_trip boolean")(
        text_col
    )
    return docs.select(id_col, encoded.alias("encoded")).select(id_col, "encoded.*")


def decode_documents(
    encoded: DataFrame,
    model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    ids_col: str = "piece_ids",
) -> DataFrame:
    """Decode each row's piece ids, returning the id column and `text`.

    A null list decodes to the empty string, and control ids are skipped. Null and out-of-range ids
    decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    model = read_vocabulary(model_path, SENTENCEPIECE_FILE)
    get_codec = cache_per_worker(encoded.sparkSession, lambda: PieceCodec(model))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return get_codec().decode(
            RaggedArray.from_lengths(ids, id_lists.value_lengths().fill_null(0))
        )

    return encoded.select(id_col, decode(ids_col).alias("text"))


class PieceCodec:
    """Batch encoder and decoder for one model. Pieces are stored as bytes with literal spaces."""

    def __init__(self, model: bytes, cache_size: int | None = None):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._unknown = processor.unk_id()
        self._byte_ids = {
            int(processor.id_to_piece(p)[1:-1], 16): p
            for p in all_ids
            if processor.is_byte(p)
        }
        self._spelling = np.array(
            [self._byte_ids.get(b, self._unknown) for b in range(256)]
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)

        surfaces = [pieces.get(piece_id, "").encode() for piece_id in all_ids]
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._searched = np.array(list(pieces))
        self._patterns = PatternSet([surfaces[piece_id] for piece_id in pieces])
        self._joined = np.zeros((256, 256), bool)
        for surface in surfaces:
            self._joined[list(surface[:-1]), list(surface[1:])] = True
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        surfaces[self._unknown] = UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

        scores = [processor.get_score(piece_id) for piece_id in all_ids]
        are_merge_ranks = all(score.is_integer() for score in scores)
        scores[self._unknown] = min(scores) - UNKNOWN_PENALTY
        self._path = (
            BpePathRule(pieces, scores) if are_merge_ranks else ViterbiPathRule(scores)
        )
        self._cache = WordCache(self._encode_words, cache_size)

    def encode(self, texts: pa.Array) -> RaggedArray:
        normalized = [
            self._model.normalize(t).replace(SPACE_MARK, " ") for t in texts.to_pylist()
        ]
        utf8 = RaggedArray.from_binary(pa.array(normalized, pa.large_string()))
        splits = find_candidate_splits(utf8)
        ids = self._cache.encode(
            utf8, splits[~self._joined[utf8.values[splits - 1], utf8.values[splits]]]
        )
        return ids if self._byte_ids else self._one_id_per_unknown_run(ids)

    def decode(self, ids: RaggedArray) -> pa.Array:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        piece_bytes = RaggedArray.from_binary(
            self._surfaces.take(np.where(in_vocab, ids.values, self._unknown))
        )
        texts = (
            RaggedArray(piece_bytes.values, piece_bytes.bounds[ids.bounds])
            .to_binary()
            .to_pylist()
        )
        dummy_prefix = b" " * self._adds_space
        return pa.array(
            [t.removeprefix(dummy_prefix).decode(errors="replace") for t in texts],
            pa.string(),
        )

    def surfaces(self) -> pa.Array:
        """Return the surface form of each piece id, as bytes."""
        return self._surfaces

    def _encode_words(self, words: list[bytes]) -> Iterable[list[int]]:
        text = SEPARATOR.join(words) + SEPARATOR
        paths = self._path.relax(self._windows(text), len(text))
        ids_by_byte = RaggedArray.from_lengths(
            paths.last[1:], [len(word) + 1 for word in words]
        )
        is_token = paths.leading_to(ids_by_byte.bounds)[1:] & (
            ids_by_byte.values != BREAK
        )
        if self._byte_ids:
            ends = np.flatnonzero(is_token & (ids_by_byte.values == self._unknown)) + 1
            fallback_offsets = concat_ranges(
                paths.last_start[ends], ends - paths.last_start[ends]
            )
            ids_by_byte.values[fallback_offsets] = self._spelling[
                np.frombuffer(text, np.uint8)[fallback_offsets]
            ]
            is_token[fallback_offsets] = True
        ids = ids_by_byte.where(is_token)
        return (
            ids.values[start:end].tolist()
            for start, end in pairwise(ids.bounds.tolist())
        )

    def _windows(self, text: bytes) -> Iterator[Edges]:
        """Yield lattice edges by window, assigning each edge to the window where it ends."""
        overlap = self._lengths.max() + 4
        for offset in range(0, len(text), WINDOW_BYTES):
            padded_start = max(offset - overlap, 0)
            edges = self._lattice(
                text[padded_start : offset + WINDOW_BYTES + overlap]
            ).shifted(padded_start)
            start, stop = np.searchsorted(
                edges.ends, [offset, offset + WINDOW_BYTES], "right"
            )
            yield edges.take(slice(start, stop))

    def _lattice(self, text: bytes) -> Edges:
        """Build sorted edges for all piece matches and all characters that are not pieces."""
        starts, pattern_indices = self._patterns.occurrences(text)
        piece_ids = self._searched[pattern_indices]
        ends = starts + self._lengths[piece_ids]

        data = np.frombuffer(text, np.uint8)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        oov_ends = np.zeros(len(data), np.int64)
        oov_ends[char_starts] = np.append(char_starts[1:], len(data))
        oov_ends[starts[ends == oov_ends[starts]]] = 0
        oov_starts = np.flatnonzero(oov_ends)
        oov_ids = np.where(data[oov_starts] == SEPARATOR[0], BREAK, self._unknown)
        return Edges.by_position(
            np.append(starts, oov_starts),
            np.append(ends, oov_ends[oov_starts]),
            np.append(piece_ids, oov_ids),
        )

    def _one_id_per_unknown_run(self, ids: RaggedArray) -> RaggedArray:
        is_unknown = ids.values == self._unknown
        same_text = np.diff(ids.owners(), prepend=-1) == 0
        return ids.where(~(is_unknown & np.roll(is_unknown, 1) & same_text))


class LibraryPieceCodec(PieceCodec):
    """Codec for token counting that encodes uncached words with the library (same ids, faster)."""

    def __init__(self, model: bytes, cache_size: int | None = None):
        super().__init__(model, cache_size)
        self._bare = SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_SPEC
        )

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the unknown id and the non-whitespace byte-fallback ids."""
        byte_ids = [
            p for byte, p in self._byte_ids.items() if not bytes([byte]).isspace()
        ]
        return np.isin(np.arange(len(self._surfaces)), [self._unknown, *byte_ids])

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        return self._bare.encode(words, num_threads=1)
