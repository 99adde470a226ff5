"""Public tokenizer vocabularies, and encoders that cache the token ids of each distinct word."""

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillworks.llm.ragged import RaggedArray

BYTE_BPE_FILE = "byte_bpe_50k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Pre-tokenization regex that the byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level models map printable bytes to Latin-1 characters, and the rest to U+0100 and above.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]

WORD_DELIMITERS = b" \n.,"
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary at `path`, defaulting to `default_name` under `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def find_candidate_splits(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets of `WORD_DELIMITERS`, excluding offset 0."""
    mask = (
        texts.values[1:]
        .tobytes()
        .translate(bytes(b in WORD_DELIMITERS for b in range(256)))
    )
    return np.flatnonzero(np.frombuffer(mask, bool)) + 1


class WordCache:
    """Encodes texts word by word, with a bounded cache of token ids.

    The output does not depend on the cache state. A full cache evicts every word not in the current
    batch, so it adapts when the language of the corpus changes.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[Sequence[int]]],
        capacity: int | None = None,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: RaggedArray, split_offsets: np.ndarray) -> RaggedArray:
        """Return each text's token ids; no token may span a byte offset in `split_offsets`."""
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[split_offsets] = is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = RaggedArray.from_binary(
            self._look_up(distinct_words).take(words.indices), np.int32
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(boundaries, texts.bounds)]
        )

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if len(self._known) >= (self._capacity or CACHED_WORDS):
            self._known = {
                word: self._known[word] for word in words if word in self._known
            }
        encoded = list(map(self._known.get, words))
        if misses := [i for i, ids in enumerate(encoded) if ids is None]:
            for i, ids in zip(
                misses, self._encode_words([words[i] for i in misses]), strict=True
            ):
                encoded[i] = array("i", ids).tobytes()
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = encoded[i]
        return pa.array(encoded, pa.large_binary())


class ByteBpeEncoder:
    """Reproduces the full-text ids of a byte-level `tokenizers` file, adding no special tokens."""

    def __init__(self, tokenizer_json: bytes, cache_size: int | None = None):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(json.loads(tokenizer_json))
        self._merge = self._tokenizer.model.tokenize
        self._cache = WordCache(lambda words: map(self._encode_word, words), cache_size)

    def encode(self, texts: pa.Array) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        split_offsets = (
            _find_word_boundaries(utf8) if self._splits_words else utf8.bounds
        )
        return self._cache.encode(utf8, split_offsets)

    def surfaces(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by token id."""
        byte_decoder = {
            code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size(False))
        )
        decoded = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]
        return pa.array(decoded, pa.large_binary())

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode()
        if self._splits_words and text.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split this word, so pass it directly to the model.
            return [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class TiktokenEncoder:
    """Reproduces the full-text ids of a byte-level `tiktoken` rank file."""

    def __init__(self, ranks: bytes):
        entries = (line.split() for line in ranks.splitlines())
        self._ids = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting, self._whole = (
            Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ids, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, "(?s).+")
        )
        self._cache = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        return self._cache.encode(utf8, _find_word_boundaries(utf8))

    def fallback_ids(self) -> np.ndarray:
        """Return a boolean mask of the token ids that contain a partial UTF-8 character."""
        partial_ids = [
            n
            for token, n in self._ids.items()
            if token.decode(errors="ignore").encode() != token
        ]
        return np.isin(np.arange(max(self._ids.values()) + 1), partial_ids)

    def _encode_word(self, word: bytes) -> list[int]:
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            return self._splitting.encode_ordinary(word.decode())
        # tiktoken's own pre-tokenizer overflows its stack on very long runs of whitespace.
        parts = regex.findall(SPLIT_PATTERN, word.decode())
        return [token for part in parts for token in self._whole.encode_ordinary(part)]


def _splits_words(config: dict) -> bool:
    """Return whether the tokenizer always splits between words, punctuation and whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(WORD_DELIMITERS)
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets where the texts can safely be split.

    These are whitespace after a definite non-whitespace character, and punctuation after an ASCII
    letter. Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    offsets = find_candidate_splits(texts)
    current, prev1, prev2, prev3 = (
        texts.values.take(offsets - lag, mode="clip") for lag in range(4)
    )
    maybe_unicode_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    return offsets[
        after_letter
        | ((current <= ord(" ")) & (prev1 > ord(" ")) & ~maybe_unicode_space)
    ]
