"""Word and line tokenization, and exact count statistics, for batches of texts.

A word is a run of characters other than ASCII whitespace.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillworks.llm.ragged import RaggedArray

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"

COUNT_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: each text's `ids` index into the batch's `distinct` words."""

    ids: RaggedArray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def stable_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that are in `target_bytes`."""
    utf8 = RaggedArray.from_binary(texts)
    mask = utf8.values.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return utf8.total(np.frombuffer(mask, np.uint8))


def compute_basic_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the `COUNT_FIELDS` columns for each text.

    They count words, code points in words, `SYMBOLS`, non-blank lines that duplicate an earlier
    line, and words covered by a word trigram that occurs more than once in the text.
    """
    lines = _dictionary_encode(pc.split_pattern(texts, "\n")).ids
    return {
        "n_words": words.ids.lengths(),
        "word_chars": pc.utf8_length(texts).to_numpy()
        - count_bytes(texts, WHITE_SPACE),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": lines.lengths() - lines.tally()[0].lengths(),
        "n_repeat_words": words.ids.total(_repeated_ngram_mask(words.ids, width=3)),
    }


def _dictionary_encode(tokens: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode the tokens, omitting the ids of empty and whitespace-only ones."""
    encoded = tokens.flatten().dictionary_encode()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    ids = RaggedArray.from_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    return TokenizedTexts(ids.where(is_non_blank[ids.values]), encoded.dictionary)


def _repeated_ngram_mask(ids: RaggedArray, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in its text.

    N-grams are extended one word at a time up to `width`, pruning those that are already unique.
    """
    starts = np.arange(len(ids.values))
    group_ids = ids.owners()
    text_ends = ids.bounds[1:][group_ids]
    for offset in range(width):
        in_bounds = starts + offset < text_ends[starts]
        starts = starts[in_bounds]
        keys = (group_ids[in_bounds].astype(np.int64) << 32) | ids.values[
            starts + offset
        ]
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(ids.values), bool)
    mask[starts[:, None] + np.arange(width)] = True
    return mask
