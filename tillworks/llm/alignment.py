"""Token alignment between two tokenizers, as needed for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE and tokenizer B is a SentencePiece model. A token's end offset is
the cumulative byte length up to and including it. A hash table mapping B's end offsets to token
indexes is probed with A's, and the shared offsets split both id lists into groups that decode to
the same bytes. Within a group, every A token is linked to every B token.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    count,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    transform,
    zeroifnull,
)

from tillworks.llm.ragged import RaggedArray, concat_ranges
from tillworks.llm.sentence_pieces import LibraryPieceCodec
from tillworks.llm.tasks import (
    chunk_slices,
    map_batches,
    cache_per_worker,
    sanitize_text,
)
from tillworks.llm.vocabularies import (
    BYTE_BPE_FILE,
    CACHED_WORDS,
    SENTENCEPIECE_FILE,
    ByteBpeEncoder,
    read_vocabulary,
)
from tillworks.operators.joins import join_summary
from tillworks.session import stage

# Maximum number of id pairs whose counts are broadcast; rarer pairs use a shuffle join.
MAX_BROADCAST_PAIRS = 100_000

PAIR_KEY = ["a_id", "b_id"]

# Align texts in batches small enough for their hash tables to fit in the CPU cache.
_BATCH_BYTES = 1 << 16
# Separator after an id in `groups`: between ids, between A and B, between groups, or at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    byte_bpe_path: str | None = None,
    piece_model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column with each text's `a_ids`, `b_ids`, `n_groups`, `groups` and `links`.

    `groups` is formatted as `a1,a2|b1;a3|b2,b3`; see `parse_groups`. `links` holds each distinct
    (`a_id`, `b_id`) pair with its `occurrences`, so a long group with few distinct ids stays small.

    B prepends a space to the text, so one is prepended for A too. Special token strings are treated
    as plain text. Null or empty texts have no tokens, nor do texts that fail to round-trip through
    either tokenizer. Long texts are aligned whole, using memory proportional to their length. Each
    input row produces one output row, even with a null or duplicate id. Empty input produces empty
    output, and other columns are ignored.
    """
    byte_bpe = read_vocabulary(byte_bpe_path, BYTE_BPE_FILE)
    piece_model = read_vocabulary(piece_model_path, SENTENCEPIECE_FILE)
    get_aligner = cache_per_worker(
        docs.sparkSession, lambda: Aligner(byte_bpe, piece_model)
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            a_ids, b_ids = get_aligner().encode(rows["text"])
            for span in chunk_slices(rows["text"], _BATCH_BYTES):
                yield {"id": rows["id"][span]} | get_aligner().align(
                    a_ids[span], b_ids[span]
                )

    schema = """a_ids array<int>, b_ids array<int>, n_groups long, groups string,
        links array<struct<a_id: int, b_id: int, occurrences: long>>"""
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    return map_batches(texts, align_batches, schema, carried=["id"]).withColumnRenamed(
        "id", id_col
    )


def parse_groups(groups: Column) -> Column:
    """Parse the `groups` string from `align_tokens` into an array of (`a_ids`, `b_ids`) structs."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", n), ",").cast("array<int>")
            for n in (1, -1)
        )
        return struct(a.alias("a_ids"), b.alias("b_ids"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate `links` into a corpus-level mapping between the two vocabularies.

    `n_documents` is the number of rows that link an id pair, including duplicate rows. `is_best`
    flags the most frequent pair for each `a_id`; ties are all flagged.
    """
    pairs = aligned.select(inline("links")).groupBy(PAIR_KEY)
    counts = stage(pairs.agg(count("*").alias("n_documents")))
    max_counts = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    return join_summary(counts, max_counts, "a_id").selectExpr(
        *counts.columns, "n_documents = highest AS is_best"
    )


def score_links(
    aligned: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's `links` with scores for how common those links are in the corpus.

    `n_links` counts a row's links, `n_best` counts those flagged `is_best` by `count_links`, and
    `count_sum` sums their `n_documents`. All three are 0 for rows without links, and overwrite
    existing columns of the same name. The input is staged to shared storage, so drop unneeded
    columns first.
    """
    other_cols = struct(*aligned.drop("links").columns).alias("others")
    rows = stage(
        aligned.select(monotonically_increasing_id().alias("row"), other_cols, "links")
    )
    counts = stage(count_links(rows))
    links = rows.select("row", inline("links"))

    # Broadcast the most frequent pairs: they occur in most documents and would skew a shuffle join.
    threshold = _broadcast_count_threshold(counts, broadcast_pairs)
    common = broadcast(counts.where(col("n_documents") >= threshold))
    joined = links.join(common, PAIR_KEY)
    if threshold > 1:
        rare = counts.where(col("n_documents") < threshold)
        joined = joined.unionByName(
            links.join(common, PAIR_KEY, "left_anti").join(rare, PAIR_KEY)
        )

    sums = {
        "n_links": "occurrences",
        "n_best": "IF(is_best, occurrences, 0)",
        "count_sum": "occurrences * n_documents",
    }
    scores = joined.groupBy("row").agg(
        *(F.sum(expr(sums[name])).alias(name) for name in sums)
    )
    passthrough_cols = (
        col("others")[name].alias(name) for name in aligned.drop("links", *sums).columns
    )
    return rows.join(scores, "row", "left").select(
        *passthrough_cols, *(zeroifnull(n).alias(n) for n in sums)
    )


def _broadcast_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most `max_pairs` counts are at or above it."""
    histogram = counts.groupBy(length(F.bin("n_documents"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        max_pairs -= n_pairs
        if max_pairs < 0:
            return 1 << bit_length
    return 1


class Aligner:
    """Aligns the output of two tokenizers, which split one worker's word cache budget evenly."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes):
        without_special_tokens = json.loads(byte_bpe) | {"added_tokens": []}
        self._a = ByteBpeEncoder(
            json.dumps(without_special_tokens).encode(), CACHED_WORDS // 2
        )
        self._b = LibraryPieceCodec(piece_model, CACHED_WORDS // 2)
        self._surfaces = self._a.surfaces(), self._b.surfaces()
        self._lengths = [
            pc.binary_length(surfaces).to_numpy() for surfaces in self._surfaces
        ]
        ids = range(max(map(len, self._surfaces)))
        self._written = pa.array(
            [f"{n}{sep}" for n in ids for sep in _SEPARATORS], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode with both tokenizers. Texts that fail to round-trip through either get no ids."""
        prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
        encodings = self._a.encode(prefixed), self._b.encode(texts)
        is_lossless = pc.binary_length(texts).to_numpy() > 0
        for ids, surfaces in zip(encodings, self._surfaces):
            is_lossless &= pc.equal(_joined(ids, surfaces), prefixed).to_numpy(
                zero_copy_only=False
            )
        return [
            ids.where(np.repeat(is_lossless, ids.lengths())).to_lists()
            for ids in encodings
        ]

    def align(
        self, a_ids: pa.Array, b_ids: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute the output columns of `align_tokens`.

        End offsets accumulate across texts, since both tokenizers end a token at each text's end.
        """
        a = RaggedArray.from_lists(a_ids)
        b = RaggedArray.from_lists(b_ids)
        a_ends, b_ends = (
            np.cumsum(lengths[ids.values])
            for ids, lengths in zip((a, b), self._lengths)
        )
        index_in_b = pc.index_in(a_ends, pa.array(b_ends)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(index_in_b >= 0)
        a_groups = RaggedArray(a.values, np.append(0, matched + 1))
        b_groups = RaggedArray(b.values, np.append(0, index_in_b[matched] + 1))
        group_offsets = np.searchsorted(a_groups.bounds, a.bounds)
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "n_groups": np.diff(group_offsets),
            "groups": self._notation(a_groups, b_groups, group_offsets),
            "links": self._links(a_groups, b_groups, group_offsets),
        }

    def _notation(
        self, a: RaggedArray, b: RaggedArray, group_offsets: np.ndarray
    ) -> pa.Array:
        symbols = np.empty(len(a.values) + len(b.values), np.int32)
        symbols[concat_ranges(a.bounds[:-1] + b.bounds[:-1], a.lengths())] = (
            a.values * len(_SEPARATORS)
        )
        symbols[concat_ranges(a.bounds[1:] + b.bounds[:-1], b.lengths())] = (
            b.values * len(_SEPARATORS)
        )
        group_ends = a.bounds + b.bounds
        separator_ids = np.zeros(len(symbols) + 1, np.int32)
        separator_ids[a.bounds[1:] + b.bounds[:-1]] = _SEPARATORS.index("|")
        separator_ids[group_ends] = _SEPARATORS.index(";")
        separator_ids[group_ends[group_offsets]] = _SEPARATORS.index("")
        return _joined(
            RaggedArray(symbols + separator_ids[1:], group_ends[group_offsets]),
            self._written,
        )

    def _links(
        self, a: RaggedArray, b: RaggedArray, group_offsets: np.ndarray
    ) -> pa.Array:
        """Cross join the distinct A and B ids in each group, then sum the pair counts per text."""
        (a, a_counts), (b, b_counts) = a.tally(), b.tally()
        group_idx = a.owners()
        left = np.repeat(np.arange(len(group_idx)), b.lengths()[group_idx])
        right = concat_ranges(b.bounds[group_idx], b.lengths()[group_idx])

        n_texts = len(group_offsets) - 1
        shape = n_texts, *map(len, self._surfaces)
        text_idx = np.repeat(np.arange(n_texts), np.diff(a.bounds[group_offsets]))
        keys = (
            np.ravel_multi_index((text_idx, a.values, 0), shape)[left] + b.values[right]
        )
        encoded_keys = pa.array(keys).dictionary_encode()
        occurrences = np.zeros(len(encoded_keys.dictionary), np.int64)
        np.add.at(
            occurrences,
            encoded_keys.indices.to_numpy(),
            a_counts[left] * b_counts[right],
        )

        text_idx, *pair = np.unravel_index(encoded_keys.dictionary.to_numpy(), shape)
        links = pa.StructArray.from_arrays(
            [*pair, occurrences], [*PAIR_KEY, "occurrences"]
        )
        return RaggedArray.from_lengths(
            links, np.bincount(text_idx, minlength=n_texts)
        ).to_lists()


def _joined(ids: RaggedArray, surfaces: pa.Array) -> pa.Array:
    """Decode each row's ids by concatenating their surface forms."""
    parts = RaggedArray.from_binary(surfaces.take(ids.values))
    return RaggedArray(parts.values, parts.bounds[ids.bounds]).to_binary()
