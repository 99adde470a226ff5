"""Pack documents into fixed-length training sequences with balanced attention cost."""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from tillworks.llm.ragged import RaggedArray, concat_ranges
from tillworks.llm.tasks import chunk_slices, cache_per_worker, sanitize_text
from tillworks.llm.vocabularies import BYTE_BPE_FILE, ByteBpeEncoder, read_vocabulary

TOKEN = np.dtype("<u4")


@dataclass(frozen=True)
class AttentionCost:
    """Training cost model for a document piece that attends only to its own tokens.

    In a transformer of width d, attention costs as much as the dense layers at about 6d tokens.
    The default assumes d = 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def of(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Placement(NamedTuple):
    """Assigns `length` tokens of a document, beginning at `start`, to `offset` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    cost: AttentionCost = AttentionCost(),
    tokenizer_path: str | None = None,
    end_id: int = 0,
    pad_id: int = 0,
    pool_tokens: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into one row per sequence.

    Returns `sequence_id` (unique, not consecutive), `token_ids` (`capacity` little-endian 32-bit
    ids, right-padded), `n_tokens`, `cost`, and an ordered array of `pieces`, each with the id
    column, `start`, `length`, `doc_tokens` and `offset`.

    Each task packs pools of about `pool_tokens` tokens, which avoids a shuffle and leaves less than
    one sequence of padding per pool. Rows are processed in id order, so retries are deterministic.

    A null or empty text yields only `end_id`. Long texts are split into as many pieces as needed.
    Duplicate rows and null ids are packed normally, and ties are broken by id. Empty input gives
    empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary = read_vocabulary(tokenizer_path, BYTE_BPE_FILE)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: ByteBpeEncoder(vocabulary)
    )

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                ids = get_encoder().encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids.values, ids.bounds[1:], end_id)
                yield batch["id"][chunk], RaggedArray.from_lengths(
                    ids_with_eos, ids.lengths() + 1
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in _iter_token_pools(
            tokenize_batches(batches), pool_tokens
        ):
            placements = balance(tokens.lengths().tolist(), capacity, cost)
            sequences = _build_sequence_batch(
                placements, {id_col: doc_ids}, tokens, capacity, cost, pad_id
            )
            sequence_ids = pa.array(np.arange(next_id, next_id + len(sequences)))
            next_id += len(sequences)
            yield sequences.add_column(0, "sequence_id", sequence_ids)

    id_field = f"`{id_col}`: {docs.schema[id_col].dataType.simpleString()}"
    return (
        docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
        .sortWithinPartitions("id", "text")
        .mapInArrow(
            pack_partition,
            "sequence_id long, token_ids binary, n_tokens long, cost double, pieces array<struct<"
            f"{id_field}, start: long, length: long, doc_tokens: long, offset: long>>",
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's slice of `token_ids`."""
    byte_offset, byte_length = (
        col(name) * TOKEN.itemsize for name in ("offset", "length")
    )
    pieces = sequences.select(
        inline("pieces"), "sequence_id", col("cost").alias("sequence_cost"), "token_ids"
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, byte_length)
    )


def balance(lengths: list[int], capacity: int, cost: AttentionCost) -> list[Placement]:
    """Pack documents into the minimum number of sequences, balancing cost across them.

    Greedily assigns the longest (most expensive) piece to the lowest-cost sequence it fits in. If
    it fits in none, it fills the sequence with the most free space and the remainder is requeued.
    """
    num_sequences = -(-sum(lengths) // capacity)
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Pieces are popped longest first, so a sequence that fits one stays eligible until chosen.
    by_free_space = [(-capacity, 0.0, sequence) for sequence in range(num_sequences)]
    eligible: list[tuple[float, int, int]] = []
    placements = []
    while pending:
        neg_size, document, start = heapq.heappop(pending)
        piece_length = -neg_size
        while by_free_space and (-by_free_space[0][0] >= piece_length or not eligible):
            neg_size, sequence_cost, sequence = heapq.heappop(by_free_space)
            heapq.heappush(eligible, (sequence_cost, sequence, -neg_size))
        sequence_cost, sequence, free_space = heapq.heappop(eligible)
        length = min(piece_length, free_space)
        placements.append(
            Placement(sequence, capacity - free_space, document, start, length)
        )
        if length < free_space:
            heapq.heappush(
                by_free_space,
                (length - free_space, sequence_cost + cost.of(length), sequence),
            )
        if length < piece_length:
            heapq.heappush(pending, (length - piece_length, document, start + length))
    return sorted(placements)


def _iter_token_pools(
    chunks: Iterable[tuple[pa.Array, RaggedArray]], min_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Concatenate consecutive chunks into pools of at least `min_tokens` (the last may be less)."""
    chunks = iter(chunks)
    for first in chunks:
        pool, num_tokens = [first], len(first[1].values)
        while num_tokens < min_tokens and (chunk := next(chunks, None)):
            pool.append(chunk)
            num_tokens += len(chunk[1].values)
        doc_ids, tokens = zip(*pool)
        values = np.concatenate([chunk.values for chunk in tokens])
        lengths = np.concatenate([chunk.lengths() for chunk in tokens])
        yield pa.concat_arrays(doc_ids), RaggedArray.from_lengths(values, lengths)


def _build_sequence_batch(
    placements: list[Placement],
    key_columns: dict[str, pa.Array],
    tokens: RaggedArray,
    capacity: int,
    cost: AttentionCost,
    pad_id: int,
) -> pa.RecordBatch:
    """Build a batch of packed sequences from `placements`, sorted by sequence and offset."""
    sequence, offset, document, start, length = np.array(placements).T.copy()
    piece_lengths = RaggedArray.from_lengths(length, np.bincount(sequence))
    token_buffer = np.full(len(piece_lengths) * capacity, pad_id, TOKEN)
    source_indices = concat_ranges(tokens.bounds[document] + start, length)
    token_buffer[concat_ranges(sequence * capacity + offset, length)] = tokens.values[
        source_indices
    ]
    pieces = pa.record_batch(
        {name: values.take(document) for name, values in key_columns.items()}
        | {"start": start, "length": length, "doc_tokens": tokens.lengths()[document]}
        | {"offset": offset}
    )
    rows = RaggedArray(token_buffer, np.arange(len(piece_lengths) + 1) * capacity)
    return pa.record_batch(
        {
            "token_ids": rows.to_binary().cast(pa.binary()),
            "n_tokens": piece_lengths.total(length),
            "cost": piece_lengths.total(cost.of(length.astype(float))),
            "pieces": pa.ListArray.from_arrays(
                piece_lengths.bounds, pieces.to_struct_array()
            ),
        }
    )
