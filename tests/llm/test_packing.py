import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    FRAGMENTS,
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
    generate_random_texts,
)
from tillworks.llm import queries, vocabularies
from tillworks.llm.packing import AttentionCost, balance, pack_documents, explode_pieces
from tillworks.llm.vocabularies import BYTE_BPE_FILE, ByteBpeEncoder, read_vocabulary


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_WORDS", 50)
    tokenizer_json = read_vocabulary(None, name)
    encoder = ByteBpeEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    for count in (700, 701, 702):
        texts = generate_random_texts(count, [*FRAGMENTS, "<|endoftext|>"])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def reference_balanced_packing(lengths, capacity, cost):
    num_sequences = -(-sum(lengths) // capacity)
    token_counts = [0] * num_sequences
    total_costs = [0.0] * num_sequences
    placements = []
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            s for s in range(num_sequences) if token_counts[s] - neg_length <= capacity
        ]
        least_full = min(
            range(num_sequences), key=lambda s: (token_counts[s], total_costs[s])
        )
        target = min(candidates, key=total_costs.__getitem__, default=least_full)
        length = min(-neg_length, capacity - token_counts[target])
        placements.append((target, token_counts[target], doc_index, start, length))
        token_counts[target] += length
        total_costs[target] += cost.of(length)
        if length < -neg_length:
            pending.append((neg_length + length, doc_index, start + length))
    return sorted(placements)


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    cost = AttentionCost(quadratic=0.25)
    lengths = [
        rng.randint(1, rng.choice([6, 16, 50])) for _ in range(rng.randrange(60))
    ]
    assert balance(lengths, 16, cost) == reference_balanced_packing(lengths, 16, cost)


def test_balances_by_attention_cost_rather_than_token_count():
    def get_lengths_packed_with_shortest(cost):
        placements = balance([7, 4, 4, 1], 10, cost)
        (sequence_id,) = (p.sequence for p in placements if p.length == 1)
        return [p.length for p in placements if p.sequence == sequence_id]

    assert get_lengths_packed_with_shortest(AttentionCost(quadratic=0)) == [7, 1]
    assert get_lengths_packed_with_shortest(AttentionCost(quadratic=1)) == [4, 4, 1]


def test_packing_is_lossless_and_deterministic_on_edge_cases(spark, ids_of):
    rows = edge_case_rows()
    packed = pack_documents(create_test_df(spark, rows), 100, pad_id=7)
    sequences, actual = packed.collect(), Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            piece_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (100 - offset)
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (d, len(ids), *token) for d, ids in encoded for token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sorted_rows(packed.collect()) == sorted_rows(sequences)


def test_sequence_ids_are_contiguous_and_padding_is_under_one_sequence_per_pool(spark):
    rows = [(doc_id, generate_prose(doc_id % 3, 40_000)) for doc_id in range(20)]
    packed = pack_documents(create_test_df(spark, rows, partitions=1), pool_tokens=1)
    token_counts = dict(packed.select("sequence_id", "n_tokens").collect())
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert 1024 * len(token_counts) - sum(token_counts.values()) < 3 * 1024


def test_empty_input_returns_no_pieces(spark):
    assert explode_pieces(pack_documents(create_test_df(spark, []))).collect() == []


def test_piece_checksums_match_tokenized_corpus(spark, folders, corpus, ids_of):
    pieces_by_doc = defaultdict(list)
    for piece in (
        queries.packed_pieces(spark, folders["sf0.001"]).orderBy("start").collect()
    ):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in corpus().collect():
        ids, start = np.array(ids_of(doc.text), "<u4"), 0
        for piece in pieces_by_doc[doc.doc_id]:
            assert piece.start == start
            start += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : start].tobytes())
        assert start == len(ids)
