import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    FRAGMENTS,
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_random_texts,
)
from tillworks.llm import lattice, queries, sentence_pieces
from tillworks.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from tillworks.llm.suffix_array import PatternSet, build_suffix_array
from tillworks.llm.vocabularies import SENTENCEPIECE_FILE, read_vocabulary


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, SENTENCEPIECE_FILE))


def build_unigram_model(pieces: list[str]) -> bytes:
    """Build a unigram model with random scores, serialized in the protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(0)
    normal_pieces = (
        encode_piece(piece, rng.uniform(-9, -2), piece_type=1) for piece in pieces
    )
    keep_whitespace_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    return (
        encode_piece("<unk>", 0, piece_type=2)
        + b"".join(normal_pieces)
        + keep_whitespace_spec
    )


@pytest.mark.parametrize("text", [b"a", b"banana", b"a" * 70, b"ab\x00" * 30 + b"\xfe"])
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text, 99).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_pattern_set_finds_all_occurrences():
    patterns = sorted(
        {p.encode() for p in generate_random_texts(300, "ab\x00é", 12)} - {b""}
    )
    text = "".join(generate_random_texts(100, "aab\x00é")).encode()
    expected = [(pos, n) for n, p in enumerate(patterns) for pos in range(len(text))]
    expected = [(pos, n) for pos, n in expected if text.startswith(patterns[n], pos)]
    assert sorted(zip(*PatternSet(patterns).occurrences(text))) == sorted(expected)


@pytest.mark.parametrize("window", [701, sentence_pieces.WINDOW_BYTES])
def test_bpe_encoding_matches_sentencepiece(library, monkeypatch, window):
    monkeypatch.setattr(sentence_pieces, "WINDOW_BYTES", window)
    runs = [character * length + "x" for character in " =-.a" for length in range(40)]
    texts = generate_random_texts(2000, [*FRAGMENTS, "▁", "<s>", "<0x0A>"]) + runs
    codec = PieceCodec(library.serialized_model_proto())
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_unigram_encoding_matches_sentencepiece():
    model = build_unigram_model(
        "▁ a b c é ▁a ▁b ab bc ca éa ▁ab abc cab ▁é bcé".split()
    )
    processor = SentencePieceProcessor(model_proto=model)
    texts = generate_random_texts(1000, ["a", "b", "c", "é", "ab", " ", "?", "\n"])
    assert PieceCodec(model).encode(
        pa.array(texts)
    ).to_lists().to_pylist() == processor.encode(texts)


@pytest.mark.parametrize("fewest", [1, 5, 10**9], ids=["together", "mixed", "in turn"])
@pytest.mark.parametrize("kind", ["merge", "unigram"])
def test_long_word_encoding_is_independent_of_lattice_relaxation_strategy(
    library, monkeypatch, kind, fewest
):
    monkeypatch.setattr(lattice, "FEWEST_STRETCHES", fewest)
    monkeypatch.setattr(lattice, "PAIR_SLOTS", 7)
    monkeypatch.setattr(sentence_pieces, "WINDOW_BYTES", 997)
    if kind == "unigram":
        model = build_unigram_model("▁ a b c é ▁a ab bc ca éa abc cab bcé".split())
        library = SentencePieceProcessor(model_proto=model)
    texts = generate_random_texts(60, ["a", "b", "c", "é", "abc", "cab", "𝄞"], 150) + [
        "a" * 2500,
        "abc" * 20,
    ]
    codec = PieceCodec(library.serialized_model_proto())
    assert codec.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, library):
    rows = edge_case_rows()
    encoded = encode_documents(create_test_df(spark, rows))
    expected = [(doc_id, library.encode(text or ""), True) for doc_id, text in rows]
    assert sorted_rows(encoded.collect()) == sorted_rows(expected)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert sorted_rows(decode_documents(encoded).collect()) == sorted_rows(texts)


def test_literal_whitespace_marker_is_flagged_as_failed_round_trip(spark):
    assert not encode_documents(create_test_df(spark, [(1, "a▁b")])).first().round_trip


def test_decodes_null_control_and_invalid_ids(spark, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [library.bos_id()]),
        (3, [lead_byte_id]),
        (4, [lead_byte_id, None, 10**6]),
    ]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    )
    assert dict(decoded.collect()) == {1: "", 2: "", 3: "�", 4: "� ⁇  ⁇ "}


def test_empty_input_returns_no_rows(spark):
    assert decode_documents(encode_documents(create_test_df(spark, []))).collect() == []


def test_sentencepiece_ids_query_matches_reference(spark, folders, corpus, library):
    expected = [
        (doc.doc_id, library.encode(doc.text), True) for doc in corpus().collect()
    ]
    actual = queries.sentencepiece_ids(spark, folders["sf0.001"]).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
