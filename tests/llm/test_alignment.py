"""Tests for token alignment. All edge-case texts are synthetic."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    FRAGMENTS,
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
    generate_random_texts,
)
from tillworks.llm import queries
from tillworks.llm.alignment import align_tokens, count_links, parse_groups, score_links
from tillworks.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_vocabulary,
)


@cache
def tokenizers():
    byte_bpe = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE_FILE))
    byte_bpe.encode_special_tokens = True
    return byte_bpe, SentencePieceProcessor(
        model_proto=read_vocabulary(None, SENTENCEPIECE_FILE)
    )


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Align both tokenizations of the full text, advancing the side with the lower byte offset."""
    if not text or "▁" in text:
        return []
    byte_bpe, sp_model = tokenizers()
    encoded = byte_bpe.encode(" " + text, add_special_tokens=False)
    normalized_pieces = (
        re.sub("^<0x..>$|▁", " ", piece)
        for piece in sp_model.encode(text, out_type=str)
    )
    b_tokens = zip(
        sp_model.encode(text), (len(piece.encode()) for piece in normalized_pieces)
    )
    groups, offset_diff = [], 0
    for a_id, a_token in zip(encoded.ids, encoded.tokens):
        if offset_diff == 0:
            groups.append(([], []))
        groups[-1][0].append(a_id)
        offset_diff += len(a_token)
        while offset_diff > 0:
            b_id, num_bytes = next(b_tokens)
            groups[-1][1].append(b_id)
            offset_diff -= num_bytes
    return groups


def plain_links(text: str | None) -> Counter:
    return Counter(
        pair for group in reference_alignment_groups(text) for pair in product(*group)
    )


def reference_link_scores(texts) -> list[tuple[int, int, int]]:
    links = list(map(plain_links, texts))
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(n * counts[pair] for pair, n in doc_links.items()),
        )
        for doc_links in links
    ]


def test_alignment_matches_reference_on_edge_cases(spark):
    special_tokens = ["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "12345", "�"]
    texts = [
        "a▁b",
        *special_tokens,
        *generate_random_texts(300, FRAGMENTS + special_tokens),
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    aligned = align_tokens(create_test_df(spark, rows)).withColumn(
        "groups", parse_groups(col("groups"))
    )
    actual = [
        (*row[:4], list(map(tuple, row.groups)), sorted(map(tuple, row.links)))
        for row in aligned.collect()
    ]

    def build_expected_row(doc_id, text):
        groups = reference_alignment_groups(text)
        ids_by_side = (
            [token_id for group in groups for token_id in group[side]]
            for side in (0, 1)
        )
        links = sorted((*pair, n) for pair, n in plain_links(text).items())
        return doc_id, *ids_by_side, len(groups), groups, links

    assert sorted_rows(actual) == sorted_rows(build_expected_row(*row) for row in rows)


def test_large_group_links_are_counted_without_materializing_pairs(spark):
    text = "er" * 100_000
    (row,) = align_tokens(create_test_df(spark, [(1, text)])).collect()
    total = sum(len(a) * len(b) for a, b in reference_alignment_groups(text))
    assert (
        sum(link.occurrences for link in row.links) == total > 10**9
        and len(row.links) < 20
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 100, 1_000_000])
def test_scores_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    rows = edge_case_rows(long_words=300) + [
        (100 + n, generate_prose(n, 50)) for n in range(30)
    ]
    aligned = align_tokens(create_test_df(spark, rows)).selectExpr(
        "doc_id", "links", "'extra' AS row"
    )
    scores = reference_link_scores(text for _, text in rows)
    expected = [
        (doc_id, "extra", *doc_scores) for (doc_id, _), doc_scores in zip(rows, scores)
    ]
    assert sorted_rows(score_links(aligned, broadcast_pairs).collect()) == sorted_rows(
        expected
    )


def test_handles_tied_pairs_and_empty_or_null_input(spark):
    schema = "links array<struct<a_id: int, b_id: int, occurrences: long>>"
    rows = [([(1, 7, 9), (1, 8, 1)],), ([(1, 7, 1), (1, 8, 1), (1, 9, 50)],)]
    link_counts = count_links(spark.createDataFrame(rows, schema)).collect()
    assert sorted(link_counts) == [(1, 7, 2, True), (1, 8, 2, True), (1, 9, 1, False)]
    assert score_links(align_tokens(create_test_df(spark, []))).collect() == []
    assert align_tokens(create_test_df(spark, [(None, None)])).collect() == [
        (None, [], [], 0, "", [])
    ]


def test_token_alignments_query_matches_reference(spark, folders, corpus):
    rows = corpus().select("doc_id", "text").collect()
    expected = []
    for (doc_id, text), scores in zip(
        rows, reference_link_scores(row.text for row in rows)
    ):
        groups = reference_alignment_groups(text)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        digest = serialized and sha256(serialized.encode()).hexdigest()
        expected.append((doc_id, *token_counts, len(groups), *scores, digest))
    actual = queries.token_alignments(spark, folders["sf0.001"]).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
