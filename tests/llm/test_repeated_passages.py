"""Tests for repeated passage removal. All texts, duplicates and shared passages are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
)
from tillworks.llm import queries
from tillworks.llm.anchors import iter_segments
from tillworks.llm.bucket_refinement import SuffixArray, mark_repeated_windows
from tillworks.llm.queries_sql import PASSAGE_REMOVALS
from tillworks.llm.ragged import RaggedArray
from tillworks.llm.repeated_passages import remove_repeated_passages

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"ab", b"\0", b"abcabcabd", b"a" * 9])
).map(b"".join)


def sliding_windows(text: bytes, window: int) -> list[bytes]:
    return [text[i : i + window] for i in range(len(text) - window + 1)]


def brute_force(rows, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) for each row by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, window))
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i, ngram in enumerate(sliding_windows(text, window)):
            if counts[ngram] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        create_test_df(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, window))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(8, 40))
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    order = SuffixArray(np.frombuffer(text, np.uint8), depth).order
    prefixes = [text[i : i + depth].ljust(depth, b"\0") for i in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(8, 30))
def test_mark_repeated_windows_matches_window_counts(texts, window):
    ragged_texts = RaggedArray.from_binary(pa.array(texts, pa.binary()))
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, window))
    expected = [
        counts[text[i : i + window]] > 1 for text in texts for i in range(len(text))
    ]
    assert (
        mark_repeated_windows(ragged_texts, np.ones(len(texts)), window).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(8, 20), st.integers(0, 20))
def test_segments_cover_each_window_once_with_content_defined_anchors(
    texts, anchor_size, extra_bytes
):
    window = anchor_size + extra_bytes
    anchor_by_ngram = {}
    positions = []
    for block in iter_segments(
        RaggedArray.from_binary(pa.array(texts, pa.binary())), window, anchor_size
    ):
        for text_index, start, length, anchor, may_repeat in zip(*block):
            ngrams = sliding_windows(texts[text_index][start : start + length], window)
            assert length < 2 * window and (
                may_repeat or len(set(ngrams)) == len(ngrams)
            )
            assert all(
                anchor_by_ngram.setdefault(ngram, anchor) == anchor for ngram in ngrams
            )
            positions += [(text_index, start + i) for i in range(len(ngrams))]
    assert positions == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


def test_removed_passages_are_at_least_200_bytes_and_never_span_documents(spark):
    long, short, split = (
        generate_prose(seed, 60)[:size] for seed, size in enumerate((200, 199, 250))
    )
    texts = [
        f"A{long}B",
        f"C{long}",
        f"D{short}E",
        f"F{short}G",
        split[:125],
        split[125:],
        split,
    ]
    result = remove_repeated_passages(create_test_df(spark, list(enumerate(texts))))
    assert [row.kept_text for row in sorted(result.collect())] == [
        "AB",
        "C",
        *texts[2:],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    shared = "é" + generate_prose(5, 60)
    overlapping_rows = [
        (None, f"x{shared}"),
        (None, f"©{shared[1:]}中"),
        (3, shared + "丸"),
        (9, "ab" * 101),
    ]
    assert_matches_brute_force(spark, edge_case_rows() + overlapping_rows, 200)
    assert_matches_brute_force(spark, [], 200)


@pytest.mark.parametrize("crowd", [3, 5_000])
def test_handles_skew_from_frequent_duplicates_and_passages(spark, crowd):
    rng = random.Random(1)
    page = generate_prose(1, 40)
    line = generate_prose(2, 8)

    def make_near_duplicate() -> str:
        pos = rng.randrange(len(page))
        return page[:pos] + rng.choice("XYZ") + page[pos + 1 :]

    texts = (
        [page] * 40
        + [make_near_duplicate() for _ in range(40)]
        + ["-" * n for n in (31, 33, 500)]
    )
    texts += [
        generate_prose(n, 5) + line[: rng.randint(20, 40)] + generate_prose(-n, 5)
        for n in range(10, 50)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 32, crowd=crowd)


def test_passage_removals_query_matches_brute_force_and_sql(spark, folders, corpus):
    rows = corpus().select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(rows, 200)
    ]
    actual = queries.passage_removals(spark, folders["sf0.001"]).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert 0 < sum(row.n_removed > 0 for row in actual) < len(actual) / 2
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folders['sf0.001']}/documents.parquet").create_view(
            "documents"
        )
        assert sorted_rows(actual) == sorted_rows(conn.sql(PASSAGE_REMOVALS).fetchall())
