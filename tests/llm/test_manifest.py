"""Tests for Merkle tree manifests. All rows are synthetic and all tampering is simulated."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from tests.llm.samples import create_test_df, sorted_rows, edge_case_rows
from tillworks.llm import queries
from tillworks.llm.manifest import build_manifest, verify_rows
from tillworks.llm.time_forward import MessageQueue
from tillworks.session import stage

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level and return its root and each leaf's inclusion proof."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // arity], position % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Return the expected manifest as (id, source, leaf, subroot, root, proof) tuples."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        tree(list(map(leaf, rows_by_source[source])), arity) for source in sources
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row[0], source, leaf(row), subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def assert_matches_reference_manifest(spark, rows, arity=3, **options):
    manifest_rows = build_manifest(
        create_test_df(spark, rows, DOCS_SCHEMA), arity=arity, **options
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.proof))) for row in manifest_rows]
    assert sorted_rows(actual) == sorted_rows(reference_manifest(rows, arity))


def test_queue_merges_stored_and_sent_messages_by_label():
    queue = MessageQueue([((1, 0), "a"), ((3, 0), "b")])
    for label, message in [((3, 1), "c"), ((3, 0), "z"), ((3, 0), "y"), ((2, 0), "d")]:
        queue.send(label, message)
    assert [queue.receive()[1] for _ in range(4)] == [
        ["a"],
        ["d"],
        ["b", "z", "y"],
        ["c"],
    ]
    assert not queue


@pytest.mark.parametrize(("arity", "tile_height"), [(3, 1), (3, 2), (2, 8)])
def test_manifest_matches_reference_at_tile_boundaries(spark, arity, tile_height):
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82]
    rows = [
        (7 * n - size, f"s{size}", "en", n, "x" * n)
        for size in sizes
        for n in range(size)
    ]
    assert_matches_reference_manifest(spark, rows, arity, tile_height=tile_height)


def test_handles_edge_cases_single_row_and_empty_input(spark):
    sources = [None, "", "a", "Z", "￿", "😀"]
    rows = [
        (i, sources[len(t or "") % 6], t and "-", i and i % 3, t)
        for i, t in edge_case_rows()
    ]
    assert_matches_reference_manifest(
        spark, [*rows, (None,) * 5, (None,) * 5, (3, "", "de", 1, "y")]
    )
    assert_matches_reference_manifest(spark, rows[:1])
    empty_df = create_test_df(spark, [], DOCS_SCHEMA)
    assert queries.manifest_audit(empty_df, empty_df).collect() == []


def test_only_modified_and_missing_rows_fail_verification(spark):
    ids = [1, 2, 3, 4, 4, None, None]
    texts = "abcdefg"
    rows = [(doc_id, "s", "en", 1, text) for doc_id, text in zip(ids, texts)]
    modified = [(*rows[i][:-1], "changed") for i in (1, 3, 6)]
    received = [rows[0], rows[0], rows[4], rows[5], *modified, (9, "s", "en", 1, "new")]
    manifest = stage(build_manifest(create_test_df(spark, rows, DOCS_SCHEMA)))
    results = verify_rows(
        manifest, create_test_df(spark, received, DOCS_SCHEMA)
    ).collect()
    assert len(results) == len(rows)
    assert {row.leaf for row in results if row.verified} == {
        leaf(rows[i]) for i in (0, 4, 5)
    }
    assert [row.doc_id for row in results if row.folded_root is None] == [3]


def test_manifest_audit_matches_reference(corpus):
    docs = corpus().select("doc_id", "source", "lang", "n_chars", "text")
    received = docs.withColumn("text", expr("IF(doc_id % 3 = 0, upper(text), text)"))
    received_leaves = {row.doc_id: leaf(row) for row in received.collect()}
    expected = []
    for doc_id, _, leaf_hash, subroot, root, proof in reference_manifest(
        docs.collect()
    ):
        computed_root = received_leaves[doc_id]
        for left, right in proof:
            computed_root = digest(left, computed_root, right)
        proof_hash = digest(*(left + right for left, right in proof))
        expected.append(
            (
                doc_id,
                leaf_hash,
                subroot,
                root,
                proof_hash,
                computed_root,
                received_leaves[doc_id] == leaf_hash,
            )
        )
    assert sorted_rows(queries.manifest_audit(docs, received).collect()) == sorted_rows(
        expected
    )
