import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_prose,
)
from tillworks.llm import queries
from tillworks.llm.fingerprints import (
    SKETCH_SECTIONS,
    SKETCH_WIDTH,
    compare_versions,
    diff_fingerprints,
    fingerprint_documents,
)

VERSIONS_SCHEMA = "doc_id long, old_text string, new_text string"


def paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text) -> set[int]:
    lines = filter(None, (text or "").split("\n"))
    return {
        int.from_bytes(xxh64(line.encode(), 42).digest(), signed=True) for line in lines
    }


def reference_set_diff(doc_id, old, new):
    old, new = digests(old), digests(new)
    jaccard = len(old & new) / len(old | new) if old | new else 1.0
    return doc_id, sorted(old - new), sorted(new - old), jaccard


@pytest.mark.parametrize("width", [1, SKETCH_WIDTH])
def test_sketch_decoding_recovers_exact_paragraph_diff(spark, width):
    rng = random.Random(width)
    edge_cases = edge_case_rows()
    rows = [
        (doc_id, old, new)
        for (doc_id, old), (_, new) in zip(edge_cases, edge_cases[1:] + edge_cases[:1])
    ]
    for doc_id in range(100, 160):
        versions = (rng.choices(range(150), k=rng.randrange(150)) for _ in range(2))
        rows.append((doc_id, *map(paragraphs, versions)))
    diff_df = compare_versions(
        create_test_df(spark, rows, VERSIONS_SCHEMA), width
    ).drop("width")
    assert sorted_rows(diff_df.collect()) == sorted_rows(
        reference_set_diff(*row) for row in rows
    )


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    long_text = paragraphs(range(3000))
    rows = [
        (1, long_text, paragraphs(range(5, 3005))),
        (2, long_text, paragraphs(range(500, 3500))),
    ]
    widths = dict(
        compare_versions(create_test_df(spark, rows, VERSIONS_SCHEMA))
        .select("doc_id", "width")
        .collect()
    )
    assert widths[1] == SKETCH_WIDTH and 1000 / SKETCH_SECTIONS < widths[2] < 3000


def test_stored_fingerprints_have_bounded_size_and_can_be_diffed(spark):
    texts = [
        paragraphs(range(500)),
        paragraphs([*range(499, 1, -1), 9, 700]),
        "other",
        None,
        "",
    ]
    sketches = dict(
        fingerprint_documents(create_test_df(spark, list(enumerate(texts)))).collect()
    )
    assert (
        sketches[0].count("|") == SKETCH_SECTIONS * SKETCH_WIDTH
        and sketches[3] == sketches[4]
    )

    pairs = [
        (1, sketches[0], sketches[1]),
        (2, sketches[0], sketches[2]),
        (3, sketches[3], "7"),
        (4, None, "7"),
    ]
    diff_col = diff_fingerprints(col("old_text"), col("new_text"))
    actual = dict(
        create_test_df(spark, pairs, VERSIONS_SCHEMA)
        .select("doc_id", diff_col)
        .collect()
    )
    assert actual == {
        1: (*reference_set_diff(1, *texts[:2])[1:3], SKETCH_WIDTH),
        2: None,
        3: None,
        4: None,
    }


def test_compare_versions_plan_has_no_shuffle_or_python_udf(corpus):
    diff_df = compare_versions(corpus(), old_col="text", new_col="source")
    plan = diff_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(create_test_df(spark, [], VERSIONS_SCHEMA)).collect() == []
    assert fingerprint_documents(create_test_df(spark, [])).collect() == []


def test_similarity_is_exact_for_multi_megabyte_texts(spark):
    text = generate_prose(1, 460_000)
    other_text = generate_prose(2, 460_000)
    edited_text = text[: len(text) // 2] + other_text[: len(text) // 2]
    schema = "doc_id long, text string, edited_text string, next_text string"
    actual = queries.edit_likenesses(
        create_test_df(spark, [(1, text, edited_text, other_text)], schema)
    ).collect()[0]

    original, *others = (
        set(version.split("\n")) - {""} for version in (text, edited_text, other_text)
    )
    assert actual.n_chars > 2_500_000
    assert [actual.near_edited, actual.near_next] == [
        len(original & o) / len(original | o) for o in others
    ]
