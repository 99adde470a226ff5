"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import re

import pytest

from tests.llm.samples import (
    create_test_df,
    sorted_rows,
    edge_case_rows,
    generate_random_texts,
    wrapped_private_key_samples,
)
from tillworks.llm import queries, secret_scan
from tillworks.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tillworks.llm.trigrams import (
    MATCH_ALL,
    find_matching_ids,
    build_trigram_index,
    build_trigram_query,
)

SECRET_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
    ),
    *("abc", "s3cr3t", "AKIA", "MADEUP00", "0123456789abcdef", "\n", "😀", "İ", "é"),
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----\nAAAA",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "google_api_key": "AIza" + "X" * 35,
    "web_token": ".".join(["eyJ" + "X" * 8] * 3),
    "url_password": "db://nobody:madeup@example.invalid",
}


def reference_spans(text):
    return sorted(
        (
            match.start(),
            rule_index,
            rule.kind,
            match.start(rule.value_group),
            match.end(),
        )
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    )


def collect_spans(scanned_df):
    return sorted_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in scanned_df.collect()
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api pik ike key pi_ i_k _ke"),
        (r"\bgh[op]_x+", "gho ghp ho_ hp_"),
        ("(abc)+|wxyz", "abc wxy xyz"),
        ("[0-9a-f]{24,}", ""),
        ("secret|.y", ""),
        ("(?:secret)*", ""),
        ("a[^b]c", ""),
    ],
)
def test_extracts_trigrams_from_pattern(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert query.trigrams() == set(trigrams.split()) and (query == MATCH_ALL) == (
        not trigrams
    )


def test_index_prunes_candidates_without_false_negatives(spark):
    patterns = [
        "abc",
        "ab?ca",
        "a(bc|cb)+a",
        "[ab]{3}c",
        "(?i)AB[bc]a*c",
        "(?:aab|c{3,})b",
        "^cab$",
    ]
    texts = generate_random_texts(400, "abcA", 12)
    postings = build_trigram_index(create_test_df(spark, list(enumerate(texts))))
    matches_by_doc = dict(
        find_matching_ids(
            postings, {p: build_trigram_query(p) for p in patterns}
        ).collect()
    )
    for pattern in patterns:
        candidates = {
            doc_id for doc_id, names in matches_by_doc.items() if pattern in names
        }
        assert candidates >= {
            doc_id for doc_id, text in enumerate(texts) if re.search(pattern, text)
        }
        assert (
            len(candidates) < len(texts) / 2
            or build_trigram_query(pattern) == MATCH_ALL
        )


def test_spans_match_brute_force_scan(spark):
    texts = [
        *generate_random_texts(600, SECRET_FRAGMENTS, 14),
        *SAMPLE_SECRETS.values(),
        "😀 token=madeup1; " * 3000,
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (None, "secret=madeup"),
        (3, "AKIA" + "X" * 16),
    ]
    expected = sorted_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {span[2] for _, spans in expected for span in spans} == {
        r.kind for r in DEFAULT_RULES
    }
    docs = create_test_df(spark, rows)
    assert collect_spans(scan_secrets(docs)) == expected
    assert (
        collect_spans(scan_secrets(docs, postings=build_trigram_index(docs)))
        == expected
    )


def test_only_rules_without_trigrams_bypass_the_index(spark):
    docs = create_test_df(spark, [(1, "token=" + "0" * 24)])
    unindexed = scan_secrets(docs, postings=build_trigram_index(docs.limit(0)))
    assert [span.kind for span in unindexed.first().spans] == ["hex"]


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        None: None,
        "": "",
        "token=short": "token=short",
        f'é token = "{"a" * 30}" and passwd:madeup': 'é token = "*" and passwd:*',
        f"AKIA{'X' * 16}{'b' * 24} 😀": "* 😀",
    }
    docs = create_test_df(spark, list(enumerate(cases)))
    expected = create_test_df(spark, list(enumerate(cases.values())))
    assert sorted(redact_secrets(docs, mark="*").collect()) == sorted(
        expected.collect()
    )


def test_redacts_every_secret_in_long_log(spark):
    # Fake digests separated by gaps of varying length that mix characters of every UTF-8 width.
    gaps = [("\n😀z中é" * 130)[: 1 + n * n % 641] for n in range(5000)]
    log = "".join(f"{gap}{n:032x}" for n, gap in enumerate(gaps))
    docs = create_test_df(spark, [(1, log), (2, "z" * 224 + "0" * 32)])
    redacted = redact_secrets(docs, mark="*").select("doc_id", "text")
    assert dict(redacted.collect()) == {1: "*".join(gaps) + "*", 2: "z" * 224 + "*"}


@pytest.mark.parametrize(
    "limits",
    [{}, {"BITMAP_WORDS": 1}, {"MOST_CANDIDATES_IN_BITMAP": 0}],
    ids=["sparse bitmap", "full bitmap", "join"],
)
def test_spans_are_independent_of_candidate_lookup_strategy(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(secret_scan, name, limit)
    rows = list(
        enumerate(
            [*SAMPLE_SECRETS.values(), *generate_random_texts(150, SECRET_FRAGMENTS)]
        )
    )
    rows += [(None, "token=madeup"), (0, "secret: madeup")]
    actual = [
        (i, [*map(tuple, spans)])
        for i, spans in scan_secrets(create_test_df(spark, rows)).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (i, reference_spans(text)) for i, text in rows
    )


def test_uses_broadcast_join_when_auto_broadcast_is_disabled(spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spans_df = queries.secret_spans(session, folders["sf0.001"])
    plan = spans_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rejects_pattern_that_matches_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("loose", "[0-9]*")


def test_handles_empty_input_and_empty_rules(spark):
    assert scan_secrets(create_test_df(spark, [])).collect() == []
    assert scan_secrets(create_test_df(spark, [(1, "token=madeup")]), []).collect() == [
        (1, [])
    ]


def test_secret_spans_query_matches_reference_without_python_udfs(
    spark, folders, corpus
):
    def build_expected_row(doc):
        spans = reference_spans(doc.text)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, _, end in spans
        )
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    actual = queries.secret_spans(spark, folders["sf0.01"])
    assert "Python" not in actual._jdf.queryExecution().executedPlan().toString()
    assert sorted(actual.collect()) == sorted(
        map(build_expected_row, corpus(size="sf0.01").collect())
    )


def test_fully_redacts_wrapped_and_unterminated_keys(spark):
    key_lines, texts = wrapped_private_key_samples()
    fragments = [line[i : i + 6] for line in key_lines for i in range(len(line) - 5)]
    for row in redact_secrets(create_test_df(spark, list(enumerate(texts)))).collect():
        assert row.text.startswith("Before it.") and row.text.endswith(
            "After it comes prose."
        )
        assert not any(
            fragment in row.text for fragment in [*fragments, "PRIVATE", "DEK"]
        ), row.text


def test_scans_many_unterminated_keys_in_linear_time(spark):
    text = ("-----BEGIN PRIVATE KEY----- is how one begins. " + "x " * 20) * 20_000
    assert len(scan_secrets(create_test_df(spark, [(1, text)])).first().spans) == 20_000
