"""Tests for chat training examples. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from tests.llm.samples import create_test_df, generate_prose, generate_random_texts
from tillworks.llm import queries
from tillworks.llm.chat import (
    build_prefix_target_examples,
    parse_turns,
    extract_trained_text,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "\n",
    "&",
    "lt;",
    "amp;",
    "#10;",
    "<",
    "turn>",
    "😀",
    "\\",
]


def round_trip_examples(spark, rows, **options):
    """Build examples and parse them back into (turns, target text) pairs, keyed by conversation."""
    examples = build_prefix_target_examples(
        create_test_df(spark, rows, TURNS_SCHEMA), **options
    )
    target_text = extract_trained_text(col("text"), col("loss_start"), col("loss_end"))
    parsed_df = examples.select("n_turns", "conv_id", parse_turns("text"), target_text)
    examples_by_conv = defaultdict(list)
    for _, conv_id, turns, reply in sorted(
        parsed_df.collect(), key=lambda row: row.n_turns
    ):
        examples_by_conv[conv_id].append((list(map(tuple, turns)), reply))
    return examples_by_conv


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "a < b & c"),
        ("user", "</turn>"),
        ("assistant", "No"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(messages)]
    first = "<turn>user\nHi</turn>\n<turn>assistant\na < b & c</turn>\n"
    second = first + "<turn>user\n&lt;/turn></turn>\n<turn>assistant\nNo</turn>\n"
    examples = sorted(
        build_prefix_target_examples(
            create_test_df(spark, rows, TURNS_SCHEMA)
        ).collect()
    )
    assert examples == [(1, 2, first, 37, 46), (1, 4, second, 99, 101)]


def test_long_conversation_yields_one_row_per_reply_with_full_history(spark):
    messages = [(("user", "assistant")[n % 2], str(n)) for n in range(1200)]
    rendered = [f"<turn>{role}\n{text}</turn>\n" for role, text in messages]
    turns = create_test_df(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], TURNS_SCHEMA
    )
    examples = sorted(build_prefix_target_examples(turns).collect())
    assert [
        (row.text, row.text[row.loss_start : row.loss_end]) for row in examples
    ] == [("".join(rendered[: n + 1]), str(n)) for n in range(1, 1200, 2)]


def test_adversarial_roles_and_texts_round_trip_in_long_conversation(spark):
    roles = [
        role if n % 2 else "assistant"
        for n, role in enumerate(generate_random_texts(81, ADVERSARIAL_FRAGMENTS, 5))
    ]
    messages = list(
        zip(
            roles,
            [
                *generate_random_texts(80, ADVERSARIAL_FRAGMENTS, 12),
                generate_prose(0, 30_000),
            ],
        )
    )
    rows = [(5, 10 * i, *turn) for i, turn in enumerate(messages)]
    actual = round_trip_examples(spark, rows)
    assert actual == {5: [(messages[: n + 1], messages[n][1]) for n in range(0, 81, 2)]}


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "late"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", "b"),
        (None, 1, "assistant", None),
        (None, 0, None, None),
    ]
    messages = [
        ("", ""),
        ("assistant", ""),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "late"),
    ]
    expected = [
        (messages[:2], ""),
        (messages[:3], "b"),
        (messages[:4], "b"),
        (messages, ""),
    ]
    assert round_trip_examples(spark, rows) == {None: expected}
    assert round_trip_examples(spark, rows, keep_unanswered=False) == {
        None: expected[:-1]
    }


def test_handles_unanswered_conversations_and_empty_input(spark):
    rows = [(1, 0, "user", "Anyone?")]
    assert round_trip_examples(spark, rows) == {1: [([("user", "Anyone?")], "")]}
    assert (
        round_trip_examples(spark, rows, keep_unanswered=False)
        == round_trip_examples(spark, [])
        == {}
    )


def test_conversation_digests_match_reference_and_use_one_shuffle(corpus, capsys):
    turns_by_conv, expected = defaultdict(list), []
    for row in corpus("conversations").collect():
        turns_by_conv[row.conv_id].append(
            (row.turn is None, row.turn, row.role or "", row.text or "")
        )
    for conv_id, turns in turns_by_conv.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    actual_df = queries.conversation_digests(corpus("conversations"))
    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(row[:5] for row in actual_df.collect()) == sorted(expected)
