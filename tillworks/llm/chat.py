"""Format chat transcripts as prefix-target training examples.

A turn is serialized as `<turn>role\\ntext</turn>\\n`. Within roles and texts, anything that could
be mistaken for a delimiter or an escape sequence is escaped as a character entity, so transcripts
round-trip exactly and message text cannot inject a turn. All other characters are unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillworks.llm.expressions import prefix_sums

TURN_START = "<turn>"
TURN_END = "</turn>\n"


def build_prefix_target_examples(
    turns: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = True,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Build one example per `trained_role` turn, made of all earlier turns followed by that reply.

    Returns the id column, `n_turns` (which identifies the example within its conversation), the
    formatted `text`, and `loss_start` and `loss_end`: the zero-based, end-exclusive code point
    offsets of the target reply. Each reply is therefore trained on exactly once.

    An example is a single row regardless of length, so a conversation must fit in a row. With
    `keep_unanswered`, a conversation that does not end in a reply gets a final example with an
    empty loss mask, so no turn is dropped.

    Null roles and texts are treated as empty, and long texts are not truncated. Turns are ordered
    by turn number (nulls last), then by role and text. Duplicate rows become duplicate turns. Rows
    with a null id form one conversation. Empty input produces empty output.
    """
    turn = struct(
        isnull(turn_col).alias("unnumbered"),
        col(turn_col).alias("number"),
        coalesce(role_col, lit("")).alias("role"),
        coalesce(text_col, lit("")).alias("text"),
    )
    turn_structs = turns.select(col(id_col).alias("id"), turn.alias("turn"))
    transcripts = _build_transcripts(turn_structs, trained_role, keep_unanswered)
    targets = transcripts.select("id", "transcript", inline_outer("targets"))
    prefix = substring("transcript", lit(1), col("loss_end") + len(TURN_END))
    return targets.where(isnotnull("n_turns")).select(
        col("id").alias(id_col),
        "n_turns",
        prefix.alias("text"),
        "loss_start",
        "loss_end",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into the original `role` and `text` of each turn."""

    def parse_turn(serialized: Column) -> Column:
        parts = split(substr(serialized, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text(
    formatted: Column, loss_start: Column, loss_end: Column
) -> Column:
    """Return the unescaped reply covered by the loss mask."""
    return unescape(substring(formatted, loss_start + 1, loss_end - loss_start))


def escape(text: Column) -> Column:
    amp_escaped = regexp_replace(text, "&(?=amp;|lt;|#10;)", "&amp;")
    return regexp_replace(amp_escaped, "<(?=/?turn>)", "&lt;")


def unescape(text: Column) -> Column:
    for entity, character in (("&#10;", "\n"), ("&lt;", "<"), ("&amp;", "&")):
        text = replace(text, lit(entity), lit(character))
    return text


def _build_transcripts(
    turn_structs: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's `transcript`, with one loss span per example in `targets`."""

    def render_turn(turn: Column) -> Column:
        role = replace(escape(turn["role"]), lit("\n"), lit("&#10;"))
        return struct(
            (turn["role"] == trained_role).alias("trained"),
            concat(lit(TURN_START), role, lit("\n")).alias("header"),
            escape(turn["text"]).alias("body"),
        )

    def build_target(turn: Column, index: Column) -> Column:
        body_end = col("ends")[index] - len(TURN_END)
        loss_length = when(turn["trained"], length(turn["body"])).otherwise(0)
        keep_last_turn = lit(keep_unanswered) & (index + 1 == size("ends"))
        return when(
            turn["trained"] | keep_last_turn,
            struct(
                (index + 1).cast("long").alias("n_turns"),
                (body_end - loss_length).alias("loss_start"),
                body_end.alias("loss_end"),
            ),
        )

    serialized = transform(
        "turns", lambda t: concat(t["header"], t["body"], lit(TURN_END))
    )
    lengths = transform("written", lambda turn: length(turn).cast("long"))
    return (
        turn_structs.groupBy("id")
        .agg(transform(sort_array(collect_list("turn")), render_turn).alias("turns"))
        .withColumn("written", serialized)
        .withColumn("ends", prefix_sums(lengths))
        .select(
            "id",
            array_join("written", "").alias("transcript"),
            array_compact(transform("turns", build_target)).alias("targets"),
        )
    )
