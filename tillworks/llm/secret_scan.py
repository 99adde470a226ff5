"""Detect and redact credentials in text using only DataFrame functions.

A trigram index prefilters the candidate documents for each rule, and the regex runs only on those.
Rules with no required trigram run on every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    getbit,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.expressions import (
    let,
    prefix_sums,
    substring_from_blocks,
    split_text_blocks,
)
from tillworks.llm.trigrams import (
    MATCH_ALL,
    find_matching_ids,
    min_match_length,
    build_trigram_index,
    build_trigram_query,
)
from tillworks.session import stage_and_aggregate


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    `pattern` must behave the same in Python and Java and must not match the empty string.
    `value_group` is the capture group holding the secret, and must end where the match ends.
    Matches with a value shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if min_match_length(self.pattern) == 0:
            raise ValueError(f"The pattern of {self.kind} can match the empty text")


# Assignments to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match an ASCII-armored private key through its END line. For a truncated key, match the header
# fields and base64 lines that follow, regardless of indentation, quoting or escaping. Matching
# never backtracks or scans past five consecutive hyphens, so it runs in linear time.
_KEY_LABEL = r"[A-Z0-9 ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY_WITH_FOOTER = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_LINE_WRAPPING = r"""(?:[\s"',>#*]|\\++(?!/)[nrt]?|(?:\+|//)(?=\s))*+"""
_HEADER_FIELD = r"(?:Proc-Type|DEK-Info|Version|Comment):(?:[^\r\n\\-]|-(?!----))*+"
_TRUNCATED_KEY_BODY = (
    rf"(?:{_LINE_WRAPPING}(?:{_HEADER_FIELD}|{_BASE64}{{16,}}+))*+"
    rf"""(?:{_LINE_WRAPPING}{_BASE64}++(?![^\r\n\\"']))?"""
)

# Published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_KEY_BODY_WITH_FOOTER}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("github_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", value_group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
REDACTION_MARK = "[REDACTED]"

# Maximum size of the candidate bitmap, in 64-bit words. Its load factor is capped at 25%.
BITMAP_WORDS = 1 << 20
MOST_CANDIDATES_IN_BITMAP = 16 * BITMAP_WORDS

_SPANS_TYPE = (
    "array<struct<start: long, rule: int, kind: string, value_start: long, end: long>>"
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    postings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column and the secret `spans` of each document, sorted by start, then rule.

    Each span has `start`, `rule` (the index into `rules`), `kind`, `value_start` and an exclusive
    `end`. Offsets are zero-based code points. Each rule yields its leftmost non-overlapping
    matches; spans from different rules may overlap. `postings` is an optional precomputed
    `build_trigram_index` result for the same rows.

    Null or empty text has no spans, and long text is not truncated. Returns one row per input row,
    each matched against its own text even if its id is null or duplicated. Empty input gives an
    empty result.
    """
    scanned = _scan_rows(
        docs.select(id_col, text_col), rules, postings, id_col, text_col
    )
    return scanned.select(col("row")[id_col].alias(id_col), "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mark: str = REDACTION_MARK,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each value found by `scan_secrets` with `mark`, preserving all rows and columns.

    Overlapping or adjacent values are replaced by a single mark. Null text stays null, and there
    is no limit on the number of secrets per document.
    """
    redacted = _redact_spans(col("row")[text_col], col("spans"), mark)
    return _scan_rows(docs, rules, None, id_col, text_col).select(
        *(
            (redacted if name == text_col else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _scan_rows(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    postings: DataFrame | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each input row as a `row` struct, along with its `spans`."""
    queries = {
        str(rule_index): build_trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    rows = docs.select(struct("*").alias("row"))
    if indexed_queries:
        if postings is None:
            vocabulary = set().union(
                *(query.trigrams() for query in indexed_queries.values())
            )
            postings = build_trigram_index(
                docs, vocabulary, id_col=id_col, text_col=text_col
            )
        rows, is_candidate = _attach_candidate_bitmap(
            rows, find_matching_ids(postings, indexed_queries), id_col
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(
            coalesce(col("row")[text_col], lit("")), rule_index, rule
        )
        if str(rule_index) not in indexed_queries:
            return spans
        return when(is_candidate(str(rule_index)), spans).otherwise(_empty_spans())

    all_spans = concat(
        _empty_spans(),
        *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules)),
    )
    return rows.select("row", sort_array(all_spans).alias("spans"))


def _attach_candidate_bitmap(
    rows: DataFrame, candidates: DataFrame, id_col: str
) -> tuple[DataFrame, Callable[[str], Column]]:
    """Return the joined rows and a predicate for whether a row may be a candidate for a rule.

    Candidates are broadcast as a hashed bitmap of bounded size to avoid shuffling the text. A
    false positive only costs an extra regex scan. Falls back to a join on id when there are too
    many candidates for the bitmap.
    """
    candidates, num_candidates = stage_and_aggregate(candidates, F.sum(size("names")))
    row_id, num_candidates = col("row")[id_col], num_candidates or 1
    if num_candidates > MOST_CANDIDATES_IN_BITMAP:
        joined = rows.join(candidates, row_id.eqNullSafe(col("id")), "left")
        return joined, partial(array_contains, "names")

    def word_index(key: Column) -> Column:
        return pmod(xxhash64(key), lit(min(num_candidates, BITMAP_WORDS)))

    def bit_index(key: Column, name: Column) -> Column:
        return pmod(F.hash(key, name), lit(64))

    candidate_id = col("id").cast(rows.schema["row"].dataType[id_col].dataType)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), bit_index(candidate_id, col("name"))
    )
    bitmap = (
        candidates.select("id", explode("names").alias("name"))
        .groupBy(word_index(candidate_id).alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )
    joined = rows.join(broadcast(bitmap), word_index(row_id) == col("word"), "left")
    return joined, lambda name: getbit("bits", bit_index(row_id, lit(name))) == 1


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _find_rule_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return one rule's spans, deriving offsets from prefix sums of the match and gap lengths."""
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        match_length, value_length = (
            length(match[name]) for name in ("whole", "value")
        )
        span = struct(
            end - match_length, lit(rule_index), lit(rule.kind), end - value_length, end
        )
        return when(value_length >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        segment_lengths = transform(
            matches, lambda m: length(m["gap"]).cast("long") + length(m["whole"])
        )
        return array_compact(
            zip_with(matches, prefix_sums(segment_lengths), build_span)
        ).cast(_SPANS_TYPE)

    def extract_spans(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(full_matches))
        group = rule.value_group
        values = regexp_extract_all(text, pattern, group) if group else full_matches
        matches = arrays_zip(gaps, full_matches, values).cast(
            "array<struct<gap: string, whole: string, value: string>>"
        )
        return when(size(full_matches) > 0, let(matches, locate_matches)).otherwise(
            _empty_spans()
        )

    return let(regexp_extract_all(text, pattern, 0), extract_spans)


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Concatenate the text segments outside all secret values, separated by `mark`."""

    def make_event(offset: Column, delta: int) -> Column:
        return struct(offset.alias("at"), lit(delta).cast("long").alias("closes"))

    def join_segments(blocks: Column, events: Column) -> Column:
        def segment_after(balance: Column, index: Column) -> Column:
            start = events[index]["at"]
            end = coalesce(get(events, index + 1)["at"], length(text))
            return when(balance == 0, substring_from_blocks(blocks, start, end))

        prefix = substring(text, lit(1), events[0]["at"])
        return concat_ws(
            mark, prefix, transform(prefix_sums(events["closes"]), segment_after)
        )

    event_pairs = transform(
        spans,
        lambda s: array(make_event(s["value_start"], -1), make_event(s["end"], 1)),
    )
    sorted_events = sort_array(flatten(event_pairs))
    redacted = let(
        split_text_blocks(text),
        lambda blocks: let(sorted_events, partial(join_segments, blocks)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
