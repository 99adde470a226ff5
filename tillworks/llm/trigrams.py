"""Boolean trigram queries for regular expressions, and an inverted index to run them on.

A text can match `api_?key` only if it has "api" and "key" and either "pik" and "ike" or "pi_",
"i_k" and "_ke". This prefilter is derived from the pattern (following Cox, 2012), so the regex
only needs to run on candidate documents. Trigrams are ASCII and case-insensitive.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bit_get,
    col,
    explode_outer,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

# Maximum number of exact matches to enumerate for a subpattern.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR of `parts`, each a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return {
            t
            for p in self.parts
            for t in (p.trigrams() if isinstance(p, Query) else [p])
        }

    def holds(self, has_trigram: Callable[[str], Column]) -> Column:
        """Convert the query to a boolean column, using `has_trigram` to test each trigram."""
        parts = sorted(
            self.parts,
            key=lambda p: sorted(p.trigrams()) if isinstance(p, Query) else [p],
        )
        exprs = (
            p.holds(has_trigram) if isinstance(p, Query) else has_trigram(p)
            for p in parts
        )
        return reduce(
            lambda a, b: a & b if self.needs_all else a | b, exprs, lit(self.needs_all)
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or `MATCH_ALL` if no trigram is required."""
    return _to_query(_analyze_sequence(_parser.parse(pattern)))


def min_match_length(pattern: str) -> int:
    return _parser.parse(pattern).getwidth()[0]


def build_trigram_index(
    docs: DataFrame,
    vocabulary: Collection[str] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index with one (`trigram`, `id`) row per distinct trigram in a document.

    A full index supports any pattern, but is larger than the source text. If `vocabulary` is
    given, only those trigrams are indexed. Null and short texts produce no postings.
    """
    trigram_regex = (
        r"\p{ASCII}{3}" if vocabulary is None else _build_trigram_regex(vocabulary)
    )
    matches = regexp_extract_all(text_col, lit(f"(?i)(?=({trigram_regex}))"))
    trigrams = array_distinct(transform(array_distinct(matches), lower))
    postings = docs.select(
        explode_outer(trigrams).alias("trigram"), col(id_col).alias("id")
    )
    return postings.where(isnotnull("trigram"))


def find_matching_ids(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `id` that matches at least one query, with the matching query `names`.

    Posting lists are intersected in a single aggregation that builds a trigram bitmask per `id`.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bit_positions = postings.where(col("trigram").isin(trigrams)).select(
        "id",
        (array_position(lit(trigrams), col("trigram")) - 1).cast("int").alias("bit"),
    )
    bitmask_aggs = [
        expr(
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L)) AS bits_{word}"
        )
        for word in range(len(trigrams) // 64 + 1)
    ]

    def has_trigram(trigram: str) -> Column:
        word, bit = divmod(trigrams.index(trigram), 64)
        return bit_get(f"bits_{word}", lit(bit)) == 1

    matches = array(
        *(when(query.holds(has_trigram), name) for name, query in queries.items())
    )
    return (
        bit_positions.groupBy("id")
        .agg(*bitmask_aggs)
        .select("id", array_compact(matches).alias("names"))
        .where(size("names") > 0)
    )


def _build_trigram_regex(trigrams: Collection[str]) -> str:
    """Build a regex for the trigrams, with a two-character lookahead to reject most positions."""

    def char_class(chars: Iterable[str]) -> str:
        return "[" + "".join(f"\\x{ord(char):02x}" for char in sorted(set(chars))) + "]"

    def trie(strings: list[str]) -> str:
        if len(strings[0]) == 1:
            return char_class(strings)
        groups = groupby(strings, key=lambda string: string[0])
        branches = (
            f"\\x{ord(char):02x}{trie([s[1:] for s in group])}"
            for char, group in groups
        )
        return f"(?:{'|'.join(branches)})"

    prefix = "".join(char_class(trigram[i] for trigram in trigrams) for i in range(2))
    return f"(?={prefix}){trie(sorted(trigrams))}" if trigrams else "(?!)"


# Analysis result for a subpattern: the exact set of strings it can match, or a trigram query.
type _Known = frozenset[str] | Query


def _combine_queries(needs_all: bool, parts: Iterable[Query | str]) -> Query:
    parts = frozenset(parts)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    return Query(needs_all, parts - {MATCH_ALL})


def _to_query(known: _Known) -> Query:
    if isinstance(known, Query):
        return known
    clauses = (
        _combine_queries(True, (s[i : i + 3] for i in range(len(s) - 2))) for s in known
    )
    return _combine_queries(False, clauses)


def _analyze_sequence(nodes: Iterable[tuple]) -> _Known:
    """Concatenate the exact matches of adjacent nodes so trigrams can span node boundaries."""
    segments, current = [], frozenset([""])
    for result in (_analyze_node(*node) for node in nodes):
        if isinstance(result, Query):
            segments, current = [*segments, current, result], frozenset([""])
        elif len(current) * len(result) > MAX_EXACT_STRINGS:
            segments, current = [*segments, current], result
        else:
            current = frozenset(
                left + right for left, right in product(current, result)
            )
    return (
        _combine_queries(True, map(_to_query, [*segments, current]))
        if segments
        else current
    )


def _analyze_alternation(branches: list[_Known]) -> _Known:
    if all(isinstance(branch, frozenset) for branch in branches):
        if len(exact_strings := frozenset().union(*branches)) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_queries(False, map(_to_query, branches))


def _analyze_node(opcode: int, argument) -> _Known:
    match opcode:
        case op.LITERAL if argument < 0x80:
            return frozenset([chr(argument).lower()])
        case op.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case op.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case op.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case op.AT | op.ASSERT | op.ASSERT_NOT:
            return frozenset([""])
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _to_query(required)
    return MATCH_ALL
