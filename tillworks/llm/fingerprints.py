"""Document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each distinct paragraph digest is inserted into one cell in each of three sections. Subtracting two
sketches cancels their shared digests, and peeling then decodes the set difference (Eppstein,
Goodrich, Uyeda and Varghese, 2011). The required sketch size depends on the size of the difference,
not on the length of the texts.

A sketch is stored as a sorted array of its non-empty cells. All operations are row-level column
expressions, so no shuffle is needed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.expressions import let, iterate_while

SKETCH_SECTIONS = 3
# Cells per section. A sketch can usually decode a difference of up to twice this many paragraphs.
SKETCH_WIDTH = 32

_MAX_SKETCH_WIDTH = 1 << 29
_CELLS_TYPE = "array<struct<cell: long, count: long, digest: long, check: long>>"


def fingerprint_documents(
    docs: DataFrame,
    width: int = SKETCH_WIDTH,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column and each text's `fingerprint`, a serialized sketch of bounded length.

    A paragraph is a non-empty line; order and duplicates are ignored. Null and empty texts produce
    an empty sketch, and long texts are not truncated. The output has one row per input row.
    """
    cells = _build_sketch(paragraph_digests(col(text_col)), width)
    return docs.select(id_col, _written(cells, width).alias("fingerprint"))


def compare_versions(
    pairs: DataFrame,
    width: int = SKETCH_WIDTH,
    *,
    id_col: str = "doc_id",
    old_col: str = "old_text",
    new_col: str = "new_text",
) -> DataFrame:
    """Compare each row's old and new text, returning the id and the `compare_summaries` fields.

    Null texts are treated as empty. Long texts are compared in full, in roughly linear time.
    Digests are sorted, so their order is deterministic. The output has one row per input row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    return (
        pairs.select(
            id_col,
            *(
                summarize_version(col(col_name), width)
                for col_name in (old_col, new_col)
            ),
        )
        .toDF("id", "old", "new")
        .select("id", compare_summaries(col("old"), col("new")).alias("compared"))
        .select(col("id").alias(id_col), "compared.*")
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's non-empty lines."""
    lines = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def summarize_version(text: Column, width: int = SKETCH_WIDTH) -> Column:
    """Build a reusable summary of a text for `compare_summaries`, including its `fingerprint`."""

    def build_summary(digests: Column, cells: Column) -> Column:
        return struct(
            digests.alias("digests"),
            cells.alias("cells"),
            lit(width).cast("long").alias("width"),
            _written(cells, width).alias("fingerprint"),
        )

    return let(
        paragraph_digests(text),
        lambda digests: let(
            _build_sketch(digests, width), lambda cells: build_summary(digests, cells)
        ),
    )


def compare_summaries(old: Column, new: Column) -> Column:
    """Compare two `summarize_version` results of the same width.

    Returns the `removed` and `added` paragraph digests, `likeness` (the Jaccard similarity of the
    paragraph sets; 1 for two empty texts), and the `width` at which peeling succeeded. The existing
    sketches are tried first. If any cells remain undecoded, both are rebuilt with a larger width.
    """

    def compare(old: Column, new: Column) -> Column:
        total_digests = size(old["digests"]) + size(new["digests"])

        def retry(remaining_cells: Column, width: Column) -> Column:
            # The sum of squared counts in a section estimates how many digests it holds.
            sum_squares = aggregate(
                remaining_cells["count"],
                lit(0).cast("long"),
                lambda acc, n: acc + n * n,
            )
            new_width = 2 * width + least(
                floor(sum_squares / SKETCH_SECTIONS), total_digests
            )

            def rebuild_state(new_width: Column) -> Column:
                entries = (
                    _sketch_entries(old["digests"], 1, new_width),
                    _sketch_entries(new["digests"], -1, new_width),
                )
                return _peeling_state(concat(*entries), new_width)

            return let(least(new_width, lit(_MAX_SKETCH_WIDTH)), rebuild_state)

        def build_result(outcome: Column) -> Column:
            num_changed = size(outcome["removed"]) + size(outcome["added"])
            jaccard = when(total_digests == 0, 1.0).otherwise(
                (total_digests - num_changed) / (total_digests + num_changed)
            )
            return _extract_changes(outcome).withField("likeness", jaccard)

        return let(
            _peel_difference(
                old["cells"], new["cells"], old["width"], retry, 4 * total_digests + 64
            ),
            build_result,
        )

    return let(array(old, new), lambda versions: compare(versions[0], versions[1]))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Return the `removed` and `added` digests using only two stored fingerprints.

    Returns null if the widths differ or the difference is too large to decode.
    """
    old_width, new_width = (
        substring_index(fingerprint, "|", 1).cast("long") for fingerprint in (old, new)
    )
    max_rounds = regexp_count(concat(old, new), lit(r"\|")) + 1
    outcome = _peel_difference(
        _parse_fingerprint(old),
        _parse_fingerprint(new),
        old_width,
        lambda *_: lit(None),
        max_rounds,
    )
    return when(old_width == new_width, let(outcome, _extract_changes))


def _make_cell(cell: Column, count: Column, digest: Column, checksum: Column) -> Column:
    fields = {"cell": cell, "count": count, "digest": digest, "check": checksum}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _sketch_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one entry per digest and section. The width salts the hash, so resizing rehashes."""

    def build_entries(digest: Column) -> Column:
        indices = (
            n * width + pmod(xxhash64(width + n, digest), width)
            for n in range(SKETCH_SECTIONS)
        )
        return array(
            *(
                _make_cell(index, lit(count), digest, _checksum(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, build_entries))


def _build_sketch(digests: Column, width: int) -> Column:
    return _sum_by_cell(_sketch_entries(digests, 1, lit(width).cast("long")))


def _sum_by_cell(entries: Column) -> Column:
    """Sum the entries per cell with a sort-based aggregation, dropping cells that cancel out."""

    def merge_entries(left: Column, right: Column) -> Column:
        digest, checksum = (
            left[name].bitwiseXOR(right[name]) for name in ("digest", "check")
        )
        return _make_cell(
            right["cell"], left["count"] + right["count"], digest, checksum
        )

    def aggregate_runs(entries: Column, keys: Column) -> Column:
        def get_run_end(key: Column, index: Column) -> Column:
            next_cell = shiftright(get(keys, index + 1), 32)
            return when(~shiftright(key, 32).eqNullSafe(next_cell), index + 1)

        def sum_run(start: Column, end: Column) -> Column:
            tail_indices = sequence(start + 1, end - 1)
            total = aggregate(
                tail_indices,
                get_entry(start),
                lambda acc, index: merge_entries(acc, get_entry(index)),
            )
            return when(end == start + 1, get_entry(start)).otherwise(total)

        def get_entry(index: Column) -> Column:
            return entries[keys[index].bitwiseAND(0xFFFFFFFF).cast("int")]

        return let(
            array_compact(transform(keys, get_run_end)),
            lambda ends: transform(
                ends,
                lambda end, run_index: sum_run(
                    zeroifnull(get(ends, run_index - 1)), end
                ),
            ),
        )

    def sort_and_aggregate(entries: Column) -> Column:
        # Pack the cell and array index into a long, which sorts much faster than a struct.
        keys = transform(
            entries, lambda entry, index: shiftleft(entry["cell"], 32) + index
        )
        return let(sort_array(keys), lambda keys: aggregate_runs(entries, keys))

    cells = let(entries.cast(_CELLS_TYPE), sort_and_aggregate)
    return F.filter(cells, lambda cell: (cell["check"] != 0) | (cell["count"] != 0))


def _peeling_state(
    entries: Column,
    width: Column,
    removed: Column | None = None,
    added: Column | None = None,
) -> Column:
    """Build the peeling state: the remaining `entries` and the digests decoded so far."""
    decoded = (array() if digests is None else digests for digests in (removed, added))
    return struct(entries, width, *decoded).cast(
        f"struct<entries: {_CELLS_TYPE}, width: long, removed: array<long>, added: array<long>>"
    )


def _peel_difference(
    old: Column,
    new: Column,
    width: Column,
    on_stall: Callable[[Column, Column], Column],
    max_rounds: Column,
) -> Column:
    """Subtract two sketches, then iteratively peel pure cells (those holding a single digest).

    If no cell is pure, `on_stall` builds the next state from the remaining cells and their width.
    """

    def peel(state: Column, cells: Column) -> Column:
        def find_pure_digests(count: int) -> Column:
            pure_cells = F.filter(
                cells,
                lambda c: (c["count"] == count)
                & (c["check"] == _checksum(c["digest"])),
            )
            return array_distinct(pure_cells["digest"])

        def remove_digests(removed: Column, added: Column) -> Column:
            inverse_entries = (
                _sketch_entries(removed, -1, state["width"]),
                _sketch_entries(added, 1, state["width"]),
            )
            decoded = (concat(state["removed"], removed), concat(state["added"], added))
            is_stalled = (size(cells) > 0) & (size(removed) + size(added) == 0)
            return when(is_stalled, on_stall(cells, state["width"])).otherwise(
                _peeling_state(
                    concat(cells, *inverse_entries), state["width"], *decoded
                )
            )

        return let(
            array(find_pure_digests(1), find_pure_digests(-1)),
            lambda pure: remove_digests(pure[0], pure[1]),
        )

    negated = transform(
        new, lambda c: _make_cell(c["cell"], -c["count"], c["digest"], c["check"])
    )
    return iterate_while(
        _peeling_state(concat(old, negated), width),
        lambda state: size(state["entries"]) > 0,
        lambda state: let(
            _sum_by_cell(state["entries"]), lambda cells: peel(state, cells)
        ),
        most=max_rounds,
    )


def _extract_changes(outcome: Column) -> Column:
    """Return the sorted `removed` and `added` digests and `width`, or null if not fully decoded."""
    changes = (
        sort_array(outcome[field]).alias(field) for field in ("removed", "added")
    )
    return when(
        size(outcome["entries"]) == 0, struct(*changes, outcome["width"].alias("width"))
    )


def _written(cells: Column, width: int) -> Column:
    """Serialize a sketch as `width|cell:count:digest:check|...`, with hex-encoded cell fields."""
    fields = ("cell", "count", "digest", "check")
    encoded_cells = transform(
        cells, lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return concat_ws("|", lit(str(width)), encoded_cells)


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_cell(text: Column) -> Column:
        return _make_cell(
            *(conv(split(text, ":")[index], 16, -10) for index in range(4))
        )

    return transform(regexp_extract_all(fingerprint, lit(r"\|([^|]+)")), parse_cell)
