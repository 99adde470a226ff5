"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus. Identical windows share an anchor,
however, so the array can be partitioned into independent shards:

1. Split texts into segments by anchor. Only anchors and positions are shuffled, and segments whose
   anchor occurs only once are dropped.
2. Shuffle the remaining segments by anchor. Each task suffix-sorts a few thousand at a time using
   bucket-pointer refinement, and finds repeated windows by comparing adjacent suffixes.
3. To avoid skew, the segments of a hot anchor are never sent to a single task. They are counted and
   deduplicated, and the distinct segments are processed recursively with longer anchors.

Hashes are only used for partitioning. Repeated windows are identified by comparing bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillworks.llm.anchors import iter_segments
from tillworks.llm.bucket_refinement import GRAM_BYTES, mark_repeated_windows
from tillworks.llm.ragged import RaggedArray, concat_ranges
from tillworks.llm.tasks import chunk_slices, map_batches, stage_and_cleanup_shuffle
from tillworks.operators.joins import join_summary
from tillworks.session import stage

WINDOW_BYTES = 200
# Maximum number of segments per anchor to sort together. Anchors with more are treated as hot.
HOT_ANCHOR_THRESHOLD = 5_000

_SEGMENTS_PER_BATCH = 2_048


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    *,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    Returns the id column, `n_bytes` (the text's UTF-8 length), the removed `spans` (maximal runs,
    with byte offsets `start` and exclusive `end`), the `kept` bytes, and `kept_text`, which decodes
    those bytes and replaces partially removed characters with U+FFFD. `crowd` is the segment count
    above which an anchor is treated as hot.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same text, but never span texts, and are matched against the original input. Null text is
    treated as empty, and long texts are searched in full. Each input row produces one output row,
    even with a null or duplicate id, and duplicate rows count as repeats of each other. Empty input
    gives empty output, and other columns are ignored.
    """
    if window < GRAM_BYTES:
        raise ValueError(f"The window must be at least {GRAM_BYTES} bytes")
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    # Add a content hash to the join key to distinguish texts with null or duplicate ids.
    key = struct(col(id_col).alias("id"), xxhash64(content).alias("hash"))
    texts = docs.select(key.alias("key"), content.alias("bytes"))

    anchor_lengths = [
        max(window // 3, GRAM_BYTES),
        max(window * 7 // 8, GRAM_BYTES),
        window,
        window,
    ]
    repeated = _find_repeated_ranges(
        texts.selectExpr("*", "1L AS copies"), window, anchor_lengths, crowd
    )
    ranges_by_key = repeated.groupBy("key").agg(
        _collect_sorted_positions("start", "end").alias("cuts")
    )
    deduplicated = map_batches(
        join_summary(texts, ranges_by_key, "key"),
        _remove_spans,
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        carried=["key"],
    )
    return deduplicated.select(
        col("key.id").alias(id_col),
        *("n_bytes", "spans", "kept"),
        make_valid_utf8(col("kept").cast("string")).alias("kept_text"),
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], crowd: int
) -> DataFrame:
    """Return ranges (`key`, `start`, `end`) covering the repeated windows in `bytes`.

    Each row counts as `copies` occurrences. The last two anchor lengths equal the window size. The
    first of those passes deduplicates identical windows, so no hot anchors remain in the last.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    positions = _locate_segments(texts, window, anchor_length)
    is_hot = (count("*") > crowd) & lit(bool(remaining_lengths))
    repeated_anchors = (
        positions.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), is_hot.alias("is_crowded"))
        .where("total > 1")
    )
    candidates = (
        join_summary(positions, repeated_anchors, "anchor", "inner")
        .groupBy("key")
        .agg(
            _collect_sorted_positions("start", "length", "anchor", "is_crowded").alias(
                "wanted"
            )
        )
    )
    segments = stage_and_cleanup_shuffle(
        map_batches(
            join_summary(texts, candidates, "key", "inner"),
            _extract_segment_bytes,
            "start long, anchor long, is_crowded boolean, bytes binary",
            carried=["key", "copies"],
        )
    )
    ranges = _searched(segments.where("NOT is_crowded"), window)
    hot_segments = segments.where("is_crowded")
    if hot_segments.isEmpty():
        return ranges

    digest = unhex(sha2("bytes", 256))
    distinct = hot_segments.groupBy("bytes").agg(F.sum("copies").alias("copies"))
    hot_ranges = _find_repeated_ranges(
        stage(distinct.withColumn("key", digest)), window, remaining_lengths, crowd
    )
    relative_ranges = hot_ranges.distinct().toDF("digest", "start", "end")
    segment_offsets = hot_segments.select(
        "key", col("start").alias("origin"), digest.alias("digest")
    )
    return ranges.union(
        join_summary(segment_offsets, relative_ranges, "digest", "inner").selectExpr(
            "key", "origin + start", "origin + end"
        )
    )


def _collect_sorted_positions(*fields: str) -> Column:
    """Aggregate a text's distinct positions, sorted so that task retries are deterministic."""
    return sort_array(collect_set(struct(*fields)))


def _locate_segments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return each segment's position, anchor and a lower bound on that anchor's `occurrences`."""

    def locate_in_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _split_batches(batches):
            copies = batch["copies"].to_numpy()
            for segments in iter_segments(
                RaggedArray.from_binary(batch["bytes"]), window, anchor_length
            ):
                yield segments._asdict() | {
                    "key": batch["key"].take(segments.text),
                    "occurrences": copies[segments.text] + segments.echoes,
                }

    schema = "start long, length int, anchor long, occurrences long"
    return map_batches(texts, locate_in_partition, schema, carried=["key"])


def _extract_segment_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Emit one row with the bytes of each `wanted` segment, in text order so overlaps compress."""
    for batch in _split_batches(batches):
        texts = RaggedArray.from_binary(batch["bytes"])
        segment_lists = batch["wanted"]
        segments, row_indices = (
            segment_lists.flatten(),
            segment_lists.value_parent_indices().to_numpy(),
        )
        starts = texts.bounds[row_indices] + segments.field("start").to_numpy()
        for offset in range(0, len(segments), _SEGMENTS_PER_BATCH):
            chunk = slice(offset, offset + _SEGMENTS_PER_BATCH)
            lengths = segments.field("length").to_numpy()[chunk]
            content = RaggedArray.from_lengths(
                texts.values[concat_ranges(starts[chunk], lengths)], lengths
            )
            yield {
                **{
                    name: batch[name].take(row_indices[chunk])
                    for name in ("key", "copies")
                },
                **{
                    name: segments.field(name)[chunk]
                    for name in ("start", "anchor", "is_crowded")
                },
                "bytes": content.to_binary(),
            }


def _searched(segments: DataFrame, window: int) -> DataFrame:
    """Find the segments' repeated windows and return them as byte ranges in the source texts."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for shard in _rebatch_by_anchor(batches):
            encoded = shard["bytes"].dictionary_encode()
            distinct = RaggedArray.from_binary(encoded.dictionary)
            codes = encoded.indices.to_numpy()
            copies = np.bincount(codes, shard["copies"].to_numpy())
            run_starts, run_ends = _find_marked_runs(
                distinct, mark_repeated_windows(distinct, copies, window)
            )

            run_counts = run_starts.lengths()[codes]
            run_indices = concat_ranges(run_starts.bounds[codes], run_counts)
            rows = shard.select(["key", "start"]).take(
                np.repeat(np.arange(len(codes)), run_counts)
            )
            segment_offsets = rows["start"].to_numpy()
            yield {
                "key": rows["key"],
                "start": segment_offsets + run_starts.values[run_indices],
                "end": segment_offsets + run_ends[run_indices] + window - 1,
            }

    by_anchor = (
        segments.drop("is_crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return map_batches(
        by_anchor, search_partition, "start long, end long", carried=["key"]
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into small shards, never splitting an anchor across shards."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        anchors = rows["anchor"].to_numpy()
        boundaries = np.unique(
            np.searchsorted(anchors, [*anchors[::_SEGMENTS_PER_BATCH], anchors[-1]])
        )
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        carryover = [rows[boundaries[-1] :]]
    yield from carryover


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Merge each text's possibly overlapping `cuts` ranges and remove them from its bytes."""
    for batch in _split_batches(batches):
        texts = RaggedArray.from_binary(batch["bytes"])
        ranges = batch["cuts"].flatten()
        text_offsets = np.repeat(
            texts.bounds[:-1], batch["cuts"].value_lengths().fill_null(0)
        )
        coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
        np.add.at(coverage_deltas, text_offsets + ranges.field("start").to_numpy(), 1)
        np.add.at(coverage_deltas, text_offsets + ranges.field("end").to_numpy(), -1)
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

        starts, ends = _find_marked_runs(texts, is_removed)
        spans = pa.StructArray.from_arrays([starts.values, ends], ["start", "end"])
        remaining_lengths = texts.lengths() - starts.total(ends - starts.values)
        yield {
            "key": batch["key"],
            "n_bytes": texts.lengths(),
            "spans": RaggedArray(spans, starts.bounds).to_lists(),
            "kept": RaggedArray.from_lengths(
                texts.values[~is_removed], remaining_lengths
            ).to_binary(),
        }


def _find_marked_runs(
    texts: RaggedArray, mask: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and exclusive end offsets of each text's maximal runs of true in `mask`."""
    is_edge = np.zeros(len(mask) + 1, bool)
    is_edge[1:-1] = mask[1:] != mask[:-1]
    is_edge[texts.bounds] = True
    edges = np.flatnonzero(is_edge)
    starts = edges[:-1][mask[edges[:-1]]]
    ends = edges[1:][mask[edges[:-1]]]
    runs = RaggedArray(starts, np.searchsorted(starts, texts.bounds))
    text_offsets = texts.bounds[runs.owners()]
    return RaggedArray(starts - text_offsets, runs.bounds), ends - text_offsets


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["bytes"]))
