"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from tillworks.llm.components import connected_components
from tillworks.llm.ragged import RaggedArray, concat_ranges
from tillworks.llm.tasks import make_text_udf
from tillworks.llm.trie_join import KEY_BITS, DEFAULT_NODE_SIZE, find_hamming_edges
from tillworks.llm.words import split_words
from tillworks.session import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    node_size: int = DEFAULT_NODE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id column, 64-bit `fingerprint` and `component_id` of each document.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    labeled with its minimum id, an integer. Identical fingerprints are deduplicated before the
    search. `node_size` limits the work per task and does not affect the result.

    Text that is null or has no words gets fingerprint 0 and is linked as usual. Long text is not
    truncated. Returns one row per input row; `component_id` is null only if every id in the
    component is null.
    """
    fingerprints = _fingerprint_rows(docs, col(id_col), text_col, shingle_words)
    return _with_component_min_id(fingerprints, max_distance, node_size).select(
        col("id").alias(id_col),
        col("key").alias("fingerprint"),
        col("least").cast("long").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the minimum-id row, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are deduplicated. Empty input gives an empty result.
    """
    doc_id = docs[id_col]
    digest = xxhash64(docs[text_col])
    sort_key = struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), digest.alias("digest")
    )
    fingerprints = _fingerprint_rows(docs, sort_key, text_col, shingle_words)
    duplicate_keys = stage(
        _with_component_min_id(fingerprints, max_distance, DEFAULT_NODE_SIZE)
        .groupBy("id")
        .agg(expr("bool_and(id != least) AS is_copy"), count("*").alias("rows"))
        .where("is_copy OR rows > 1")
    )
    unique_docs = docs.join(
        duplicate_keys, sort_key == duplicate_keys["id"], "left_anti"
    )
    tied_keys = duplicate_keys.where("NOT is_copy")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.join(tied_keys, sort_key == tied_keys["id"], "left_semi")
    return unique_docs.union(tied_docs.dropDuplicates([id_col, text_col]))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. A shingle is consecutive words joined by spaces, and every
    occurrence counts. Text with fewer than `shingle_words` words forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(
        words.distinct.cast(pa.string()), "", " "
    )
    word_bytes = RaggedArray.from_binary(padded_words.take(words.ids.values))
    word_counts = words.ids.lengths()
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.ids.bounds[:-1], shingle_counts)
    spans = np.stack(
        [
            word_bytes.bounds[first_words],
            word_bytes.bounds[first_words + widths.repeat(shingle_counts)] - 1,
        ]
    )

    data = word_bytes.values.tobytes()
    hashes = np.empty(len(first_words), "<u8")
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        starts, ends = spans[:, batch].tolist()
        hashes[batch] = [
            xxh64_intdigest(data[a:b], HASH_SEED) for a, b in zip(starts, ends)
        ]

    shingles = RaggedArray.from_lengths(hashes, shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
    for bit in range(KEY_BITS):
        bit_counts = shingles.total((hash_bytes[bit // 8] >> (bit % 8)) & 1)
        fingerprints |= (2 * bit_counts > shingle_counts).astype(
            np.uint64
        ) << np.uint64(bit)
    return fingerprints


def _fingerprint_rows(
    docs: DataFrame, row_id: Column, text_col: str, shingle_words: int
) -> DataFrame:
    """Return each row's `id`, with its fingerprint as `key`."""
    fingerprint = make_text_udf(
        lambda texts: {
            "bits": compute_fingerprints(texts, shingle_words).view(np.int64)
        },
        "bits long",
    )(text_col)["bits"]
    return stage(docs.select(row_id.alias("id"), fingerprint.alias("key")))


def _with_component_min_id(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> DataFrame:
    """Add a `least` column holding the minimum id in each row's connected component."""
    distinct_keys = stage(
        fingerprints.groupBy("key").agg(F.min("id").alias("least_of_key"))
    )

    # Use keys as graph node ids: unlike row ids, they are guaranteed unique and non-null.
    edges = find_hamming_edges(
        distinct_keys.selectExpr("key", "key AS id"), max_distance, node_size
    )
    members = distinct_keys.join(
        connected_components(edges).toDF("key", "root"), "key", "left"
    )
    members = stage(members.withColumn("root", coalesce("root", "key")))
    min_id_by_root = members.groupBy("root").agg(F.min("least_of_key").alias("least"))
    min_id_by_key = members.join(min_id_by_root.hint("rebalance"), "root").select(
        "key", "least"
    )
    return fingerprints.join(min_id_by_key, "key")
