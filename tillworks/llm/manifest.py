"""Merkle manifest of a dataset: a single root hash, plus an inclusion proof for every row.

The rows of each source form a Merkle tree whose root is that source's subroot. The subroots form a
second tree, which gives the dataset root. Given a trusted root, any row can be verified from the
row and its proof alone. All digests are lowercase hex SHA-256, and parents hash that hex text.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    some,
    struct,
)

from tillworks.llm.time_forward import MerkleForest, TreeTiling
from tillworks.operators.joins import join_summary
from tillworks.operators.sequencing import add_global_row_number, add_group_row_number
from tillworks.session import stage

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
TILE_HEIGHT = 8


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    arity: int = ARITY,
    *,
    tile_height: int = TILE_HEIGHT,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the id and source columns with each row's `leaf`, `subroot`, `root` and `proof`.

    Leaves are sorted by id and subroots by source, ascending with nulls first. Ties on id are
    broken by leaf digest. Each level hashes groups of `arity` nodes (the last may be smaller) until
    one node remains. A proof lists the siblings `before` and `after` the row's path at each level.

    Null hashes differently from every value, including the empty string, and long texts are hashed
    in full. Duplicate rows produce duplicate leaves. Empty input gives an empty manifest, and other
    columns are ignored. `tile_height` only controls how many tree levels one pass covers.
    """
    tiling = TreeTiling(arity, tile_height, _parent_digest)
    leaves = docs.select(
        col(source_col).alias("tree"),
        col(id_col).alias("item"),
        leaf_digest(columns).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    numbered_leaves = add_group_row_number(
        stage(leaves), ["tree"], ["item", "digest", "copy"], "end"
    )
    source_trees = MerkleForest(numbered_leaves, tiling)
    subroots = add_global_row_number(source_trees.roots(), ["item"], "end").withColumn(
        "tree", lit(0)
    )
    return source_trees.proofs(above=MerkleForest(subroots, tiling).proofs()).select(
        col("item").alias(id_col),
        col("tree").alias(source_col),
        col("digest").alias("leaf"),
        col("roots")[0].alias("subroot"),
        col("roots")[1].alias("root"),
        "proof",
    )


def verify_rows(
    manifest: DataFrame,
    received: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    *,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify received rows against a stored manifest, adding `folded_root` and `verified` to it.

    `folded_root` is recomputed from the proof and the received row with the same id, and `verified`
    is true if it equals `root`. If several rows share an id (including null), an unchanged row is
    preferred, then the modified row with the smallest leaf digest. A missing row has a null
    `folded_root` and fails verification. Received rows with unknown ids and extra duplicates are
    not reported.
    """
    key = struct(col(id_col).alias("id")).alias("key")
    expected = manifest.select(key, "leaf", lit(True).alias("is_listed"))
    unmatched = stage(
        expected.union(received.select(key, leaf_digest(columns), lit(False)))
        .groupBy("key", "leaf")
        .agg(
            every("is_listed").alias("is_missing"), some("is_listed").alias("is_known")
        )
        .where("is_missing OR NOT is_known")
    )
    modified = (
        unmatched.where("NOT is_known").groupBy("key").agg(F.min("leaf").alias("found"))
    )
    replacements = join_summary(unmatched.where("is_missing"), modified, "key").select(
        "leaf", struct("found").alias("replacement")
    )
    received_leaf = expr("IF(replacement IS NULL, leaf, replacement.found)")
    return (
        manifest.join(replacements, "leaf", "left")
        .select(
            *manifest.columns,
            compute_root_from_proof(received_leaf, col("proof")).alias("folded_root"),
        )
        .withColumn("verified", expr("folded_root <=> root"))
    )


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row, encoding each value as `<byte length>:<text>` and null as `-`."""
    texts = (col(name).cast("string") for name in columns)
    fields = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _parent_digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()
