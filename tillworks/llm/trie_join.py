"""Hamming-distance self-join of 64-bit keys using a dual-tree traversal of binary tries.

Nodes are traversed in pairs. Once the Hamming distance between their prefixes exceeds the distance
budget, the pair and all of its descendants are pruned.

Near the root, the full budget prunes almost nothing. The key is therefore split into enough
segments that any matching pair differs by at most one bit in some segment. Each segment gets its
own trie, which uses that segment as the prefix and allows one mismatch in it.

Spark joins traverse the upper levels until both nodes of a pair fit in a task. Skewed regions of
the key space are split further, so no unit of work holds more than two such nodes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from tillworks.session import stage

KEY_BITS = 64
DEFAULT_NODE_SIZE = 65_536

_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 17
_ALL_BITS = np.uint64(2**KEY_BITS - 1)


@dataclass(frozen=True)
class DistanceBudget:
    """Hamming distance limit: `total` bits overall, and one bit in a trie's top `head_bits`."""

    total: int

    @property
    def tries(self) -> int:
        return self.total // 2 + 1

    @property
    def head_bits(self) -> int:
        return KEY_BITS // self.tries

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        head_diff = diff_bits >> np.uint64(KEY_BITS - self.head_bits)
        return (np.bitwise_count(diff_bits) <= self.total) & (
            np.bitwise_count(head_diff) <= 1
        )

    def allows_column(self, diff_bits: Column) -> Column:
        head_diff = shiftrightunsigned(diff_bits, KEY_BITS - self.head_bits)
        return (bit_count(diff_bits) <= self.total) & (bit_count(head_diff) <= 1)


def find_hamming_edges(
    keys: DataFrame, max_distance: int, node_size: int = DEFAULT_NODE_SIZE
) -> DataFrame:
    """Return (`left`, `right`) edges between the `id`s of rows with similar `key`s.

    Both input columns are longs, and keys must be distinct. Two ids are in the same connected
    component if and only if a chain of keys joins them, each within `max_distance` bits of the
    next. Each task emits only a spanning forest, to avoid listing every pair in a dense cluster.
    """
    if not 0 <= max_distance <= KEY_BITS or node_size < 1:
        raise ValueError(
            f"max_distance must be from 0 to {KEY_BITS}, and node_size positive"
        )
    budget = DistanceBudget(max_distance)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left_keys"], batch["right_keys"]):
                yield _build_spanning_forest(left.values, right.values, budget)

    node_pairs = reduce(
        DataFrame.union,
        _iter_small_node_pairs(_rotate_keys(keys, budget), budget, node_size),
    )
    # Rows are few but expensive to process, so the partition count must not depend on data size.
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = node_pairs.repartition(num_partitions, "trie", "left", "right")
    return repartitioned.mapInArrow(find_partition_edges, "left long, right long")


def _rotate_keys(keys: DataFrame, budget: DistanceBudget) -> DataFrame:
    """Emit each key once per `trie`, rotated so that the trie's segment is in the top bits."""
    shifts = (trie * budget.head_bits for trie in range(budget.tries))
    rotated = (
        shiftleft("key", n).bitwiseOR(shiftrightunsigned("key", KEY_BITS - n))
        for n in shifts
    )
    return keys.select("id", posexplode(array(*rotated)).alias("trie", "key"))


def _prefix(column: str, depth: int) -> Column:
    return col(column).bitwiseAND(
        lit(-(1 << (KEY_BITS - depth)) if depth else 0).cast("long")
    )


def _iter_small_node_pairs(
    keys: DataFrame, budget: DistanceBudget, node_size: int
) -> Iterator[DataFrame]:
    """Yield the node pairs that fit in a task, with their keys, one depth at a time.

    `right_keys` is null when a node is paired with itself.
    """
    oversized_pairs = keys.sparkSession.range(budget.tries, numPartitions=1).selectExpr(
        "int(id) AS trie", "0L AS left", "0L AS right"
    )
    for depth in range(_LEVELS_PER_JOIN, KEY_BITS + 1, _LEVELS_PER_JOIN):
        keys = keys.withColumn("node", _prefix("key", depth))
        nodes = stage(
            keys.groupBy("trie", "node").agg((count("*") <= node_size).alias("small"))
        )
        pairs = stage(
            _expand_child_pairs(
                oversized_pairs, nodes, depth - _LEVELS_PER_JOIN, budget
            )
        )
        small_node_keys = keys.join(nodes.where("small"), ["trie", "node"], "left_semi")
        subtrees = small_node_keys.groupBy("trie", "node").agg(
            collect_list(struct("key", "id"))
        )
        yield (
            pairs.where("small")
            .join(subtrees.toDF("trie", "left", "left_keys"), ["trie", "left"])
            .join(subtrees.toDF("trie", "right", "right_keys"), ["trie", "right"])
            .withColumn(
                "right_keys", when(col("left") != col("right"), col("right_keys"))
            )
            .select("trie", "left", "right", "left_keys", "right_keys")
        )
        oversized_pairs = pairs.where("NOT small").drop("small")
        if oversized_pairs.isEmpty():
            return
        frontier = oversized_pairs.select(
            "trie", explode(array("left", "right")).alias("node")
        )
        keys = stage(
            keys.join(stage(frontier.distinct()), ["trie", "node"], "left_semi")
        )


def _expand_child_pairs(
    parents: DataFrame, nodes: DataFrame, depth: int, budget: DistanceBudget
) -> DataFrame:
    """Return the child pairs within the budget, flagging those where both nodes are `small`."""

    def select_children(side: str) -> DataFrame:
        return nodes.select(
            "trie",
            _prefix("node", depth).alias(side),
            col("node").alias(f"{side}_child"),
            col("small").alias(f"{side}_small"),
        )

    left = col("left_child")
    right = col("right_child")
    return (
        parents.join(select_children("left"), ["trie", "left"])
        .join(select_children("right"), ["trie", "right"])
        .where((col("left") != col("right")) | (left <= right))
        .where(budget.allows_column(left.bitwiseXOR(right)))
        .selectExpr(
            *("trie", "left_child AS left", "right_child AS right"),
            "left_small AND right_small AS small",
        )
    )


def _build_spanning_forest(
    left: pa.Array, right: pa.Array | None, budget: DistanceBudget
) -> pa.RecordBatch:
    """Link each id under one or two nodes to the representative of its connected component."""
    members = left if right is None else pa.concat_arrays([left, right])
    keys = members.field("key").to_numpy().view(np.uint64)
    ids = members.field("id").to_numpy()
    order = np.argsort(keys)
    trie, ids = _Trie(keys[order]), ids[order]
    start_pair = (
        (trie.root, trie.root) if right is None else tuple(trie.children[:, trie.root])
    )
    components = trie.connect(*start_pair, budget)
    has_parent = components != np.arange(len(components))
    return pa.record_batch(
        {"left": ids[components[has_parent]], "right": ids[has_parent]}
    )


class _Trie:
    """A path-compressed binary trie over sorted distinct keys, stored as arrays indexed by node.

    Node i < n is the leaf for key i, and node n + i is the branch point of keys i and i + 1. A
    node spans the keys from `first` to `last`, and `mask` selects their common prefix.
    """

    def __init__(self, keys: np.ndarray):
        self.leaves = n_keys = len(keys)
        suffix_mask = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        self.mask = np.concatenate([np.full(n_keys, _ALL_BITS), ~suffix_mask])
        self.prefix = np.concatenate([keys, keys[:-1]]) & self.mask
        self.first = np.searchsorted(keys, self.prefix)
        self.last = np.searchsorted(keys, self.prefix | ~self.mask, "right") - 1

        spans = self.first * n_keys + self.last
        span_order = np.argsort(spans)

        def find_node(first: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
            return span_order[
                np.searchsorted(spans, first * n_keys + last, sorter=span_order)
            ]

        splits = np.arange(n_keys - 1)
        self.children = np.stack(
            [
                find_node(self.first[n_keys:], splits),
                find_node(splits + 1, self.last[n_keys:]),
            ]
        )
        self.children = np.pad(self.children, [(0, 0), (n_keys, 0)])
        self.root = find_node(0, n_keys - 1)

    def connect(self, left: int, right: int, budget: DistanceBudget) -> np.ndarray:
        """Find the connected components formed by matching key pairs under two nodes.

        Each key is labelled with the lowest key index in its component. Node pairs are visited
        depth first in bounded batches. A pair whose keys already share one component is skipped,
        which avoids quadratic cost on dense clusters.
        """
        components = np.arange(self.leaves)
        node_component = self._sole_groups(components)
        stack = [np.array([[left], [right]])]
        while stack:
            a, b = stack.pop()
            diff_bits = (self.prefix[a] ^ self.prefix[b]) & self.mask[a] & self.mask[b]
            is_connected = (node_component[a] == node_component[b]) & (
                node_component[a] >= 0
            )
            is_candidate = budget.allows(diff_bits) & ~is_connected
            a, b = a[is_candidate], b[is_candidate]
            if (is_leaf_pair := (a < self.leaves) & (b < self.leaves)).any():
                components = _union_components(
                    components, a[is_leaf_pair], b[is_leaf_pair]
                )
                node_component = self._sole_groups(components)
            child_pairs = self._descend(a[~is_leaf_pair], b[~is_leaf_pair])
            batch_starts = range(0, child_pairs.shape[1], _PAIRS_PER_BATCH)
            stack += [
                child_pairs[:, i : i + _PAIRS_PER_BATCH] for i in reversed(batch_starts)
            ]
        return components

    def _descend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Expand the shallower node of each pair; a node paired with itself yields three pairs."""
        left, right = self.children[:, a[a == b]]
        a, b = a[a != b], b[a != b]
        shallower = np.where(self.mask[a] <= self.mask[b], a, b)
        other = a + b - shallower
        cross_pairs = [[child, other] for child in self.children[:, shallower]]
        return np.hstack([[left, left], [right, right], [left, right], *cross_pairs])

    def _sole_groups(self, components: np.ndarray) -> np.ndarray:
        """Return the component shared by each node's keys, or -1 if they span several."""
        run_ids = np.cumsum(np.diff(components, prepend=components[0]) != 0)
        return np.where(
            run_ids[self.first] == run_ids[self.last], components[self.first], -1
        )


def _union_components(
    components: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges (a, b), labelling each component with its smallest member."""
    while (is_disjoint := components[a] != components[b]).any():
        a = components[a[is_disjoint]]
        b = components[b[is_disjoint]]
        np.minimum.at(components, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := components[components], components):
            components = compressed
    return components
