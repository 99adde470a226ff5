"""Build Merkle trees by time-forward processing (Chiang et al., 1995).

Nodes are labeled so that children precede their parent. A bottom-up sweep pops them from a priority
queue in label order, and each node sends its digest to its parent. A top-down sweep then runs in
reverse order and extends each parent's proof to its children.

The queue uses external memory: stored messages come from Spark's sort, which can spill to disk, and
a heap holds only in-flight messages, a few per level. To avoid processing a whole tree in one task,
trees are split into tiles of bounded height; the tile roots of one tier are the leaves of the next.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, desc_nulls_first, expr

from tillworks.llm.tasks import map_batches
from tillworks.operators.joins import union_all
from tillworks.session import stage

# The left and right sibling digests at each level, ordered from leaf to root.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

_ROWS_PER_BATCH = 2_048

# (end, level), where `end` is the one-based position of the node's last leaf in a full tree.
Label = tuple[int, int]


class MessageQueue:
    """A priority queue that merges `stored` messages, presorted by label, with newly sent ones."""

    def __init__(self, stored: Iterable[tuple[Label, Any]]):
        self._stored, self._turns = iter(stored), count()
        self._next_stored = next(self._stored, None)
        self._sent: list[tuple[Label, int, Any]] = []

    def __bool__(self) -> bool:
        return bool(self._next_stored or self._sent)

    def send(self, label: Label, message: Any) -> None:
        heapq.heappush(self._sent, (label, next(self._turns), message))

    def least_label(self) -> Label:
        return min(entry[0] for entry in (self._next_stored, *self._sent[:1]) if entry)

    def receive(self) -> tuple[Label, list]:
        """Pop the smallest label and its messages: stored first, then sent in FIFO order."""
        label, messages = self.least_label(), []
        while self._next_stored and self._next_stored[0] == label:
            messages.append(self._next_stored[1])
            self._next_stored = next(self._stored, None)
        while self._sent and self._sent[0][0] == label:
            messages.append(heapq.heappop(self._sent)[2])
        return label, messages


@dataclass(frozen=True)
class TreeTiling:
    """Splits trees with up to `arity` children per node into tiles of `height` levels."""

    arity: int
    height: int
    combine: Callable[[list[str]], str]

    def __post_init__(self):
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                "The arity must be at least 2 and the height of a tile at least 1"
            )

    def tile_of(self, end_col: str) -> Column:
        return expr(f"({end_col} - 1) div {self.arity**self.height}")

    def sweep_up(self, leaves: Iterator[dict]) -> Iterator[dict]:
        """Yield all nodes of one tile. A trailing group gets a parent even with only one child."""
        queue = MessageQueue(((leaf["end"], 0), leaf) for leaf in leaves)
        while queue:
            (end, level), messages = queue.receive()
            if level:
                node = {
                    "item": None,
                    "digest": self.combine(messages),
                    "children": messages,
                }
            else:
                node = messages[0] | {"children": []}
            width = self.arity**level
            is_root = level < self.height and end == width and not queue
            yield node | {"end": end, "level": level, "is_root": is_root}
            if level < self.height and not is_root:
                queue.send(
                    (end + -end % (width * self.arity), level + 1), node["digest"]
                )

    def sweep_down(self, rows: Iterator[dict]) -> Iterator[dict]:
        """Yield one tile's leaves with their proofs. The first row holds the tile root's proof."""
        tile_root = next(rows)
        queue = MessageQueue(((-node["end"], -node["level"]), node) for node in rows)
        queue.send(
            queue.least_label(),
            [(step["before"], step["after"]) for step in tile_root["proof"]],
        )
        while queue:
            _, (node, proof) = queue.receive()
            level, children = node["level"], node["children"]
            if not level:
                yield node | {"proof": proof, "roots": tile_root["roots"]}
            for index in range(len(children)):
                end = node["end"] - (self.arity - 1 - index) * self.arity ** (level - 1)
                siblings = "".join(children[:index]), "".join(children[index + 1 :])
                queue.send((-end, 1 - level), [siblings, *proof])


class MerkleForest:
    """Merkle trees over the given leaves, staged to the shared directory one tier at a time.

    Each leaf has a `tree`, a `digest`, an `item` identifier and a one-based position `end`.
    """

    def __init__(self, leaves: DataFrame, tiling: TreeTiling):
        self._tiling, self._tiers = tiling, []
        fields = "end long, level int, digest string, children array<string>, is_root boolean"
        while not self._tiers or not leaves.isEmpty():
            tiled = leaves.select("tree", "item", "end", "digest", self._tile())
            self._tiers.append(
                stage(_sweep_tiles(tiled, ["end"], tiling.sweep_up, fields))
            )
            tile_roots = self._tiers[-1].where(col("level") == tiling.height)
            leaves = tile_roots.withColumn("end", tiling.tile_of("end") + 1)

    def roots(self) -> DataFrame:
        """Return each tree's root `digest`, with an `item` identifier that sorts by `tree`."""
        return union_all(
            *(
                nodes.where("is_root").selectExpr(
                    f"struct(tree, {tier} AS tier) AS item", "digest"
                )
                for tier, nodes in enumerate(self._tiers)
            )
        )

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """Return each leaf with its inclusion `proof` and the `roots` on its path, lowest first.

        If this forest's `roots()` are the leaves of another, pass that one's `proofs()` as `above`.
        """
        if above is None:
            empty_proof_cols = {
                "proof": array().cast(PROOF_SCHEMA),
                "roots": array().cast("array<string>"),
            }
            above = self.roots().withColumns(empty_proof_cols)
        root_proofs = stage(
            above.selectExpr(
                "item.*", "0L AS tile", "proof", "array(digest) || roots AS roots"
            )
        )
        fields = f"end long, digest string, proof {PROOF_SCHEMA}, roots array<string>"
        reverse_order = [desc_nulls_first("end"), desc("level")]
        parent_proofs = []
        for tier, nodes in reversed(list(enumerate(self._tiers))):
            tier_root_proofs = root_proofs.where(col("tier") == tier).drop("tier")
            rows = union_all(
                nodes.select("*", self._tile()), tier_root_proofs, *parent_proofs
            )
            leaves = _sweep_tiles(
                rows.drop("is_root"), reverse_order, self._tiling.sweep_down, fields
            )
            parent_proofs = [
                leaves.selectExpr("tree", "end - 1 AS tile", "proof", "roots")
            ]
        return leaves

    def _tile(self) -> Column:
        return self._tiling.tile_of("end").alias("tile")


def _sweep_tiles(
    df: DataFrame,
    sort_cols: list[Column | str],
    sweep: Callable[[Iterator[dict]], Iterator[dict]],
    fields: str,
) -> DataFrame:
    """Stream each tile's rows through `sweep`, ordered by `sort_cols`."""

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        tiles = groupby(
            (r for b in batches for r in b.to_pylist()), itemgetter("tree", "tile")
        )
        output_rows = (
            row | {"tree": tree}
            for (tree, _), tile_rows in tiles
            for row in sweep(tile_rows)
        )
        for batch in batched(output_rows, _ROWS_PER_BATCH):
            yield {name: [row.get(name) for row in batch] for name in batch[0]}

    sorted_df = df.repartition("tree", "tile").sortWithinPartitions(
        "tree", "tile", *sort_cols
    )
    return map_batches(sorted_df, sweep_partition, fields, carried=["tree", "item"])
