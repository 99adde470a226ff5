"""Sequential request processing for rules that a running total cannot express.

With all-or-nothing requests, whether one can be granted depends on which earlier ones were. Most
requests succeed, so running totals first resolve each group up to the first request that may fail.
Only the remainder is folded sequentially in Python. Independent groups still run in parallel, and a
group too large for one task is split into chunks, each starting from the previous chunk's balances.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tillworks.operators.joins import top_row_per_key, union_all
from tillworks.operators.sequencing import highest, add_preceding_sums
from tillworks.session import new_scratch_path, stage

# Roughly the number of steps from one group that a task can fold in a few seconds.
CHUNK_ROWS = 2_000_000

# Called once per request with each account's balances, as a mutable list, and each step's inputs.
# Returns whether the request is granted; it must not modify the balances of a rejected request.
FoldRule = Callable[[list[list[int]], list[tuple]], bool]


@dataclass(frozen=True)
class FoldSpec:
    """Specification of how requests update balances.

    A step is one row describing a request's effect on one `account`. All steps of a request belong
    to the same `group` and refer to distinct accounts. Each step includes the account's opening
    balances.

    `changes` maps each balance to the delta that an unconstrained step applies. `fits` checks,
    from the balances just before a step, that the deltas apply as is. Otherwise `rule` decides from
    the columns in `inputs`; it is pickled by value, so executors do not need this package.
    The `request` column identifies and orders the requests.
    """

    group: str
    account: str
    changes: Mapping[str, Column]
    fits: Column
    rule: FoldRule
    inputs: Sequence[str]
    request: str = "request_id"

    def apply(self, steps: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
        """Return the steps with their request's `granted` flag and the resulting balances.

        The previous value of each balance is returned as `<balance>_before`.
        """
        optimistic = stage(self._as_if_all_fit(steps))
        first_conflicts = (
            optimistic.where("NOT _fits")
            .groupBy(self.group)
            .agg(F.min(self.request).alias("_from"))
        )
        marked = optimistic.join(stage(first_conflicts), self.group, "left")
        unresolved = marked.where(f"{self.request} >= _from").select(steps.columns)
        resolved = marked.where(f"_from IS NULL OR {self.request} < _from").select(
            steps.columns
        )
        resolved = resolved.withColumns(
            self._results()
            | {name: col(name) + change for name, change in self.changes.items()}
        )

        max_group_rows = highest(unresolved.groupBy(self.group).count(), "count")
        if max_group_rows == 0:
            return resolved
        if max_group_rows > chunk_rows:
            return union_all(resolved, self._chunked(unresolved, chunk_rows))
        return stage(union_all(resolved, self._fold(unresolved)))

    def _as_if_all_fit(self, steps: DataFrame) -> DataFrame:
        """Compute each step's prior balances and `_fits` flag, assuming earlier steps succeed."""
        # Rejected requests can have arbitrarily large amounts, so sum as decimal to avoid overflow.
        sums = {
            f"{name}_before": c.cast("decimal(28,0)")
            for name, c in self.changes.items()
        }
        balances = {
            name: expr(f"coalesce(try_cast({name} + {name}_before AS bigint), 0)")
            for name in self.changes
        }
        running_totals = add_preceding_sums(
            steps, [self.group, self.account], [self.request], **sums
        )
        return running_totals.withColumns(balances).select(
            *steps.columns, self.fits.alias("_fits")
        )

    def _results(self) -> dict[str, Column]:
        return {"granted": lit(True)} | {
            f"{name}_before": col(name) for name in self.changes
        }

    def _fold(self, steps: DataFrame) -> DataFrame:
        """Apply steps sequentially, initializing each account's balances from its first step."""
        sorted_steps = (
            steps.withColumns(self._results())
            .repartition(self.group)
            .sortWithinPartitions(self.group, self.request)
        )
        for module in {__name__, self.rule.__module__}:
            cloudpickle.register_pickle_by_value(sys.modules[module])
        column_names = (
            self.group,
            self.request,
            self.account,
            tuple(self.changes),
            tuple(self.inputs),
        )
        fold_args = *column_names, self.rule
        return sorted_steps.mapInArrow(
            lambda batches: _fold_batches(batches, *fold_args), sorted_steps.schema
        )

    def _chunked(self, steps: DataFrame, chunk_rows: int) -> DataFrame:
        spark = steps.sparkSession
        account_key = [self.group, self.account]
        scratch_path = new_scratch_path(spark, "fold")

        request_sizes = steps.groupBy(self.group, self.request).count()
        offsets = add_preceding_sums(
            request_sizes, [self.group], [self.request], position=col("count")
        )
        chunks = stage(offsets.withColumn("chunk", expr(f"position div {chunk_rows}")))
        chunked = steps.join(
            chunks.drop("count", "position"), [self.group, self.request]
        )
        chunked.hint("rebalance", "chunk").write.parquet(
            f"{scratch_path}/steps", partitionBy="chunk"
        )
        chunked = spark.read.parquet(f"{scratch_path}/steps")
        multi_chunk_groups = stage(
            chunks.where("chunk > 0").select(self.group).distinct()
        )

        state_columns = [
            self.request,
            *account_key,
            struct(*self.changes).alias("carried"),
        ]
        opening_balances = {
            name: coalesce(f"carried.{name}", name) for name in self.changes
        }
        state = steps.limit(0).select(state_columns)
        for chunk in range(highest(chunks, "chunk") + 1):
            chunk_steps = chunked.where(col("chunk") == chunk)
            initialized = chunk_steps.join(
                state.drop(self.request), account_key, "left"
            ).withColumns(opening_balances)
            self._fold(initialized.select(steps.columns)).write.parquet(
                f"{scratch_path}/folded/{chunk}"
            )
            folded = spark.read.parquet(f"{scratch_path}/folded/{chunk}").select(
                state_columns
            )
            combined_state = state.unionByName(
                folded.join(multi_chunk_groups, self.group, "left_semi")
            )
            state = stage(top_row_per_key(combined_state, account_key, self.request))
        return spark.read.parquet(f"{scratch_path}/folded", recursiveFileLookup=True)


def _align_batches_to_requests(
    batches: Iterable[pa.RecordBatch], group_column: str, request_column: str
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches re-sliced so that no request is split, each with its request offsets."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        groups = batch[group_column].to_numpy()
        requests = batch[request_column].to_numpy()
        is_boundary = (groups[1:] != groups[:-1]) | (requests[1:] != requests[:-1])
        offsets = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        remainder = [batch.slice(offsets[-1])]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    for batch in remainder:
        yield batch, [0, len(batch)]


def _fold_batches(
    batches: Iterable[pa.RecordBatch],
    group_column: str,
    request_column: str,
    account_column: str,
    balance_columns: Sequence[str],
    input_columns: Sequence[str],
    rule: FoldRule,
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
        return zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names)
        )

    state: dict[tuple, list[int]] = {}
    for batch, offsets in _align_batches_to_requests(
        batches, group_column, request_column
    ):
        opening_balances = zip(
            iter_rows(batch, group_column, account_column),
            iter_rows(batch, *balance_columns),
        )
        accounts = [
            state.get(key) or state.setdefault(key, [*initial])
            for key, initial in opening_balances
        ]
        steps = list(iter_rows(batch, *input_columns))
        granted = []
        before = []
        after = []
        for start, end in pairwise(offsets):
            for balances in (request_accounts := accounts[start:end]):
                before += balances
            granted.append(rule(request_accounts, steps[start:end]))
            for balances in request_accounts:
                after += balances

        columns = dict(zip(batch.schema.names, batch.columns))
        columns["granted"] = np.repeat(granted, np.diff(offsets))
        for index, name in enumerate(balance_columns):
            columns[f"{name}_before"] = before[index :: len(balance_columns)]
            columns[name] = after[index :: len(balance_columns)]
        yield pa.record_batch(columns, schema=batch.schema)
        last_group = batch[group_column][-1].as_py()
        state = {
            key: balances for key, balances in state.items() if key[0] == last_group
        }


def _debit_if_sufficient(accounts: list[list[int]], steps: list[tuple]) -> bool:
    for (balance,), (change,) in zip(accounts, steps):
        if change < 0 and balance + change < 0:
            return False
    for balances, (change,) in zip(accounts, steps):
        balances[0] += change
    return True


def allocate_sequentially(
    steps: DataFrame,
    group_column: str,
    account_column: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Grant each request, in `request_id` order, only if every debited account has enough balance.

    `steps` must contain `request_id`, the group and account columns, the account's opening
    `balance` and the `change` that the request applies to it.
    """
    is_sufficient = expr("change >= 0 OR balance >= -change")
    spec = FoldSpec(
        group_column,
        account_column,
        {"balance": col("change")},
        is_sufficient,
        _debit_if_sufficient,
        ["change"],
    )
    return spec.apply(steps, chunk_rows)
