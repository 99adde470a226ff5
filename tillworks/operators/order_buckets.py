"""Range-partition feed lines into buckets by order reference, so they are shuffled only once.

Each bucket covers a range of references and holds complete orders, so merged lines, headers, totals
and line numbers need no further shuffle. Buckets are ordered, so ids derive from per-bucket counts.
To limit skew, oversized orders are pre-aggregated before bucketing, which reduces each of them to
at most one row per product.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    every,
    isnotnull,
    lit,
    raise_error,
    row_number,
    try_element_at,
    when,
)

from tillworks.functions.text import cleaned
from tillworks.functions.verdicts import is_accepted
from tillworks.operators.joins import union_all
from tillworks.session import materialize

ORDER_REF = "external_order_ref"
BUCKET = "bucket"

_MIN_LINES_PER_BUCKET = 25_000
_SAMPLES_PER_BUCKET = 100


class OrderBuckets:
    """Splits a feed into range buckets of roughly equal size, at most one per shuffle partition.

    Boundaries come from a small sample of order references, which affects only partition balance.
    """

    def __init__(self, feed: DataFrame, least_lines: int = _MIN_LINES_PER_BUCKET):
        row_count = feed.count()
        max_buckets = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets, sampled_refs = min(row_count // least_lines, max_buckets), []
        if num_buckets > 1:
            sampled_rows = feed.sample(
                min(num_buckets * _SAMPLES_PER_BUCKET / row_count, 1.0), seed=0
            )
            sampled_refs = sorted(
                ref
                for (ref,) in sampled_rows.select(cleaned(ORDER_REF)).collect()
                if ref
            )
        stride = len(sampled_refs) // max(num_buckets, 1) + 1
        self.starts = sorted(set(sampled_refs[stride::stride]))
        self.oversized = [
            ref for ref, count in Counter(sampled_refs).items() if 2 * count > stride
        ]

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row's `bucket` by binary search and repartition to one partition per bucket."""
        bucketed = df.withColumn(BUCKET, lit(0))
        lower_bounds = lit(self.starts)
        for step in (
            1 << bit for bit in reversed(range(len(self.starts).bit_length()))
        ):
            candidate = col(BUCKET) + step
            meets_bound = try_element_at(lower_bounds, candidate) <= col(ORDER_REF)
            bucketed = bucketed.withColumn(
                BUCKET, when(meets_bound, candidate).otherwise(col(BUCKET))
            )
        return bucketed.repartitionById(len(self.starts) + 1, BUCKET)

    def is_oversized(self) -> Column:
        """Return whether a line's order is large enough to skew its bucket."""
        return col(ORDER_REF).isin(self.oversized)

    def merge_lines(
        self,
        validated: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        derived_columns: Mapping[str, Column] | None = None,
        apart: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate to one bucketed row per order and product, with `qty` and an `is_clean` flag.

        `agg_funcs` maps additional columns to aggregates, which must support partial aggregation.
        `derived_columns` are computed per line after the shuffle, to keep the shuffled rows small.
        `apart` lists extra grouping columns; lines that differ in any of them are not merged.
        """
        agg_funcs, derived_columns = {
            "qty": F.sum,
            "is_clean": every,
            **agg_funcs,
        }, dict(derived_columns or {})

        def aggregate_lines(df: DataFrame, *extra_keys: str) -> DataFrame:
            aggregates = (
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            )
            return df.groupBy(*extra_keys, ORDER_REF, "product_id", *apart).agg(
                *aggregates
            )

        lines = validated.where(isnotnull(ORDER_REF)).withColumn(
            "is_clean", is_accepted()
        )
        if self.oversized:
            is_skewed = self.is_oversized()
            lines = union_all(
                lines.where(~is_skewed),
                aggregate_lines(lines.where(is_skewed).withColumns(derived_columns)),
            )
            derived_columns = {
                name: when(is_skewed, col(name)).otherwise(expr)
                for name, expr in derived_columns.items()
            }
        return aggregate_lines(self.deal(lines).withColumns(derived_columns), BUCKET)


def over_order_window(aggregate: Column) -> Column:
    """Apply an aggregate over a window of all merged lines in the row's order."""
    return aggregate.over(Window.partitionBy(BUCKET, ORDER_REF))


def line_no(sort_column: str) -> Column:
    """Return a merged line's row number within its order, sorted by `sort_column`."""
    return row_number().over(Window.partitionBy(BUCKET, ORDER_REF).orderBy(sort_column))


def raise_price_overflow() -> Column:
    """Return an expression that fails the job for a converted price overflow on an accepted order."""
    return raise_error(concat(lit("A price is too large on order "), ORDER_REF))


def filter_valid_order_lines(
    merged: DataFrame, header: Sequence[str] = ()
) -> DataFrame:
    """Keep the lines of fully valid orders, setting each `header` column to its per-order maximum."""
    header_columns = {name: over_order_window(F.max(name)) for name in header}
    flagged = merged.withColumns(
        header_columns | {"is_clean": over_order_window(every("is_clean"))}
    )
    return flagged.where("is_clean").drop("is_clean")


def assign_global_counters(
    df: DataFrame, *sort_columns: str, **counters: Column
) -> DataFrame:
    """Checkpoint bucketed rows, adding running counts across all buckets and dropping `sort_columns`.

    Rows sort by order reference, then `sort_columns`. A counter increments where its condition holds.
    """
    bucket_window = Window.partitionBy(BUCKET).orderBy(ORDER_REF, *sort_columns)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = {
        name: count_if(condition).over(running_window)
        for name, condition in counters.items()
    }
    numbered = materialize(df.withColumns(running_counts).drop(*sort_columns))

    bucket_totals = (
        numbered.groupBy(BUCKET)
        .agg(*(F.max(name).alias(name) for name in counters))
        .collect()
    )
    for name in counters:
        bucket_counts = {row[BUCKET]: row[name] for row in bucket_totals}
        offsets = accumulate(
            (bucket_counts.get(i, 0) for i in range(max(bucket_counts, default=0))),
            initial=0,
        )
        offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
        numbered = numbered.withColumn(
            name, F.expr(f"{name} + array({offsets_sql})[{BUCKET}]")
        )
    return numbered.drop(BUCKET)
