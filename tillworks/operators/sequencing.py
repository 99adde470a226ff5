"""Distributed row numbers and running aggregates that avoid single-task bottlenecks.

A standard window processes a whole group, or the whole table, in one task. This module instead
range-partitions rows evenly by sort order, which spreads a skewed group over as many partitions as
needed. Each partition is processed independently, then offset by the aggregate of the preceding
partitions. The partitions are checkpointed because Spark samples the range boundaries, so
recomputation could produce different ones.

Every function requires a sort order with no ties.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.session import materialize, get_partition_count

SortOrder = Sequence[Column | str]

_PARTITION_ID_COL = "_slice"


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if it has no values."""
    max_row = df.select(col(column).alias("id")).orderBy(desc("id")).first()
    return (max_row and max_row["id"]) or 0


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(_PARTITION_ID_COL, spark_partition_id())


def add_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at `after` + 1.

    The result is checkpointed, so it is cheap to reuse. Only one summary row per partition is
    collected to the driver.
    """
    partitioned = materialize(
        _range_partition(df, order).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    if get_partition_count(partitioned) <= 1:
        return partitioned.withColumn(output_col, col(output_col) + (after + 1)).drop(
            _PARTITION_ID_COL
        )

    partition_stats = (
        partitioned.groupBy(_PARTITION_ID_COL)
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    offsets = [0] * (
        max((row[_PARTITION_ID_COL] for row in partition_stats), default=0) + 1
    )
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_id
        after += row_count
    offset = expr(
        f"array({', '.join(f'{value}L' for value in offsets)})[{_PARTITION_ID_COL}]"
    )
    return partitioned.withColumn(output_col, col(output_col) + offset).drop(
        _PARTITION_ID_COL
    )


def add_preceding_sums(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add the sum of each amount over the group's preceding rows, or 0 for its first row."""

    def combine_sums(local_sum_col: str, carry: Column) -> Column:
        return zero_if_null(local_sum_col) + zero_if_null(carry)

    return _scan(df, group_cols, order, amounts, F.sum, combine_sums)


def add_preceding_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null `value_col` from the group's preceding rows, or null if there is none."""
    sortable_value = when(
        isnotnull(value_col), struct(*order, col(value_col).alias("value"))
    )
    latest = _scan(df, group_cols, order, {output_col: sortable_value}, F.max, coalesce)
    return latest.withColumn(output_col, col(f"{output_col}.value"))


def add_preceding_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum `value_col` over the group's preceding rows, or null if there is none."""
    return _scan(df, group_cols, order, {output_col: col(value_col)}, F.min, least)


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    return add_preceding_sums(df, group_cols, order, **{output_col: lit(1)}).withColumn(
        output_col, col(output_col) + 1
    )


def _scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[str, Column], Column],
) -> DataFrame:
    """Add each value's aggregate over the group's preceding rows (an exclusive prefix scan)."""
    partitioned = materialize(
        _range_partition(df.withColumns(values), [*group_cols, *order])
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    local_window = (
        Window.partitionBy(_PARTITION_ID_COL, *group_cols)
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    num_partitions = max(get_partition_count(partitioned), 1)
    scanned = partitioned.repartitionById(
        num_partitions, _PARTITION_ID_COL
    ).withColumns({name: aggregate(name).over(local_window) for name in values})
    if num_partitions == 1:
        return scanned.withColumns({n: combine(n, lit(None)) for n in values}).drop(
            _PARTITION_ID_COL
        )

    cross_partition_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_PARTITION_ID_COL)
        .rowsBetween(*preceding_frame)
    )
    partition_group_key = struct(_PARTITION_ID_COL, *group_cols)
    carry_cols = {name: f"_carried_{name}" for name in values}

    # Each group has one row per partition here. Only a partition's first group can start in an
    # earlier partition, so at most one row per partition is broadcast. Join on the partition id
    # alone, because a wider join key makes the driver allocate a full memory page, up to 64 MB.
    carry_exprs = (
        aggregate(name).over(cross_partition_window).alias(carry_cols[name])
        for name in values
    )
    carries = (
        partitioned.groupBy(_PARTITION_ID_COL, *group_cols)
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(_PARTITION_ID_COL, partition_group_key.alias("_place"), *carry_exprs)
        .dropna(how="all", subset=list(carry_cols.values()))
    )
    is_same_group = partition_group_key == col("_place")
    return (
        scanned.join(broadcast(carries), _PARTITION_ID_COL, "left")
        .withColumns(
            {n: combine(n, when(is_same_group, col(carry_cols[n]))) for n in values}
        )
        .drop(_PARTITION_ID_COL, "_place", *carry_cols.values())
    )
