"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to an aggregate that has one row per key.

    This replaces a window over the key, which would put a hot key in one task. Adaptive query
    execution splits a skewed partition only when both sides come directly from the join's own
    shuffle. An aggregate is already partitioned by its key, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), keys, how)


def semi_join(rows: DataFrame, other: DataFrame, keys: str | list[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, which may contain duplicate keys."""
    return join_summary(rows, other.select(keys).distinct(), keys, "left_semi")


def get_rows_to_insert(
    target: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Deduplicate `rows` by key and return those whose key is missing from `target`."""
    return rows.dropDuplicates(keys).join(target.select(keys), keys, "left_anti")


def upsert(rows: DataFrame, updates: DataFrame, keys: str | list[str]) -> DataFrame:
    """Upsert `updates` into `rows`, replacing rows with matching keys and appending the rest."""
    return union_all(rows.join(updates.select(keys), keys, "left_anti"), updates)


def replace_by_keys(rows: DataFrame, keys: DataFrame, updates: DataFrame) -> DataFrame:
    """Delete all rows matching `keys`, even those with no replacement, and append `updates`."""
    return union_all(rows.join(keys, keys.columns, "left_anti"), updates)


def find_changed_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys whose rows differ between the inputs, on the columns of `rows`."""
    signed = rows.selectExpr("*", "1 AS _sign"), other.selectExpr(
        *rows.columns, "-1 AS _sign"
    )
    count_diffs = (
        union_all(*signed).groupBy(rows.columns).agg(F.sum("_sign").alias("_balance"))
    )
    return count_diffs.where("_balance <> 0").select(key).distinct()


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Column | str
) -> DataFrame:
    """Return the highest-ranking row per key, using an aggregate that combines map-side."""
    value_columns = [name for name in rows.columns if name not in keys]
    top_rows = rows.groupBy(*keys).agg(
        max_by(struct(*value_columns), rank).alias("winner")
    )
    return top_rows.select(*keys, "winner.*")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
