"""Shared helpers for the customer, product and rate master data loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, min_by, struct, when

from tillworks.operators.sequencing import (
    highest,
    add_global_row_number,
    add_preceding_sums,
)

# Surrogate ids in analytical master tables start above this to avoid colliding with operational ids.
DERIVED_ID_FLOOR = 100_000


def get_last_derived_id(existing: DataFrame, id_column: str) -> int:
    """Return the high-water mark for new surrogate ids, which is at least `DERIVED_ID_FLOOR`."""
    return max(DERIVED_ID_FLOOR, highest(existing, id_column))


def extract_new_members(
    existing: DataFrame, feed: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return the first cleaned feed row by `content_order` for each new key, with a new id.

    An id is reserved for every feed row of a new key, so duplicates leave a gap after that key's id.
    """
    value_columns = feed.drop(key, "content_order").columns
    new_members = (
        feed.where(isnotnull(key))
        .groupBy(key)
        .agg(
            min_by(struct(*value_columns), "content_order").alias("first"),
            count("*").alias("n"),
        )
        .join(existing.select(key), key, "left_anti")
    )
    first_id = get_last_derived_id(existing, id_column) + 1
    with_offsets = add_preceding_sums(new_members, [], [key], earlier=col("n"))
    return with_offsets.select(
        key, (col("earlier") + first_id).alias(id_column), "first.*"
    )


def assign_insert_ids(
    merged: DataFrame, id_column: str, sort_column: str, last_id: int
) -> DataFrame:
    """Assign sequential ids to new rows by `sort_column`, and set `load_action` on every row."""
    is_existing = isnotnull(id_column)
    numbered = add_global_row_number(
        merged, [is_existing, sort_column], "_next_id", last_id
    )
    return numbered.withColumns(
        {
            id_column: coalesce(id_column, "_next_id"),
            "load_action": when(is_existing, "MATCHED").otherwise("INSERTED"),
        }
    ).drop("_next_id")


def with_load_action(
    table: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each row's `load_action` to a loaded table, defaulting to UNTOUCHED."""
    actions = changes.select(*keys, "load_action")
    return table.join(actions, keys, "left").fillna({"load_action": "UNTOUCHED"})
