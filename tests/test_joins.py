"""Tests for the join helpers that let iterative jobs recompute only changed keys."""

from tillworks.operators.joins import find_changed_keys, replace_by_keys

KEY_VALUE_SCHEMA = "key long, value string"


def test_find_changed_keys_detects_updated_missing_and_duplicate_rows_and_is_null_safe(
    spark,
):
    before = [(1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e")]
    after = [(1, "a"), (2, None), (3, "x"), (5, "e"), (5, "e"), (6, "f")]
    versions = (
        spark.createDataFrame(rows, KEY_VALUE_SCHEMA) for rows in (before, after)
    )
    assert sorted(find_changed_keys(*versions, "key").collect()) == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_replace_by_keys_deletes_keys_without_replacement_rows(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], KEY_VALUE_SCHEMA
    )
    keys_df = spark.range(2, 4).toDF("key")
    updates_df = spark.createDataFrame([(2, "x")], KEY_VALUE_SCHEMA)
    assert set(replace_by_keys(df, keys_df, updates_df).collect()) == {
        (1, "a"),
        (2, "x"),
        (None, "e"),
    }
