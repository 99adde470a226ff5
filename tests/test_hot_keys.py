"""Tests for correctness and skew handling in the operators that replace windows and loops."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, expr, get, lit, spark_partition_id

from tests.support.sessions import configured
from tests.support.tables import sorted_tuples
from tillworks.operators.chains import follow_links
from tillworks.operators.folding import FoldSpec, allocate_sequentially
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.replay.stock import fold_stock_events, submitted_events
from tillworks.operators.sequencing import (
    highest,
    add_global_row_number,
    add_preceding_sums,
    add_preceding_value,
)


@pytest.fixture(params=["1", "7"], ids=["one slice", "many slices"])
def slices(request, spark):
    with configured(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield


def test_global_row_numbers_are_ordered_and_contiguous(spark, slices):
    words = [f"{'Zaé'[n % 3]}{n * 7919 % 1000}" for n in range(1000)]
    df = spark.createDataFrame([(word,) for word in words], "word string")
    numbered_df = add_global_row_number(df, ["word"], "id", after=2**40)
    assert sorted_tuples(numbered_df, "id", "word") == list(
        enumerate(sorted(words), 2**40 + 1)
    )
    assert add_global_row_number(df.limit(0), ["word"], "id").isEmpty()


def test_max_id_defaults_to_zero_for_empty_or_all_null_input(spark):
    ids_df = spark.sql("VALUES (-5L), (NULL), (-9L) AS ids(id)")
    assert highest(ids_df, "id") == -5
    assert (
        highest(ids_df.where("id IS NULL"), "id") == highest(ids_df.limit(0), "id") == 0
    )


def test_preceding_sums_and_values_match_sequential_reference(spark, slices):
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{number}" for number in range(30)]
    rows = [
        (rng.choice(keys), position, rng.choice([None, -2, 5]))
        for position in range(600)
    ]
    expected, sums, last_values = [], Counter(), {}
    for key, position, value in rows:
        expected.append((position, sums[key], last_values.get(key)))
        if value is not None:
            sums[key] += value
            last_values[key] = value

    df = spark.createDataFrame(rows, "key string, turn bigint, value bigint")
    summed_df = add_preceding_sums(df, ["key"], ["turn"], total=col("value"))
    result_df = add_preceding_value(summed_df, ["key"], ["turn"], "value", "last")
    assert sorted_tuples(result_df, "turn", "total", "last") == expected


def test_running_total_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        summed_df = add_preceding_sums(df, ["key"], ["id"], total=lit(1))
        counts_df = summed_df.groupBy(spark_partition_id()).agg(
            count_if(expr("total = id"))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 8


def test_join_summary_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "rand(1) AS x"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), "key")
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row["count"] == 30_000}) > 2


def test_follow_links_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 71)]
    edge_cases = [
        (100, 100),
        (101, 102),
        (102, 101),
        (103, 101),
        (104, None),
        (105, 104),
    ]
    paths_df = follow_links(
        spark.createDataFrame(chain + edge_cases, "node bigint, next bigint")
    )
    assert sorted_tuples(paths_df.where("has_end"), "node", "end", "hops") == [
        *((node, 0, node) for node in range(1, 71)),
        (104, None, 1),
        (105, None, 2),
    ]
    assert sorted_tuples(paths_df.where("NOT has_end"), "node") == [
        (100,),
        (101,),
        (102,),
        (103,),
    ]


@pytest.mark.parametrize("chunk_rows", [10_000, 100], ids=["whole", "in chunks"])
def test_allocation_matches_sequential_reference(spark, chunk_rows):
    rng = random.Random(2)
    steps, expected, balances = [], [], Counter()
    for request_id in range(250):
        group = rng.choice([0, 0, rng.randrange(9)])
        qty = rng.randrange(1, 9)
        source, target = rng.sample(range(4), 2)
        granted = 10 + balances[group, source] >= qty
        for account, change in sorted([(source, -qty), (target, qty)]):
            balances[group, account] += change * granted
            steps.append((request_id, group, account, 10, change))
            expected.append(
                (request_id, account, granted, 10 + balances[group, account])
            )

    steps_df = spark.createDataFrame(
        steps[::-1],
        "request_id bigint, item bigint, site bigint, balance bigint, change bigint",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        allocated_df = allocate_sequentially(steps_df, "item", "site", chunk_rows)
    assert (
        sorted_tuples(allocated_df, "request_id", "site", "granted", "balance")
        == expected
    )


def test_python_fold_starts_at_first_shortfall_per_group(spark, monkeypatch):
    steps_df = spark.range(200).selectExpr(
        "id AS request_id",
        "id % 2 AS item",
        "1L AS site",
        "97 + 9 * item AS balance",
        "-1L AS change",
    )
    fold_inputs, original_fold = [], FoldSpec._fold
    monkeypatch.setattr(
        FoldSpec,
        "_fold",
        lambda self, df: fold_inputs.append(df) or original_fold(self, df),
    )
    rejected_df = allocate_sequentially(steps_df, "item", "site").where("NOT granted")
    assert (
        sorted_tuples(*fold_inputs, "request_id")
        == sorted_tuples(rejected_df, "request_id")
        == [(194,), (196,), (198,)]
    )


def test_all_stock_quantities_carry_over_between_chunks(spark):
    actions = [
        "CONFIRM",
        "CREATE_PO",
        "SHIP",
        "RECEIVE_PO",
        "CANCEL",
        "RETURN",
        "COUNT",
    ]
    events_df = spark.range(70).select(
        col("id").alias("request_id"),
        expr("TIMESTAMP_NTZ'2021-06-30' AS requested_utc"),
        get(lit(actions), expr("int(id % 7)")).alias("action"),
        *map(expr, ["id % 3 AS warehouse_id", "1L AS product_id", "id % 11 AS qty"]),
    )
    stock_df = spark.sql(
        """VALUES (1L, 1L, 20L, 5L, 2L)
           AS stock(warehouse_id, product_id, qty_on_hand, qty_allocated, qty_on_order)"""
    )
    movements_df = spark.range(0, 100, 7).selectExpr(
        "id % 2 AS warehouse_id",
        "1L AS product_id",
        "id % 9 - 4 AS qty",
        "id AS ahead_of",
    )
    events_df = union_all(events_df, submitted_events(movements_df))
    assert sorted_tuples(
        fold_stock_events(stock_df, events_df, chunk_rows=25)
    ) == sorted_tuples(fold_stock_events(stock_df, events_df))
