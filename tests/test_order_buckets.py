"""However a feed falls into buckets, the import and the facts are the same, from one shuffle."""

import re

import pytest

from tests.support.sessions import precompute_in_background
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_sql,
    sorted_tuples,
    write_tables,
)
from tillworks.operators import order_buckets
from tillworks.operators.order_buckets import BUCKET, OrderBuckets
from tillworks.queries import order_facts, order_facts_sql, orders, orders_sql
from tillworks.sources.schemas import INPUT_TABLES
from tillworks.sources.tables import read_table

QUERIES = {
    orders.import_orders: orders_sql.IMPORT_ORDERS,
    order_facts.order_lines_fact: order_facts_sql.ORDER_LINES_FACT,
    order_facts.orders_fact: order_facts_sql.ORDERS_FACT,
}


@pytest.fixture(scope="module")
def lopsided(folders, tmp_path_factory):
    """The given tables, with an order's lines sent again until they are a third of the feed."""
    tables = {name: read_rows(folders["sf0.001"], name) for name in INPUT_TABLES}
    feed, imported = (
        tables["order_feed"],
        run_sql(folders["sf0.001"], orders_sql.IMPORT_ORDERS)[1],
    )
    ref = sorted(imported)[len(imported) // 2][0]
    own = [line for line in feed if line["external_order_ref"] == ref]
    feed += [own[n % len(own)] | {"row_id": -n} for n in range(1, len(feed) // 2)]
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables), ref


@pytest.fixture(scope="module")
def in_small_buckets(request, spark, lopsided):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(OrderBuckets.__init__, "__defaults__", (100,))
        yield from precompute_in_background(
            request, lambda query: query(spark, lopsided[0]).collect()
        )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_match_their_sql_with_an_oversized_order(
    in_small_buckets, lopsided, query
):
    assert_same_rows(
        in_small_buckets(query=query), run_sql(lopsided[0], QUERIES[query])[1]
    )


def test_buckets_are_ranges_and_the_oversized_order_is_found(spark, lopsided):
    feed = read_table(spark, lopsided[0], "order_feed")
    buckets = OrderBuckets(feed, least_lines=100)
    assert buckets.oversized == [lopsided[1]]

    buckets.starts = [f"{n:02d}" for n in range(5, 60, 5)]
    refs = spark.range(70).selectExpr("format_string('%02d', id) AS external_order_ref")
    placed = sorted_tuples(
        buckets.deal(refs), "int(external_order_ref)", BUCKET, "spark_partition_id()"
    )
    assert placed == [(n, min(n // 5, 11), min(n // 5, 11)) for n in range(70)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_no_shuffle_follows_the_one_into_buckets(
    spark, folders, monkeypatch, capsys, query
):
    def show_plan(rows):
        rows.explain()
        raise InterruptedError

    monkeypatch.setattr(order_buckets, "materialize", show_plan)
    with pytest.raises(InterruptedError):
        query(spark, folders["sf0.1"])
    assert (
        len(
            re.findall(
                "Exchange .*(bucket|external_order_ref)", capsys.readouterr().out
            )
        )
        == 1
    )
