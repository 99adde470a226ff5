"""Tests for building both order fact tables and the rejected lines in one pass over a compact feed."""

from datetime import date
from itertools import product

import pytest

from tests.support.tables import sorted_tuples
from tillworks.operators import feeds
from tillworks.operators.order_buckets import OrderBuckets
from tillworks.plans import marts
from tillworks.settings import DEFAULT_SETTINGS


def test_only_non_canonical_lines_retain_raw_text(warehouse_of):
    raw_combinations = product(
        ["A", " A", "", None],
        ["S", "S ", None],
        ["2", "02", "1.5", None],
        ["1.50", "10", "+1.5", "1.50004", "1.", "x", None],
    )
    rows = [
        dict(zip(feeds.CONTENT_SORT_COLUMNS["order"], values))
        for values in raw_combinations
    ]
    feed_df = feeds.clean_order_feed(warehouse_of(order_feed=rows).read("order_feed"))
    compacted_df = feeds.compact_content_order(feed_df).fillna(7, "unit_price")
    restored_df = compacted_df.select("row_id", feeds.restore_content_order())
    assert sorted_tuples(restored_df) == sorted_tuples(
        feed_df, "row_id", "content_order"
    )
    assert compacted_df.where("content_order IS NULL").count() == 2 * 2 * 2 * 3


@pytest.mark.parametrize("oversized", [[], ["B", "C"]], ids=["plain", "oversized"])
def test_facts_and_rejects_share_one_bucketing_pass(
    warehouse_of, monkeypatch, oversized
):
    lines = [
        ("A", "K", "S", "1"),
        ("B", "K", "S", "0"),
        ("B", "K", "S", "0"),
        ("B", "X", "S", "1"),
        ("B", "K", "S", "1"),
        (None, "K", "T", "1"),
        ("C", "K", "S", "2"),
        ("C", "K", "S", "3"),
    ]
    fields = "external_order_ref", "customer_no", "sku", "qty"
    warehouse = warehouse_of(
        order_feed=[dict(zip(fields, line), unit_price_text="2") for line in lines],
        customers=[{"customer_no": "K"}],
        products=[{"sku": "S"}],
    )
    buckets = OrderBuckets(warehouse.read("order_feed"))
    bucketing_calls = []
    buckets.oversized = oversized
    buckets.deal = lambda df: bucketing_calls.append(df) or OrderBuckets.deal(
        buckets, df
    )
    monkeypatch.setattr(marts, "OrderBuckets", lambda _: buckets)

    master_dfs = warehouse.read_all("customers", "products", "fx_rates")
    orders_df, lines_df = marts._build_facts(
        warehouse, *master_dfs, date(2021, 6, 30), DEFAULT_SETTINGS
    )
    assert len(bucketing_calls) == 1
    (first_id, *order_a), (second_id, *order_c) = sorted_tuples(
        orders_df, "order_id", "external_order_ref", "subtotal"
    )
    assert (order_a, order_c, second_id) == (["A", 2], ["C", 10], first_id + 1)
    assert sorted_tuples(lines_df, "order_id", "line_no", "qty") == [
        (first_id, 1, 1),
        (second_id, 1, 5),
    ]
    assert sorted_tuples(warehouse.read("mart_rejected_lines")) == [
        (2, "B", "bad qty"),
        (3, "B", "bad qty"),
        (4, "B", "unknown customer X"),
        (6, None, "unknown sku T"),
    ]
