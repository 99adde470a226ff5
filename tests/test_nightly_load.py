"""Tests that the nightly batch avoids redundant joins and rewrites of imported rows."""

import re
from datetime import date

import pytest

from tests.support.plans import plan_of
from tests.support.tables import sorted_tuples
from tillworks import Warehouse
from tillworks.operators import order_buckets
from tillworks.plans.bookkeeping import append_changes
from tillworks.plans.history import index_history
from tillworks.plans.orders import import_orders


def test_import_joins_feed_to_products_once(spark, folders, monkeypatch):
    def raise_with_plan(df):
        raise InterruptedError(plan_of(df))

    monkeypatch.setattr(order_buckets, "materialize", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        import_orders(Warehouse.scratch(spark, folders["sf0.001"]), date(2021, 6, 30))
    assert re.findall(r"Join \[(sku|product_id)#", str(exc_info.value)) == ["sku"]


def test_indexing_does_not_rewrite_already_partitioned_rows(warehouse_of):
    warehouse = warehouse_of(order_headers=[{"order_id": 1}, {"order_id": 2_000_000}])
    source_df = warehouse.read("order_headers")
    (source_dir,) = warehouse.folders("order_headers")
    warehouse.commit(
        append_changes(
            order_headers=source_df.withColumn("order_id", source_df.order_id + 1)
        )
    )
    appended_dirs = {*warehouse.folders("order_headers")} - {source_dir}

    index_history(warehouse)
    assert appended_dirs < {*warehouse.folders("order_headers")}
    assert warehouse.partitions("order_headers") == {"0", "2"}
    assert warehouse.last_id("order_headers") == 2_000_001
    assert sorted_tuples(warehouse.read("order_headers"), "order_id") == [
        (1,),
        (2,),
        (2_000_000,),
        (2_000_001,),
    ]
