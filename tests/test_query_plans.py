"""Tests that report queries produce physical plans that scale to large tables."""

import re
from datetime import date

import pytest

from tillworks import Warehouse
from tillworks.plans import finance as finance_jobs
from tillworks.queries import (
    finance,
    inventory,
    masters,
    order_facts,
    orders,
    reports,
    shop,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        order_facts.accepted_orders,
        orders.apportion_header_discounts,
        masters.find_duplicate_customers,
        masters.order_usd_rates,
        masters.stale_rate_exposure,
        finance.fiscal_trial_balance,
        finance.open_receivables,
        inventory.stock_balance_history,
        reports.approx_distinct_buyers,
        shop.shop_order_metrics,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_nested_loop_or_python_udf(
    spark, folders, capsys, query
):
    plan = get_query_plan(query(spark, folders["sf0.001"]), capsys)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_scans_prune_columns_and_push_down_feed_filter(spark, folders, capsys):
    plan = get_query_plan(
        masters.stale_rate_exposure(spark, folders["sf0.001"]), capsys
    )
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "EqualTo(feed,fx)" in plan
    assert (
        "grand_total" in read_schemas
        and "subtotal" not in read_schemas
        and "shop" not in read_schemas
    )


def test_single_date_close_pushes_down_date_filters(spark, folders, capsys):
    warehouse = Warehouse.scratch(spark, folders["sf0.001"])
    plan = get_query_plan(
        finance_jobs.build_sales_journal(warehouse, [date(2021, 6, 30)]), capsys
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(modified_utc" in pushed_filters
    assert "GreaterThanOrEqual(created_utc" in pushed_filters
