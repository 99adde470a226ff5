"""Tests that driver and per-task load during a queue replay do not grow with table size."""

import re
from types import SimpleNamespace

import pytest

from tests.support.plans import plan_of
from tests.support.tables import sorted_tuples, write_tables
from tillworks import Warehouse
from tillworks.operators.replay import effects
from tillworks.operators.replay.stock import (
    compute_closing_stock,
    fold_stock_events,
    submitted_events,
)
from tillworks.operators.stock import with_running_stock
from tillworks.plans.replay import replay_work_requests
from tillworks.session import small_broadcasts, stage

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def replaying(spark, tmp_path_factory):
    """Capture a replay's intermediate state, aborting once the request queue is resolved."""
    input_dir = write_tables(
        tmp_path_factory.mktemp("queue"),
        order_headers=[{"status": "PAID"}],
        order_lines=[{}],
        work_requests=[{"action": "SHIP", "order_id": 1}],
    )
    ids_df = stage(spark.range(1_000_000))
    captured = SimpleNamespace()
    captured.plan_large_join = lambda: plan_of(
        spark.range(10**9).join(ids_df, "id", "left_semi")
    )

    def capture_and_abort(queue, settled, *_):
        captured.settled, captured.large_join = settled, captured.plan_large_join()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(effects, "order_effects", capture_and_abort)
        replay_work_requests(Warehouse.scratch(spark, input_dir))
    return captured


def test_large_highly_compressed_table_is_not_broadcast_during_replay(replaying):
    assert "Broadcast" not in replaying.large_join
    assert "Broadcast" in replaying.plan_large_join()


def test_reading_resolved_queue_does_not_recompute_joins(replaying):
    settled = replaying.settled
    assert sorted_tuples(settled.parcels, "order_line_id", "units") == [(1, 1)]
    dfs = (
        settled.history.claims,
        settled.lines,
        settled.parcels,
        settled.returns,
        settled.items,
    )
    assert not [plan for plan in map(plan_of, dfs) if "Join" in plan]


@pytest.mark.parametrize(
    "chosen, inside", [("64MB", "1048576"), ("256k", "256k"), ("-1", "-1")]
)
def test_broadcast_threshold_is_never_increased_and_is_restored(spark, chosen, inside):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, chosen)
    with small_broadcasts(session):
        assert session.conf.get(BROADCAST_THRESHOLD_KEY) == inside
    assert session.conf.get(BROADCAST_THRESHOLD_KEY) == chosen


def test_opening_stock_is_not_broadcast_in_ledger_join(spark, warehouse_of):
    opening_df = warehouse_of(stock_levels=[{"product_id": 1, "qty_on_hand": 5}]).read(
        "stock_levels"
    )
    ledger_df = spark.sql(
        """VALUES (1L, 1L, 1L, -2L), (2L, 1L, 2L, 4L), (3L, 1L, 1L, -7L)
           AS ledger(ledger_id, warehouse_id, product_id, qty)"""
    )
    running_stock_df = with_running_stock(ledger_df, opening_df)
    assert not re.search(r"BroadcastHashJoin \[warehouse_id", plan_of(running_stock_df))
    assert sorted_tuples(running_stock_df, "ledger_id", "on_hand_after") == [
        (1, 3),
        (2, 4),
        (3, -4),
    ]


def test_requests_account_for_submitted_movements_without_folding_them(
    spark, warehouse_of
):
    stock_df = warehouse_of(stock_levels=[{"product_id": 1, "qty_on_hand": 5}]).read(
        "stock_levels"
    )
    requests_df = spark.sql(
        """SELECT *, 1L AS warehouse_id, 1L AS product_id, localtimestamp() AS requested_utc
           FROM VALUES (10L, 'CONFIRM', 99L), (11L, 'TRANSFER', -2L), (12L, 'TRANSFER', -2L),
                       (500L, 'COUNT', 7L) AS asked(request_id, action, qty)"""
    )
    movements_df = spark.range(1, 1001).selectExpr(
        "1L AS warehouse_id",
        "IF(id > 900, 2L, 1L) AS product_id",
        "1L AS qty",
        "id AS ahead_of",
    )
    steps_df = fold_stock_events(stock_df, requests_df, submitted_events(movements_df))
    assert sorted_tuples(steps_df, "request_id", "granted", "effect") == [
        (10, True, 15),
        (11, False, 0),
        (12, True, -2),
        (500, True, 7 - 503),
    ]
    closing_df = compute_closing_stock(stock_df, steps_df, movements_df)
    assert sorted_tuples(closing_df, "product_id", "qty_on_hand", "qty_allocated") == [
        (1, 407, 15),
        (2, 100, 0),
    ]
