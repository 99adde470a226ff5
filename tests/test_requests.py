"""Tests that request jobs produce the same tables as the sequential reference model."""

from functools import partial

import pytest

from tests.support.one_by_one import ReferenceRetailer
from tests.support.sessions import precompute_in_background
from tests.support.tables import assert_same_rows, sorted_tuples
from tillworks import Warehouse
from tillworks.operators.stock import with_running_stock
from tillworks.plans import finance, inventory, orders
from tillworks.plans.bookkeeping import read_pending_requests, rejected_requests
from tillworks.plans.replay import replay_work_requests
from tillworks.sources.tables import read_table

# Jobs to run per scenario, keyed by the action each one processes. None means all actions.
SCENARIOS = {
    "replay": {None: replay_work_requests},
    "replay_with_movements": {None: partial(replay_work_requests, post_movements=True)},
    "create": {"CREATE_ORDER": orders.create_orders},
    "add_lines": {"ADD_LINE": orders.add_order_lines},
    "promote": {"APPLY_PROMO": orders.redeem_promotions},
    "confirm": {"CONFIRM": orders.confirm_orders},
    "pay": {"PAY": orders.capture_payments},
    "ship": {"SHIP": orders.ship_orders},
    "cancel": {"CANCEL": orders.cancel_orders},
    "return": {"RETURN": orders.process_returns},
    "transfer": {"TRANSFER": inventory.transfer_stock},
    "count": {"COUNT": inventory.apply_stock_counts},
    "purchase": {
        "CREATE_PO": inventory.create_purchase_orders,
        "RECEIVE_PO": inventory.receive_purchase_orders,
    },
    "journal": {
        "POST_JOURNAL": finance.post_journals,
        "REVERSE_JOURNAL": finance.reverse_journals,
    },
}

_LOYALTY_COLUMNS = ["points_balance", "lifetime_points", "tier"]


@pytest.fixture(scope="module")
def played(request, spark, folders):
    def run_scenario(scenario, tables):
        warehouse = Warehouse.scratch(spark, folders[tables])
        model = ReferenceRetailer(folders[tables])
        apply_to_model = partial(
            model.apply, post_movements=scenario == "replay_with_movements"
        )
        outcomes = [
            (job(warehouse), apply_to_model(*filter(None, [action])))
            for action, job in SCENARIOS[scenario].items()
        ]
        return warehouse, model, outcomes

    yield from precompute_in_background(request, run_scenario)


def _column_values(columns, row):
    return tuple(row.get(column) for column in columns)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_outcomes_and_tables_match_reference_model(
    spark, folders, played, scenario, tables
):
    warehouse, model, outcomes = played(scenario=scenario, tables=tables)

    for actual, expected in outcomes:
        if scenario == "journal":
            actual = actual.select("request_id", "reject_reason").dropna()
            expected = [outcome for outcome in expected if "reject_reason" in outcome]
        assert_same_rows(
            actual.collect(), map(partial(_column_values, actual.columns), expected)
        )

    for name, rows in model.tables.items():
        if rows and name not in ("fx_rates", "work_requests"):
            stored_df = warehouse.read(name)
            if name == "stock_ledger":
                stored_df = with_running_stock(
                    stored_df, read_table(spark, folders[tables], "stock_levels")
                )
            if name == "loyalty_transactions":
                assert sorted_tuples(stored_df, "loyalty_txn_id") == [
                    (n + 1,) for n in range(len(rows))
                ]
            if name == "customers":
                stored_df = stored_df.select(
                    "customer_id", *(f"loyalty.{field}" for field in _LOYALTY_COLUMNS)
                )
                rows = [
                    dict.fromkeys(_LOYALTY_COLUMNS) | row | (row["loyalty"] or {})
                    for row in rows
                ]
            columns = [
                c
                for c in stored_df.columns
                if c != "prices" and all(c in row for row in rows)
            ]
            actual = stored_df.select(columns).collect()
            assert_same_rows(
                actual, map(partial(_column_values, columns), rows), f"{name} {columns}"
            )

    rejection_columns = ["request_id", "action", "reject_reason"]
    expected_rejections = [
        row for _, expected in outcomes for row in expected if "reject_reason" in row
    ]
    actual_rejections = rejected_requests(warehouse).select(rejection_columns).collect()
    assert_same_rows(
        actual_rejections,
        map(partial(_column_values, rejection_columns), expected_rejections),
    )
    assert all(
        read_pending_requests(warehouse, action).isEmpty()
        for action in SCENARIOS[scenario]
    )
