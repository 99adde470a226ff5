"""Test reports and streams against hand-calculated results on small, synthetic datasets.

These tests run with code generation and partition coalescing enabled, as in production.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.sessions import PRODUCTION_CONF, configured
from tests.support.tables import (
    NOON,
    make_staged_row,
    sorted_tuples,
    write_rows,
    write_tables,
)
from tillworks.operators import order_import
from tillworks.queries import finance, inventory, orders, shop
from tillworks.streaming import balances, masters
from tillworks.streaming.runner import FeedFolder

JANUARY = datetime(2021, 1, 10)
MARCH = datetime(2021, 3, 5)
USD_TO_EUR_RATE = {
    "from_currency": "USD",
    "to_currency": "EUR",
    "rate_date": date(2021, 1, 1),
    "rate": Decimal("0.8"),
}


@pytest.fixture(autouse=True)
def production_settings(spark):
    with configured(spark, PRODUCTION_CONF):
        yield


def refund(amount, processed_utc):
    store_credit = {"payment_method": "STORECREDIT", "status": "REFUNDED"}
    return store_credit | {"amount": Decimal(-amount), "processed_utc": processed_utc}


def test_open_receivables(spark, tmp_path):
    order = {"grand_total": Decimal(100), "order_date": datetime(2021, 6, 20, 23)}
    data_dir = write_tables(
        tmp_path,
        fx_rates=[USD_TO_EUR_RATE],
        order_headers=[order] * 4 + [order | {"status": "NEW"}],
        payments=[
            {"order_id": 1, "amount": Decimal(40), "currency_code": "EUR"},
            {"order_id": 2, "amount": Decimal(100), "status": "FAILED"},
            {"order_id": 3, "amount": Decimal("99.99")},
            *[{"order_id": 4, "amount": Decimal(100)}] * 2,
        ],
    )
    assert sorted_tuples(
        finance.open_receivables(spark, data_dir).drop("customer_id", "currency_code")
    ) == [
        (1, 50, 50, "PARTIAL", 10),
        (2, 0, 100, "UNPAID", 10),
        (4, 200, -100, "OVERPAID", 10),
    ]


@pytest.fixture
def two_refunds(tmp_path):
    """A EUR order whose total is 20% tax, with refunds of 100 and 25 USD and 6 USD of returned stock."""
    return write_tables(
        tmp_path,
        fx_rates=[USD_TO_EUR_RATE],
        products=[{"sku": "S", "unit_cost": Decimal(3)}],
        order_headers=[
            {"status": "CONFIRMED", "currency_code": "EUR"}
            | {"grand_total": Decimal(200), "tax_total": Decimal(40)}
        ],
        payments=[
            refund(80, JANUARY),
            refund(20, MARCH),
            refund(5, MARCH) | {"order_id": 404},
        ],
        stock_movements=[
            {"movement_type": "RETURN", "qty": -2, "created_utc": JANUARY}
        ],
    )


def test_returns_journal(spark, two_refunds):
    lines_df = finance.returns_journal(spark, two_refunds).where(
        "month(entry_date) = 1"
    )
    assert sorted_tuples(lines_df, "account_code", "debit_amount", "credit_amount") == [
        ("1200", 0, 100),
        ("1300", 6, 0),
        ("2200", 20, 0),
        ("4000", 80, 0),
        ("5000", 0, 6),
    ]


def test_fiscal_trial_balance(spark, two_refunds):
    receivables_df = finance.fiscal_trial_balance(spark, two_refunds).where(
        "account_code = '1200'"
    )
    assert sorted_tuples(receivables_df.drop("account_code")) == [
        (date(2021, 1, 1), 2020, 11, 0, 100, -100),
        (date(2021, 3, 1), 2021, 1, 0, 25, -125),
    ]


MOVEMENTS = [
    {"movement_type": "SHIP", "qty": 20, "created_utc": MARCH},
    {"movement_type": "RECEIPT", "qty": -5, "created_utc": JANUARY},
    {"movement_type": "ADJUST", "qty": -2, "created_utc": JANUARY},
]
STOCK_LEVELS = [{"product_id": 1, "qty_on_hand": 10, "qty_allocated": 1}]


def test_stock_balance_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stock_levels=STOCK_LEVELS, stock_movements=MOVEMENTS
    )
    assert sorted_tuples(inventory.stock_balance_history(spark, data_dir)) == [
        (1, 1, JANUARY.date(), 5, 2, 13, 54),
        (1, 1, MARCH.date(), 0, 20, -7, None),
    ]


def test_import_orders_allocates_limited_stock_by_order_ref(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_import, "_LINES_PER_BLOCK", 2)
    line = {"customer_no": "C", "sku": "S", "qty": "4", "unit_price_text": "2.5"}
    data_dir = write_tables(
        tmp_path,
        customers=[{"customer_no": "C", "country_code": "CA"}],
        products=[{"sku": "S"}],
        stock_levels=STOCK_LEVELS,
        order_feed=[line | {"external_order_ref": ref} for ref in "DBCA"],
    )
    imported_df = orders.import_orders(spark, data_dir)
    assert sorted_tuples(
        imported_df, "external_order_ref", "grand_total", "qty_allocated"
    ) == [("A", 10.5, 4), ("B", 10.5, 4), ("C", 10.5, 1), ("D", 10.5, 0)]


def test_order_profitability(spark, tmp_path):
    order_key = {"order_id": "O"}
    customer_key = {"customer_id": "C"}
    rows = [
        make_staged_row("shop", shop_id="S", region=" northern reaches"),
        make_staged_row("shop_customer", **customer_key, home_region="nr"),
        make_staged_row(
            "shop_membership", **customer_key, tier=" Adept ", valid_from="2019-01-01"
        ),
        make_staged_row(
            "shop_membership",
            **customer_key,
            tier="master",
            valid_from="2020-01-01",
            valid_to="2020-06-01",
        ),
        make_staged_row(
            "shop_order", **order_key, **customer_key, shop_id="S", discount_copper="50"
        ),
        make_staged_row("shop_order", order_id="P", status="Canceled"),
        make_staged_row(
            "shop_item",
            **order_key,
            potion_sku="A",
            quantity="2",
            unit_price_copper="150",
        ),
        make_staged_row(
            "shop_item",
            **order_key,
            potion_sku="A",
            quantity="many",
            unit_price_copper="9",
        ),
        make_staged_row(
            "shop_payment", **order_key, amount_copper="250", status="failed"
        ),
        make_staged_row(
            "shop_payment", **order_key, amount_copper="250", status="SUCCESS"
        ),
    ]
    columns = """order_id guild_tier item_quantity line_count distinct_potions net_revenue_gold
        paid_amount_copper payment_attempt_count payment_state is_home_region_order""".split()
    fact_df = shop.order_profitability(spark, write_tables(tmp_path, staged_rows=rows))
    assert sorted_tuples(fact_df, *columns) == [
        ("O", "adept", 2, 2, 1, 2.5, 250, 2, "paid", True),
        ("P", *[None] * 7, "cancelled", False),
    ]


@pytest.fixture
def stream(warehouse_of, tmp_path):
    def run(job, table, rows, **initial_tables):
        write_rows(tmp_path / "feed/0.parquet", table, rows)
        return job(warehouse_of(**initial_tables), FeedFolder(str(tmp_path / "feed")))

    return run


def test_stream_stock_balances(stream):
    result_df = stream(
        balances.stream_stock_balances,
        "stock_movements",
        MOVEMENTS,
        stock_levels=STOCK_LEVELS,
    )
    assert sorted_tuples(result_df) == [(1, 1, 3, MARCH, -7, -8, 1)]


def test_stream_settlements(stream):
    late_payment = {"amount": Decimal(60), "loaded_utc": datetime(2021, 7, 3)}
    rows = [{"amount": Decimal(40)}, late_payment, late_payment | {"status": "VOID"}]
    assert sorted_tuples(stream(balances.stream_settlements, "payments", rows)) == [
        (NOON.date(), "CARD", 2, 1, 100, Decimal("2.9"), Decimal("97.1"))
    ]


def test_stream_fx_rate_upserts(stream):
    rate_key = {"from_currency": "USD", "to_currency": "EUR", "rate_date": "2021-01-01"}
    rows = [
        make_staged_row("fx", **rate_key, rate="0.5"),
        make_staged_row("fx", **rate_key, rate="0.9", loaded_utc=MARCH),
    ]
    result_df = stream(
        masters.stream_fx_rate_upserts, "staged_rows", rows, fx_rates=[USD_TO_EUR_RATE]
    )
    assert sorted_tuples(result_df, "rate", "loaded_on", "feed_rows") == [
        (0.5, NOON.date(), 2)
    ]


def test_stream_customer_upserts(stream):
    rows = [
        make_staged_row(
            "customer", customer_no=" C ", email="ADA@X.INVALID", country="France"
        ),
        make_staged_row("customer", customer_no="C", country="uk"),
    ]
    existing_customers = [{"customer_no": "C", "first_name": "Ada"}]
    result_df = stream(
        masters.stream_customer_upserts,
        "staged_rows",
        rows,
        customers=existing_customers,
    )
    assert sorted_tuples(
        result_df, "first_name", "email", "country_code", "feed_rows"
    ) == [("Ada", "ada@x.invalid", "GB", 2)]
