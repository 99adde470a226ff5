"""Hand-calculated test cases for FX rates, lifetime value, loyalty points, promotions and limits."""

from contextlib import nullcontext
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support.tables import make_staged_row, sorted_tuples
from tillworks import Settings
from tillworks.operators import feeds, fx, loyalty, order_facts, sales_reports
from tillworks.operators.order_buckets import OrderBuckets
from tillworks.plans import loading, orders, reports
from tillworks.plans.bookkeeping import counters, feed_rows, upsert_changes

DAY = date(2021, 6, 30)


def rate(from_currency, to_currency, day, value):
    return {
        "from_currency": from_currency,
        "to_currency": to_currency,
        "rate_date": date(2025, 1, day),
        "rate": Decimal(value),
    }


def test_feed_rate_overwrites_higher_stored_rate(warehouse_of):
    currency_pair = {"from_currency": "EUR", "to_currency": "USD"}
    warehouse = warehouse_of(
        fx_rates=[rate("EUR", "USD", 1, "1.2")],
        staged_rows=[
            make_staged_row("fx", **currency_pair, rate_date="2025-01-01", rate="1.1"),
            make_staged_row("fx", **currency_pair, rate_date=None, rate="9"),
            make_staged_row("fx", **currency_pair, rate_date="2025-01-02", rate=None),
        ],
    )
    stored_df = warehouse.read("fx_rates")
    feed_df = feeds.clean_fx_feed(feed_rows(warehouse, "fx"))
    assert sorted_tuples(
        fx.upsert_rates(stored_df, feed_df, feed_wins=False), "rate"
    ) == [(Decimal("1.2"),)]
    merged_df = fx.upsert_rates(stored_df, feed_df)
    assert sorted_tuples(
        fx.with_inverse_rates(merged_df), "from_currency", "rate_priority", "rate"
    ) == [
        ("EUR", 0, Decimal("1.1")),
        ("USD", 1, Decimal("0.9090909091")),
    ]


def test_direct_rate_takes_precedence_over_newer_inverse_depending_on_policy(
    warehouse_of,
):
    warehouse = warehouse_of(
        fx_rates=[
            rate("EUR", "USD", 1, "1.1"),
            rate("USD", "EUR", 10, "0.5"),
            rate("EUR", "USD", 20, "1.3"),
            rate("USD", "GBP", 15, "0.8"),
            rate("CAD", "USD", 16, "0.7"),
            rate("USD", "CHF", 1, "0.9"),
            rate("USD", "CHF", 2, "0"),
        ],
        order_headers=[
            {"currency_code": code, "order_date": datetime(2025, 1, 15, 23)}
            for code in ("EUR", "GBP", "CAD", "CHF", "USD")
        ],
    )
    rates_df = fx.get_order_usd_rates(*warehouse.read_all("order_headers", "fx_rates"))
    assert sorted_tuples(rates_df.drop("rate_date")) == [
        (1, Decimal("1.1"), "DIRECT", 2),
        (2, Decimal("1.25"), "INVERSE", Decimal("1.25")),
        (3, 1, "MISSING", 1),
        (4, 1, "MISSING", 1),
        (5, 1, "SAME", 1),
    ]


def test_customer_ltv_segment_boundaries(warehouse_of):
    def make_order(customer_id, order_date, amount, **others):
        header = {
            "customer_id": customer_id,
            "order_date": datetime.fromisoformat(order_date),
        }
        return header | {"grand_total": Decimal(amount), **others}

    warehouse = warehouse_of(
        fx_rates=[rate("GBP", "USD", 1, "2") | {"rate_date": date(2020, 1, 1)}],
        order_headers=[
            make_order(1, "2024-01-01", "6000", currency_code="GBP"),
            make_order(2, "2024-01-01", "100"),
            make_order(3, "2024-01-02", "100"),
            make_order(4, "2024-12-01", "100"),
            make_order(4, "2024-12-20", "300"),
            make_order(5, "2024-12-01", "11999.99"),
            make_order(6, "2024-12-01", "50", status="CANCELLED"),
            make_order(6, "2024-12-01", "50", status="NEW"),
        ],
    )
    ltv_df = reports.build_customer_ltv(warehouse, date(2025, 1, 1))
    assert sorted_tuples(
        ltv_df, "customer_id", "segment", "ltv_score", "avg_order_value"
    ) == [
        (1, "VIP", 6000, 12_000),
        (2, "LAPSED", 50, 100),
        (3, "NEW", 100, 100),
        (4, "REGULAR", 400, 200),
        (5, "NEW", Decimal("11999.99"), Decimal("11999.99")),
    ]


@pytest.mark.parametrize(
    ("setting", "points"),
    [("1.5", [(1, 14), (2, 5), (4, 1)]), ("invalid", [(1, 9), (2, 3)]), ("0", [])],
)
def test_loyalty_points_use_stored_accrual_rate(warehouse_of, setting, points):
    amounts = [("10.99", "1"), ("3.5", "0"), ("5", "15"), ("0.99", "0")]
    warehouse = warehouse_of(
        staged_rows=[
            make_staged_row(
                "setting",
                param_key="loyalty.points.per.currency.unit",
                param_value=setting,
            )
        ],
        order_headers=[
            {"subtotal": Decimal(a), "discount_total": Decimal(b)} for a, b in amounts
        ],
    )
    settings = loading.read_settings(warehouse)
    accruals_df = loyalty.loyalty_accruals(warehouse.read("order_headers"), settings)
    assert sorted_tuples(accruals_df, "order_id", "points") == points


def pricing_inputs(warehouse):
    lines_df = feeds.clean_order_feed(warehouse.read("order_feed"))
    customers_df, products_df, rates_df = warehouse.read_all(
        "customers", "products", "fx_rates"
    )
    return (
        order_facts.validate_order_lines(lines_df, customers_df, products_df),
        products_df,
        rates_df,
    )


def merged_lines(warehouse):
    feed_df, promotions_df = warehouse.read_all("order_feed", "promotions")
    return order_facts.price_and_merge_lines(
        *pricing_inputs(warehouse), promotions_df, OrderBuckets(feed_df)
    )


def feed_line(sku, **others):
    defaults = {
        "external_order_ref": "A",
        "customer_no": "C",
        "qty": "1",
        "unit_price_text": "80",
    }
    return defaults | {"sku": sku, **others}


@pytest.mark.parametrize(("fallback", "discount"), [(True, 8), (False, 0)])
def test_percentage_promotion_fallback_when_no_line_matches_category(
    warehouse_of, fallback, discount
):
    promotion = {"promo_code": "HATS", "promo_type": "PCT", "discount_pct": Decimal(10)}
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        products=[{"sku": "S", "category_id": 1}],
        promotions=[promotion | {"category_id": 2}],
        order_feed=[feed_line("S", promo_code="HATS")],
    )
    promotions_df = warehouse.read("promotions")
    result_df = order_facts.evaluate_order_promotions(
        *pricing_inputs(warehouse), promotions_df, DAY, fallback
    )
    assert sorted_tuples(result_df, "discount_total") == [(discount,)]


def test_order_lines_fact_raises_when_order_exceeds_max_lines(warehouse_of):
    skus = [f"S{i}" for i in range(order_facts.MAX_FACT_LINES + 1)]
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        products=[{"sku": sku} for sku in skus],
        order_feed=map(feed_line, skus),
    )
    merged_df = merged_lines(warehouse)
    at_limit_df = order_facts.order_lines_fact(merged_df.where("product_id > 1"))
    assert sorted_tuples(at_limit_df, "max(line_no)") == [(order_facts.MAX_FACT_LINES,)]
    with pytest.raises(Exception, match="More than 1000 products on order A"):
        order_facts.order_lines_fact(merged_df).collect()


def test_amount_overflow_on_rejected_order_does_not_fail_fact_build(warehouse_of):
    rejected_order = {"external_order_ref": "B", "promo_code": "X"}
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        products=[{"sku": "S"}],
        order_feed=[
            feed_line("S", promo_code="X"),
            feed_line("UNKNOWN", **rejected_order),
            feed_line("S", qty="999999999", unit_price_text="999999", **rejected_order),
        ],
    )
    inputs = pricing_inputs(warehouse)
    promotions_df = warehouse.read("promotions")
    fact_df = order_facts.orders_fact(merged_lines(warehouse), promotions_df, DAY)
    for result_df in (
        fact_df,
        order_facts.evaluate_order_promotions(*inputs, promotions_df, DAY),
    ):
        assert sorted_tuples(result_df, "external_order_ref", "subtotal") == [("A", 80)]


@pytest.mark.parametrize("is_spoiled", [True, False])
def test_converted_price_overflow_raises_only_for_accepted_orders(
    warehouse_of, is_spoiled
):
    line = {
        "unit_price_text": None,
        "currency_code": "JPY",
        "order_date_text": "2025-01-02",
    }
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        products=[{"sku": "S", "list_price": Decimal(10**13)}],
        fx_rates=[rate("USD", "JPY", 1, "150")],
        order_feed=[
            feed_line(sku, **line) for sku in ["S", "UNKNOWN"][: 1 + is_spoiled]
        ],
    )
    merged_df = merged_lines(warehouse)
    promotions_df = warehouse.read("promotions")
    for job in (
        lambda: order_facts.order_lines_fact(merged_df),
        lambda: order_facts.orders_fact(merged_df, promotions_df, DAY),
        lambda: orders.import_orders(warehouse, DAY),
    ):
        with (
            nullcontext()
            if is_spoiled
            else pytest.raises(Exception, match="large on order A")
        ):
            assert job().collect() == []


def test_second_promo_code_uses_recalculated_total_and_can_exhaust_redemptions(
    warehouse_of,
):
    promotion = {"promo_type": "PCT", "discount_pct": Decimal(10)}
    warehouse = warehouse_of(
        promotions=[
            promotion | {"promo_code": "ANY"},
            promotion
            | {"promo_code": "BIG", "min_spend": Decimal(50), "max_redemptions": 1},
        ],
        order_headers=[{"subtotal": Decimal(20)}, {"subtotal": Decimal(60)}],
        order_lines=[{"order_id": 1, "unit_price": Decimal(90)}],
        work_requests=[
            {"action": "APPLY_PROMO", "order_id": order_id, "promo_code": code}
            for order_id, code in [
                (1, "BIG"),
                (1, "ANY"),
                (1, "BIG"),
                (2, "BIG"),
                (2, "ANY"),
            ]
        ],
    )
    assert sorted_tuples(
        orders.redeem_promotions(warehouse), "request_id", "discount_applied"
    ) == [(1, None), (2, 2), (3, 9), (4, None), (5, 6)]


def test_new_orders_use_default_currency_from_countries_table(warehouse_of):
    warehouse = warehouse_of(
        countries=[
            {"country_code": "SE", "country_name": "Sweden", "default_currency": "SEK"}
        ],
        customers=[{"customer_no": "C", "country_code": "SE"}],
        work_requests=[{"action": "CREATE_ORDER", "customer_id": 1}],
    )
    created_df = orders.create_orders(warehouse, loading.read_settings(warehouse))
    assert sorted_tuples(created_df, "currency_code") == [("SEK",)]


@pytest.mark.parametrize(("spread", "grand_total"), [(True, 108), (False, 120)])
def test_repairs_only_selected_orders(spark, warehouse_of, spread, grand_total):
    old_order = {"created_utc": datetime(2019, 5, 1), "discount_total": Decimal(10)}
    line = {"unit_price": Decimal(100), "tax_rate": Decimal("0.2")}
    warehouse = warehouse_of(
        order_headers=[old_order, old_order], order_lines=[line, line | {"order_id": 2}]
    )
    order_ids_df = spark.sql("VALUES (1), (1), (404) AS chosen(order_id)")
    outcomes_df = orders.repair_chosen_orders(warehouse, order_ids_df, spread)
    assert sorted_tuples(outcomes_df) == [
        (1, "APPORTIONED", None),
        (404, None, "Order not found"),
    ]
    assert sorted_tuples(warehouse.read("order_headers"), "grand_total") == [
        (0,),
        (grand_total,),
    ]
    assert sorted_tuples(warehouse.read("order_lines"), "line_total") == [
        (0,),
        (grand_total,),
    ]


def test_top_products_apply_date_range_limit_and_category_filter(warehouse_of):
    sales = [(1, 1, 5), (1, 2, 5), (1, 3, 9), (1, 4, 1), (2, 4, 99)]
    warehouse = warehouse_of(
        products=[
            {"sku": str(n), "category_id": 2 if n == 3 else 1} for n in range(1, 5)
        ],
        order_headers=[{}, {"order_date": datetime(2021, 7, 1)}],
        order_lines=[
            {"order_id": o, "product_id": p, "unit_price": Decimal(price)}
            for o, p, price in sales
        ],
    )
    tables = warehouse.read_all("order_headers", "order_lines", "products")
    day = date(2021, 6, 30)
    top_products_df = sales_reports.rank_top_products(
        *tables, day, day, count=2, category_id=1
    )
    assert sorted_tuples(top_products_df, "revenue_rank", "product_id") == [
        (1, 1),
        (2, 2),
    ]


def test_low_stock_falls_back_to_current_levels_without_snapshot(warehouse_of):
    levels = [(1, 1, 6), (1, 2, -1), (2, 1, 0), (1, 3, 20)]
    warehouse = warehouse_of(
        products=[{"sku": sku} for sku in "abc"],
        stock_levels=[
            {"warehouse_id": w, "product_id": p, "qty_on_hand": qty, "qty_on_order": 6}
            for w, p, qty in levels
        ],
    )
    day = date(2021, 6, 30)
    settings = Settings(default_reorder_point=12)

    def collect_low_stock():
        rows = reports.low_stock(
            warehouse, day, warehouse_id=1, settings=settings
        ).collect()
        return [(row.product_id, row.on_order) for row in rows]

    assert collect_low_stock() == [(2, 6), (1, 6)]
    reports.build_inventory_snapshot(warehouse, day, settings)
    assert collect_low_stock() == [(2, 0), (1, 0)]


def test_extending_calendar_preserves_holidays(warehouse_of):
    warehouse = warehouse_of(order_headers=[{"order_date": datetime(2020, 2, 29)}])
    new_year_df = loading.build_calendar(warehouse, last_day=date(2015, 1, 1))
    warehouse.commit(
        upsert_changes(calendar=new_year_df.withColumn("is_holiday", lit(True)))
    )
    loading.build_calendar(warehouse)
    calendar_df = warehouse.read("calendar")
    assert sorted_tuples(calendar_df.where("is_holiday"), "calendar_date") == [
        (date(2015, 1, 1),)
    ]
    assert sorted_tuples(calendar_df, "max(calendar_date)", "count(*)") == [
        (date(2022, 2, 28), 2616)
    ]


def test_document_numbers_continue_from_counters_without_truncation(warehouse_of):
    warehouse = warehouse_of(
        work_requests=[{"action": "RETURN"}] * 2 + [{"action": "CREATE_PO"}]
    )
    doc_numbers_df = loading.assign_doc_numbers(warehouse, {"RMA": 999_998, "JNL": 500})
    assert sorted_tuples(doc_numbers_df, "request_id", "doc_number") == [
        (1, "RMA-2021-999999"),
        (2, "RMA-2021-1000000"),
        (3, "PO-2021-000001"),
    ]
    assert loading.assign_doc_numbers(warehouse).isEmpty()
    assert counters(warehouse) == {"RMA": 1_000_000, "PO": 1, "JNL": 500}
