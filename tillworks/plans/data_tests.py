"""Data quality tests for the input tables, and a job to run any test suite."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.operators import quality
from tillworks.operators.journals import compute_submitted_balance
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.quality import (
    DataTest,
    TableReader,
    expect_accepted_values,
    expect_foreign_key,
    expect_not_null,
    expect_unique,
)
from tillworks.plans.bookkeeping import feed_rows, publish
from tillworks.session import materialize
from tillworks.sources.schemas import STAGED_FEED_FIELDS
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Accepted values for each column. PICKING is a transient status that should not be persisted.
ORDER_STATUSES = (
    "NEW",
    "CONFIRMED",
    "ONHOLD",
    "PAID",
    "SHIPPED",
    "COMPLETED",
    "CANCELLED",
)
PAYMENT_METHODS = ("CARD", "PAYPAL", "GIFTCARD", "STORECREDIT")
PAYMENT_STATUSES = ("AUTHORIZED", "CAPTURED", "REFUNDED", "FAILED", "VOID")
MOVEMENT_TYPES = ("RECEIPT", "SHIP", "ADJUST", "TRANSFER_IN", "TRANSFER_OUT", "RETURN")
CUSTOMER_STATUSES = ("ACTIVE", "INACTIVE", "MERGED", "BLOCKED")
PRODUCT_STATUSES = ("ACTIVE", "DISCONTINUED")

NOT_NULL_TESTS = (
    expect_not_null(
        "order_headers",
        "order_id",
        ["customer_id", "order_date", "currency_code", "grand_total", "warehouse_id"],
    ),
    expect_not_null(
        "order_lines", "order_line_id", ["order_id", "product_id", "qty", "unit_price"]
    ),
    expect_not_null(
        "order_feed", "row_id", ["external_order_ref", "customer_no", "sku", "qty"]
    ),
)

UNIQUE_KEY_TESTS = (
    expect_unique("order_headers", "order_no"),
    expect_unique("order_lines", "order_id", "line_no"),
    expect_unique("order_lines", "order_id", "product_id"),
    expect_unique("shop", "shop_id"),
    expect_unique("shop_customer", "customer_id"),
    expect_unique("shop_membership", "membership_id"),
    expect_unique("shop_order", "order_id"),
    expect_unique("shop_item", "order_item_id"),
    expect_unique("shop_payment", "payment_id"),
)

RELATIONSHIP_TESTS = (
    expect_foreign_key("order_headers", "customer_id", "customers"),
    expect_foreign_key("customers", "merged_into_id", "customers", "customer_id"),
    expect_foreign_key("order_headers", "promotion_id", "promotions"),
    expect_foreign_key("order_lines", "order_id", "order_headers"),
    expect_foreign_key("payments", "order_id", "order_headers"),
    expect_foreign_key("work_requests", "order_id", "order_headers"),
    expect_foreign_key("order_lines", "product_id", "products"),
    expect_foreign_key("stock_levels", "product_id", "products"),
    expect_foreign_key("stock_movements", "product_id", "products"),
)

ACCEPTED_VALUE_TESTS = (
    expect_accepted_values("order_headers", "order_id", "status", ORDER_STATUSES),
    expect_accepted_values("payments", "payment_id", "payment_method", PAYMENT_METHODS),
    expect_accepted_values("payments", "payment_id", "status", PAYMENT_STATUSES),
    expect_accepted_values(
        "stock_movements", "movement_id", "movement_type", MOVEMENT_TYPES
    ),
    expect_accepted_values("customers", "customer_id", "status", CUSTOMER_STATUSES),
    expect_accepted_values("products", "product_id", "status", PRODUCT_STATUSES),
)


def _compute_submitted_balance(read: TableReader) -> DataFrame:
    return compute_submitted_balance(
        filter_by_action(read("work_requests"), "POST_JOURNAL")
    )


INPUT_TESTS = (
    *NOT_NULL_TESTS,
    *UNIQUE_KEY_TESTS,
    *RELATIONSHIP_TESTS,
    *ACCEPTED_VALUE_TESTS,
    quality.expect_totals_match("order_headers", "order_lines"),
    quality.expect_balanced(_compute_submitted_balance),
)


class Findings(NamedTuple):
    """Overall pass/fail status, a summary row per rule, and the failing rows."""

    passed: bool
    rules: DataFrame
    offenders: DataFrame


def make_table_reader(warehouse: Warehouse) -> TableReader:
    """Return a function that reads a table or staged feed by name."""
    return lambda name: (
        feed_rows(warehouse, name)
        if name in STAGED_FEED_FIELDS
        else warehouse.read(name)
    )


def run_data_tests(
    warehouse: Warehouse,
    tests: Sequence[DataTest] = INPUT_TESTS,
    table: str = "test_failures",
) -> Findings:
    """Run every test, write the failing rows to `table`, and log each failed rule."""
    failing_rows = publish(
        warehouse, table, quality.get_failing_rows(tests, make_table_reader(warehouse))
    )
    rule_results = materialize(quality.summarize_failures(tests, failing_rows))
    failed_rules = rule_results.where("NOT passed").collect()
    for check_name, rule, failure_count, _ in sorted(failed_rules):
        log.warning(
            "%s failed for %s: see %d rows in %s",
            check_name,
            rule,
            failure_count,
            table,
        )
    log.info("Data tests %s", "FAILED" if failed_rules else "PASSED")
    return Findings(not failed_rules, rule_results, failing_rows)


def check_journal_balance(warehouse: Warehouse) -> DataFrame:
    """Balance the submitted entries; failures are logged and kept in `unbalanced_journals`."""
    balances = materialize(_compute_submitted_balance(warehouse.read))
    failure_count = publish(
        warehouse, "unbalanced_journals", quality.find_unbalanced_journals(balances)
    ).count()
    if failure_count:
        log.warning(
            "journal_balance failed: see %d rows in unbalanced_journals", failure_count
        )
    return balances
