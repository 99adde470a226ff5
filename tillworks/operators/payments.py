"""Payment capture, currency conversion and open receivables for orders."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    lit,
    max_by,
    to_date,
    when,
)

from tillworks.functions.money import convert_currency, to_money, zero_if_null, total
from tillworks.functions.retail import has_status, is_reportable, order_placed_date
from tillworks.functions.verdicts import first_reason, is_accepted, is_missing, outcome
from tillworks.operators.fx import RateLookup
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.sequencing import add_global_row_number, add_preceding_sums
from tillworks.session import run_in_parallel, materialize

# An order within this amount of its total counts as settled.
SETTLEMENT_TOLERANCE = Decimal("0.01")


def _convert_to_order_currency(
    payments: DataFrame, rate_lookup: RateLookup, paid_at_col: str
) -> DataFrame:
    with_rates = rate_lookup.attach(
        payments, to_date(paid_at_col), "currency_code", "order_currency"
    )
    return with_rates.withColumn(
        "order_amount", convert_currency(col("amount"), col("fx.rate"))
    )


def enrich_payment_requests(
    requests: DataFrame, orders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join payment requests to their order's state and add `order_amount` in the order currency."""
    headers = orders.selectExpr(
        "order_id",
        "status",
        "currency_code AS order_currency",
        "grand_total",
        "paid_amount",
    )
    payment_requests = requests.select(
        "request_id",
        "requested_utc",
        "order_id",
        "payment_method",
        "amount",
        "currency_code",
        "auth_code",
    )
    payment_requests = payment_requests.join(headers, "order_id", "left").withColumn(
        "currency_code", coalesce("currency_code", "order_currency")
    )
    converted = _convert_to_order_currency(
        payment_requests, RateLookup(rates), "requested_utc"
    )
    return converted.drop("fx", "order_currency")


def payment_reject_reason() -> Column:
    """Return a payment's reject reason, or null if valid. `status` is the order's status."""
    return first_reason(
        (isnull("status"), "Order not found"),
        (has_status("CANCELLED", "COMPLETED"), "Cannot pay a closed order"),
        (is_missing("amount", "payment_method"), "Missing amount or method"),
    )


def assign_payment_ids(payments: DataFrame, last_payment_id: int) -> DataFrame:
    """Assign payment IDs in request order and set the timestamps from `requested_utc`."""
    numbered = add_global_row_number(
        payments, ["request_id"], "payment_id", last_payment_id
    )
    return numbered.withColumns(
        dict.fromkeys(("processed_utc", "loaded_utc"), col("requested_utc"))
    )


class CaptureResult(NamedTuple):
    """Request outcomes, new payments and updated orders."""

    outcomes: DataFrame
    payments: DataFrame
    orders: DataFrame


def capture_payments(
    requests: DataFrame, orders: DataFrame, rates: DataFrame, last_payment_id: int
) -> CaptureResult:
    """Capture payments in request order. A confirmed order stays PAID once first paid in full."""
    validated = materialize(
        enrich_payment_requests(requests, orders, rates).withColumn(
            "reject_reason", payment_reject_reason()
        )
    )
    accepted = validated.where(is_accepted())

    def with_running_balance() -> DataFrame:
        summed = add_preceding_sums(
            accepted, ["order_id"], ["request_id"], prior=col("order_amount")
        )
        paid_after = to_money(expr("paid_amount + prior + order_amount"))
        return materialize(summed.withColumn("paid_after", paid_after))

    running_balances, payments = run_in_parallel(
        requests.sparkSession,
        with_running_balance,
        lambda: assign_payment_ids(
            accepted.withColumn("status", lit("CAPTURED")), last_payment_id
        ),
    )
    is_fully_paid = has_status("CONFIRMED") & (col("paid_after") >= col("grand_total"))
    order_summary = running_balances.groupBy("order_id").agg(
        F.min(when(is_fully_paid, col("request_id"))).alias("covered_by"),
        max_by("paid_after", "request_id").alias("paid_in_all"),
        max_by("requested_utc", "request_id").alias("last_paid_utc"),
    )
    status_after = expr("IF(request_id >= covered_by, 'PAID', status)")
    outcomes = union_all(
        join_summary(running_balances, order_summary, "order_id").select(
            outcome("order_id", "order_amount", "paid_after", status_after=status_after)
        ),
        validated.where(~is_accepted()).select(outcome()),
    )
    updated_orders = orders.join(order_summary, "order_id").withColumns(
        {
            "status": expr("IF(covered_by IS NULL, status, 'PAID')"),
            "paid_amount": col("paid_in_all"),
            "modified_utc": col("last_paid_utc"),
        }
    )
    return CaptureResult(outcomes, payments, updated_orders)


def convert_payment_currency(
    payments: DataFrame, orders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert each payment to its order's currency and to USD, flagging missing exchange rates."""
    rate_lookup = RateLookup(rates)
    order_payments = payments.join(
        orders.selectExpr("order_id", "currency_code AS order_currency"), "order_id"
    )
    converted = _convert_to_order_currency(order_payments, rate_lookup, "processed_utc")
    return rate_lookup.attach(converted, to_date("processed_utc"), name="usd").select(
        "payment_id",
        "order_amount",
        (col("fx.kind") == "MISSING").alias("order_rate_missing"),
        convert_currency(col("amount"), col("usd.rate")).alias("usd_amount"),
        (col("usd.kind") == "MISSING").alias("usd_rate_missing"),
    )


def compute_open_receivables(
    orders: DataFrame, payments: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Return unpaid, partially paid and overpaid reportable orders with their balance and age."""
    reportable_orders = orders.where(is_reportable())
    currencies = reportable_orders.selectExpr(
        "order_id", "currency_code AS order_currency"
    )
    captured = payments.where(has_status("CAPTURED")).join(currencies, "order_id")
    captured_totals = (
        _convert_to_order_currency(captured, RateLookup(rates), "processed_utc")
        .groupBy("order_id")
        .agg(total("order_amount").alias("received"))
    )
    balance_due = to_money(col("grand_total") - zero_if_null("received"))
    state = (
        when(balance_due < 0, "OVERPAID")
        .when(isnull("received"), "UNPAID")
        .otherwise("PARTIAL")
    )
    return (
        reportable_orders.join(captured_totals, "order_id", "left")
        .where(F.abs(balance_due) > SETTLEMENT_TOLERANCE)
        .select(
            "order_id",
            "customer_id",
            "currency_code",
            zero_if_null("received").alias("captured_amount"),
            balance_due.alias("balance_due"),
            state.alias("balance_state"),
            datediff(lit(as_of), order_placed_date()).alias("age_days"),
        )
    )
