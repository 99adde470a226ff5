"""Queries for order import and order lifecycle requests, from creation to return."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.money import zero_if_null, total
from tillworks.operators import quality, totals
from tillworks.plans import orders
from tillworks.queries import BUSINESS_DATE
from tillworks.sources.tables import read_tables
from tillworks.sources.warehouse import Warehouse


def import_orders(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Import feed orders: apply prices, tax and promotions, then confirm and allocate stock."""
    return orders.import_orders(Warehouse.scratch(spark, folder), day)


def create_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new order or reject reason for each CREATE_ORDER request."""
    return orders.create_orders(Warehouse.scratch(spark, folder))


def add_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new or incremented line, or the reject reason, for each ADD_LINE request."""
    return orders.add_order_lines(Warehouse.scratch(spark, folder))


def redeem_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discount or reject reason for each APPLY_PROMO request."""
    return orders.redeem_promotions(Warehouse.scratch(spark, folder))


def confirm_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock allocated for each CONFIRM request and whether its order goes on hold."""
    return orders.confirm_orders(Warehouse.scratch(spark, folder))


def capture_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order's paid amount and status after each PAY request."""
    return orders.capture_payments(Warehouse.scratch(spark, folder))


def ship_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units shipped, cost of goods and loyalty points earned for each SHIP request."""
    return orders.ship_orders(Warehouse.scratch(spark, folder))


def cancel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock released and payments refunded for each CANCEL request."""
    return orders.cancel_orders(Warehouse.scratch(spark, folder))


def process_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units, refund and loyalty points, or the reject reason, per RETURN request."""
    return orders.process_returns(Warehouse.scratch(spark, folder))


def recalc_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate order totals from their lines and return the orders whose amounts change."""
    return orders.recalc_order_totals(Warehouse.scratch(spark, folder))


def reprocess_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate totals with the method in effect at order creation; return changed orders."""
    return orders.reprocess_orders(Warehouse.scratch(spark, folder))


def repair_chosen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Repair orders whose totals do not match their lines, then return all orders.

    `unspread_grand_total` is the legacy method's grand total without discount apportionment.
    """
    warehouse = Warehouse.scratch(spark, folder)
    stored_headers, stored_lines = warehouse.read_all("order_headers", "order_lines")
    repairs = orders.repair_chosen_orders(
        warehouse, quality.find_mismatched_order_totals(stored_headers, stored_lines)
    )
    legacy_repairs = repairs.where("method = 'APPORTIONED'")
    legacy_inputs = (
        df.join(legacy_repairs, "order_id", "left_semi")
        for df in (stored_headers, stored_lines)
    )
    unapportioned_totals = totals.reprocess_orders(
        *legacy_inputs, spread_discounts=False
    ).orders.select("order_id", col("grand_total").alias("unspread_grand_total"))
    headers, lines = warehouse.read_all("order_headers", "order_lines")
    sum_columns = ("line_discount", "line_total")
    line_sums = lines.groupBy("order_id").agg(
        *(total(name).alias(name) for name in sum_columns)
    )
    return (
        headers.join(line_sums, "order_id", "left")
        .join(repairs, "order_id", "left")
        .join(unapportioned_totals, "order_id", "left")
        .select(
            *("order_id", "method", *totals.HEADER_TOTAL_COLUMNS),
            *(zero_if_null(name).alias(f"{name}_sum") for name in sum_columns),
            "unspread_grand_total",
        )
    )


def apportion_header_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of discounted orders, taxed after apportioning the header discount."""
    headers, lines = read_tables(spark, folder, "order_headers", "order_lines")
    return totals.apportion_header_discounts(headers, lines)
