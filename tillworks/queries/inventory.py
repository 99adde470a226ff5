"""Inventory, stock reporting and purchasing queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillworks.functions.retail import STOCK_KEY
from tillworks.operators import stock_reports
from tillworks.operators.stock import QUANTITY_COLUMNS
from tillworks.plans import inventory, reports
from tillworks.queries import BUSINESS_DATE
from tillworks.sources.tables import read_tables
from tillworks.sources.warehouse import Warehouse


def post_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Post movements and return each stock row's net quantity, net value and quantity on hand."""
    return inventory.post_stock_movements(Warehouse.scratch(spark, folder))


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to new orders (FIFO) and return each line's allocation and shortfall."""
    return inventory.allocate_stock(Warehouse.scratch(spark, folder))


def transfer_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return source and destination availability after each TRANSFER, or its reject reason."""
    return inventory.transfer_stock(Warehouse.scratch(spark, folder))


def apply_stock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock adjustment and variance alert flag for each COUNT request."""
    return inventory.apply_stock_counts(Warehouse.scratch(spark, folder))


def insert_missing_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock levels after inserting missing rows for products each warehouse has sold."""
    warehouse = Warehouse.scratch(spark, folder)
    existing_rows = warehouse.read("stock_levels").withColumn("is_new", lit(False))
    new_rows = inventory.insert_missing_stock_rows(warehouse).withColumn(
        "is_new", lit(True)
    )
    quantity_cols = (col(name).cast("int") for name in QUANTITY_COLUMNS)
    return existing_rows.unionByName(new_rows).select(
        *STOCK_KEY, *quantity_cols, "reorder_point", "reorder_qty", "is_new"
    )


def create_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the draft purchase order or reject reason for each CREATE_PO request."""
    return inventory.create_purchase_orders(Warehouse.scratch(spark, folder))


def receive_purchase_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Create the requested purchase orders and return the goods received per RECEIVE_PO request."""
    warehouse = Warehouse.scratch(spark, folder)
    inventory.create_purchase_orders(warehouse)
    return inventory.receive_purchase_orders(warehouse)


def run_reorder(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Create draft purchase orders to replenish low stock in active warehouses."""
    return inventory.run_reorder(Warehouse.scratch(spark, folder), day)


def reorder_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended order quantity, supplier and cost for each low-stock product."""
    return reports.build_reorder_recommendations(Warehouse.scratch(spark, folder))


def inventory_snapshot(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the available quantity, stock value and reorder flag for each stock row."""
    return reports.build_inventory_snapshot(Warehouse.scratch(spark, folder), day)


def low_stock_report(
    spark: SparkSession, folder: str, warehouse_id: int | None = None
) -> DataFrame:
    """Report stock at or below its reorder point for purchasing, lowest availability first."""
    stock_levels, products = read_tables(spark, folder, "stock_levels", "products")
    return stock_reports.low_stock_report(
        stock_levels, products, warehouse_id=warehouse_id
    )


def low_stock_with_open_pos(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return the daily snapshot's low-stock rows with quantities outstanding on requested POs."""
    warehouse = Warehouse.scratch(spark, folder)
    reports.build_inventory_snapshot(warehouse, day)
    inventory.create_purchase_orders(warehouse)
    inventory.receive_purchase_orders(warehouse)
    return reports.low_stock(warehouse, day)


def stock_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing balance and days held for each stock row and movement date."""
    movements, opening_stock = read_tables(
        spark, folder, "stock_movements", "stock_levels"
    )
    return stock_reports.stock_balance_history(movements, opening_stock)


def receipt_cost_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock value at both the latest and the weighted average receipt cost."""
    tables = read_tables(spark, folder, "stock_movements", "stock_levels", "products")
    return stock_reports.receipt_cost_valuation(*tables)
