"""Loyalty points and account queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import loyalty
from tillworks.plans import loyalty as jobs
from tillworks.sources.tables import read_tables
from tillworks.sources.warehouse import Warehouse


def loyalty_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the loyalty points earned on each sale."""
    return jobs.build_loyalty_accruals(Warehouse.scratch(spark, folder))


def loyalty_clawbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the loyalty points deducted for each refund of returned goods."""
    payments, orders = read_tables(spark, folder, "payments", "order_headers")
    return loyalty.compute_loyalty_clawbacks(payments, orders).drop("created_utc")


def post_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Post points for all shipments and refunds and return the updated balances and tiers."""
    return jobs.post_loyalty(Warehouse.scratch(spark, folder))


def loyalty_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions `post_loyalty` writes, with IDs, timestamps and running balances."""
    warehouse = Warehouse.scratch(spark, folder)
    jobs.post_loyalty(warehouse)
    return warehouse.read("loyalty_transactions")


def enroll_and_retier_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Enroll active customers, recalculate tiers and return the new or changed accounts."""
    return jobs.enroll_and_retier_loyalty(Warehouse.scratch(spark, folder))
