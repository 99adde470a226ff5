"""Multi-step batch jobs. Those that write many tables return control totals read back from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillworks.functions.money import total
from tillworks.operators.joins import union_all
from tillworks.operators.stock import with_running_stock
from tillworks.plans import marts, nightly, replay, reports
from tillworks.queries import BUSINESS_DATE
from tillworks.sources.warehouse import Warehouse


def nightly_batch(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Load the feeds, import orders, run the finance close, refresh reports and reorder stock."""
    warehouse = Warehouse.scratch(spark, folder)
    nightly.nightly_batch(warehouse, business_date, catch_up=True)
    return nightly.compute_batch_totals(warehouse)


def build_marts(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Rebuild and validate the eleven data marts."""
    warehouse = Warehouse.scratch(spark, folder)
    marts.build_marts(warehouse, business_date)
    return marts.compute_mart_totals(warehouse)


def replay_work_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full request queue in sequence and return each request's outcome."""
    return replay.replay_work_requests(Warehouse.scratch(spark, folder))


def _build_replayed_ledger(warehouse: Warehouse, post_movements: bool) -> DataFrame:
    opening_stock = warehouse.read("stock_levels")
    replay.replay_work_requests(warehouse, post_movements=post_movements)
    return with_running_stock(
        warehouse.read("stock_ledger").drop("ref_id"), opening_stock
    )


def request_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return only request-generated movements, with ids continuing after the submitted ones."""
    warehouse = Warehouse.scratch(spark, folder)
    movement_id = col("ledger_id") + warehouse.last_id("stock_movements")
    ledger = _build_replayed_ledger(warehouse, post_movements=False)
    return ledger.select(movement_id.alias("movement_id"), "*").drop(
        "ledger_id", "submitted_id"
    )


def unified_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted and request-generated movements in sequence, with running stock balances."""
    return _build_replayed_ledger(Warehouse.scratch(spark, folder), post_movements=True)


def refresh_reports(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Rebuild daily sales, the inventory snapshot and customer lifetime values."""
    warehouse = Warehouse.scratch(spark, folder)
    reports.refresh_reports(warehouse, business_date, catch_up=True)

    def compute_report_totals(
        report_name: str, report_date: Column, amount_column: str
    ) -> DataFrame:
        grouped = warehouse.read(report_name).groupBy(
            lit(report_name).alias("report"), report_date.alias("report_date")
        )
        return grouped.agg(
            count("*").alias("row_count"), total(amount_column).alias("control_total")
        )

    return union_all(
        compute_report_totals("daily_sales", col("summary_date"), "net_revenue"),
        compute_report_totals(
            "inventory_snapshot", col("snapshot_date"), "stock_value"
        ),
        compute_report_totals("customer_ltv", lit(business_date), "total_net_spend"),
    )
