"""Sales reports, estimates and forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import is_on_dates
from tillworks.functions.retail import LAPSE_DAYS
from tillworks.operators import forecasting, sales_reports
from tillworks.plans import reports
from tillworks.queries import BUSINESS_DATE
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.warehouse import Warehouse

# Start of the trailing twelve months ending on the business date.
YEAR_START = date(2020, 7, 1)


def _read_sales_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "order_headers", "order_lines", "products")


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and margin by day, warehouse and category, net of line and header discounts."""
    return reports.build_daily_sales_summary(Warehouse.scratch(spark, folder))


def daily_sales_as_billed(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and margin by day, warehouse and category, net of line discounts only."""
    return reports.build_daily_sales(Warehouse.scratch(spark, folder))


def restate_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily sales table after recomputing only the dates affected by cancellations."""
    warehouse = Warehouse.scratch(spark, folder)
    reports.build_daily_sales(warehouse)
    restated_dates = reports.restate_daily_sales(warehouse)
    return warehouse.read("daily_sales").withColumn(
        "restated", is_on_dates("summary_date", restated_dates)
    )


def customer_ltv(
    spark: SparkSession, folder: str, as_of_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return each customer's lifetime spend in USD, recency score and segment."""
    return reports.build_customer_ltv(Warehouse.scratch(spark, folder), as_of_date)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time revenue and units sold for each product."""
    return reports.build_product_revenue(Warehouse.scratch(spark, folder))


def top_products(
    spark: SparkSession,
    folder: str,
    start_date: date = YEAR_START,
    end_date: date = BUSINESS_DATE,
    top_n: int = 20,
    category_id: int | None = None,
) -> DataFrame:
    """Return the top products by net revenue in a date range."""
    tables = _read_sales_tables(spark, folder)
    return sales_reports.rank_top_products(
        *tables, start_date, end_date, top_n, category_id
    )


def top_categories(
    spark: SparkSession,
    folder: str,
    start_date: date = YEAR_START,
    end_date: date = BUSINESS_DATE,
    top_n: int = 20,
    category_id: int | None = None,
) -> DataFrame:
    """Return the top categories by net revenue in a date range, based on billed daily sales."""
    orders, lines, products = _read_sales_tables(spark, folder)
    daily_sales = sales_reports.build_billed_daily_sales(orders, lines, products)
    return sales_reports.rank_top_categories(
        daily_sales, products, start_date, end_date, top_n, category_id
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per category for each month and its trailing twelve months."""
    return sales_reports.estimate_distinct_buyers(*_read_sales_tables(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value by month and currency."""
    return sales_reports.estimate_order_value_quantiles(
        read_table(spark, folder, "order_headers")
    )


def lapse_risk_model(
    spark: SparkSession, folder: str, as_of_date: date = BUSINESS_DATE
) -> DataFrame:
    """Backtest each customer's churn risk, scored a year earlier, against the actual outcome."""
    orders = read_table(spark, folder, "order_headers")
    return forecasting.predict_churn_risk(
        orders, cutoff=as_of_date - timedelta(LAPSE_DAYS)
    )


def demand_forecast(
    spark: SparkSession, folder: str, as_of_date: date = BUSINESS_DATE
) -> DataFrame:
    """Backtest forecast against actual demand for each stock row over the last 28 days."""
    tables = read_tables(spark, folder, "stock_levels", "order_headers", "order_lines")
    return forecasting.forecast_demand(*tables, as_of_date)
