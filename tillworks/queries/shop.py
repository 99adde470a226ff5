"""Shop dimensions, order facts and metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import utc_now
from tillworks.operators import shop
from tillworks.plans.reports import SHOP_FEEDS, load_order_profitability
from tillworks.queries.feeds import read_raw_feed
from tillworks.sources.warehouse import Warehouse


def clean_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop dimension from each shop's latest record, with region and opening date."""
    return shop.clean_shops(read_raw_feed(spark, folder, "shop"))


def clean_shop_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shop customer dimension from each customer's latest record, normalized and typed."""
    return shop.clean_shop_customers(read_raw_feed(spark, folder, "shop_customer"))


def current_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single guild membership used to report on each shop customer."""
    return shop.get_current_memberships(read_raw_feed(spark, folder, "shop_membership"))


def order_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shop order with revenue, payment, customer, guild and shop details."""
    return load_order_profitability(Warehouse.scratch(spark, folder))


def shop_order_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate shop orders and revenue by month, region, channel and payment state."""
    feeds = (read_raw_feed(spark, folder, feed) for feed in SHOP_FEEDS)
    return shop.aggregate_shop_order_metrics(
        shop.order_profitability(*feeds, utc_now())
    )
