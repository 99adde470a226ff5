"""Master data queries for customers, products and FX rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import customers, duplicates, feeds, fx, products
from tillworks.plans import loading, masters, merging
from tillworks.queries import RUN_TIME
from tillworks.queries.feeds import read_raw_feed
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.warehouse import Warehouse

_PRODUCT_COLUMNS = ["sku", "product_id", "product_name", "category_id", "supplier_id"]
_AMOUNT_COLUMNS = ["unit_cost", "list_price"]


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer feed and return all customers."""
    loaded_customers = masters.load_customers(Warehouse.scratch(spark, folder))
    return loaded_customers.select(*customers.PROFILE_COLUMNS, "load_action")


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing customers unchanged, plus new customers from the feed."""
    feed = feeds.clean_customer_feed(read_raw_feed(spark, folder, "customer"))
    return customers.build_customer_master(read_table(spark, folder, "customers"), feed)


def customer_order_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer's country, region, order currency and warehouse from lookup tables."""
    settings = loading.read_settings(Warehouse.scratch(spark, folder))
    feed = feeds.clean_customer_feed(read_raw_feed(spark, folder, "customer"))
    master = customers.build_customer_master(
        read_table(spark, folder, "customers"), feed, settings
    )
    return customers.get_order_defaults(master, settings)


def audit_customer_load_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Diff `load_customers` against `customer_master` for review before switching load methods."""
    return masters.audit_customer_load_parity(Warehouse.scratch(spark, folder))


def find_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find active customers that match an older record on email, or on last name and phone."""
    return duplicates.find_duplicates(read_table(spark, folder, "customers"))


def planned_customer_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the pairs `fix_duplicate_customers` would merge, since merges are irreversible."""
    return merging.fix_duplicate_customers(
        Warehouse.scratch(spark, folder), what_if=True
    )


def fix_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate customers and report their consolidated orders, addresses and points."""
    return merging.fix_duplicate_customers(Warehouse.scratch(spark, folder))


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manual merge's surviving customer and consolidated data, or its reject reason."""
    return merging.merge_customers(Warehouse.scratch(spark, folder))


def maintain_customers(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return all customers after loading the feed, posting points and applying all merges."""
    return merging.maintain_customers(Warehouse.scratch(spark, folder), run_time)


def merge_chain_survivors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merged customer's final surviving record, or the reason it is unresolved."""
    return duplicates.resolve_merge_chains(read_table(spark, folder, "customers"))


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product feed and return all products."""
    loaded_products = masters.load_products(Warehouse.scratch(spark, folder))
    return loaded_products.select(
        *_PRODUCT_COLUMNS, *_AMOUNT_COLUMNS, "status", "load_action"
    )


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing products unchanged, plus new products from the feed."""
    feed = feeds.clean_product_feed(read_raw_feed(spark, folder, "product"))
    master = products.build_product_master(read_table(spark, folder, "products"), feed)
    return master.select(
        *_PRODUCT_COLUMNS, *_AMOUNT_COLUMNS, "weight_g", "status", "is_new"
    )


def extend_categories_and_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing categories and suppliers, plus new ones from the product feed."""
    feed = feeds.clean_product_feed(read_raw_feed(spark, folder, "product"))
    return products.extend_categories_and_suppliers(
        read_table(spark, folder, "products"), feed
    )


def load_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the FX feed and return all rates."""
    return masters.load_fx_rates(Warehouse.scratch(spark, folder))


def fx_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the FX feed with existing rates and return both direct and inverse rates."""
    feed = feeds.clean_fx_feed(read_raw_feed(spark, folder, "fx"))
    return fx.with_inverse_rates(
        fx.upsert_rates(read_table(spark, folder, "fx_rates"), feed)
    )


def order_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return two USD rates per order: one preferring direct quotes, and the latest of any type."""
    return fx.get_order_usd_rates(
        *read_tables(spark, folder, "order_headers", "fx_rates")
    )


def stale_rate_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the USD sales variance caused by using stale rates until the FX feed is loaded."""
    feed = feeds.clean_fx_feed(read_raw_feed(spark, folder, "fx"))
    return fx.compute_stale_rate_exposure(
        *read_tables(spark, folder, "order_headers", "fx_rates"), feed
    )
