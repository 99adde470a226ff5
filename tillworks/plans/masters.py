"""Jobs that maintain master data: FX rates, customers and products."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillworks.functions.text import cleaned
from tillworks.operators import customers, feeds, fx, products
from tillworks.operators.masters import with_load_action
from tillworks.plans.bookkeeping import (
    append_changes,
    feed_rows,
    mark_processed,
    read_pending_feed,
    publish,
    overwrite_changes,
    upsert_changes,
)
from tillworks.session import run_in_parallel, materialize
from tillworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_fx_rates(warehouse: Warehouse) -> DataFrame:
    """Upsert pending feed rows into `fx_rates`; return all rates with their `load_action`.

    Invalid rows are also marked as processed, because a retry would not fix them.
    """
    raw_feed = read_pending_feed(warehouse, "fx")
    existing_rates = warehouse.read("fx_rates")
    incoming_rates = fx.deduplicate_feed_rates(feeds.clean_fx_feed(raw_feed))
    loaded_rates = warehouse.commit(
        upsert_changes(fx_rates=incoming_rates) | mark_processed(warehouse, "fx")
    )["fx_rates"]
    if loaded_rates.isEmpty():
        log.warning("No exchange rates came; older rates stay in force")
    actions = loaded_rates.join(
        existing_rates.withColumnRenamed("rate", "old"), fx.RATE_KEY, "left"
    ).withColumn("load_action", expr("IF(old IS NULL, 'INSERTED', 'MATCHED')"))
    return with_load_action(warehouse.read("fx_rates"), actions, fx.RATE_KEY)


def load_customers(warehouse: Warehouse) -> DataFrame:
    """Upsert pending feed rows into `customers`; return all customers with their `load_action`."""
    feed = feeds.clean_customer_feed(read_pending_feed(warehouse, "customer"))
    latest_details, last_id = run_in_parallel(
        warehouse.spark,
        lambda: customers.get_latest_details(customers.normalize_feed_details(feed)),
        lambda: warehouse.last_id("customers"),
    )
    upserted = customers.upsert_customers(
        warehouse.read("customers"), latest_details, last_id
    )
    warehouse.commit(
        upsert_changes(customers=upserted) | mark_processed(warehouse, "customer")
    )
    return with_load_action(warehouse.read("customers"), upserted, ["customer_id"])


def load_products(warehouse: Warehouse) -> DataFrame:
    """Upsert pending feed rows into `products`; return all products with their `load_action`.

    Rows that cannot be applied stay unprocessed and are written to `rejected_products`.
    """
    raw_feed = read_pending_feed(warehouse, "product")
    feed = materialize(feeds.clean_product_feed(raw_feed).drop("content_order"))
    result = products.upsert_products(
        warehouse.read("products"), feed, *warehouse.read_all("categories", "suppliers")
    )
    loaded_skus = result.products.select(col("sku").alias("loaded_sku"))
    unprocessed = raw_feed.join(
        loaded_skus, cleaned("sku") == col("loaded_sku"), "left_anti"
    )
    warehouse.commit(
        upsert_changes(products=result.products)
        | append_changes(categories=result.categories, suppliers=result.suppliers)
        | overwrite_changes(rejected_products=result.rejects)
        | mark_processed(warehouse, "product", but=unprocessed)
    )
    return with_load_action(warehouse.read("products"), result.products, ["product_id"])


def audit_customer_load_parity(warehouse: Warehouse) -> DataFrame:
    """Compare the two customer loads without applying either, and log the row count per verdict."""
    feed = feeds.clean_customer_feed(feed_rows(warehouse, "customer"))
    audit = publish(
        warehouse,
        "customer_load_audit",
        customers.audit_load_parity(warehouse.read("customers"), feed),
    )
    for verdict, count in sorted(audit.groupBy("verdict").count().collect()):
        log.info("Customer load parity: %d %s", count, verdict)
    return audit
