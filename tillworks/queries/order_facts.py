"""Queries for each stage of the analytics pipeline from the order feed to the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import order_facts
from tillworks.operators.feeds import clean_order_feed, compact_content_order
from tillworks.operators.order_buckets import OrderBuckets
from tillworks.plans.bookkeeping import publish
from tillworks.queries import BUSINESS_DATE
from tillworks.session import run_in_parallel, spread, stage
from tillworks.sources.tables import read_table, read_tables
from tillworks.sources.warehouse import Warehouse


def _load_validated_lines(
    spark: SparkSession, folder: str, for_pricing: bool = False
) -> DataFrame:
    feed, customers, products = read_tables(
        spark, folder, "order_feed", "customers", "products"
    )
    lines = clean_order_feed(spread(feed, "row_id"))
    if for_pricing:
        lines = compact_content_order(lines)
    return order_facts.validate_order_lines(lines, customers, products, for_pricing)


def _stage_pricing_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Return the validated lines (staged to avoid reparsing), products and FX rates."""
    lines = _load_validated_lines(spark, folder).drop(
        "customer_no", "sku", "loaded_utc", "content_order"
    )
    return [stage(lines), *read_tables(spark, folder, "products", "fx_rates")]


def _load_merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    feed, *pricing_tables = read_tables(
        spark, folder, "order_feed", "products", "fx_rates", "promotions"
    )
    validated_lines, buckets = run_in_parallel(
        spark,
        lambda: _load_validated_lines(spark, folder, for_pricing=True),
        lambda: OrderBuckets(feed),
    )
    return order_facts.price_and_merge_lines(validated_lines, *pricing_tables, buckets)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed line's customer ID, product ID and first reject reason, if any."""
    return _load_validated_lines(spark, folder).select(
        "row_id",
        "external_order_ref",
        "customer_id",
        "product_id",
        "qty",
        "reject_reason",
    )


def accepted_orders(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return one header for each feed order with no rejected lines."""
    return order_facts.build_accepted_order_headers(
        _load_validated_lines(spark, folder), day
    )


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unit price, price source and tax rate for each line of an accepted order."""
    return order_facts.price_order_lines(*_stage_pricing_inputs(spark, folder))


def order_promotions(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Validate each accepted order's promo code and calculate its discount."""
    promotions = read_table(spark, folder, "promotions")
    return order_facts.evaluate_order_promotions(
        *_stage_pricing_inputs(spark, folder), promotions, day
    )


def order_lines_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order line fact table: one row per accepted order and product, with tax."""
    fact = order_facts.order_lines_fact(_load_merged_lines(spark, folder))
    return publish(Warehouse.scratch(spark), "order_lines_fact", fact)


def orders_fact(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Publish the order fact table: one row per accepted order, with totals and promo outcome."""
    promotions = read_table(spark, folder, "promotions")
    fact = order_facts.orders_fact(_load_merged_lines(spark, folder), promotions, day)
    return publish(Warehouse.scratch(spark), "orders_fact", fact)
