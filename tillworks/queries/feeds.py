"""Queries for cleaned feeds, settings, the date dimension and document numbers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import config, feeds, line_specs
from tillworks.plans import loading
from tillworks.sources.tables import read_table
from tillworks.sources.warehouse import Warehouse


def read_raw_feed(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    """Read one staged feed with its fields as raw strings."""
    return feeds.read_staged_feed(read_table(spark, folder, "staged_rows"), feed_name)


def _sequence_and_clean(
    raw_feed: DataFrame, feed_name: str, clean_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return clean_fn(
        feeds.add_line_sequence(raw_feed.drop("loaded_utc"), feed_name)
    ).drop("content_order")


def clean_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and cast all order feed lines, and number them deterministically."""
    return _sequence_and_clean(
        read_table(spark, folder, "order_feed"), "order", feeds.clean_order_feed
    )


def clean_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trim all customer feed rows, and number them by customer number and email."""
    return _sequence_and_clean(
        read_raw_feed(spark, folder, "customer"), "customer", feeds.clean_customer_feed
    )


def clean_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and cast all product feed rows, and number them by SKU and name."""
    return _sequence_and_clean(
        read_raw_feed(spark, folder, "product"), "product", feeds.clean_product_feed
    )


def clean_fx_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and cast all FX rate feed rows, and number them by currency pair and date."""
    return _sequence_and_clean(
        read_raw_feed(spark, folder, "fx"), "fx", feeds.clean_fx_feed
    )


def explode_line_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each request's line spec into one typed row per item."""
    return line_specs.explode_line_specs(read_table(spark, folder, "work_requests"))


def config_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settings feed as one typed row, with defaults for missing settings."""
    return config.resolve_config(read_raw_feed(spark, folder, "setting"))


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension with fiscal years and periods, to two years past the latest order."""
    return loading.build_calendar(Warehouse.scratch(spark, folder))


def assign_doc_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential numbers to requested orders, purchase orders, returns and journals."""
    return loading.assign_doc_numbers(Warehouse.scratch(spark, folder))
