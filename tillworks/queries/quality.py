"""Data quality tests for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import quality
from tillworks.plans import data_tests
from tillworks.sources.tables import read_tables
from tillworks.sources.warehouse import Warehouse


def _get_test_failures(
    spark: SparkSession, folder: str, tests: Sequence[quality.DataTest]
) -> DataFrame:
    return quality.union_failures(
        tests, data_tests.make_table_reader(Warehouse.scratch(spark, folder))
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows with a null in a required column."""
    return _get_test_failures(spark, folder, data_tests.NOT_NULL_TESTS)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate key values."""
    return _get_test_failures(spark, folder, data_tests.UNIQUE_KEY_TESTS)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign key values and the row count for each."""
    return _get_test_failures(spark, folder, data_tests.RELATIONSHIP_TESTS)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows whose status, method or type is not an accepted value."""
    return _get_test_failures(spark, folder, data_tests.ACCEPTED_VALUE_TESTS)


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose stored subtotal or tax does not match the sum of their lines."""
    orders, lines = read_tables(spark, folder, "order_headers", "order_lines")
    return quality.find_mismatched_order_totals(orders, lines)


def journal_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare debits and credits of the submitted journal entries by date and source."""
    return data_tests.check_journal_balance(Warehouse.scratch(spark, folder))


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all data quality tests and return the failure count for each rule."""
    return data_tests.run_data_tests(Warehouse.scratch(spark, folder)).rules
