"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import apply_runtime_defaults
from tillworks.sources.schemas import INPUT_TABLES


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table under `input_dir`."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_tables(spark, input_dir, name)[0]


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    apply_runtime_defaults(spark)
    return [
        spark.read.schema(INPUT_TABLES[n]).parquet(get_table_path(input_dir, n))
        for n in names
    ]
