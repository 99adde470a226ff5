"""Corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import apply_runtime_defaults
from tillworks.sources.schemas import conform_to_schema
from tillworks.sources.tables import get_table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with exactly its declared schema, filling missing columns with null."""
    return conform_to_schema(
        apply_runtime_defaults(spark).read.parquet(get_table_path(folder, name)),
        CORPUS_TABLES[name],
    )
