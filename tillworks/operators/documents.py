"""Generate sequential business document numbers, such as PO-2020-000123.

Each prefix has one counter, which never resets and holds the last number issued.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, lit, when, year

from tillworks.functions.geography import lookup
from tillworks.functions.money import zero_if_null
from tillworks.functions.verdicts import is_accepted
from tillworks.operators.sequencing import add_global_row_number, add_group_row_number

PREFIX_BY_ACTION = {
    "CREATE_ORDER": "ORD",
    "CREATE_PO": "PO",
    "RETURN": "RMA",
    "POST_JOURNAL": "JNL",
}


def doc_number(
    prefix: Column | str, issue_date: Column | str, counter_col: str = "counter"
) -> Column:
    """Format the prefix, issue year and counter. The counter is zero-padded but never truncated."""
    return format_string("%s-%04d-%06d", lit(prefix), year(issue_date), counter_col)


def number_accepted_requests(
    requests: DataFrame, output_col: str, offset: int
) -> DataFrame:
    """Number accepted requests from `offset` + 1 in request order; rejected ones get null."""
    numbered = add_global_row_number(
        requests, [~is_accepted(), "request_id"], output_col, offset
    )
    return numbered.withColumn(output_col, when(is_accepted(), col(output_col)))


def assign_doc_numbers(requests: DataFrame, counters: Mapping[str, int]) -> DataFrame:
    """Assign a number to each request that creates a document, continuing from `counters`."""
    documents = requests.where(col("action").isin(*PREFIX_BY_ACTION)).select(
        "request_id",
        "requested_utc",
        lookup(col("action"), PREFIX_BY_ACTION).alias("prefix"),
    )
    offset = zero_if_null(lookup(col("prefix"), counters))
    return (
        add_group_row_number(documents, ["prefix"], ["request_id"], "counter")
        .withColumn("counter", col("counter") + offset)
        .withColumn("doc_number", doc_number(col("prefix"), "requested_utc"))
        .select("request_id", "prefix", "counter", "doc_number")
    )


def get_final_counters(documents: DataFrame, prefix: Column | str) -> DataFrame:
    """Return the last counter issued per prefix, omitting prefixes with no documents."""
    numbered = documents.where(isnotnull("counter"))
    return numbered.groupBy(lit(prefix).alias("prefix")).agg(
        F.max("counter").alias("counter")
    )
