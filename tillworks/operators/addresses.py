"""Customer addresses normalised to one row each, so no single row has to hold a customer's list.

Input tables nest addresses under the customer. An address row is keyed by its original customer and
list position, which a customer merge does not change. The addresses merged into a surviving
customer therefore stay distributed across the partitions of their original customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, posexplode, when

from tillworks.functions.verdicts import is_true

ADDRESS_KEY = ("first_customer_id", "list_position")


def explode_addresses(customers: DataFrame) -> DataFrame:
    """Explode each customer's `addresses` array into one row per element, including nulls."""
    exploded = customers.select("customer_id", posexplode("addresses"))
    return exploded.selectExpr(
        "customer_id AS first_customer_id",
        "pos AS list_position",
        "customer_id",
        "col.*",
    )


def select_default_ship_addresses(addresses: DataFrame) -> DataFrame:
    """Select each customer's shipping `default_address_id`, preferring defaults, then lowest id."""
    ship_addresses = addresses.where("address_type = 'SHIP' AND address_id IS NOT NULL")
    min_default_id = F.min(when(is_true("is_default"), col("address_id")))
    return ship_addresses.groupBy("customer_id").agg(
        coalesce(min_default_id, F.min("address_id")).alias("default_address_id")
    )


def count_addresses(addresses: DataFrame) -> DataFrame:
    """Count the total and default addresses per customer."""
    return addresses.groupBy("customer_id").agg(
        count("*").alias("address_count"),
        count_if("is_default").alias("default_address_count"),
    )
