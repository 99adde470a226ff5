"""Load and maintain the customer master.

The operational load upserts: it updates existing customers and normalizes their details. The
analytical load is insert-only, so that history is reported as it was stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from tillworks.functions.geography import (
    country_by_name,
    home_currency,
    normalize_country,
    region_of,
)
from tillworks.functions.verdicts import first_reason
from tillworks.operators.joins import union_all
from tillworks.operators.masters import assign_insert_ids, extract_new_members
from tillworks.settings import DEFAULT_SETTINGS, Settings

DETAIL_COLUMNS = ["first_name", "last_name", "email", "phone", "country_code"]
PROFILE_COLUMNS = ["customer_no", "customer_id", *DETAIL_COLUMNS, "status"]

CUSTOMER_NO_PREFIX = "CUST-"


def latest_modified_utc(*timestamp_cols: str) -> Column:
    """Return a customer's `modified_utc` after changes at the given times. It never decreases."""
    return greatest("created_utc", "modified_utc", *timestamp_cols)


def normalize_feed_details(
    feed: DataFrame, prefix: str = CUSTOMER_NO_PREFIX
) -> DataFrame:
    """Normalize a cleaned customer feed to the schema that `get_latest_details` aggregates.

    Each detail column is paired with its source row id, which is null if the value is null. A
    missing customer number is generated from `prefix` and the row id.
    """
    normalized = feed.withColumns(
        {
            "customer_no": coalesce("customer_no", concat(lit(prefix), "row_id")),
            "email": lower("email"),
            "country_code": normalize_country(col("country")),
        }
    )
    return normalized.selectExpr(
        "customer_no",
        *DETAIL_COLUMNS,
        *(
            f"IF({name} IS NULL, NULL, row_id) AS {name}_row_id"
            for name in DETAIL_COLUMNS
        ),
        "row_id AS first_row_id",
        "row_id AS last_row_id",
        "loaded_utc AS first_loaded_utc",
        "loaded_utc AS last_loaded_utc",
        "1L AS feed_rows",
    )


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest non-null value of each detail column per customer number, by row id.

    The result can be re-aggregated with additional rows in any order with the same outcome.
    """
    return details.groupBy("customer_no").agg(
        *(max_by(name, f"{name}_row_id").alias(name) for name in DETAIL_COLUMNS),
        *(F.max(f"{name}_row_id").alias(f"{name}_row_id") for name in DETAIL_COLUMNS),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        F.min("first_loaded_utc").alias("first_loaded_utc"),
        F.max("last_loaded_utc").alias("last_loaded_utc"),
        F.sum("feed_rows").alias("feed_rows"),
    )


def _apply_details(
    customers: DataFrame, latest_details: DataFrame, how: str
) -> DataFrame:
    details = struct(*DETAIL_COLUMNS, "first_loaded_utc", "last_loaded_utc")
    updates = latest_details.select("customer_no", details.alias("fed"), "first_row_id")
    merged = updates.join(customers, "customer_no", how).withColumns(
        {
            **{name: coalesce(f"fed.{name}", name) for name in DETAIL_COLUMNS},
            "status": coalesce("status", lit("ACTIVE")),
            "created_utc": coalesce("created_utc", "fed.first_loaded_utc"),
            "modified_utc": latest_modified_utc("fed.last_loaded_utc"),
        }
    )
    return merged.drop("fed")


def upsert_customers(
    customers: DataFrame, latest_details: DataFrame, last_id: int
) -> DataFrame:
    """Return the customers updated or inserted by `latest_details`, each with its `load_action`.

    Existing customers keep their id, status, addresses, loyalty account and merge link. New
    customers get sequential ids after `last_id`, in order of first appearance.
    """
    merged = _apply_details(customers, latest_details, "left")
    return assign_insert_ids(merged, "customer_id", "first_row_id", last_id).drop(
        "first_row_id"
    )


def build_customer_master(
    customers: DataFrame, feed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return existing customers unchanged, plus a row per new customer number in a cleaned feed."""
    country = country_by_name(col("country"), settings.countries)
    new_customers = extract_new_members(
        customers, feed, "customer_no", "customer_id"
    ).withColumns({"country_code": country, "status": lit("ACTIVE")})
    return union_all(
        customers.select(*PROFILE_COLUMNS, lit(False).alias("is_new")),
        new_customers.select(*PROFILE_COLUMNS, lit(True).alias("is_new")),
    )


def get_order_defaults(master: DataFrame, settings: Settings) -> DataFrame:
    """Return each customer's region and default order currency and warehouse."""
    country = col("country_code")
    return master.select(
        *("customer_id", "is_new", "country_code"),
        region_of(country, settings.countries).alias("region"),
        home_currency(country, settings.countries).alias("currency_code"),
        lit(settings.default_warehouse_id).cast("bigint").alias("warehouse_id"),
    )


def audit_load_parity(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the upsert load (old) with the insert-only load (new) per customer number."""
    compare_cols = [*DETAIL_COLUMNS, "status"]
    upserted = _apply_details(
        customers, get_latest_details(normalize_feed_details(feed)), "full"
    )
    old = upserted.select("customer_no", struct(*compare_cols).alias("old"))
    new = build_customer_master(customers, feed).select(
        "customer_no", struct(*compare_cols).alias("new")
    )
    parity_status = first_reason(
        (isnull("new"), "ONLY_OLD"),
        (isnull("old"), "ONLY_NEW"),
        (col("old") == col("new"), "IDENTICAL"),
    ).otherwise("DIFFERENT")
    diff_cols = [
        expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')") for name in compare_cols
    ]
    return old.join(new, "customer_no", "full").select(
        "customer_no",
        parity_status.alias("verdict"),
        when(parity_status == "DIFFERENT", concat_ws(",", *diff_cols)).alias(
            "differing_columns"
        ),
    )
