"""Validate the keys of entity tables and denormalise them into the nested master tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    unix_date,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillworks.functions.money import zero_if_null
from tillworks.functions.verdicts import first_reason, is_missing
from tillworks.operators.joins import join_summary
from tillworks.sources.schemas import ADDRESS_SCHEMA, LOYALTY_SCHEMA, PRICE_SCHEMA

_CONTROL_TOTAL_TYPE = "decimal(30,8)"


def _names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def validate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a `reject_reason` to every row whose key is fully or partly missing, or is duplicated."""
    duplicate_keys = (
        df.groupBy(key_cols).agg(count("*").alias("_holders")).where("_holders > 1")
    )
    reason = first_reason(
        (is_missing(*key_cols), "Missing key"), (isnotnull("_holders"), "Repeated key")
    )
    return join_summary(df, duplicate_keys, key_cols).select(
        *df.columns, reason.alias("reject_reason")
    )


def assemble_customers(
    customers: DataFrame, addresses: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Join each customer to their addresses and to their loyalty account with the lowest id."""
    address_array = sort_array(collect_list(struct(_names(ADDRESS_SCHEMA)))).alias(
        "addresses"
    )
    nested_addresses = (
        addresses.dropna(subset="customer_id").groupBy("customer_id").agg(address_array)
    )
    loyalty = accounts.groupBy("customer_id").agg(
        F.min(struct(_names(LOYALTY_SCHEMA))).alias("loyalty")
    )
    return customers.join(nested_addresses, "customer_id", "left").join(
        loyalty, "customer_id", "left"
    )


def rename_supplier_columns(suppliers: DataFrame) -> DataFrame:
    """Rename supplier columns to match the product schema."""
    column_mapping = {
        "country_code": "supplier_country",
        "is_active": "supplier_active",
    }
    return suppliers.withColumnsRenamed(column_mapping)


def assemble_products(
    products: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    price_lists: DataFrame,
    price_list_items: DataFrame,
) -> DataFrame:
    """Join each product to its category, its supplier and its prices from known price lists."""
    prices = (
        price_list_items.join(price_lists, "price_list_id")
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct(_names(PRICE_SCHEMA)))).alias("prices"))
    )
    return (
        products.join(categories, "category_id", "left")
        .join(rename_supplier_columns(suppliers), "supplier_id", "left")
        .join(prices, "product_id", "left")
    )


def assemble_stock(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add a `warehouse_active` flag to each stock row; null if the warehouse is unknown."""
    warehouse_status = warehouses.selectExpr(
        "warehouse_id", "is_active AS warehouse_active"
    )
    return stock.join(warehouse_status, "warehouse_id", "left")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute `row_count`, `value_count` and `control_total` for each column and nested field.

    The total sums strings by length, booleans as 1 or 0, and dates as days since the Unix epoch.
    """

    def build_aggs(
        name: str, data_type: DataType, in_array: bool = False
    ) -> list[Column]:
        if isinstance(data_type, ArrayType):
            return build_aggs(name, data_type.elementType, in_array=True)
        if isinstance(data_type, StructType):
            return [
                t
                for f in data_type
                for t in build_aggs(f"{name}.{f.name}", f.dataType, in_array)
            ]
        value_count = isnotnull(name).cast("int")
        amount = _to_control_value(col(name), data_type)
        if in_array:
            value_count = array_size(array_compact(name))
            amount = aggregate(
                array_compact(name),
                lit(0).cast(_CONTROL_TOTAL_TYPE),
                lambda acc, x: (acc + _to_control_value(x, data_type)).cast(
                    _CONTROL_TOTAL_TYPE
                ),
            )
        return [
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                zero_if_null(F.sum(value_count)).alias("value_count"),
                zero_if_null(F.sum(amount))
                .cast("decimal(38,8)")
                .alias("control_total"),
            )
        ]

    totals = array(
        *(t for field in df.schema for t in build_aggs(field.name, field.dataType))
    )
    return df.agg(totals.alias("totals")).select(inline("totals"))


def _to_control_value(value: Column, data_type: DataType) -> Column:
    to_numeric = {"string": length, "date": unix_date}.get(
        data_type.simpleString(), lit
    )
    return to_numeric(value).cast(_CONTROL_TOTAL_TYPE)
