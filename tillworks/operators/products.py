"""The product master and its category and supplier dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct

from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.masters import (
    assign_insert_ids,
    get_last_derived_id,
    extract_new_members,
)
from tillworks.operators.sequencing import highest, add_global_row_number
from tillworks.session import run_in_parallel, materialize

DEFAULT_LEAD_TIME_DAYS = 7


@dataclass(frozen=True)
class Dimension:
    """A dimension whose name and attributes are denormalized onto product rows."""

    key: str
    name: str
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        """The dimension's non-key column names."""
        return [self.name, *self.defaults]

    def members(self, *tables: DataFrame) -> DataFrame:
        """Union the tables and deduplicate by ID, taking the maximum of each attribute."""
        combined = union_all(
            *(table.select(self.key, *self.attributes) for table in tables)
        )
        aggs = [F.max(name).alias(name) for name in self.attributes]
        return combined.where(isnotnull(self.key)).groupBy(self.key).agg(*aggs)

    def extended(self, members: DataFrame, feed: DataFrame, last_id: int) -> DataFrame:
        """Append new members from the feed, assigning their IDs in name order."""
        names = feed.select(self.name).where(isnotnull(self.name)).distinct()
        new_names = names.join(members, self.name, "left_anti")
        new_members = add_global_row_number(
            new_names, [self.name], self.key, last_id
        ).withColumns(
            {
                name: lit(value)
                for name, value in {**self.defaults, "is_new": True}.items()
            }
        )
        return members.withColumn("is_new", lit(False)).unionByName(new_members)

    def resolve(self, df: DataFrame, members: DataFrame) -> DataFrame:
        """Add the member ID to `df` by name lookup, using the highest ID for duplicate names."""
        ids = members.groupBy(self.name).agg(F.max(self.key).alias(self.key))
        return join_summary(df, ids, self.name)


CATEGORY = Dimension("category_id", "category_name")
SUPPLIER = Dimension(
    "supplier_id",
    "supplier_name",
    {
        "supplier_country": None,
        "lead_time_days": DEFAULT_LEAD_TIME_DAYS,
        "supplier_active": True,
    },
)


def _derive_dimensions(products: DataFrame, feed: DataFrame) -> list[DataFrame]:
    def extend(dim: Dimension) -> DataFrame:
        return dim.extended(
            dim.members(products), feed, get_last_derived_id(products, dim.key)
        )

    return run_in_parallel(
        products.sparkSession, lambda: extend(CATEGORY), lambda: extend(SUPPLIER)
    )


def extend_categories_and_suppliers(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the union of all categories and suppliers, including new ones from a cleaned feed."""
    categories, suppliers = _derive_dimensions(products, feed)
    return union_all(
        suppliers.selectExpr(
            "'SUPPLIER' AS kind",
            "supplier_id AS member_id",
            "supplier_name AS name",
            "supplier_country AS country_code",
            "lead_time_days",
            "supplier_active AS is_active",
            "is_new",
        ),
        categories.selectExpr(
            "'CATEGORY' AS kind",
            "category_id AS member_id",
            "category_name AS name",
            "is_new",
        ),
    )


def build_product_master(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Append a product for each new SKU in a cleaned feed, leaving existing products unchanged."""
    (categories, suppliers), new_products = run_in_parallel(
        products.sparkSession,
        lambda: _derive_dimensions(products, feed),
        lambda: extract_new_members(
            products, feed.drop("row_id", "loaded_utc"), "sku", "product_id"
        ),
    )
    new_products = SUPPLIER.resolve(
        CATEGORY.resolve(new_products, categories), suppliers
    )
    return union_all(
        products.withColumn("is_new", lit(False)),
        new_products.withColumns({"status": lit("ACTIVE"), "is_new": lit(True)}),
    )


class ProductUpsertResult(NamedTuple):
    """Upserted products, new categories and suppliers, and rejected feed rows."""

    products: DataFrame
    categories: DataFrame
    suppliers: DataFrame
    rejects: DataFrame


def upsert_products(
    products: DataFrame, feed: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> ProductUpsertResult:
    """Upsert products from a cleaned feed.

    Rows are deduplicated by SKU using the maximum of each field, so row order does not matter.
    Existing products retain any values the feed omits, including status and price lists.
    `categories` and `suppliers` hold members created by earlier loads, including unreferenced ones.
    """

    def extend(dim: Dimension, existing_members: DataFrame) -> DataFrame:
        members = materialize(dim.members(products, existing_members))
        return dim.extended(members, feed, highest(members, dim.key))

    categories, suppliers, last_id = run_in_parallel(
        products.sparkSession,
        lambda: extend(CATEGORY, categories),
        lambda: extend(SUPPLIER, suppliers),
        lambda: highest(products, "product_id"),
    )
    update_columns = [
        "product_name",
        "category_id",
        "supplier_id",
        "unit_cost",
        "list_price",
    ]
    resolved = SUPPLIER.resolve(CATEGORY.resolve(feed, categories), suppliers)
    merged = (
        resolved.where(isnotnull("sku"))
        .groupBy("sku")
        .agg(*(F.max(name).alias(f"fed_{name}") for name in update_columns))
        .where(isnotnull("fed_product_name"))
        .join(products, "sku", "left")
    )
    merged = _update_dimension_attributes(
        _update_dimension_attributes(merged, CATEGORY, categories), SUPPLIER, suppliers
    )
    merged = merged.withColumns(
        {name: coalesce(f"fed_{name}", name) for name in update_columns}
        | {"status": coalesce("status", lit("ACTIVE"))}
    )
    upserted = assign_insert_ids(
        merged.select(products.columns), "product_id", "sku", last_id
    )
    rejects = feed.join(upserted, "sku", "left_anti").selectExpr(
        "row_id",
        "sku",
        "IF(sku IS NULL, 'missing sku', 'missing product name') AS reject_reason",
    )
    return ProductUpsertResult(
        upserted, categories.where("is_new"), suppliers.where("is_new"), rejects
    )


def _update_dimension_attributes(
    merged: DataFrame, dim: Dimension, members: DataFrame
) -> DataFrame:
    """Refresh the denormalized attributes of products whose dimension key changes in the feed."""
    feed_key = f"fed_{dim.key}"
    lookup = members.select(
        col(dim.key).alias(feed_key), struct(dim.attributes).alias("new")
    )
    key_changed = f"{feed_key} IS NOT NULL AND NOT {feed_key} <=> {dim.key}"
    updates = {
        name: expr(f"IF({key_changed}, new.{name}, {name})") for name in dim.attributes
    }
    return merged.join(lookup, feed_key, "left").withColumns(updates).drop("new")
