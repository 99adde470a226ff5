"""Unit price resolution for order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tillworks.functions.geography import BASE_CURRENCY
from tillworks.functions.money import MONEY_TYPE, multiply_by_rate
from tillworks.functions.verdicts import first_reason
from tillworks.operators.fx import RateLookup


def lookup_list_price(prices: Column, currency: Column, as_of: Column) -> Column:
    """Return the price from the latest active list in effect on `as_of`, using the lowest on ties."""

    def sort_key(entry: Column) -> Column:
        in_effect = (entry["effective_from"] <= as_of) & (
            coalesce(entry["effective_to"], as_of) >= as_of
        )
        has_active_price = entry["is_active"] & entry["unit_price"].isNotNull()
        age_days = datediff(as_of, entry["effective_from"])
        is_applicable = (
            (entry["currency_code"] == currency) & has_active_price & in_effect
        )
        return when(
            is_applicable,
            struct(age_days.alias("age"), entry["unit_price"].alias("price")),
        )

    return array_min(transform(prices, sort_key))["price"]


def resolve_prices(
    lines: DataFrame,
    rate_lookup: RateLookup,
    feed_price_col: str = "unit_price",
    lenient: bool = False,
) -> DataFrame:
    """Set `unit_price` and `price_source` on lines already joined to product pricing.

    Precedence is `feed_price_col` (FEED), the price list entry for `currency_code` and `order_date`
    (LISTED), the product's `list_price` converted from USD (CONVERTED), then null (NONE).
    A converted price that overflows fails the job, or becomes null if `lenient` is set.
    """
    # Most lines have a feed price, so null out their large price list arrays early.
    enriched = lines.withColumn("prices", when(isnull(feed_price_col), col("prices")))
    enriched = rate_lookup.attach(
        enriched, "order_date", lit(BASE_CURRENCY), "currency_code"
    ).withColumn(
        "listed",
        lookup_list_price(col("prices"), col("currency_code"), col("order_date")),
    )
    price_source = first_reason(
        (isnotnull(feed_price_col), "FEED"),
        (isnotnull("listed"), "LISTED"),
        (isnotnull("list_price"), "CONVERTED"),
    )
    unrounded = multiply_by_rate(col("list_price"), col("fx.rate"))
    converted_price = (
        unrounded.try_cast(MONEY_TYPE) if lenient else unrounded.cast(MONEY_TYPE)
    )
    priced_lines = enriched.withColumns(
        {
            "unit_price": coalesce(feed_price_col, "listed", converted_price),
            "price_source": price_source.otherwise("NONE"),
        }
    )
    return priced_lines.drop("prices", "listed", "list_price", "fx")
