"""Shared business logic for orders, payments and stock, as expressions over standard columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tillworks.functions.money import to_money, zero_if_null
from tillworks.settings import Settings

STOCK_KEY = ["warehouse_id", "product_id"]

INBOUND_MOVEMENTS = ("RECEIPT", "RETURN", "TRANSFER_IN")
OUTBOUND_MOVEMENTS = ("SHIP", "TRANSFER_OUT")

# A customer has lapsed after more than this many days without an order.
LAPSE_DAYS = 365


def has_status(*statuses: str) -> Column:
    """Return whether the row's status is one of `statuses`."""
    return col("status").isin(*statuses)


def is_reportable() -> Column:
    """Return whether an order counts as a sale, i.e. it is confirmed and not cancelled."""
    return ~has_status("CANCELLED", "NEW")


def is_return_refund() -> Column:
    """Return whether a payment is a store credit refund for returned goods."""
    is_credit = (col("payment_method") == "STORECREDIT") & (col("amount") < 0)
    return is_credit & has_status("REFUNDED")


def order_placed_date() -> Column:
    """Return the date on which an order was placed."""
    return to_date("order_date")


def line_gross(qty_col: str = "qty") -> Column:
    """Return an order line's gross amount, before discounts and tax."""
    return to_money(col("unit_price") * col(qty_col))


def value_at_cost(qty: Column | str) -> Column:
    """Return `qty` multiplied by the row's unit cost, treating nulls as 0."""
    return to_money(zero_if_null("unit_cost") * zero_if_null(qty))


def signed_qty() -> Column:
    """Return a stock movement's quantity, signed by its type. Adjustments keep their own sign."""
    movement_type = col("movement_type")
    abs_qty = F.abs("qty")
    return (
        when(movement_type.isin(*INBOUND_MOVEMENTS), abs_qty)
        .when(movement_type.isin(*OUTBOUND_MOVEMENTS), -abs_qty)
        .otherwise(col("qty"))
    )


def qty_available() -> Column:
    """Return the unallocated stock on hand, which is negative when over-allocated."""
    return col("qty_on_hand") - col("qty_allocated")


def needs_reorder(settings: Settings) -> Column:
    """Return whether available plus on-order stock is at or below the reorder point."""
    reorder_point = coalesce("reorder_point", lit(settings.default_reorder_point))
    return qty_available() + col("qty_on_order") <= reorder_point
