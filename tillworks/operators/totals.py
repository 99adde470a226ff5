"""Order calculations: line tax and header totals under the current and legacy methods.

Under the current method, the subtotal is gross and the header discount is deducted after tax. The
legacy method, used for orders before the cutover, apportions the header discount across the lines
first, so the discount reduces the tax and the subtotal is net.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnotnull, lit, struct, when

from tillworks.functions.dates import moment
from tillworks.functions.money import divide, to_money, zero_if_null
from tillworks.functions.retail import line_gross
from tillworks.functions.verdicts import is_true
from tillworks.operators.joins import join_summary

METHOD_CUTOVER_DATE = date(2020, 1, 1)

HEADER_TOTAL_COLUMNS = ["subtotal", "tax_total", "grand_total"]


class TotalsResult(NamedTuple):
    """Order headers and lines with recalculated amounts.

    Each header also has `was`, a struct of its previous totals, and a `lines_changed` count.
    """

    orders: DataFrame
    lines: DataFrame


def totals_changed() -> Column:
    """Return whether the recalculated header totals differ from the stored totals."""
    return struct(HEADER_TOTAL_COLUMNS) != col("was")


def line_amounts(qty_col: str = "qty") -> dict[str, Column]:
    """Compute a line's tax and total from its price, quantity, discount and tax rate."""
    net = line_gross(qty_col) - col("line_discount")
    tax = net * col("tax_rate")
    return {"line_tax": to_money(tax), "line_total": to_money(net + tax)}


def discount_share(order_gross: Column) -> Column:
    """Return a line's share of the header discount, prorated by its share of `order_gross`.

    The result is null if the discount is nonzero and `order_gross` is 0.
    """
    discount = col("discount_total")
    return to_money(
        when(discount == 0, 0).otherwise(divide(discount * line_gross(), order_gross))
    )


def order_gross(lines: DataFrame) -> DataFrame:
    """Sum each order's line amounts before discounts and tax."""
    return lines.groupBy("order_id").agg(
        to_money(F.sum(line_gross())).alias("order_gross")
    )


def line_sums() -> list[Column]:
    """Return the aggregate expressions over order lines that `header_totals` requires."""
    return [
        F.sum(line_gross()).alias("lines_gross"),
        F.sum("line_discount").alias("lines_discount"),
        F.sum(line_amounts()["line_tax"]).alias("lines_tax"),
    ]


def header_totals(is_apportioned: Column) -> dict[str, Column]:
    """Compute an order's totals from its `line_sums`, header discount and shipping."""
    gross = zero_if_null("lines_gross")
    tax = zero_if_null("lines_tax")
    net = gross - zero_if_null("lines_discount")
    discounted_subtotal = when(is_apportioned, net).otherwise(
        net - col("discount_total")
    )
    return {
        "subtotal": to_money(when(is_apportioned, net).otherwise(gross)),
        "tax_total": to_money(tax),
        "grand_total": to_money(discounted_subtotal + tax + col("shipping_total")),
    }


def _compute_totals(
    orders: DataFrame, lines: DataFrame, is_apportioned: Column
) -> TotalsResult:
    amounts = line_amounts()
    is_stale = array(*amounts.values()) != array(*amounts)
    line_aggregates = lines.groupBy("order_id").agg(
        *line_sums(), count_if(is_stale).alias("lines_changed")
    )
    audit_cols = {
        "lines_changed": zero_if_null("lines_changed"),
        "was": struct(HEADER_TOTAL_COLUMNS),
    }
    updated_orders = orders.join(line_aggregates, "order_id", "left").withColumns(
        header_totals(is_apportioned) | audit_cols
    )
    return TotalsResult(
        updated_orders.select(*orders.columns, *audit_cols), lines.withColumns(amounts)
    )


def recalc_totals(orders: DataFrame, lines: DataFrame) -> TotalsResult:
    """Recalculate order totals using the current method.

    Orders whose discount is already apportioned to their lines keep the legacy method, to avoid
    deducting the discount twice.
    """
    return _compute_totals(orders, lines, is_true("discount_apportioned"))


def apportion_totals(
    orders: DataFrame, lines: DataFrame, use_legacy: Column
) -> TotalsResult:
    """Recalculate totals with the legacy method where `use_legacy` is true, else as `recalc_totals`.

    Each line gets its `discount_share`; rounding remainders are not redistributed. The header is
    flagged `discount_apportioned` so that a rerun does not apportion the discount again.
    """
    already_apportioned = is_true("discount_apportioned")
    should_apportion = use_legacy & ~already_apportioned & (col("discount_total") != 0)
    discounts = orders.where(should_apportion).select("order_id", "discount_total")
    proration_basis = order_gross(lines).join(discounts, "order_id")
    divisor = when(col("order_gross") == 0, 1).otherwise(col("order_gross"))
    discounted_lines = (
        join_summary(lines, proration_basis, "order_id")
        .withColumn("discount_share", discount_share(divisor))
        .withColumn(
            "line_discount",
            to_money(col("line_discount") + zero_if_null("discount_share")),
        )
        .drop("order_gross", "discount_total")
    )
    flagged_orders = orders.withColumn(
        "discount_apportioned", already_apportioned | should_apportion
    )
    return _compute_totals(
        flagged_orders, discounted_lines, use_legacy | col("discount_apportioned")
    )


def apportion_header_discounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of discounted orders under the legacy method, with the order grand total."""
    totals = apportion_totals(orders.where("discount_total <> 0"), lines, lit(True))
    grand_totals = totals.orders.selectExpr(
        "order_id", "grand_total AS order_grand_total"
    )
    apportioned_lines = totals.lines.where(isnotnull("discount_share"))
    return join_summary(apportioned_lines, grand_totals, "order_id", "inner").select(
        "order_line_id",
        "order_id",
        "discount_share",
        "line_discount",
        "line_tax",
        "line_total",
        "order_grand_total",
    )


def reprocess_orders(
    orders: DataFrame,
    lines: DataFrame,
    cutover_date: date = METHOD_CUTOVER_DATE,
    spread_discounts: bool = True,
) -> TotalsResult:
    """Recalculate each order's totals using the `method` in effect when it was created.

    If `spread_discounts` is false, the legacy method leaves line discounts unchanged and ignores
    the header discount.
    """
    is_legacy = col("created_utc") < moment(cutover_date)
    orders = orders.withColumn(
        "method", when(is_legacy, "APPORTIONED").otherwise("CURRENT")
    )
    if spread_discounts:
        return apportion_totals(orders, lines, is_legacy)
    return _compute_totals(orders, lines, is_legacy | is_true("discount_apportioned"))
