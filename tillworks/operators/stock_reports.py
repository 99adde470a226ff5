"""Inventory reports: valuation, low stock and movement history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    max_by,
    struct,
    to_date,
)

from tillworks.functions.money import divide, to_money, zero_if_null
from tillworks.functions.retail import (
    STOCK_KEY,
    value_at_cost,
    has_status,
    needs_reorder,
    qty_available,
    signed_qty,
)
from tillworks.settings import DEFAULT_SETTINGS, Settings

OPEN_PO_STATUSES = ("DRAFT", "SENT", "PARTIAL")


def _filter_by_warehouse(df: DataFrame, warehouse_id: int | None) -> DataFrame:
    return df if warehouse_id is None else df.where(col("warehouse_id") == warehouse_id)


def inventory_snapshot(
    stock: DataFrame,
    products: DataFrame,
    snapshot_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return current stock with its value at cost and a reorder flag, dated `snapshot_date`."""
    return stock.join(products, "product_id").select(
        lit(snapshot_date).alias("snapshot_date"),
        *STOCK_KEY,
        "qty_on_hand",
        "qty_allocated",
        qty_available().alias("qty_available"),
        value_at_cost("qty_on_hand").alias("stock_value"),
        needs_reorder(settings).cast("int").alias("below_reorder"),
    )


def _build_low_stock_worklist(
    low_stock: DataFrame, products: DataFrame, warehouse_id: int | None
) -> DataFrame:
    return (
        _filter_by_warehouse(low_stock, warehouse_id)
        .join(products, "product_id")
        .select(
            *STOCK_KEY,
            "sku",
            "product_name",
            "supplier_name",
            "qty_available",
            "on_order",
        )
        .orderBy("qty_available", *STOCK_KEY)
    )


def low_stock_report(
    stock: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Return stock at or below its reorder point, lowest availability first."""
    low_stock = stock.where(needs_reorder(settings)).withColumns(
        {"qty_available": qty_available(), "on_order": col("qty_on_order")}
    )
    return _build_low_stock_worklist(low_stock, products, warehouse_id)


def low_stock_with_open_pos(
    snapshot: DataFrame,
    products: DataFrame,
    purchase_orders: DataFrame,
    purchase_lines: DataFrame,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Return a daily snapshot's low-stock rows with quantities due on open purchase orders."""
    open_orders = purchase_orders.where(has_status(*OPEN_PO_STATUSES))
    inbound_stock = (
        purchase_lines.join(open_orders, "purchase_order_id")
        .groupBy(STOCK_KEY)
        .agg(expr("sum(qty_ordered - qty_received) AS on_order"))
    )
    low_stock = snapshot.where("below_reorder = 1").join(
        inbound_stock, STOCK_KEY, "left"
    )
    return _build_low_stock_worklist(
        low_stock.fillna({"on_order": 0}), products, warehouse_id
    )


def reorder_recommendations(
    stock: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Recommend a reorder for each low-stock row whose product is active and has a supplier."""
    orderable_products = products.where(has_status("ACTIVE") & isnotnull("supplier_id"))
    reorder_qty = coalesce("reorder_qty", lit(settings.default_reorder_qty)).cast(
        "bigint"
    )
    low_stock = _filter_by_warehouse(stock, warehouse_id).where(needs_reorder(settings))
    return low_stock.join(orderable_products, "product_id").select(
        "warehouse_id",
        "supplier_id",
        "product_id",
        reorder_qty.alias("recommended_order_qty"),
        "unit_cost",
        value_at_cost(reorder_qty).alias("estimated_cost"),
    )


def stock_balance_history(movements: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Return the closing balance per warehouse and product for each day with movements.

    `days_held` is the number of days until the next movement.
    """
    qty_delta = signed_qty()
    daily_totals = movements.groupBy(
        *STOCK_KEY, to_date("created_utc").alias("balance_date")
    ).agg(
        F.sum(greatest(qty_delta, lit(0))).alias("qty_in"),
        F.sum(greatest(-qty_delta, lit(0))).alias("qty_out"),
    )
    # Each window partition has at most one row per day, regardless of movement volume.
    history_window = Window.partitionBy(STOCK_KEY).orderBy("balance_date")
    running_net_qty = F.sum(col("qty_in") - col("qty_out")).over(history_window)
    return daily_totals.join(
        opening_stock.select(*STOCK_KEY, "qty_on_hand"), STOCK_KEY, "left"
    ).select(
        *daily_totals.columns,
        (zero_if_null("qty_on_hand") + running_net_qty).alias("closing_qty"),
        datediff(lead("balance_date").over(history_window), "balance_date").alias(
            "days_held"
        ),
    )


def receipt_cost_valuation(
    movements: DataFrame, stock: DataFrame, products: DataFrame
) -> DataFrame:
    """Value each received product's stock at its latest and weighted average receipt costs."""
    received_qty = F.abs("qty")
    receipt_costs = (
        movements.where(
            "movement_type = 'RECEIPT' AND qty <> 0 AND unit_cost IS NOT NULL"
        )
        .groupBy("product_id")
        .agg(
            F.sum(received_qty).alias("units_received"),
            max_by("unit_cost", struct("created_utc", "movement_id")).alias(
                "last_cost"
            ),
            to_money(
                divide(F.sum(col("unit_cost") * received_qty), F.sum(received_qty))
            ).alias("average_cost"),
        )
    )
    stock_by_product = stock.groupBy("product_id").agg(
        F.sum("qty_on_hand").alias("qty_on_hand")
    )
    on_hand = zero_if_null("qty_on_hand")
    return (
        receipt_costs.join(products, "product_id", "left_semi")
        .join(stock_by_product, "product_id", "left")
        .select(
            *receipt_costs.columns,
            on_hand.alias("qty_on_hand"),
            to_money(on_hand * col("last_cost")).alias("value_at_last"),
            to_money(on_hand * col("average_cost")).alias("value_at_average"),
        )
    )
