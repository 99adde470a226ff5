"""Stock levels and the movements, reservations, transfers and counts that change them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    every,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from tillworks.functions.money import zero_if_null, total
from tillworks.functions.retail import (
    STOCK_KEY,
    value_at_cost,
    has_status,
    qty_available,
    signed_qty,
)
from tillworks.functions.verdicts import first_reason, is_accepted, is_missing, outcome
from tillworks.operators.folding import CHUNK_ROWS, allocate_sequentially
from tillworks.operators.joins import join_summary, get_rows_to_insert, union_all
from tillworks.operators.sequencing import (
    add_global_row_number,
    add_preceding_sums,
    add_preceding_value,
)
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

QUANTITY_COLUMNS = ["qty_on_hand", "qty_allocated", "qty_on_order"]

INSUFFICIENT_STOCK_REASON = "Insufficient available stock at source"

_FIFO_ORDER = ["order_date", "order_id", "order_line_id"]


def get_or_create_stock_rows(stock_keys: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join distinct (warehouse, product) keys to stock, defaulting missing quantities to 0.

    Unmatched keys are flagged `is_new` and are active unless the warehouse is known to be closed.
    """
    warehouse_status = stock.groupBy("warehouse_id").agg(
        F.max("warehouse_active").alias("site_active")
    )
    joined = join_summary(
        stock_keys.join(stock, STOCK_KEY, "left"), warehouse_status, "warehouse_id"
    )
    return joined.withColumns(
        {
            "is_new": isnull("qty_on_hand"),
            "warehouse_active": coalesce("warehouse_active", "site_active", lit(True)),
            **{name: zero_if_null(name) for name in QUANTITY_COLUMNS},
        }
    ).drop("site_active")


def with_costs(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Fill in each movement's `unit_cost` from the product cost where it is missing."""
    product_costs = products.selectExpr("product_id", "unit_cost AS product_cost")
    movement_cost_cols = ["unit_cost"] if "unit_cost" in movements.columns else []
    joined = movements.join(product_costs, "product_id", "left")
    return joined.withColumn(
        "unit_cost", coalesce(*movement_cost_cols, "product_cost")
    ).drop("product_cost")


def build_movements(
    requests: DataFrame,
    movement_type: Column | str,
    qty_col: str,
    ref_type: str,
    ref_id_col: str | None = None,
    sequence_col: str | None = None,
) -> DataFrame:
    """Build signed ledger rows from accepted requests, keeping `unit_cost` if present.

    `sequence_col` orders the movements within a request. By default, outbound movements sort first.
    """
    movements = requests.select(
        "request_id",
        *STOCK_KEY,
        lit(movement_type).alias("movement_type"),
        col(qty_col).alias("qty"),
        lit(ref_type).alias("ref_type"),
        (col(ref_id_col) if ref_id_col else lit(None).cast("bigint")).alias("ref_id"),
        col("requested_utc").alias("created_utc"),
        col(sequence_col or qty_col).cast("bigint").alias("turn"),
        *({"unit_cost"} & set(requests.columns)),
    )
    return movements.withColumn("qty", signed_qty())


def assign_ledger_ids(movements: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential `ledger_id`s after `last_id`, in posting order.

    Movements generated by requests sort by request and `turn`. Submitted movements sort by
    timestamp and then `submitted_id`, immediately before the request in `ahead_of`, if any.
    """
    order_by = []
    if "request_id" in movements.columns:
        request_position = coalesce(
            *(c for c in ("request_id", "ahead_of") if c in movements.columns)
        )
        order_by += [request_position, asc_nulls_first("turn")]
    if "submitted_id" in movements.columns:
        order_by += ["created_utc", "submitted_id"]
    return add_global_row_number(movements, order_by, "ledger_id", last_id)


def with_running_stock(ledger: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """Add `on_hand_after`, the opening stock plus the running total through each movement."""
    with_prior_qty = add_preceding_sums(
        ledger, STOCK_KEY, ["ledger_id"], earlier=col("qty")
    )
    on_hand_after = zero_if_null("qty_on_hand") + col("earlier") + col("qty")
    # Hint a shuffle hash join: stock levels compress so well that Spark would broadcast millions of rows.
    return with_prior_qty.join(
        opening_stock.hint("shuffle_hash"), STOCK_KEY, "left"
    ).select(*ledger.columns, on_hand_after.alias("on_hand_after"))


def to_ledger_rows(submitted_movements: DataFrame) -> DataFrame:
    """Normalize quantity signs and rename the source `movement_id` to `submitted_id`."""
    signed_movements = submitted_movements.withColumn("qty", signed_qty())
    return signed_movements.withColumnRenamed("movement_id", "submitted_id")


def apply_movements(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply signed movements and return the updated or new stock rows with their `net_qty`."""
    net_movements = movements.groupBy(STOCK_KEY).agg(F.sum("qty").alias("net_qty"))
    on_hand = col("qty_on_hand") + col("net_qty")
    return get_or_create_stock_rows(net_movements, stock).withColumn(
        "qty_on_hand", on_hand
    )


def summarize_movements(opening_stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute movement totals and closing stock per warehouse and product."""
    movement_totals = ledger.groupBy(STOCK_KEY).agg(
        count("*").alias("movement_count"),
        F.sum("qty").alias("net_qty"),
        total(value_at_cost("qty")).alias("net_value"),
    )
    return opening_stock.join(movement_totals, STOCK_KEY, "full").select(
        *STOCK_KEY,
        isnull("qty_on_hand").alias("is_new"),
        *(
            zero_if_null(name).alias(name)
            for name in ("movement_count", "net_qty", "net_value")
        ),
        (zero_if_null("qty_on_hand") + zero_if_null("net_qty")).alias("qty_on_hand"),
    )


def allocate_supply(
    demand: DataFrame, stock: DataFrame, supply: Column, order_by: Sequence[str]
) -> DataFrame:
    """Allocate each stock row's `supply` to demand rows, prioritized by `order_by`.

    Adds `served` (the allocated quantity, possibly less than `qty`) and `left` (the remaining
    supply). Because partial fills are allowed, each allocation depends only on cumulative prior
    demand, so a running total computes them all without iteration.
    """
    requested_qty = greatest("qty", lit(0))
    with_prior_demand = add_preceding_sums(
        demand, STOCK_KEY, order_by, ahead=requested_qty
    )
    with_supply = with_prior_demand.join(
        stock.select(*STOCK_KEY, supply.alias("supply")), STOCK_KEY, "left"
    )
    available_supply = greatest(zero_if_null("supply") - col("ahead"), lit(0))
    allocated_qty = least(requested_qty, available_supply)
    allocations = with_supply.withColumns(
        {"served": allocated_qty, "left": available_supply - allocated_qty}
    )
    return allocations.drop("ahead", "supply")


def reserve_available_stock(
    demand: DataFrame, stock: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Allocate available stock to demand rows; see `allocate_supply`."""
    return allocate_supply(demand, stock, qty_available(), order_by)


def adjust_allocations(
    stock: DataFrame, adjustments: DataFrame, qty_delta: Column | str
) -> DataFrame:
    """Add the net `qty_delta` to `qty_allocated` and return only the changed stock rows."""
    net_changes = (
        adjustments.groupBy(STOCK_KEY)
        .agg(F.sum(qty_delta).alias("change"))
        .where("change <> 0")
    )
    allocated_qty = col("qty_allocated") + col("change")
    return (
        stock.join(net_changes, STOCK_KEY)
        .withColumn("qty_allocated", allocated_qty)
        .drop("change")
    )


def compute_reserved_stock(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the stock rows affected by `reserve_available_stock`, with updated allocations.

    The totals do not depend on allocation order.
    """
    total_demand = (
        demand.where("qty > 0").groupBy(STOCK_KEY).agg(F.sum("qty").alias("wanted"))
    )
    allocated_qty = col("qty_allocated") + least("wanted", qty_available())
    affected_stock = stock.where(qty_available() > 0).join(total_demand, STOCK_KEY)
    return affected_stock.withColumn("qty_allocated", allocated_qty).drop("wanted")


def get_new_order_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line-level demand for NEW orders that are assigned to a warehouse."""
    new_orders = orders.where(has_status("NEW") & isnotnull("warehouse_id"))
    return lines.join(new_orders, "order_id").select(*STOCK_KEY, *_FIFO_ORDER, "qty")


def allocate_stock(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate available stock to the lines from `get_new_order_demand` in FIFO order."""
    return reserve_available_stock(demand, stock, _FIFO_ORDER).selectExpr(
        "order_line_id",
        *STOCK_KEY,
        "qty AS qty_requested",
        "served AS qty_allocated",
        "greatest(qty - served, 0) AS qty_short",
        "left AS available_after",
    )


def subtract_allocated_qty(lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Reduce each line's `qty` by its existing allocation from `allocate_stock`, added as `held`."""
    line_allocations = allocations.selectExpr("order_line_id", "qty_allocated AS held")
    return lines.join(line_allocations, "order_line_id", "left").withColumns(
        {"held": zero_if_null("held"), "qty": col("qty") - zero_if_null("held")}
    )


def build_missing_stock_rows(
    stock: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Build zero-quantity rows for known products ordered from a warehouse but not in its stock."""
    order_warehouses = orders.where(isnotnull("warehouse_id")).select(
        "order_id", "warehouse_id"
    )
    missing_keys = get_rows_to_insert(
        stock, lines.join(order_warehouses, "order_id").select(STOCK_KEY), STOCK_KEY
    )
    return get_or_create_stock_rows(
        missing_keys.join(products, "product_id", "left_semi"), stock
    )


class StockChange(NamedTuple):
    """Request outcomes, posted movements and updated stock rows."""

    outcomes: DataFrame
    movements: DataFrame
    stock: DataFrame


def transfer_reject_reason() -> Column:
    """Return a transfer request's validation error, or null if valid. Stock is not checked."""
    return first_reason(
        (is_missing(*STOCK_KEY, "to_warehouse_id", "qty"), "Missing argument"),
        (expr("qty <= 0"), "Qty must be positive"),
        (expr("warehouse_id = to_warehouse_id"), "Source and destination are the same"),
    )


def build_transfer_legs(requests: DataFrame) -> DataFrame:
    """Unpivot each transfer into a source row and a destination row with a signed `change`."""
    return requests.selectExpr(
        "request_id",
        "requested_utc",
        "product_id",
        "stack(2, warehouse_id, -qty, to_warehouse_id, qty) AS (warehouse_id, change)",
    )


def transfer_stock(
    requests: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> StockChange:
    """Transfer stock between warehouses in request order, with no partial transfers.

    Stock received in one transfer is available to later transfers.
    """
    validated_requests = requests.withColumn("reject_reason", transfer_reject_reason())
    requested_legs = (
        build_transfer_legs(validated_requests.where(is_accepted()))
        .join(
            stock.select(*STOCK_KEY, qty_available().alias("balance")),
            STOCK_KEY,
            "left",
        )
        .fillna({"balance": 0})
    )
    processed_legs = allocate_sequentially(
        requested_legs, "product_id", "warehouse_id", chunk_rows
    )
    transfer_results = processed_legs.groupBy("request_id").agg(
        when(~every("granted"), INSUFFICIENT_STOCK_REASON).alias("reject_reason"),
        min_by("balance", "change").alias("source_available"),
        max_by("balance", "change").alias("destination_available"),
    )
    outcomes = union_all(
        transfer_results.select(outcome("source_available", "destination_available")),
        validated_requests.where(~is_accepted()).select(outcome()),
    )
    movement_type = expr("IF(change < 0, 'TRANSFER_OUT', 'TRANSFER_IN')")
    movements = build_movements(
        processed_legs.where("granted"), movement_type, "change", "MANUAL"
    )
    return StockChange(
        outcomes, with_costs(movements, products), apply_movements(stock, movements)
    )


def count_reject_reason() -> Column:
    """Return a stock count request's validation error, or null if valid."""
    return when(is_missing(*STOCK_KEY, "qty"), "Missing argument")


def is_large_variance(settings: Settings) -> Column:
    """Return whether a stock count's absolute `adjustment` exceeds the alert threshold."""
    return F.abs("adjustment") > settings.count_alert_threshold


def apply_stock_counts(
    requests: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> StockChange:
    """Reconcile stock with physical counts.

    Each adjustment is relative to the previous count, or to `qty_on_hand` for the first count.
    """
    validated_requests = requests.select(
        "request_id",
        "requested_utc",
        *STOCK_KEY,
        col("qty").alias("counted_qty"),
        count_reject_reason().alias("reject_reason"),
    )
    with_previous_count = add_preceding_value(
        validated_requests.where(is_accepted()),
        STOCK_KEY,
        ["request_id"],
        "counted_qty",
        "previous",
    )
    counts = materialize(
        with_previous_count.join(
            stock.select(*STOCK_KEY, "qty_on_hand"), STOCK_KEY, "left"
        )
        .withColumn("system_qty", coalesce("previous", "qty_on_hand", lit(0)))
        .withColumn("adjustment", col("counted_qty") - col("system_qty"))
    )
    is_alert = is_large_variance(settings)
    outcome_cols = outcome(
        *STOCK_KEY, "system_qty", "counted_qty", "adjustment", is_alert=is_alert
    )
    latest_counts = counts.groupBy(STOCK_KEY).agg(
        max_by("counted_qty", "request_id").alias("counted_qty"),
        max_by("requested_utc", "request_id").alias("counted_utc"),
    )
    updated_stock = get_or_create_stock_rows(latest_counts, stock).withColumns(
        {"qty_on_hand": col("counted_qty"), "last_counted_utc": col("counted_utc")}
    )
    movements = build_movements(
        counts.where("adjustment <> 0"), "ADJUST", "adjustment", "MANUAL"
    )
    return StockChange(
        union_all(
            counts.select(outcome_cols),
            validated_requests.where(~is_accepted()).select(outcome()),
        ),
        with_costs(movements, products),
        updated_stock,
    )
