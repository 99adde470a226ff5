"""Process returns: validate quantities, issue refunds, restock and claw back loyalty points."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, isnull, lit, try_sum, when

from tillworks.functions.money import divide, to_money, zero_if_null, total
from tillworks.functions.retail import has_status
from tillworks.functions.verdicts import first_reason, is_accepted, is_true, outcome
from tillworks.operators.documents import (
    doc_number,
    get_final_counters,
    number_accepted_requests,
)
from tillworks.operators.folding import CHUNK_ROWS, allocate_sequentially
from tillworks.operators.fulfilment import SHIPPED_STATUSES
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.line_specs import parse_spec_items
from tillworks.operators.loyalty import clawback_points
from tillworks.operators.stock import build_movements
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

# Order columns required to process a return.
RETURN_ORDER_COLUMNS = [
    "status",
    "customer_id",
    "warehouse_id",
    "currency_code",
    "grand_total",
    "tax_total",
]

_ORDER_LINE_KEY = ["order_id", "order_line_id"]

# Sentinel for a quantity sum that overflows, and therefore exceeds any line's balance.
_UNLIMITED_QTY = 2**63 - 1


class Returns(NamedTuple):
    """The outcome of each request, and the rows inserted or updated by accepted returns.

    `refunds` also serve as loyalty postings and have no payment ids yet. `movements` have not
    been costed yet.
    """

    outcomes: DataFrame
    returns: DataFrame
    return_lines: DataFrame
    lines: DataFrame
    movements: DataFrame
    refunds: DataFrame
    counters: DataFrame


def process_returns(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    last_counter: int,
    settings: Settings = DEFAULT_SETTINGS,
    chunk_rows: int = CHUNK_ROWS,
) -> Returns:
    """Accept each return, in request order, only if every line has enough returnable quantity."""
    items = materialize(build_return_items(requests, lines))
    enriched_requests = requests.select(
        "request_id", "requested_utc", "order_id", "restock", "note"
    ).join(orders.select("order_id", *RETURN_ORDER_COLUMNS), "order_id", "left")
    validated = validate_returns(enriched_requests, items, chunk_rows=chunk_rows)
    return post_returns(validated, items, lines, last_counter, settings)


def build_return_items(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum the requested `units` per request and line, and add the line's returnable `balance`."""
    requested_items = (
        parse_spec_items(requests, "RETURN", "order_id")
        .withColumnRenamed("ref_id", "order_line_id")
        .groupBy("request_id", *_ORDER_LINE_KEY)
        .agg(
            coalesce(try_sum("qty"), lit(_UNLIMITED_QTY)).alias("units"),
            every(is_true(col("qty") > 0)).alias("is_positive"),
        )
    )
    return requested_items.join(lines, _ORDER_LINE_KEY, "left").selectExpr(
        "request_id",
        *_ORDER_LINE_KEY,
        "units",
        "product_id",
        "qty",
        "line_total",
        "qty_shipped - qty_returned AS balance",
        "is_positive AND qty IS NOT NULL AS is_valid",
    )


def validate_returns(
    requests: DataFrame,
    items: DataFrame,
    shipments: DataFrame | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add `reject_reason` and resolve `restock` for requests that include `RETURN_ORDER_COLUMNS`.

    `shipments` holds the `units` per line that other requests in the same queue make returnable.
    """
    spec_validity = items.groupBy("request_id").agg(every("is_valid").alias("is_valid"))
    reason = first_reason(
        (isnull("status"), "Order not found"),
        (
            ~has_status(*SHIPPED_STATUSES),
            "Only shipped/completed orders can be returned",
        ),
        (~is_true("is_valid"), "Bad line spec"),
    )
    restock = expr("restock IS NOT FALSE AND warehouse_id IS NOT NULL")
    validated = materialize(
        requests.join(spec_validity, "request_id", "left")
        .withColumns({"reject_reason": reason, "restock": restock})
        .drop("is_valid")
    )
    valid_items = items.join(validated.where(is_accepted()), "request_id", "left_semi")
    rejected = _find_excess_returns(valid_items, shipments, chunk_rows).withColumn(
        "refusal", lit("Return qty exceeds shipped quantity")
    )
    return (
        validated.join(rejected, "request_id", "left")
        .withColumn("reject_reason", coalesce("reject_reason", "refusal"))
        .drop("refusal")
    )


def _find_excess_returns(
    items: DataFrame, shipments: DataFrame | None, chunk_rows: int
) -> DataFrame:
    """Return the ids of requests that exceed a line's remaining balance after earlier requests.

    Only lines whose total requested quantity exceeds their balance need sequential processing.
    """
    oversubscribed_lines = (
        items.groupBy("order_line_id", "balance")
        .agg(try_sum("units").alias("asked"))
        .where("asked IS NULL OR asked > balance")
        .drop("asked")
    )
    deltas = items.selectExpr("request_id", *_ORDER_LINE_KEY, "-units AS change")
    if shipments is not None:
        deltas = union_all(
            deltas,
            shipments.selectExpr("request_id", *_ORDER_LINE_KEY, "units AS change"),
        )
    steps = join_summary(deltas, oversubscribed_lines, "order_line_id", "inner")
    allocations = allocate_sequentially(steps, "order_id", "order_line_id", chunk_rows)
    return allocations.where("NOT granted").select("request_id").distinct()


def _filter_accepted_items(validated: DataFrame, items: DataFrame) -> DataFrame:
    accepted = validated.where(is_accepted())
    return items.join(
        accepted.select("request_id", "requested_utc", "warehouse_id", "restock"),
        "request_id",
    )


def build_restock_movements(validated: DataFrame, items: DataFrame) -> DataFrame:
    """Build stock movements for accepted returns that are flagged for restocking."""
    restocked = _filter_accepted_items(validated, items).where("restock")
    return build_movements(
        restocked, "RETURN", "units", "RETURN", "request_id", "order_line_id"
    )


def post_returns(
    validated: DataFrame,
    items: DataFrame,
    lines: DataFrame,
    last_counter: int,
    settings: Settings,
) -> Returns:
    """Assign RMA numbers to accepted returns and compute refunds, restocks and point clawbacks.

    Each line's refund is its tax-inclusive total prorated by quantity; the header discount is
    not deducted. Refunds are issued as store credit in the order's currency.
    """
    prorated_total = divide(col("line_total") * col("units"), col("qty"))
    line_refund = to_money(zero_if_null(prorated_total))
    validated = materialize(validated)
    accepted_items = _filter_accepted_items(validated, items)
    request_totals = accepted_items.groupBy("request_id").agg(
        F.sum("units").alias("units_returned"),
        total(line_refund).alias("refund_amount"),
    )
    refund = col("refund_amount")
    numbered = number_accepted_requests(
        validated.join(request_totals, "request_id", "left"), "counter", last_counter
    )
    numbered = numbered.withColumns(
        {
            "units_restocked": expr("IF(restock, units_returned, 0)"),
            "points": when(refund > 0, clawback_points(refund, settings)).otherwise(0),
            "rma_number": doc_number("RMA", "requested_utc"),
        }
    )
    accepted = numbered.where(is_accepted())
    units_per_line = accepted_items.groupBy("order_line_id").agg(
        F.sum("units").alias("units")
    )
    outcome_columns = outcome(
        "order_id", "units_returned", "units_restocked", "refund_amount", "points"
    )
    return Returns(
        outcomes=numbered.select(outcome_columns),
        returns=accepted.selectExpr(
            "request_id AS return_id",
            "rma_number",
            "order_id",
            "note AS reason",
            "'REFUNDED' AS status",
            "refund_amount",
            "requested_utc AS created_utc",
        ),
        return_lines=accepted_items.withColumn("refund_amount", line_refund).selectExpr(
            "request_id AS return_id",
            "order_line_id",
            "units AS qty",
            "refund_amount",
            "restock",
        ),
        lines=lines.join(units_per_line, "order_line_id")
        .withColumn("qty_returned", expr("qty_returned + units"))
        .drop("units"),
        movements=build_restock_movements(validated, items),
        refunds=accepted.selectExpr(
            "request_id",
            "requested_utc",
            "order_id",
            "'STORECREDIT' AS payment_method",
            "-refund_amount AS amount",
            "currency_code",
            "'REFUNDED' AS status",
            "customer_id",
            "'REDEEM' AS txn_type",
            "points",
            "requested_utc AS created_utc",
        ),
        counters=get_final_counters(numbered, "RMA"),
    )
