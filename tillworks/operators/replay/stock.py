"""Replay the stock effects of a request queue sequentially for each product."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, max_by

from tillworks.functions.retail import STOCK_KEY
from tillworks.functions.verdicts import is_accepted
from tillworks.operators.folding import CHUNK_ROWS, FoldSpec
from tillworks.operators.joins import find_changed_keys, replace_by_keys, union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.sequencing import add_preceding_sums
from tillworks.operators.stock import (
    INSUFFICIENT_STOCK_REASON,
    QUANTITY_COLUMNS,
    count_reject_reason,
    build_movements,
    get_or_create_stock_rows,
    build_transfer_legs,
    transfer_reject_reason,
)
from tillworks.session import stage, stage_and_aggregate


def stock_events(df: DataFrame, action: str, qty_expr: str) -> DataFrame:
    """Convert request rows to stock events keyed by warehouse and product."""
    return df.selectExpr(
        "request_id",
        "requested_utc",
        *STOCK_KEY,
        f"'{action}' AS action",
        f"{qty_expr} AS qty",
    )


def submitted_events(placed: DataFrame) -> DataFrame:
    """Aggregate submitted movements into events positioned by `ahead_of`, with no request id."""
    grouped = placed.groupBy(*STOCK_KEY, "ahead_of")
    return grouped.agg(lit("SUBMITTED").alias("action"), F.sum("qty").alias("qty"))


def _validate_manual_requests(requests: DataFrame) -> DataFrame:
    """Return transfer and count requests, with `reject_reason` set on the invalid ones."""
    return union_all(
        filter_by_action(requests, "TRANSFER").withColumn(
            "reject_reason", transfer_reject_reason()
        ),
        filter_by_action(requests, "COUNT").withColumn(
            "reject_reason", count_reject_reason()
        ),
    )


def build_manual_events(requests: DataFrame) -> DataFrame:
    """Build stock events for valid transfer and count requests."""
    valid_requests = _validate_manual_requests(requests).where(is_accepted())
    return union_all(
        stock_events(
            build_transfer_legs(filter_by_action(valid_requests, "TRANSFER")),
            "TRANSFER",
            "change",
        ),
        stock_events(filter_by_action(valid_requests, "COUNT"), "COUNT", "qty"),
    )


# Per-step delta for each quantity, valid unless stock is insufficient or a quantity would go negative.
_FAST_PATH_DELTAS = {
    "qty_on_hand": "WHEN action IN ('TRANSFER', 'RETURN', 'RECEIVE_PO') THEN qty "
    "WHEN action = 'SHIP' THEN -qty",
    "qty_allocated": "WHEN action = 'CONFIRM' THEN qty WHEN action IN ('CANCEL', 'SHIP') THEN -qty",
    "qty_on_order": "WHEN action = 'CREATE_PO' THEN qty WHEN action = 'RECEIVE_PO' THEN -qty",
}
_FAST_PATH_CONDITION = """CASE action
    WHEN 'TRANSFER' THEN qty >= 0 OR qty_on_hand + submitted - qty_allocated >= -qty
    WHEN 'CONFIRM' THEN qty BETWEEN 0 AND qty_on_hand + submitted - qty_allocated
    WHEN 'CANCEL' THEN qty BETWEEN 0 AND qty_allocated
    WHEN 'SHIP' THEN qty <= qty_allocated
    WHEN 'RECEIVE_PO' THEN qty <= qty_on_order
    WHEN 'COUNT' THEN qty = qty_on_hand + submitted
    ELSE true END"""


def _apply_request(accounts: list[list[int]], steps: list[tuple]) -> bool:
    """Apply one request in place to its stock rows' `QUANTITY_COLUMNS`; return False if rejected."""
    for (on_hand, allocated, _), (action, qty, submitted) in zip(accounts, steps):
        if (
            action == "TRANSFER"
            and qty < 0
            and on_hand + submitted - allocated + qty < 0
        ):
            return False
    for quantities, (action, qty, submitted) in zip(accounts, steps):
        on_hand, allocated, on_order = quantities
        match action:
            case "TRANSFER" | "RETURN":
                on_hand += qty
            case "CONFIRM":
                allocated += max(min(qty, on_hand + submitted - allocated), 0)
            case "CANCEL":
                allocated -= max(min(qty, allocated), 0)
            case "SHIP":
                on_hand = on_hand - qty
                allocated = max(allocated - qty, 0)
            case "COUNT":
                on_hand = qty - submitted
            case "CREATE_PO":
                on_order += qty
            case "RECEIVE_PO":
                on_hand = on_hand + qty
                on_order = max(on_order - qty, 0)
        quantities[:] = on_hand, allocated, on_order
    return True


def _build_request_steps(events: DataFrame) -> DataFrame:
    """Sum quantities per request and stock key, adding the key's preceding `submitted` total."""
    request_steps = (
        events.where("action <> 'SUBMITTED'")
        .groupBy("request_id", "requested_utc", "action", *STOCK_KEY)
        .agg(F.sum("qty").alias("qty"))
    )
    if "ahead_of" not in events.columns:
        return request_steps.selectExpr("*", "0L AS submitted")
    submitted = events.where("action = 'SUBMITTED'")
    timeline = union_all(
        request_steps.selectExpr("*", "2 * request_id AS moment"),
        submitted.selectExpr(*STOCK_KEY, "qty AS posted", "2 * ahead_of - 1 AS moment"),
    )
    running_totals = add_preceding_sums(
        timeline, STOCK_KEY, ["moment"], submitted=col("posted")
    )
    return running_totals.where(isnotnull("request_id")).select(
        *request_steps.columns, "submitted"
    )


def fold_stock_events(
    stock: DataFrame, *events: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return one step per request, warehouse and product, with the resulting quantities.

    `effect` is the reserved quantity for a confirmation, and the change in on-hand stock otherwise.

    Submitted movements are never rejected, so they produce no steps. Each step carries their
    running total for its stock key in `submitted`, which is excluded from `qty_on_hand`.
    """
    steps = (
        _build_request_steps(union_all(*events))
        .join(stock.select(*STOCK_KEY, *QUANTITY_COLUMNS), STOCK_KEY, "left")
        .fillna(0, QUANTITY_COLUMNS)
    )
    deltas = {
        name: expr(f"CASE {_FAST_PATH_DELTAS[name]} ELSE 0 END")
        for name in QUANTITY_COLUMNS
    }
    fold = FoldSpec(
        "product_id",
        "warehouse_id",
        deltas,
        expr(_FAST_PATH_CONDITION),
        _apply_request,
        ["action", "qty", "submitted"],
    )
    allocated_delta = "qty_allocated - qty_allocated_before"
    on_hand_delta = "qty_on_hand - qty_on_hand_before"
    return fold.apply(steps, chunk_rows).selectExpr(
        *steps.columns,
        "granted",
        f"IF(action = 'CONFIRM', {allocated_delta}, {on_hand_delta}) AS effect",
    )


class FoldedStock(NamedTuple):
    """Final stock events (`certain`), provisional `events`, and the `steps` computed from both."""

    certain: DataFrame
    events: DataFrame
    steps: DataFrame

    def revised(
        self,
        stock: DataFrame,
        requests: DataFrame,
        new_events: DataFrame,
        chunk_rows: int,
    ) -> "FoldedStock":
        """Replace the events of `requests` with `new_events`, recomputing only changed products."""
        requests = requests.select("request_id")
        events = stage(replace_by_keys(self.events, requests, new_events))
        before, after = (
            df.join(requests, "request_id", "left_semi").select(new_events.columns)
            for df in (self.events, events)
        )
        changed_products, changed_count = stage_and_aggregate(
            find_changed_keys(before, after, "product_id"), count("*")
        )
        if not changed_count:
            return self
        affected_stock, affected_events = (
            df.join(changed_products, "product_id", "left_semi")
            for df in (stock, union_all(self.certain, events))
        )
        new_steps = fold_stock_events(
            affected_stock, affected_events, chunk_rows=chunk_rows
        )
        return FoldedStock(
            self.certain,
            events,
            stage(replace_by_keys(self.steps, changed_products, new_steps)),
        )


def find_short_confirmations(steps: DataFrame) -> DataFrame:
    """Return the request ids of confirmations that could not reserve their full quantity."""
    return (
        steps.where("action = 'CONFIRM' AND effect < qty")
        .select("request_id")
        .distinct()
    )


def build_manual_outcomes(requests: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the `reject_reason` of each transfer and count request, or null if accepted."""
    rejected = steps.where("NOT granted AND qty < 0").select(
        "request_id", lit(INSUFFICIENT_STOCK_REASON).alias("refusal")
    )
    validated = _validate_manual_requests(requests).join(rejected, "request_id", "left")
    return validated.selectExpr(
        "request_id", "coalesce(reject_reason, refusal) AS reject_reason"
    )


def counts(steps: DataFrame) -> DataFrame:
    """Return the system quantity, counted quantity and adjustment for each stock count."""
    return steps.where("action = 'COUNT'").selectExpr(
        "request_id",
        *STOCK_KEY,
        "qty - effect AS system_qty",
        "qty AS counted_qty",
        "effect AS adjustment",
    )


def build_manual_movements(steps: DataFrame) -> DataFrame:
    """Build stock movements for accepted transfers and for counts with a nonzero adjustment."""
    direction = expr("IF(qty < 0, 'TRANSFER_OUT', 'TRANSFER_IN')")
    return union_all(
        build_movements(
            steps.where("action = 'TRANSFER' AND granted"), direction, "qty", "MANUAL"
        ),
        build_movements(
            steps.where("action = 'COUNT' AND effect <> 0"),
            "ADJUST",
            "effect",
            "MANUAL",
        ),
    )


def compute_closing_stock(
    stock: DataFrame, steps: DataFrame, *submitted: DataFrame
) -> DataFrame:
    """Return the stock rows to upsert after applying the steps and any `submitted` movements.

    Reservations and releases never create a stock row.
    """
    movement_events = (
        df.selectExpr(*STOCK_KEY, "'SUBMITTED' AS action", "qty") for df in submitted
    )
    latest = (
        union_all(steps.where("granted"), *movement_events)
        .groupBy(STOCK_KEY)
        .agg(
            *(
                max_by(name, "request_id").alias(f"last_{name}")
                for name in QUANTITY_COLUMNS
            ),
            expr("sum(IF(action = 'SUBMITTED', qty, 0)) AS submitted"),
            expr(
                "max_by(requested_utc, IF(action = 'COUNT', request_id, NULL)) AS counted_utc"
            ),
            expr("bool_or(action NOT IN ('CONFIRM', 'CANCEL')) AS needs_row"),
        )
    )
    closing_quantities = {
        name: coalesce(f"last_{name}", name) for name in QUANTITY_COLUMNS
    }
    closing_quantities["qty_on_hand"] += col("submitted")
    last_counted = {"last_counted_utc": coalesce("counted_utc", "last_counted_utc")}
    stock_rows = get_or_create_stock_rows(latest, stock).where(
        "needs_row OR NOT is_new"
    )
    return stock_rows.withColumns(closing_quantities | last_counted)
