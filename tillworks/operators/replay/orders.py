"""Replay a queue of requests against orders.

An order's milestones are the ids of the requests at which it is confirmed, paid, shipped and
cancelled, stops being editable (`frozen_at`), and first redeems a promo code.
"""

from copy import copy
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.functions.retail import has_status, line_gross, order_placed_date
from tillworks.functions.verdicts import first_reason, is_accepted, is_true
from tillworks.operators import fulfilment, order_entry, payments, promotions, totals
from tillworks.operators.joins import (
    find_changed_keys,
    join_summary,
    semi_join,
    replace_by_keys,
    union_all,
)
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.sequencing import add_preceding_sums, add_preceding_value
from tillworks.session import run_in_parallel, stage, stage_and_aggregate

ORDER_ACTIONS = (
    "ADD_LINE",
    "APPLY_PROMO",
    "CONFIRM",
    "PAY",
    "SHIP",
    "CANCEL",
    "RETURN",
)

_SEQUENCE_COLUMNS = ["request_id"]


def _is_after(milestone: str) -> Column:
    return is_true(col("request_id") > col(milestone))


def _first_request_id(condition: Column) -> Column:
    return F.min(when(condition, col("request_id")))


def _is_action(action: str) -> Column:
    return col("action") == action


def _filter_by_orders(orders: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(orders, "order_id", "left_semi")


def filter_order_requests(requests: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Filter to order requests, nulling `order_id` on those that precede the order's creation."""
    return (
        requests.where(col("action").isin(*ORDER_ACTIONS))
        .join(
            new_orders.selectExpr("order_id", "request_id AS opened_by"),
            "order_id",
            "left",
        )
        .withColumn("order_id", F.expr("IF(request_id < opened_by, NULL, order_id)"))
    )


def status_after(request_id: Column) -> Column:
    """Return the order status after applying all requests up to and including `request_id`."""
    return first_reason(
        (request_id >= col("cancelled_at"), "CANCELLED"),
        (request_id >= col("shipped_at"), "COMPLETED"),
        (request_id >= col("paid_at"), "PAID"),
        (
            request_id >= col("confirmed_at"),
            F.expr("IF(is_held, 'ONHOLD', 'CONFIRMED')"),
        ),
    ).otherwise(col("status"))


class OrderHistory(NamedTuple):
    """The order state computed by one replay pass.

    `amounts` holds each request with its order's line sums and paid amount just before it, and
    `events` adds the totals after accepted promo codes. `asked` holds each promo claim's validation
    result before caps are applied, and `claims` the result after. `milestones` has one row per
    order. `short` lists the orders with a stock shortfall, and `moved` those whose milestones differ
    from what the pass assumed.
    """

    amounts: DataFrame
    asked: DataFrame
    claims: DataFrame
    events: DataFrame
    short: DataFrame
    milestones: DataFrame
    moved: DataFrame

    def of(self, orders: DataFrame) -> Self:
        """Return the history filtered to the given orders."""
        return self._make(_filter_by_orders(orders, df) for df in self)


class OrderRequestQueue:
    """Order requests, with everything that can be precomputed before any is accepted or rejected.

    A frozen order never becomes editable again, so its accepted line additions are always a prefix
    of the eligible ones. Each addition's effect on gross and tax can therefore be computed up front.
    """

    def __init__(
        self,
        requests: DataFrame,
        orders: DataFrame,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        offers: DataFrame,
        rates: DataFrame,
        last_line_id: int,
    ):
        spark = requests.sparkSession
        self.requests, self._offers = requests, offers
        self.orders, self.lines, self._additions, self.payments = run_in_parallel(
            spark,
            lambda: stage(semi_join(orders, requests, "order_id")),
            lambda: stage(semi_join(lines, requests, "order_id")),
            lambda: stage(
                order_entry.price_line_additions(
                    filter_by_action(requests, "ADD_LINE"),
                    orders,
                    customers,
                    products,
                    rates,
                )
            ),
            lambda: stage(
                payments.enrich_payment_requests(
                    filter_by_action(requests, "PAY"), orders, rates
                )
            ),
        )
        eligible_additions = self._additions.where(
            order_entry.addition_reject_reason().isNull()
        )
        self._targets = stage(
            order_entry.resolve_target_lines(
                eligible_additions, self.lines, last_line_id
            )
        )
        self._contents = stage(self._stored_and_added(eligible_additions, products))
        self.facts = stage(self._order_facts())

    def _stored_and_added(
        self, eligible_additions: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Compute quantity, gross and tax deltas per addition and existing line (null request id)."""
        line_key = ["order_id", "product_id"]
        qty_deltas = eligible_additions.select(
            "request_id", *line_key, col("qty").alias("gain")
        )
        additions = (
            add_preceding_sums(
                qty_deltas, line_key, _SEQUENCE_COLUMNS, gained=col("gain")
            )
            .join(self._targets, line_key)
            .selectExpr(
                "*", "qty + gained AS qty_before", "qty + gained + gain AS qty_after"
            )
        )
        existing_lines = self.lines.selectExpr("*", "qty AS gain", "qty AS qty_after")
        tax_before, tax_after = (
            totals.line_amounts(qty_column)["line_tax"]
            for qty_column in ("qty_before", "qty_after")
        )
        return (
            union_all(existing_lines, additions)
            .join(products.select("product_id", "category_id"), "product_id", "left")
            .select(
                "request_id",
                *line_key,
                "order_line_id",
                "category_id",
                "gain",
                line_gross("gain").alias("gross"),
                (tax_after - zero_if_null(tax_before)).alias("tax"),
                F.expr("qty_after > qty_shipped AS leaves_unshipped"),
            )
        )

    def _order_facts(self) -> DataFrame:
        """Return each stored order with the milestones that depend only on the order itself."""
        line_summary = self.lines.groupBy("order_id").agg(
            *totals.line_sums(), F.expr("bool_or(qty > qty_shipped) AS has_unshipped")
        )
        first_request_ids = (
            union_all(
                self._contents, self.requests.select("request_id", "order_id", "action")
            )
            .groupBy("order_id")
            .agg(
                _first_request_id(isnotnull("gain")).alias("first_addition"),
                _first_request_id(col("leaves_unshipped")).alias("first_unshipped"),
                _first_request_id(_is_action("CANCEL")).alias("first_cancel"),
            )
        )
        facts = self.orders.join(line_summary, "order_id", "left").join(
            first_request_ids, "order_id"
        )
        confirm_requests = filter_by_action(self.requests, "CONFIRM").select(
            *_SEQUENCE_COLUMNS, "order_id", "allow_backorder"
        )
        confirmations = (
            join_summary(confirm_requests, facts, "order_id", "inner")
            .withColumn("has_lines", _has_lines())
            .where(
                fulfilment.confirm_reject_reason().isNull() & ~_is_after("first_cancel")
            )
            .groupBy("order_id")
            .agg(
                F.min("request_id").alias("confirmed_at"),
                is_true(min_by("allow_backorder", "request_id")).alias("may_backorder"),
            )
        )
        return facts.join(confirmations, "order_id", "left")

    def of(self, orders: DataFrame) -> Self:
        """Return a copy of the queue filtered to the given orders."""
        subset = copy(self)
        for name, df in vars(self).items():
            if "order_id" in df.columns:
                setattr(subset, name, _filter_by_orders(orders, df))
        return subset

    def history(self, shortfalls: DataFrame) -> OrderHistory:
        """Compute the initial history of all orders, given the confirmations with a shortfall.

        Amounts are computed assuming that no order is on hold, is paid or has redeemed a promo code.
        """
        assumed_milestones = self.facts.selectExpr(
            "order_id", "first_cancel AS frozen_at", "bigint(NULL) AS first_redemption"
        )
        amounts, uncapped_claims = self._valued(assumed_milestones)
        claims = stage(promotions.redeem_in_sequence(uncapped_claims, "request_id"))
        events = stage(_apply_promo_discounts(amounts, claims))
        shortfall_orders = self._orders_of(shortfalls)
        milestones = stage(self._milestones(events, shortfall_orders))
        changed_orders = stage(
            find_changed_keys(assumed_milestones, milestones, "order_id")
        )
        return OrderHistory(
            amounts,
            uncapped_claims,
            claims,
            events,
            shortfall_orders,
            milestones,
            changed_orders,
        )

    def revised(self, previous: OrderHistory, shortfalls: DataFrame) -> OrderHistory:
        """Recompute the orders whose milestones, accepted promo claims or shortfalls changed."""
        amounts, revalidated_claims = self.of(previous.moved)._valued(
            _filter_by_orders(previous.moved, previous.milestones)
        )
        amounts = replace_by_keys(previous.amounts, previous.moved, amounts)
        uncapped_claims, claims, promo_changes = _rerank_promo_claims(
            previous, revalidated_claims
        )
        shortfall_orders = self._orders_of(shortfalls)
        shortfall_changes = find_changed_keys(
            shortfall_orders, previous.short, "order_id"
        )
        affected = stage(
            union_all(previous.moved, promo_changes, shortfall_changes).distinct()
        )
        events = stage(
            _apply_promo_discounts(
                _filter_by_orders(affected, amounts),
                _filter_by_orders(affected, claims),
            )
        )
        milestones = stage(self.of(affected)._milestones(events, shortfall_orders))
        changed_orders = stage(
            find_changed_keys(
                milestones, _filter_by_orders(affected, previous.milestones), "order_id"
            )
        )
        events = replace_by_keys(previous.events, affected, events)
        milestones = replace_by_keys(previous.milestones, affected, milestones)
        return OrderHistory(
            amounts,
            uncapped_claims,
            claims,
            events,
            shortfall_orders,
            milestones,
            changed_orders,
        )

    def _orders_of(self, requests: DataFrame) -> DataFrame:
        return stage(
            self.requests.join(requests, "request_id", "left_semi").select("order_id")
        )

    def _valued(self, assumed_milestones: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compute a history's `amounts` and `asked` fields under the assumed milestones."""
        assumed_milestones = assumed_milestones.select(
            "order_id", "frozen_at", "first_redemption"
        )
        line_deltas = self._contents.join(assumed_milestones, "order_id").where(
            ~_is_after("frozen_at")
        )
        claims = promotions.with_promotion(
            filter_by_action(self.requests, "APPLY_PROMO").selectExpr(
                "request_id", "order_id", "trim(promo_code) AS promo_code"
            ),
            self._offers,
        )
        amounts, category_gross = run_in_parallel(
            assumed_milestones.sparkSession,
            lambda: stage(self._running_amounts(line_deltas, assumed_milestones)),
            lambda: _compute_category_gross(claims, line_deltas),
        )
        return amounts, stage(
            _validate_promo_claims(
                claims.join(category_gross, "request_id", "left"), amounts
            )
        )

    def _running_amounts(
        self, line_deltas: DataFrame, assumed_milestones: DataFrame
    ) -> DataFrame:
        """Return each request with its order's line sums and paid amount just before it."""
        valid_payments = self.payments.where(payments.payment_reject_reason().isNull())
        events = (
            self.requests.select("request_id", "requested_utc", "order_id", "action")
            .join(
                line_deltas.select("request_id", "gross", "tax"), "request_id", "left"
            )
            .join(
                valid_payments.select("request_id", "order_amount"),
                "request_id",
                "left",
            )
        )
        amounts = {
            "gross": col("gross"),
            "tax": col("tax"),
            "paid": col("order_amount"),
        }
        addition_flag = isnotnull("gross").cast("int")
        return (
            add_preceding_sums(
                events,
                ["order_id"],
                _SEQUENCE_COLUMNS,
                additions=addition_flag,
                **amounts,
            )
            .join(self.facts, "order_id", "left")
            .join(assumed_milestones, "order_id", "left")
            .withColumns(
                {
                    "lines_gross": zero_if_null("lines_gross") + col("gross"),
                    "lines_tax": zero_if_null("lines_tax") + col("tax"),
                    "paid_amount": col("paid_amount") + col("paid"),
                    "has_code": _is_after("first_redemption"),
                    "is_retotalled": _is_after("first_redemption")
                    | (col("additions") > 0),
                }
            )
            .drop("frozen_at", "first_redemption", "additions", *amounts)
        )

    def _milestones(self, events: DataFrame, shortfall_orders: DataFrame) -> DataFrame:
        """Compute each milestone as the first valid request, given the earlier milestones."""
        is_confirmed = has_status("CONFIRMED") | _is_after("confirmed_at")
        is_fully_paid = col("paid_amount") + col("order_amount") >= col("grand_total")
        first_request_ids = events.groupBy("order_id").agg(
            _first_request_id(
                is_confirmed & is_fully_paid & ~_is_after("first_cancel")
            ).alias("covered_at"),
            _first_request_id(isnotnull("discount_applied")).alias("first_redemption"),
        )
        order_state = (
            self.facts.join(first_request_ids, "order_id")
            .join(
                shortfall_orders.withColumn("is_short", lit(True)), "order_id", "left"
            )
            .withColumn("is_held", is_true(col("is_short") & ~col("may_backorder")))
            .withColumn("paid_at", when(~col("is_held"), col("covered_at")))
            .withColumn(
                "frozen_at",
                F.expr("least(IF(is_held, confirmed_at, paid_at), first_cancel)"),
            )
        )
        is_cancellable = fulfilment.cancel_reject_reason().isNull()
        ship_requests = filter_by_action(self.requests, "SHIP").select(
            "request_id", "order_id"
        )
        shipments = (
            join_summary(ship_requests, order_state, "order_id", "inner")
            .where(~(is_cancellable & _is_after("first_cancel")))
            .withColumns(
                {
                    "status": when(_is_after("paid_at"), "PAID").otherwise(
                        col("status")
                    ),
                    "has_unshipped": _has_unshipped_lines(),
                }
            )
            .where(fulfilment.ship_reject_reason().isNull())
            .groupBy("order_id")
            .agg(F.min("request_id").alias("shipped_at"))
        )
        return order_state.join(shipments, "order_id", "left").select(
            "order_id",
            "is_held",
            "paid_at",
            "shipped_at",
            "frozen_at",
            "first_redemption",
            when(is_cancellable & isnull("shipped_at"), col("first_cancel")).alias(
                "cancelled_at"
            ),
        )

    def lines_before(self, cutoffs: DataFrame, milestone: str) -> DataFrame:
        """Return the lines of the orders in `cutoffs`, with additions before `milestone` applied."""
        added_quantities = (
            self._contents.where(isnotnull("request_id"))
            .join(cutoffs.select("order_id", milestone), "order_id")
            .where(~_is_after(milestone))
            .groupBy("order_line_id")
            .agg(F.sum("gain").alias("added"))
        )
        existing_lines = self.lines.join(cutoffs, "order_id", "left_semi")
        return order_entry.apply_line_additions(
            existing_lines,
            self._targets.drop("added").join(added_quantities, "order_line_id"),
        )

    def confirmations(self) -> DataFrame:
        """Return the accepted CONFIRM requests, which do not depend on stock availability."""
        confirmed = self.facts.selectExpr(
            "order_id", "warehouse_id", "confirmed_at", "confirmed_at AS request_id"
        )
        return confirmed.join(
            self.requests.select("request_id", "requested_utc"), "request_id"
        )

    def verdicts(self, history: OrderHistory) -> DataFrame:
        """Return each event with its prior `status`, resulting `order_status` and reject reason.

        RETURN requests are validated separately, so they have no reject reason here.
        """
        additions = self._additions.selectExpr(
            "request_id", "qty", "is_sold", "unit_price", "status IS NULL AS is_orphan"
        )
        status_before = when(~is_true("is_orphan"), status_after(col("request_id") - 1))
        reason = first_reason(
            (_is_action("ADD_LINE"), order_entry.addition_reject_reason()),
            (_is_action("APPLY_PROMO"), col("reject_reason")),
            (_is_action("CONFIRM"), fulfilment.confirm_reject_reason()),
            (_is_action("PAY"), payments.payment_reject_reason()),
            (_is_action("SHIP"), fulfilment.ship_reject_reason()),
            (_is_action("CANCEL"), fulfilment.cancel_reject_reason()),
        )
        details = union_all(
            additions,
            self.payments.select("request_id", "amount", "payment_method"),
            history.claims.select("request_id", "reject_reason"),
        )
        return (
            history.events.join(history.milestones, "order_id", "left")
            .join(details, "request_id", "left")
            .withColumns(
                {
                    "status": status_before,
                    "order_status": status_after(col("request_id")),
                    "has_lines": _has_lines(),
                    "has_unshipped": _has_unshipped_lines(),
                }
            )
            .withColumn("reject_reason", reason)
        )


def _has_lines() -> Column:
    """Check if the order has lines as of this request; only existing lines set `lines_discount`."""
    return isnotnull("lines_discount") | _is_after("first_addition")


def _has_unshipped_lines() -> Column:
    """Check if the order has unshipped lines, existing or added, as of this request."""
    return is_true(
        F.expr("has_unshipped OR first_unshipped < least(request_id, frozen_at)")
    )


def _with_totals(events: DataFrame) -> DataFrame:
    """Recalculate totals where `is_retotalled`; otherwise keep the stored totals, even if stale."""
    recalculated = totals.header_totals(
        is_true("discount_apportioned") & ~col("has_code")
    )
    return events.withColumns(
        {
            name: when(col("is_retotalled"), expr).otherwise(col(name))
            for name, expr in recalculated.items()
        }
    )


def _compute_category_gross(claims: DataFrame, line_deltas: DataFrame) -> DataFrame:
    """Compute the order's gross amount in the promoted category as of each claim."""
    key = ["order_id", "category_id"]
    category_claims = claims.select("request_id", *key).dropna()
    events = union_all(
        category_claims,
        semi_join(line_deltas, category_claims, key).select(
            "request_id", *key, "gross"
        ),
    )
    running_totals = add_preceding_sums(
        events, key, _SEQUENCE_COLUMNS, category_gross=col("gross")
    )
    return running_totals.where(isnull("gross")).select("request_id", "category_gross")


def _validate_promo_claims(claims: DataFrame, amounts: DataFrame) -> DataFrame:
    orders = _with_totals(amounts).select(
        "request_id",
        "requested_utc",
        order_placed_date().alias("order_date"),
        "subtotal",
    )
    reason = promotions.claim_reject_reason()
    return claims.join(orders, "request_id").withColumn("reject_reason", reason)


def _filter_accepted_claims(claims: DataFrame) -> DataFrame:
    return claims.where(is_accepted()).select(
        "request_id", "order_id", "discount_applied"
    )


def _rerank_promo_claims(
    previous: OrderHistory, revalidated_claims: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the updated `asked` and `claims` fields, and the orders whose accepted claims changed.

    One order's claim can exhaust the cap for another, but only within the same promotion. A
    promotion is therefore reranked only if one of its claims changed on revalidation.
    """
    claim_results = revalidated_claims.select(
        "request_id", "promotion_id", "reject_reason", "subtotal", "category_gross"
    )
    changed_promotions, changed_count = stage_and_aggregate(
        find_changed_keys(
            claim_results,
            _filter_by_orders(previous.moved, previous.asked),
            "promotion_id",
        ),
        count("promotion_id"),
    )
    if not changed_count:
        return previous.asked, previous.claims, previous.moved.limit(0)
    uncapped_claims = replace_by_keys(
        previous.asked, previous.moved, revalidated_claims
    )
    claims_to_rank, previous_claims = (
        df.join(changed_promotions, "promotion_id", "semi")
        for df in (uncapped_claims, previous.claims)
    )
    ranked_claims = stage(promotions.redeem_in_sequence(claims_to_rank, "request_id"))
    changed_orders = find_changed_keys(
        _filter_accepted_claims(ranked_claims),
        _filter_accepted_claims(previous_claims),
        "order_id",
    )
    return (
        uncapped_claims,
        replace_by_keys(previous.claims, changed_promotions, ranked_claims),
        changed_orders,
    )


def _apply_promo_discounts(amounts: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each request with its order's totals under the last promo code accepted before it."""
    events = amounts.join(
        _filter_accepted_claims(claims).drop("order_id"), "request_id", "left"
    )
    events = add_preceding_value(
        events, ["order_id"], _SEQUENCE_COLUMNS, "discount_applied", "code"
    )
    return _with_totals(
        events.withColumn("discount_total", coalesce("code", "discount_total"))
    )
