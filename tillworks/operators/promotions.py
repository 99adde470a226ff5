"""Promo code eligibility, discount calculation and redemption caps."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from tillworks.functions.money import to_money, zero_if_null
from tillworks.functions.retail import line_gross, order_placed_date
from tillworks.functions.verdicts import first_reason, is_accepted, outcome
from tillworks.operators.claims import resolve_pending_claims
from tillworks.operators.folding import CHUNK_ROWS
from tillworks.operators.joins import join_summary, semi_join, replace_by_keys
from tillworks.operators.sequencing import add_preceding_sums
from tillworks.operators.totals import order_gross, recalc_totals
from tillworks.session import stage, stage_and_aggregate

DISCOUNTING_TYPES = ("PCT", "AMOUNT")

_FULLY_REDEEMED_REASON = "Promotion fully redeemed"


def with_promotion(claims: DataFrame, promotions: DataFrame) -> DataFrame:
    """Left join promotion terms on `promo_code`; the terms are null for unknown codes."""
    return claims.join(promotions.drop("description"), "promo_code", "left")


def promotion_reject_reason(subtotal_col: str = "subtotal") -> Column:
    """Return the promotion's reject reason for the `order_date` and subtotal, or null if valid."""
    order_date = col("order_date")
    return first_reason(
        (isnull("promotion_id"), "Unknown promo code"),
        (~col("is_active"), "Promotion inactive"),
        (
            (order_date < col("effective_from")) | (order_date > col("effective_to")),
            "Promotion not in effective window",
        ),
        (col(subtotal_col) < col("min_spend"), "Subtotal below minimum spend"),
        (col("times_redeemed") >= col("max_redemptions"), _FULLY_REDEEMED_REASON),
    )


def claim_reject_reason(subtotal_col: str = "subtotal") -> Column:
    """Return a promo code request's reject reason, ignoring earlier requests, or null if valid."""
    return when(isnull(subtotal_col), "Order not found").otherwise(
        promotion_reject_reason(subtotal_col)
    )


def discount_amount(base_amount: Column) -> Column:
    """Compute the discount, capped at the subtotal. Percentages apply to `base_amount`."""
    promo_type = col("promo_type")
    uncapped_discount = when(
        promo_type == "PCT", to_money(base_amount) * expr("discount_pct * 0.01")
    ).when(promo_type == "AMOUNT", col("discount_amt"))
    return least(to_money(zero_if_null(uncapped_discount)), "subtotal")


def redeem_in_sequence(claims: DataFrame, order_by: str) -> DataFrame:
    """Accept otherwise valid claims, sorted by `order_by`, until their promotion's cap is reached.

    `claims` must include the promotion terms, `reject_reason`, the order's `subtotal` and the
    `category_gross` of its lines in the promotion's category. Adds `discount_applied` and
    updates `times_redeemed` to the running count including the claim.
    """
    ranked = add_preceding_sums(
        claims, ["promotion_id"], [order_by], earlier=is_accepted().cast("int")
    )
    return _apply_redemption_caps(ranked)


def _apply_redemption_caps(ranked: DataFrame) -> DataFrame:
    """Compute discounts and reject claims over the cap. `earlier` counts preceding valid claims."""
    base_amount = expr("IF(category_id IS NULL, subtotal, category_gross)")
    redemption_count = col("times_redeemed") + col("earlier") + 1
    over_cap_reason = when(
        redemption_count > col("max_redemptions"), _FULLY_REDEEMED_REASON
    )
    return ranked.withColumns(
        {
            "discount_applied": discount_amount(base_amount),
            "reject_reason": coalesce("reject_reason", over_cap_reason),
            "times_redeemed": redemption_count,
        }
    ).drop("earlier")


def build_redemptions(claims: DataFrame) -> DataFrame:
    """Build a redemption row for each accepted request."""
    return claims.where(is_accepted()).selectExpr(
        "request_id",
        "promotion_id",
        "order_id",
        "discount_applied",
        "requested_utc AS redeemed_utc",
    )


def increment_redemption_counts(
    promotions: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Return only the redeemed promotions, with `times_redeemed` incremented."""
    counts = redemptions.groupBy("promotion_id").count()
    redeemed = promotions.join(counts, "promotion_id")
    return redeemed.withColumn(
        "times_redeemed", col("times_redeemed") + col("count")
    ).drop("count")


class RedemptionResult(NamedTuple):
    """Request outcomes and the rows inserted or updated by accepted requests."""

    outcomes: DataFrame
    redemptions: DataFrame
    promotions: DataFrame
    orders: DataFrame
    lines: DataFrame


def redeem_promotions(
    requests: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
) -> RedemptionResult:
    """Apply promo codes in request order; an order keeps its last accepted code.

    Eligibility and discounts are based on the stored subtotal. Once an accepted code has triggered
    a recalculation of the order's totals, later codes use the gross amount of its lines.
    """
    headers = orders.join(order_gross(lines), "order_id", "left").select(
        "order_id",
        order_placed_date().alias("order_date"),
        col("subtotal").alias("stored_subtotal"),
        zero_if_null("order_gross").alias("order_gross"),
    )
    claims = requests.select(
        "request_id",
        "requested_utc",
        "order_id",
        trim("promo_code").alias("promo_code"),
    )
    claims = with_promotion(claims, promotions)
    category_totals = (
        semi_join(lines, claims.where(isnotnull("category_id")), "order_id")
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("order_id", "category_id")
        .agg(F.sum(line_gross()).alias("category_gross"))
    )
    claims = join_summary(claims, category_totals, ["order_id", "category_id"])
    first_requests = requests.groupBy("order_id").agg(
        F.min("request_id").alias("first_request")
    )
    claims = stage(
        join_summary(claims, headers.join(first_requests, "order_id"), "order_id")
    )
    outcome_columns = outcome(
        "order_id", "promotion_id", "discount_applied", "times_redeemed"
    )
    results = _redeem_with_restated_subtotals(claims, chunk_rows).select(
        *outcome_columns, "requested_utc"
    )

    redemptions = build_redemptions(results)
    latest_redemptions = redemptions.groupBy("order_id").agg(
        max_by(struct("*"), "request_id").alias("code")
    )
    discounted_orders = orders.join(latest_redemptions, "order_id").withColumns(
        {
            "promotion_id": col("code.promotion_id"),
            "discount_total": col("code.discount_applied"),
            "discount_apportioned": lit(None).cast("boolean"),
            "modified_utc": col("code.redeemed_utc"),
        }
    )
    totals = recalc_totals(discounted_orders, semi_join(lines, redemptions, "order_id"))
    return RedemptionResult(
        results.drop("requested_utc"),
        redemptions,
        increment_redemption_counts(promotions, redemptions),
        totals.orders,
        totals.lines,
    )


def _redeem_with_restated_subtotals(claims: DataFrame, chunk_rows: int) -> DataFrame:
    """Evaluate each claim against the subtotal that results from earlier claims.

    Most claims are the first for their order or have the same eligibility under both subtotals.
    The rest go to `resolve_pending_claims`, and only promotions that gain a claim are re-ranked.
    """

    def rank_claims(df: DataFrame) -> DataFrame:
        eligible_flag = col("eligible").cast("int")
        return add_preceding_sums(
            df, ["promotion_id"], ["request_id"], earlier=eligible_flag
        )

    valid_if_stored, valid_if_restated = (
        claim_reject_reason(column).isNull()
        for column in ("stored_subtotal", "order_gross")
    )
    is_resolved = (valid_if_stored == valid_if_restated) | expr(
        "request_id = first_request"
    )
    eligibility = {
        "eligible": when(is_resolved, valid_if_stored),
        "if_retotalled": valid_if_restated,
    }
    ranked, pending_count = stage_and_aggregate(
        rank_claims(claims.withColumns(eligibility)), count_if(isnull("eligible"))
    )
    if pending_count:
        capacity = expr("max_redemptions - times_redeemed - earlier")
        eligible = resolve_pending_claims(
            ranked.withColumn("room", capacity), chunk_rows
        ).where("eligible")
        resolved = ranked.join(
            eligible.toDF("request_id", "admitted"), "request_id", "left"
        )
        affected_promotions = stage(
            resolved.where("admitted").select("promotion_id").distinct()
        )
        to_rerank = resolved.join(
            affected_promotions, "promotion_id", "left_semi"
        ).withColumn("eligible", coalesce("eligible", "admitted"))
        ranked = stage(
            replace_by_keys(
                ranked, affected_promotions, rank_claims(to_rerank.drop("admitted"))
            )
        )

    accepted = ranked.where(
        "eligible AND ifnull(times_redeemed + earlier < max_redemptions, true)"
    )
    first_accepted = accepted.groupBy("order_id").agg(
        F.min("request_id").alias("retotalled_by")
    )
    subtotal = expr("IF(request_id > retotalled_by, order_gross, stored_subtotal)")
    with_subtotals = join_summary(ranked, first_accepted, "order_id").withColumn(
        "subtotal", subtotal
    )
    return stage(
        _apply_redemption_caps(
            with_subtotals.withColumn("reject_reason", claim_reject_reason())
        )
    )
