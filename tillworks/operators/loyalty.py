"""Loyalty points: accruals, clawbacks, and account and tier updates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.functions.money import FACTOR_TYPE, divide, to_money, zero_if_null
from tillworks.functions.retail import (
    has_status,
    is_reportable,
    is_return_refund,
    order_placed_date,
)
from tillworks.functions.verdicts import first_reason
from tillworks.operators.sequencing import (
    highest,
    add_global_row_number,
    add_preceding_sums,
)
from tillworks.settings import DEFAULT_SETTINGS, Settings

# Lifetime points needed for each tier, highest first.
TIER_THRESHOLDS = {"PLATINUM": 50_000, "GOLD": 10_000, "SILVER": 2_500}
DEFAULT_TIER = "BRONZE"


def tier_for(lifetime_points: Column) -> Column:
    """Return the highest tier that the given lifetime points qualify for."""
    tier_conditions = [
        (lifetime_points >= threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return first_reason(*tier_conditions).otherwise(DEFAULT_TIER)


def _points_eligible_amount() -> Column:
    return to_money(greatest(col("subtotal") - col("discount_total"), lit(0)))


def points_earned(settings: Settings) -> Column:
    """Compute points on the subtotal net of header discount, in order currency, rounded down."""
    return floor(_points_eligible_amount() * settings.points_rate).cast("bigint")


def compute_earned_points(
    orders: DataFrame, settings: Settings, timestamp_column: str = "modified_utc"
) -> DataFrame:
    """Build an EARN posting for each order, including orders that earn 0 points."""
    return orders.withColumn("points", points_earned(settings)).selectExpr(
        "customer_id",
        "order_id",
        "'EARN' AS txn_type",
        "points",
        "bigint(NULL) AS payment_id",
        f"{timestamp_column} AS created_utc",
    )


def _net_factor() -> Column:
    grand_total = col("grand_total")
    return coalesce(
        divide(grand_total - col("tax_total"), grand_total, 6), lit(1)
    ).cast(FACTOR_TYPE)


def clawback_points(refund: Column, settings: Settings) -> Column:
    """Compute the (negative) points for a refund, net of its prorated share of the order's tax."""
    net_refund = (refund * _net_factor()).cast("decimal(26,10)")
    return -floor(net_refund * settings.points_rate).cast("bigint")


def loyalty_accruals(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the points accrued per reportable order, excluding orders that earn none."""
    accruals = orders.where(is_reportable()).select(
        "order_id",
        "customer_id",
        order_placed_date().alias("order_date"),
        "currency_code",
        _points_eligible_amount().alias("net_amount"),
        lit(settings.points_rate).cast(FACTOR_TYPE).alias("points_rate"),
        points_earned(settings).alias("points"),
        lit("EARN").alias("txn_type"),
    )
    return accruals.where("points <> 0")


def compute_loyalty_clawbacks(
    payments: DataFrame, orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the points to claw back for each refund of returned goods."""
    refunds = payments.where(is_return_refund()).select(
        "payment_id",
        "order_id",
        "processed_utc",
        to_money(-col("amount")).alias("refund_amount"),
    )
    return refunds.join(orders, "order_id").select(
        "payment_id",
        "order_id",
        "customer_id",
        "refund_amount",
        _net_factor().alias("net_factor"),
        clawback_points(col("refund_amount"), settings).alias("points"),
        lit("REDEEM").alias("txn_type"),
        col("processed_utc").alias("created_utc"),
    )


def credit_accounts(account_holders: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply `balance_change` and `lifetime_change` to loyalty accounts and recompute their tiers.

    `account_holders` is a subset of `customers`. Customers without an account are flagged
    `newly_enrolled` and assigned the next available account ids, in `customer_id` order.
    """
    last_id = highest(customers, "loyalty.loyalty_account_id")
    numbered = add_global_row_number(
        account_holders, [isnotnull("loyalty"), "customer_id"], "_next_id", last_id
    )
    lifetime_points = zero_if_null("loyalty.lifetime_points") + col("lifetime_change")
    account = struct(
        expr(
            "IF(loyalty IS NULL, _next_id, loyalty.loyalty_account_id) AS loyalty_account_id"
        ),
        tier_for(lifetime_points).alias("tier"),
        (zero_if_null("loyalty.points_balance") + col("balance_change")).alias(
            "points_balance"
        ),
        lifetime_points.alias("lifetime_points"),
    )
    credited = numbered.withColumns(
        {"newly_enrolled": isnull("loyalty"), "loyalty": account}
    )
    return credited.drop("_next_id", "balance_change", "lifetime_change")


class PointsPostingResult(NamedTuple):
    """The updated customers and the new ledger transactions from posting points."""

    customers: DataFrame
    transactions: DataFrame


def post_points(
    customers: DataFrame, postings: DataFrame, last_txn_id: int
) -> PointsPostingResult:
    """Post points to accounts, enrolling customers as needed, even for zero-point postings.

    All postings affect the balance, which may go negative; lifetime points never decrease.
    Postings for unknown customers are ignored. Transaction ids continue from `last_txn_id`, sorted
    by time, order and payment, and each transaction has its running balance in `balance_after`.
    """
    point_deltas = postings.groupBy("customer_id").agg(
        F.sum("points").alias("balance_change"),
        F.sum(greatest("points", lit(0))).alias("lifetime_change"),
        count_if(col("points") != 0).alias("txn_count"),
    )
    account_holders = customers.join(point_deltas, "customer_id")
    account_holders = credit_accounts(
        account_holders.withColumn("opening", zero_if_null("loyalty.points_balance")),
        customers,
    )
    accounts = account_holders.selectExpr(
        "customer_id", "loyalty.loyalty_account_id", "opening"
    )
    sort_columns = ["created_utc", "order_id", "payment_id"]
    nonzero_postings = postings.where("points <> 0").select(
        "customer_id", "txn_type", "points", *sort_columns
    )
    numbered = add_global_row_number(
        nonzero_postings.join(accounts, "customer_id"),
        sort_columns,
        "loyalty_txn_id",
        last_txn_id,
    )
    transactions = add_preceding_sums(
        numbered, ["customer_id"], ["loyalty_txn_id"], earlier=col("points")
    )
    balance = expr("opening + earlier + points")
    return PointsPostingResult(
        account_holders, transactions.withColumn("balance_after", balance)
    )


def restate_ledger(ledger: DataFrame, account_holders: DataFrame) -> DataFrame:
    """Remap the holders' transactions to their accounts and derive balances from the current ones.

    Points with no transaction, such as those from a merged account, count as the opening balance.
    """
    accounts = account_holders.select(
        "customer_id", "loyalty.loyalty_account_id", "loyalty.points_balance"
    )
    txns = ledger.drop("loyalty_account_id").join(accounts, "customer_id")
    with_later_points = add_preceding_sums(
        txns, ["customer_id"], [desc("loyalty_txn_id")], later=txns["points"]
    )
    return with_later_points.withColumn("balance_after", expr("points_balance - later"))


def enroll_and_retier(customers: DataFrame) -> DataFrame:
    """Enroll or re-tier customers as needed, returning those rows with `change` and `old_tier`."""
    expected_tier = tier_for(zero_if_null("loyalty.lifetime_points"))
    needs_change = when(isnull("loyalty"), has_status("ACTIVE")).otherwise(
        ~col("loyalty.tier").eqNullSafe(expected_tier)
    )
    customers_to_update = customers.where(needs_change).selectExpr(
        "*", "loyalty.tier AS old_tier", "0L AS balance_change", "0L AS lifetime_change"
    )
    updated = credit_accounts(customers_to_update, customers)
    return updated.withColumn(
        "change", expr("IF(newly_enrolled, 'ENROLLED', 'RETIERED')")
    )
