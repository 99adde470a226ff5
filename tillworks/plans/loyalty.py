"""Jobs that maintain loyalty accounts."""

from pyspark.sql import DataFrame

from tillworks.functions.retail import has_status
from tillworks.operators import loyalty
from tillworks.operators.fulfilment import SHIPPED_STATUSES
from tillworks.operators.joins import union_all
from tillworks.plans.bookkeeping import append_changes, publish, upsert_changes
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import ChangeSet, Warehouse


def points_changes(warehouse: Warehouse, postings: DataFrame) -> ChangeSet:
    """Build the account and ledger changes that apply loyalty point postings."""
    return _prepare_postings(warehouse, postings)[1]


def _prepare_postings(
    warehouse: Warehouse, postings: DataFrame
) -> tuple[DataFrame, ChangeSet]:
    last_id = warehouse.last_id("loyalty_transactions")
    updated_customers, entries = loyalty.post_points(
        warehouse.read("customers"), postings, last_id
    )
    return updated_customers, upsert_changes(
        customers=updated_customers
    ) | append_changes(loyalty_transactions=entries)


def build_loyalty_accruals(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the table of points earned per order."""
    accruals = loyalty.loyalty_accruals(warehouse.read("order_headers"), settings)
    return publish(warehouse, "loyalty_accruals", accruals)


def post_loyalty(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post points for shipped orders and clawbacks for refunds that are not yet in the ledger.

    Returns the updated accounts.
    """
    orders, payments, ledger = warehouse.read_all(
        "order_headers", "payments", "loyalty_transactions"
    )
    shipped_orders = orders.where(has_status(*SHIPPED_STATUSES))
    unposted_orders = shipped_orders.join(
        ledger.where("txn_type = 'EARN'"), "order_id", "left_anti"
    )
    earned_points = loyalty.compute_earned_points(unposted_orders, settings)
    unposted_payments = payments.join(ledger, "payment_id", "left_anti")
    postings = union_all(
        earned_points,
        loyalty.compute_loyalty_clawbacks(unposted_payments, orders, settings),
    )
    updated_customers, changes = _prepare_postings(
        warehouse, materialize(postings.select(earned_points.columns))
    )
    warehouse.commit(changes)
    return updated_customers.select(
        "customer_id",
        "newly_enrolled",
        "txn_count",
        "loyalty.points_balance",
        "loyalty.lifetime_points",
        "loyalty.tier",
    )


def enroll_and_retier_loyalty(warehouse: Warehouse) -> DataFrame:
    """Open an account for each active customer without one, and correct stale tiers."""
    updated_customers = loyalty.enroll_and_retier(warehouse.read("customers"))
    warehouse.commit(upsert_changes(customers=updated_customers))
    return updated_customers.selectExpr(
        "customer_id",
        "loyalty.loyalty_account_id",
        "change",
        "loyalty.lifetime_points",
        "old_tier",
        "loyalty.tier AS new_tier",
    )
