"""Customer merge and deduplication jobs, and the customer master maintenance pipeline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tillworks.functions.dates import moment, utc_now
from tillworks.functions.verdicts import is_accepted
from tillworks.operators import duplicates
from tillworks.operators.addresses import ADDRESS_KEY, explode_addresses
from tillworks.operators.joins import upsert
from tillworks.operators.loyalty import restate_ledger
from tillworks.plans.bookkeeping import (
    read_all_addresses,
    append_changes,
    mark_read,
    read_unconsumed_rows,
    upsert_changes,
)
from tillworks.plans.loyalty import post_loyalty
from tillworks.plans.masters import load_customers
from tillworks.session import run_in_parallel, stage
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import ChangeSet, Warehouse


def _commit_merges(
    warehouse: Warehouse, merges: DataFrame, extra_changes: ChangeSet
) -> duplicates.MergeResult:
    """Reassign all source customer data in one atomic commit, so no merge is partially applied.

    Also migrates addresses still nested in any customer row to the `addresses` table.
    """
    customers, orders, ledger = warehouse.read_all(
        "customers", "order_headers", "loyalty_transactions"
    )
    merge_result = duplicates.merge_customers(customers.drop("addresses"), merges)
    merged_customers, survivors = run_in_parallel(
        warehouse.spark,
        lambda: stage(merge_result.customers),
        lambda: stage(merge_result.survivors),
    )
    customers_with_addresses = customers.where(isnotnull("addresses"))
    reassigned_addresses = duplicates.reassign_addresses(
        read_all_addresses(warehouse), survivors
    )
    changes = upsert_changes(
        customers=upsert(
            customers_with_addresses.drop("addresses"), merged_customers, "customer_id"
        ),
        addresses=upsert(
            explode_addresses(customers_with_addresses),
            reassigned_addresses,
            list(ADDRESS_KEY),
        ),
        order_headers=duplicates.get_reassigned_rows(orders, survivors),
    )
    if warehouse.has("loyalty_transactions"):
        surviving_customers = merged_customers.join(
            survivors, "customer_id", "left_anti"
        )
        remapped_ledger = duplicates.remap_to_survivors(ledger, survivors)
        changes |= upsert_changes(
            loyalty_transactions=restate_ledger(remapped_ledger, surviving_customers)
        )
    warehouse.commit(changes | extra_changes)
    return duplicates.MergeResult(merged_customers, survivors)


def describe_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Summarize the orders, addresses and loyalty points of the given customers."""
    orders = warehouse.read("order_headers")
    return duplicates.summarize_customers(
        customers, orders, read_all_addresses(warehouse)
    )


def fix_duplicate_customers(
    warehouse: Warehouse,
    what_if: bool = False,
    require_phone: bool = False,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge duplicate customers and return a post-merge summary of each source and target.

    With `what_if`, do a dry run that only returns the (source_id, target_id) pairs to be merged.
    Source records are marked as modified at `run_time`, which defaults to now.
    """
    duplicate_pairs = duplicates.find_duplicates(
        warehouse.read("customers"), require_phone
    )
    merges = stage(duplicates.resolve_merges(duplicate_pairs))
    if what_if:
        return merges
    request_columns = {
        "request_id": col("source_id"),
        "requested_utc": moment(run_time or utc_now()),
    }
    merge_result = _commit_merges(warehouse, merges.withColumns(request_columns), {})
    return describe_customers(warehouse, merge_result.customers)


def merge_customers(warehouse: Warehouse) -> DataFrame:
    """Apply pending `merge_requests` in sequence and return the outcome of each.

    The requests and their reject reasons are appended to `merge_outcomes`.
    """
    requests = read_unconsumed_rows(warehouse, "merge_requests", "merging")
    validated = stage(duplicates.validate_merges(requests, warehouse.read("customers")))
    tracking_changes = append_changes(merge_outcomes=validated) | mark_read(
        warehouse, "merging"
    )
    customers, survivors = _commit_merges(
        warehouse, validated.where(is_accepted()), tracking_changes
    )
    return duplicates.build_merge_outcomes(
        validated, survivors, describe_customers(warehouse, customers)
    )


def maintain_customers(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the customer feed, post loyalty points, apply merge requests and deduplicate.

    Each step is incremental and commits atomically, so an interrupted run is safe to restart.
    Returns a snapshot of all customers after the run.
    """
    load_customers(warehouse)
    post_loyalty(warehouse, settings)
    merge_customers(warehouse)
    fix_duplicate_customers(warehouse, run_time=run_time)
    tables = warehouse.read_all("customers", "order_headers", "loyalty_transactions")
    return duplicates.build_customer_snapshot(*tables, read_all_addresses(warehouse))
