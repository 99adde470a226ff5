"""Tests for merging duplicate customers. All customer data is synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import array_repeat, expr, from_json, lit

from tests.support.one_by_one import tier
from tests.support.sessions import configured
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_sql,
    sorted_tuples,
    write_tables,
)
from tillworks import Warehouse
from tillworks.operators import duplicates
from tillworks.plans import merging, orders
from tillworks.plans.bookkeeping import read_all_addresses, append_changes
from tillworks.queries.feeds_sql import CLEAN_CUSTOMER_FEED
from tillworks.queries.loyalty_sql import POST_LOYALTY
from tillworks.queries.masters_sql import FIND_DUPLICATE_CUSTOMERS, LOAD_CUSTOMERS

RUN_TIME = datetime(2021, 7, 1, 2)

LAST_LOADED_SQL = f"""
SELECT coalesce(f.customer_no, 'CUST-' || row_id), max(s.loaded_utc)
FROM ({CLEAN_CUSTOMER_FEED}) f JOIN staged_rows s USING (row_id) GROUP BY 1
"""


class ReferenceCustomerStore:
    """In-memory reference model of customers and order counts that merges one pair at a time."""

    def __init__(self, folder):
        self.by_id = {row["customer_id"]: row for row in read_rows(folder, "customers")}
        self.orders = Counter(
            row["customer_id"] for row in read_rows(folder, "order_headers")
        )
        self.postings = Counter()

    def written(self, folder, **other_tables):
        return write_tables(folder, customers=self.by_id.values(), **other_tables)

    def touch(self, customer, modified_at):
        timestamps = modified_at, customer["created_utc"], customer["modified_utc"]
        customer["modified_utc"] = max(filter(None, timestamps))

    def merge(self, source_id, target_id, merged_at):
        source = self.by_id.get(source_id, {})
        target = self.by_id[target_id]
        if source:
            self.orders[target_id] += self.orders.pop(source_id, 0)
            self.postings[target_id] += self.postings.pop(source_id, 0)
            self.touch(source, merged_at)
        moved_addresses = [{} for _ in source.get("addresses") or []]
        target["addresses"] = (target["addresses"] or []) + moved_addresses
        source.update(status="MERGED", merged_into_id=target_id, addresses=[])
        target_account = target["loyalty"] = target["loyalty"] or {}
        for field in ("points_balance", "lifetime_points"):
            source_account = source.get("loyalty") or {}
            target_account[field] = (target_account.get(field) or 0) + (
                source_account.get(field) or 0
            )
            source_account[field] = 0
        target_account["tier"] = tier(target_account["lifetime_points"])

    def holdings(self, customer_id):
        customer = self.by_id[customer_id]
        addresses = customer["addresses"] or []
        return (
            self.orders[customer_id],
            len(addresses),
            sum(bool((address or {}).get("is_default")) for address in addresses),
            *map(
                (customer["loyalty"] or {}).get,
                ("points_balance", "lifetime_points", "tier"),
            ),
        )

    def described(self, customer_id):
        customer = self.by_id[customer_id]
        return (
            customer_id,
            customer["status"],
            customer["merged_into_id"],
            *self.holdings(customer_id),
        )


def reference_pair_merges(folder, store):
    """Merge duplicate pairs in (target, source) order and summarize each affected customer."""
    affected_ids = set()
    pairs = run_sql(folder, FIND_DUPLICATE_CUSTOMERS)[1]
    for target_id, source_id in sorted(
        (target, source) for source, target, *_ in pairs
    ):
        if "MERGED" not in (
            store.by_id[source_id]["status"],
            store.by_id[target_id]["status"],
        ):
            affected_ids |= {source_id, target_id}
            store.merge(source_id, target_id, RUN_TIME)
    return map(store.described, affected_ids)


def reference_merge_requests(folder, store):
    """Apply merge requests in order and return their outcomes and every customer's final state."""
    target_by_source, accepted, outcomes = {}, [], []
    for request in sorted(
        read_rows(folder, "merge_requests"), key=lambda row: row["request_id"]
    ):
        request_id, source_id, target_id, requested_at = request.values()
        if source_id == target_id is not None:
            outcomes.append(
                (request_id, "Cannot merge a customer into itself", *[None] * 8)
            )
        elif store.by_id.get(target_id, {}).get("status") != "ACTIVE":
            outcomes.append(
                (request_id, "Target customer missing or not active", *[None] * 8)
            )
        else:
            store.merge(source_id, target_id, requested_at)
            target_by_source.setdefault(source_id, target_id)
            accepted.append((request_id, source_id, target_id))
    for request_id, source_id, survivor_id in accepted:
        while survivor_id in target_by_source:
            survivor_id = target_by_source[survivor_id]
        merged_into_id = store.by_id.get(source_id, {}).get("merged_into_id")
        outcomes.append(
            (
                request_id,
                None,
                merged_into_id,
                survivor_id,
                *store.holdings(survivor_id),
            )
        )
    return outcomes, map(store.described, store.by_id)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_duplicate_merges_match_reference_and_preserve_totals(spark, folders, tables):
    warehouse = Warehouse.scratch(spark, folders[tables])

    def compute_totals():
        customer_totals = sorted_tuples(
            warehouse.read("customers"), "count(*)", "sum(loyalty.points_balance)"
        )
        return (
            customer_totals,
            read_all_addresses(warehouse).count(),
            warehouse.read("order_headers").count(),
        )

    totals_before = compute_totals()
    result_df = merging.fix_duplicate_customers(warehouse)
    assert_same_rows(
        result_df.collect(),
        reference_pair_merges(folders[tables], ReferenceCustomerStore(folders[tables])),
    )
    assert compute_totals() == totals_before


def test_chained_duplicates_merge_pairwise_and_dry_run_writes_nothing(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        customers=[
            {
                "customer_no": str(n),
                "email": f"{(n + 1) // 2}@x.invalid",
                "last_name": f"N{n // 2}",
            }
            for n in range(1, 21)
        ]
    )
    pairs_df = merging.fix_duplicate_customers(warehouse, what_if=True)
    assert sorted_tuples(pairs_df) == [(n + 1, n) for n in range(1, 21, 2)]
    assert not (tmp_path / "out").exists()

    strict_pairs_df = duplicates.find_duplicates(
        warehouse.read("customers"), require_phone=True
    )
    assert sorted_tuples(strict_pairs_df) == [
        (n + 1, n, True, False) for n in range(1, 21, 2)
    ]


def test_merge_flattens_addresses_and_new_orders_use_survivor_default(warehouse_of):
    def make_customer(customer_no, email, address_id):
        address = {"address_id": address_id, "address_type": "SHIP", "is_default": True}
        return {
            "customer_no": customer_no,
            "email": f"{email}@x.invalid",
            "addresses": [address],
        }

    warehouse = warehouse_of(
        customers=[
            make_customer("A", "same", 9),
            make_customer("B", "same", 4),
            make_customer("C", "other", 7),
        ],
        work_requests=[{"action": "CREATE_ORDER", "customer_id": n} for n in (1, 3)],
    )
    merging.fix_duplicate_customers(warehouse)
    assert sorted_tuples(
        warehouse.read("addresses"), "customer_id", "address_id", "is_default"
    ) == [(1, 4, False), (1, 9, True), (3, 7, True)]
    assert sorted_tuples(warehouse.read("customers"), "count(addresses)") == [(0,)]
    assert sorted_tuples(orders.create_orders(warehouse), "ship_address_id") == [
        (7,),
        (9,),
    ]


def test_skewed_merge_distributes_addresses_across_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    address_schema = (
        warehouse.read("customers").schema["addresses"].dataType.elementType
    )
    duplicates_df = spark.range(1_000).select(
        expr("id * 5000 AS customer_id"),
        lit("none@x.invalid").alias("email"),
        lit("ACTIVE").alias("status"),
        array_repeat(
            from_json(lit('{"is_default": true}'), address_schema), 1_000
        ).alias("addresses"),
    )
    warehouse.commit(append_changes(customers=duplicates_df))
    with configured(spark, {"spark.sql.codegen.wholeStage": "true"}):
        merging.fix_duplicate_customers(warehouse)

    addresses_df = warehouse.read("addresses")
    assert sorted_tuples(
        addresses_df, "count_if(customer_id = 0)", "count_if(is_default)"
    ) == [(10**6, 1_000)]
    assert sorted_tuples(
        addresses_df.groupBy("_metadata.file_name").count(), "max(count) < 500000"
    ) == [(True,)]


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Write long merge chains in both directions, followed by requests with repeated source IDs."""
    rng = random.Random(0)
    pairs = [(n, n + 1) for n in range(1, 20)] + [(n + 1, n) for n in range(21, 40)]
    pairs += [(rng.randrange(41, 70), rng.randrange(15, 70)) for _ in range(150)]
    account = {"points_balance": 7, "lifetime_points": 900, "tier": "GOLD"}
    return write_tables(
        tmp_path_factory.mktemp("tangled"),
        customers=[{"customer_no": str(n), "loyalty": account} for n in range(70)],
        merge_requests=[
            {"source_id": source, "target_id": target} for source, target in pairs
        ],
    )


@pytest.mark.parametrize("tables", ["odd", "tangled", "sf0.01"])
def test_merge_requests_match_reference(spark, folders, tangled, tables):
    folder = folders.get(tables, tangled)
    warehouse = Warehouse.scratch(spark, folder)
    expected_outcomes, expected_customers = reference_merge_requests(
        folder, ReferenceCustomerStore(folder)
    )
    assert_same_rows(merging.merge_customers(warehouse).collect(), expected_outcomes)
    summary_df = merging.describe_customers(warehouse, warehouse.read("customers"))
    assert_same_rows(summary_df.collect(), expected_customers)


def reference_customer_maintenance(folder, temp_dir):
    """Yield each customer's expected state after maintenance.

    The customer load and loyalty postings use the reference SQL; merges are applied sequentially.
    """
    store = ReferenceCustomerStore(folder)
    last_loaded = dict(run_sql(folder, LAST_LOADED_SQL)[1])
    null_row = dict.fromkeys(next(iter(store.by_id.values())))
    columns, loaded_rows = run_sql(folder, LOAD_CUSTOMERS)
    for row in (dict(zip(columns, row)) for row in loaded_rows):
        customer = store.by_id.setdefault(row["customer_id"], dict(null_row))
        customer.update(row)
        store.touch(customer, last_loaded.get(row["customer_no"]))

    sales_tables = {
        name: read_rows(folder, name) for name in ("order_headers", "payments")
    }
    loyalty_rows = run_sql(
        store.written(temp_dir / "loaded", **sales_tables), POST_LOYALTY
    )[1]
    for customer_id, _, posting_count, *account in loyalty_rows:
        store.postings[customer_id] = posting_count
        fields = "points_balance", "lifetime_points", "tier"
        store.by_id[customer_id]["loyalty"] = dict(zip(fields, account))

    reference_merge_requests(folder, store)
    reference_pair_merges(store.written(temp_dir / "merged"), store)
    for customer_id, customer in store.by_id.items():
        *counts, balance, _, loyalty_tier = store.holdings(customer_id)
        balance = customer["loyalty"] and (balance or 0)
        posting_count = store.postings[customer_id]
        attributes = map(
            customer.get, ("customer_no", "status", "merged_into_id", "modified_utc")
        )
        yield customer_id, *attributes, *counts, posting_count, balance, loyalty_tier, (
            balance if posting_count else None
        )


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_maintenance_matches_reference_and_keeps_running_balances_consistent(
    spark, folders, tables, tmp_path
):
    warehouse = Warehouse.scratch(spark, folders[tables])
    actual = merging.maintain_customers(warehouse, RUN_TIME).collect()
    assert_same_rows(actual, reference_customer_maintenance(folders[tables], tmp_path))

    customers_df = warehouse.read("customers")
    account_ids = dict(
        sorted_tuples(customers_df, "customer_id", "loyalty.loyalty_account_id")
    )
    ledger = sorted(warehouse.read("loyalty_transactions").collect())
    balances = {}
    assert [row.loyalty_txn_id for row in ledger] == list(range(1, len(ledger) + 1))
    for row in ledger:
        balance_before = row.balance_after - row.points
        assert balances.get(row.customer_id, balance_before) == balance_before
        assert row.loyalty_account_id == account_ids[row.customer_id]
        balances[row.customer_id] = row.balance_after
