"""Detect duplicate customers and merge their records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.functions.retail import has_status
from tillworks.functions.text import normalize_text
from tillworks.functions.verdicts import first_reason, is_accepted, outcome
from tillworks.operators.addresses import count_addresses
from tillworks.operators.chains import follow_links, compute_upstream_totals
from tillworks.operators.customers import latest_modified_utc
from tillworks.operators.folding import CHUNK_ROWS, FoldSpec
from tillworks.operators.joins import join_summary, semi_join, union_all
from tillworks.operators.loyalty import credit_accounts
from tillworks.session import run_in_parallel, materialize, stage, stage_and_aggregate

_MERGE_COLUMNS = ["request_id", "source_id", "target_id", "requested_utc"]
_COUNT_COLUMNS = ["order_count", "address_count", "default_address_count"]


def find_duplicates(customers: DataFrame, require_phone: bool = False) -> DataFrame:
    """Pair each active customer with the oldest one that shares its email, or surname and phone.

    A group of n customers yields n - 1 pairs, so even a heavily skewed key, such as a placeholder
    email, costs one row per customer. Each source has at most two targets. Customers with the same
    surname and no phone count as duplicates unless `require_phone` is set.
    """
    email = normalize_text("email")
    surname = normalize_text("last_name")
    phone = coalesce("phone", lit(""))
    if require_phone:
        surname = when(phone != "", surname)

    def build_match_key(by_email: bool, first: Column, second: Column) -> Column:
        return struct(
            lit(by_email).alias("by_email"), first.alias("a"), second.alias("b")
        )

    match_keys = array(
        build_match_key(True, email, lit("")), build_match_key(False, surname, phone)
    )
    key_cols = ["by_email", "a", "b"]
    candidates = (
        customers.where(has_status("ACTIVE"))
        .select(col("customer_id").alias("source_id"), inline(match_keys))
        .where("a IS NOT NULL AND (a <> '' OR b <> '')")
    )
    duplicate_groups = (
        candidates.groupBy(key_cols)
        .agg(F.min("source_id").alias("target_id"), count("*").alias("members"))
        .where("members > 1")
    )
    return (
        join_summary(candidates, duplicate_groups, key_cols, "inner")
        .where("source_id <> target_id")
        .groupBy("source_id", "target_id")
        .agg(
            bool_or("by_email").alias("by_email"),
            bool_or(~col("by_email")).alias("by_name_phone"),
        )
    )


def resolve_merges(pairs: DataFrame) -> DataFrame:
    """Select the lowest surviving target id for each source in the `find_duplicates` pairs.

    Merges are not transitive, so this is not a connected-components problem. A target has the
    lowest id in one of its two groups and thus at most one target of its own. Targets therefore
    form chains that alternate between surviving and merged, starting with the oldest surviving.
    """
    pairs = materialize(pairs.select("source_id", "target_id"))
    links = semi_join(
        pairs.selectExpr("source_id AS node", "target_id AS next"),
        pairs.selectExpr("target_id AS node"),
        "node",
    )
    merged_targets = (
        follow_links(links).where("hops % 2 = 1").selectExpr("node AS target_id")
    )
    valid_pairs = pairs.join(merged_targets, "target_id", "left_anti")
    return valid_pairs.groupBy("source_id").agg(F.min("target_id").alias("target_id"))


def validate_merges(
    requests: DataFrame, customers: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add a `reject_reason` to manual merge requests, as if applied in `request_id` order.

    A target must be active. It becomes inactive at the first accepted request that merges it into
    another customer.
    """
    inactive_reason = "Target customer missing or not active"
    reason = first_reason(
        (expr("source_id = target_id"), "Cannot merge a customer into itself"),
        (expr("NOT status <=> 'ACTIVE'"), inactive_reason),
    )
    statuses = customers.selectExpr("customer_id AS target_id", "status")
    prevalidated = stage(
        requests.join(statuses, "target_id", "left").select(
            *_MERGE_COLUMNS, reason.alias("reject_reason")
        )
    )
    effective_merges = _find_effective_merges(
        prevalidated.where(is_accepted() & isnotnull("source_id")), chunk_rows
    )
    already_merged_reason = when(expr("request_id > gone_at"), inactive_reason)
    return join_summary(prevalidated, effective_merges, "target_id").select(
        *_MERGE_COLUMNS,
        coalesce("reject_reason", already_merged_reason).alias("reject_reason"),
    )


def _first_merge_per_source(requests: DataFrame, name: str) -> DataFrame:
    """Return the first merge request id per source customer, with `target_id` as the join key."""
    by_source = requests.groupBy(col("source_id").alias("target_id"))
    return by_source.agg(F.min("request_id").alias(name))


def _find_effective_merges(valid_requests: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the id of the request that merges each source customer, as `gone_at`.

    A request is accepted unless an earlier accepted request has merged its target into another
    customer. Requests with a single such dependency form chains that alternate between accepted
    and rejected, and each chain is resolved in one pass. With multiple dependencies, a pass may
    resolve only a few requests. Iteration therefore stops once a pass fails to halve the pending
    requests, or they fit in one chunk, and the remainder is resolved sequentially.
    """
    pairs = valid_requests.groupBy("source_id", "target_id").agg(
        F.min("request_id").alias("request_id")
    )
    pending, pending_count = stage_and_aggregate(pairs, count("*"))
    accepted_dfs = [pending.limit(0)]
    while pending_count:
        accepted, unresolved = _resolve_dependency_chains(pending)
        accepted_dfs.append(accepted)
        previous_count = pending_count
        pending, pending_count = stage_and_aggregate(unresolved, count("*"))
        if 2 * pending_count <= chunk_rows or 2 * pending_count > previous_count:
            break
    if pending_count:
        accepted_dfs.append(_resolve_merges_sequentially(pending, chunk_rows))
    return _first_merge_per_source(union_all(*accepted_dfs), "gone_at")


def _resolve_dependency_chains(pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Traverse single-dependency chains and return the accepted and unresolved requests."""
    first_merges = stage(_first_merge_per_source(pending, "rival"))
    later_merges = pending.join(
        first_merges.selectExpr("rival AS request_id"), "request_id", "left_anti"
    )
    links = (
        pending.join(first_merges, "target_id", "left")
        .transform(
            join_summary, _first_merge_per_source(later_merges, "second"), "target_id"
        )
        .where("second IS NULL OR second > request_id")
        .selectExpr("request_id AS node", "IF(rival < request_id, rival, NULL) AS next")
    )
    resolved = (
        follow_links(links)
        .where("end IS NULL")
        .selectExpr("node AS request_id", "hops")
    )
    accepted = stage(
        pending.join(resolved.where("hops % 2 = 1"), "request_id", "left_semi")
    )
    return accepted, (
        pending.join(resolved, "request_id", "left_anti")
        .transform(
            join_summary, _first_merge_per_source(accepted, "gone_at"), "target_id"
        )
        .where("gone_at IS NULL OR gone_at > request_id")
        .drop("gone_at")
    )


def _merge_if_target_active(accounts: list[list[int]], steps: list[tuple]) -> bool:
    if any(
        merge_count and not is_source
        for (merge_count,), (is_source,) in zip(accounts, steps)
    ):
        return False
    for state, (is_source,) in zip(accounts, steps):
        state[0] += is_source
    return True


def _resolve_merges_sequentially(pending: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the accepted requests by folding over a source step and a target step for each."""
    steps = pending.selectExpr(
        "request_id",
        "0 AS tangle",
        "0L AS gone",
        "stack(2, source_id, 1L, target_id, 0L) AS (customer_id, leaves)",
    )
    fold = FoldSpec(
        "tangle",
        "customer_id",
        {"gone": col("leaves")},
        expr("leaves = 1 OR gone = 0"),
        _merge_if_target_active,
        ["leaves"],
    )
    merged_sources = fold.apply(steps, chunk_rows).where("granted AND leaves = 1")
    return merged_sources.selectExpr("request_id", "customer_id AS source_id")


def get_reassigned_rows(df: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return only the rows of merged customers, with `customer_id` remapped to the survivor."""
    matched = df.join(survivors, "customer_id")
    return matched.withColumn("customer_id", col("survivor_id")).drop("survivor_id")


def remap_to_survivors(df: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return all rows, with the `customer_id` of merged customers remapped to the survivor."""
    resolved_id = coalesce("survivor_id", "customer_id")
    joined = df.join(survivors, "customer_id", "left")
    return joined.withColumn("customer_id", resolved_id).drop("survivor_id")


def reassign_addresses(addresses: DataFrame, survivors: DataFrame) -> DataFrame:
    """Reassign merged customers' addresses as non-default, preserving the survivors' defaults."""
    return get_reassigned_rows(addresses, survivors).withColumn(
        "is_default", lit(False)
    )


class MergeResult(NamedTuple):
    """The updated source and target customers, and the `survivor_id` of each source."""

    customers: DataFrame
    survivors: DataFrame


def merge_customers(customers: DataFrame, merges: DataFrame) -> MergeResult:
    """Apply accepted merges to the customers, transferring loyalty points along merge chains.

    Everything a source owns is transferred by its first merge; later ones only update its merge
    link, and an unknown source transfers nothing. Every target is enrolled in loyalty if needed and
    has its tier recalculated. A source keeps its zeroed account and its tier as of the merge, and
    each merge counts toward its `modified_utc`.
    """
    source_merges = merges.groupBy(col("source_id").alias("customer_id")).agg(
        min_by("target_id", "request_id").alias("next"),
        max_by("target_id", "request_id").alias("last_target"),
        F.max("requested_utc").alias("merged_utc"),
    )
    targets = merges.selectExpr(
        "target_id AS customer_id", "true AS is_target"
    ).distinct()
    affected = stage(
        customers.join(
            stage(source_merges.join(targets, "customer_id", "full")), "customer_id"
        )
    )
    lifetime_points = zero_if_null("loyalty.lifetime_points")
    nodes = affected.select(
        col("customer_id").alias("node"), "next", lifetime_points.alias("amount")
    )
    chain_ends, upstream_totals = run_in_parallel(
        customers.sparkSession,
        lambda: follow_links(nodes.dropna()),
        lambda: compute_upstream_totals(nodes),
    )
    survivors = chain_ends.selectExpr("node AS customer_id", "end AS survivor_id")

    reassigned = get_reassigned_rows(affected, survivors)
    balances = reassigned.groupBy("customer_id").agg(
        F.sum("loyalty.points_balance").alias("points")
    )
    credited = credit_accounts(
        affected.where("is_target")
        .join(upstream_totals.toDF("customer_id", "total"), "customer_id")
        .join(balances, "customer_id", "left")
        .withColumns(
            {
                "balance_change": zero_if_null("points"),
                "lifetime_change": col("total") - lifetime_points,
            }
        ),
        customers,
    )
    updated = union_all(
        credited.select(affected.columns), affected.where(isnull("is_target"))
    )

    zeroed_loyalty = col("loyalty")
    for field_name in ("points_balance", "lifetime_points"):
        zeroed_loyalty = zeroed_loyalty.withField(field_name, lit(0).cast("bigint"))
    merged_sources = updated.where(isnotnull("next")).withColumns(
        {
            "status": lit("MERGED"),
            "merged_into_id": col("last_target"),
            "modified_utc": latest_modified_utc("merged_utc"),
            "loyalty": zeroed_loyalty,
        }
    )
    surviving = updated.where(isnull("next"))
    return MergeResult(
        union_all(surviving, merged_sources).select(customers.columns), survivors
    )


def _with_order_and_address_counts(
    customers: DataFrame, orders: DataFrame, addresses: DataFrame
) -> DataFrame:
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("order_count"))
    joined = customers.join(order_counts, "customer_id", "left")
    return joined.join(count_addresses(addresses), "customer_id", "left").fillna(
        0, _COUNT_COLUMNS
    )


def summarize_customers(
    customers: DataFrame, orders: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Summarize each customer's orders, addresses and loyalty points for merge review."""
    return _with_order_and_address_counts(customers, orders, addresses).select(
        "customer_id",
        "status",
        "merged_into_id",
        *_COUNT_COLUMNS,
        "loyalty.points_balance",
        "loyalty.lifetime_points",
        "loyalty.tier",
    )


def build_customer_snapshot(
    customers: DataFrame, orders: DataFrame, ledger: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return each customer's last modified time, record counts, and account and ledger balances."""
    ledger_summary = ledger.groupBy("customer_id").agg(
        count("*").alias("txn_count"),
        max_by("balance_after", "loyalty_txn_id").alias("last_balance_after"),
    )
    balance = when(isnotnull("loyalty"), zero_if_null("loyalty.points_balance"))
    snapshot = _with_order_and_address_counts(customers, orders, addresses).join(
        ledger_summary, "customer_id", "left"
    )
    return snapshot.select(
        *("customer_id", "customer_no", "status", "merged_into_id"),
        latest_modified_utc().alias("modified_utc"),
        *_COUNT_COLUMNS,
        zero_if_null("txn_count").alias("txn_count"),
        balance.alias("points_balance"),
        *("loyalty.tier", "last_balance_after"),
    )


def build_merge_outcomes(
    validated_requests: DataFrame, survivors: DataFrame, customer_summary: DataFrame
) -> DataFrame:
    """Return each request's outcome with its source's current merge link and survivor's summary."""
    survivor_summary = customer_summary.drop(
        "status", "merged_into_id"
    ).withColumnRenamed("customer_id", "survivor_id")
    links = customer_summary.selectExpr(
        "customer_id AS source_id", "merged_into_id AS source_merged_into_id"
    )
    return (
        validated_requests.join(links, "source_id", "left")
        .join(
            survivors.withColumnRenamed("customer_id", "target_id"), "target_id", "left"
        )
        .withColumn("survivor_id", coalesce("survivor_id", "target_id"))
        .transform(join_summary, survivor_summary, "survivor_id")
        .select(outcome("source_merged_into_id", *survivor_summary.columns))
    )


def resolve_merge_chains(customers: DataFrame) -> DataFrame:
    """Follow each merged customer's merge chain to its current surviving record.

    The `outcome` is RESOLVED, BROKEN (a link is null or references an unknown customer) or CYCLE.
    """
    links = customers.where(has_status("MERGED")).selectExpr(
        "customer_id AS node", "merged_into_id AS next"
    )
    survivors = customers.where(~has_status("MERGED")).selectExpr(
        "customer_id AS end", "customer_id AS survivor_id", "status AS survivor_status"
    )
    is_resolved = isnotnull("survivor_id")
    outcome = (
        when(is_resolved, "RESOLVED").when(col("has_end"), "BROKEN").otherwise("CYCLE")
    )
    return (
        follow_links(links)
        .join(survivors, "end", "left")
        .select(
            col("node").alias("customer_id"),
            outcome.alias("outcome"),
            "survivor_id",
            "survivor_status",
            when(is_resolved, col("hops")).cast("int").alias("hops"),
        )
    )
