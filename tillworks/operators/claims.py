"""Resolve interdependent promo claims by iterating over a shrinking worklist.

A claim is `eligible` if it passes every check other than its promotion's cap. Accepting a claim
recalculates the order total, which can change whether later claims on that order meet a minimum
spend. Those claims are pending, and their outcomes affect the capacity left under a cap for claims
on other orders.

Only orders with a pending claim enter the worklist. Each pass resolves all claims whose order's
earlier claims have a known outcome, and drops fully resolved orders. A claim depends only on
earlier claims, so each pass resolves at least the first pending one. Once the worklist fits in a
single task, the remainder is processed sequentially.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from tillworks.operators.folding import CHUNK_ROWS
from tillworks.operators.joins import join_summary, semi_join
from tillworks.operators.sequencing import add_preceding_sums
from tillworks.session import (
    run_in_parallel,
    new_scratch_path,
    stage,
    stage_and_aggregate,
)

log = logging.getLogger(__name__)

_ELIGIBILITY_SCHEMA = "request_id bigint, eligible boolean"


def resolve_pending_claims(
    claims: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the `request_id` and resolved `eligible` flag of each pending claim.

    `claims` must also have `order_id` and `promotion_id`. Pending claims have a null `eligible`,
    and are eligible only when their order's recalculation state matches `if_retotalled`. `room` is
    the cap minus stored redemptions and earlier eligible claims, or null if there is no cap.
    """
    spark = claims.sparkSession
    results_path = new_scratch_path(spark, "claims")
    worklist, row_count = _build_worklist(claims.withColumn("is_news", lit(False)))
    while row_count > chunk_rows:
        log.info("%d promo claims are on orders in doubt", row_count)
        evaluated = stage(_resolve_by_rank_bounds(worklist))
        resolved = evaluated.where("is_news").select("request_id", "eligible")
        (worklist, row_count), _ = run_in_parallel(
            spark,
            lambda: _build_worklist(evaluated),
            lambda: resolved.write.parquet(results_path, "append"),
        )
    _resolve_sequentially(worklist).write.parquet(results_path, "append")
    return spark.read.schema(_ELIGIBILITY_SCHEMA).parquet(results_path)


def _build_worklist(claims: DataFrame) -> tuple[DataFrame, int]:
    """Return the claims needed for the next pass and their row count.

    `is_news` flags newly resolved claims. A newly eligible claim must still be deducted from the
    `room` of later claims, so it is retained for one more pass even if its order is fully resolved.
    """
    candidates = claims.where("eligible IS NOT false").select(
        "request_id",
        "order_id",
        "promotion_id",
        "eligible",
        "if_retotalled",
        "room",
        "is_news",
    )
    pending_order_claims = semi_join(
        candidates.where("NOT is_news"), claims.where(isnull("eligible")), "order_id"
    )
    return stage_and_aggregate(
        pending_order_claims.unionByName(candidates.where("is_news")), count("*")
    )


def _resolve_by_rank_bounds(worklist: DataFrame) -> DataFrame:
    """Run one pass: bound each claim's rank under its cap and resolve claims where conclusive."""
    counts = {
        "taken": col("is_news").cast("int"),
        "rivals": isnull("eligible").cast("int"),
    }
    ranked = add_preceding_sums(worklist, ["promotion_id"], ["request_id"], **counts)
    ranked = ranked.withColumn("room", col("room") - col("taken"))
    first_claims = ranked.groupBy("order_id").agg(
        expr(
            "min(request_id) FILTER (WHERE eligible AND (room > rivals) IS NOT false) AS sure"
        ),
        expr("min(request_id) FILTER (WHERE (room > 0) IS NOT false) AS possible"),
    )
    eligibility = expr("""CASE WHEN sure < request_id THEN if_retotalled
                WHEN (possible < request_id) IS NOT true THEN NOT if_retotalled END""")
    return join_summary(ranked, first_claims, "order_id").withColumns(
        {
            "eligible": coalesce("eligible", eligibility),
            "is_news": isnull("eligible") & eligibility.isNotNull(),
        }
    )


def _resolve_sequentially(worklist: DataFrame) -> DataFrame:
    """Resolve a bounded-size worklist in request order on a single partition."""

    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        used_capacity = Counter()
        recalculated_orders = set()
        for batch in batches:
            results = []
            for claim in batch.to_pylist():
                order_id = claim["order_id"]
                promotion_id = claim["promotion_id"]
                capacity = claim["room"]
                eligible = claim["eligible"]
                newly_eligible = claim["is_news"]
                if eligible is None:
                    eligible = newly_eligible = (
                        order_id in recalculated_orders
                    ) == claim["if_retotalled"]
                    results.append(eligible)
                if eligible and (
                    capacity is None or capacity > used_capacity[promotion_id]
                ):
                    recalculated_orders.add(order_id)
                used_capacity[promotion_id] += newly_eligible
            pending_ids = batch["request_id"].filter(batch["eligible"].is_null())
            yield pa.record_batch(
                {"request_id": pending_ids, "eligible": pa.array(results, "bool")}
            )

    return (
        worklist.repartition(1)
        .sortWithinPartitions("request_id")
        .mapInArrow(resolve_partition, _ELIGIBILITY_SCHEMA)
    )
