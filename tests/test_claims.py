"""Verify that interdependent promo claims give the same outcomes as sequential processing."""

import logging
import random
from decimal import Decimal

import pytest

from tests.support.one_by_one import ReferenceRetailer
from tests.support.sessions import precompute_in_background
from tests.support.tables import assert_same_rows, write_tables
from tillworks import Warehouse
from tillworks.operators.folding import CHUNK_ROWS
from tillworks.operators.promotions import redeem_in_sequence, redeem_promotions
from tillworks.plans.replay import replay_work_requests
from tillworks.sources.tables import read_tables

TABLES = ("work_requests", "order_headers", "order_lines", "products", "promotions")


def shop(folder, subtotals, promotions, claims):
    """Write the input tables for a promo redemption scenario.

    `subtotals` holds (stored subtotal, gross amount) per order, `promotions` holds (minimum spend,
    maximum redemptions) per promotion, and `claims` holds (order ID, promotion ID) per request.
    """
    return write_tables(
        folder,
        order_headers=[
            {"subtotal": Decimal(stored_subtotal)} for stored_subtotal, _ in subtotals
        ],
        order_lines=[
            {"order_id": n, "unit_price": Decimal(gross)}
            for n, (_, gross) in enumerate(subtotals, 1)
        ],
        promotions=[
            {"promo_code": f"P{n}", "promo_type": "PCT", "discount_pct": Decimal(10)}
            | {"min_spend": Decimal(min_spend), "max_redemptions": max_redemptions}
            for n, (min_spend, max_redemptions) in enumerate(promotions, 1)
        ],
        work_requests=[
            {
                "action": "APPLY_PROMO",
                "order_id": order_id,
                "promo_code": f"P{promo_id}",
            }
            for order_id, promo_id in claims
        ],
    )


def write_promo_dependency_chain(folder, length):
    """Write a chain of dependent claims on single-use promotions.

    Order n redeems promotion n if it is still available, and only then meets the minimum spend
    for promotion n + 1.
    """
    order_ids = range(1, length + 1)
    claims = [(n, promo_id) for n in order_ids for promo_id in (n, n + 1)]
    promotions = [(n, 1) for n in range(1, length + 2)]
    return shop(folder, [(n, n + 1) for n in order_ids], promotions, claims)


def tangle(folder):
    rng = random.Random(0)
    subtotals = [(rng.randrange(10), rng.randrange(10)) for _ in range(60)]
    promotions = [
        (rng.randrange(10), rng.choice([None, 1, 3, 5, 9])) for _ in range(20)
    ]
    claims = [(rng.randrange(62), rng.randrange(22)) for _ in range(300)]
    return shop(folder, subtotals, promotions, claims)


def outcomes(spark, folder, chunk_rows):
    actual_df = redeem_promotions(
        *read_tables(spark, folder, *TABLES), chunk_rows
    ).outcomes
    expected = (
        map(outcome.get, actual_df.columns)
        for outcome in ReferenceRetailer(folder).apply()
    )
    return actual_df.collect(), expected


@pytest.fixture(scope="module")
def tangled(request, spark, tmp_path_factory):
    folder = tangle(tmp_path_factory.mktemp("tangle"))
    yield from precompute_in_background(
        request, lambda chunk_rows: outcomes(spark, folder, chunk_rows)
    )


@pytest.mark.parametrize("chunk_rows", [0, 60, CHUNK_ROWS])
def test_redemptions_match_reference_for_each_chunk_size(tangled, chunk_rows):
    assert_same_rows(*tangled(chunk_rows=chunk_rows))


@pytest.mark.parametrize(("chunk_rows", "passes"), [(CHUNK_ROWS, 0), (92, 4)])
def test_resolves_long_dependency_chain(spark, tmp_path, caplog, chunk_rows, passes):
    with caplog.at_level(logging.INFO, "tillworks.operators.claims"):
        actual, expected = outcomes(
            spark, write_promo_dependency_chain(tmp_path, 50), chunk_rows
        )
    assert_same_rows(actual, expected)
    assert sum(row.reject_reason is None for row in actual) == 50

    pass_sizes = [
        record.args[0] for record in caplog.records if record.name.endswith("claims")
    ]
    assert len(pass_sizes) == passes and pass_sizes == sorted(
        set(pass_sizes), reverse=True
    )


def test_replay_reranks_only_promotions_with_changed_claims(
    spark, tmp_path, monkeypatch
):
    ranked_promotion_ids = []

    def redeem_spy(claims, order):
        ranked_promotion_ids.append({claim.promotion_id for claim in claims.collect()})
        return redeem_in_sequence(claims, order)

    monkeypatch.setattr("tillworks.operators.promotions.redeem_in_sequence", redeem_spy)
    # Applying P1 recalculates order 1's subtotal, which then meets P2's minimum spend.
    # Order 1 takes P2's only redemption, so order 2's claim is rejected.
    claims = [(1, 1), (1, 2), (2, 2), (3, 3), (1, 9)]
    folder = shop(
        tmp_path, [(1, 9), (9, 9), (9, 9)], [(0, 1), (5, 1), (0, None)], claims
    )
    actual_df = replay_work_requests(Warehouse.scratch(spark, folder))
    expected = (
        map(outcome.get, actual_df.columns)
        for outcome in ReferenceRetailer(folder).apply()
    )
    assert_same_rows(actual_df.collect(), expected)
    assert ranked_promotion_ids == [{1, 2, 3, None}, {2}]
