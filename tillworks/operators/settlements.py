"""Build and reconcile daily payment processor settlements. No currency conversion is applied."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    to_date,
    when,
)

from tillworks.functions.geography import lookup
from tillworks.functions.money import FACTOR_TYPE, to_money, zero_if_null, total
from tillworks.functions.retail import has_status
from tillworks.functions.verdicts import is_true
from tillworks.session import materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings

SETTLEMENT_KEY = ["settlement_date", "payment_method"]

# A day is settled by the batch that runs at this hour of the next morning.
CUTOFF_HOUR = 2


def is_late() -> Column:
    """Return whether a payment was loaded after the settlement cutoff for its processing date."""
    midnight = to_date("processed_utc").cast("timestamp_ntz")
    return is_true(
        col("loaded_utc") > midnight + expr(f"INTERVAL {24 + CUTOFF_HOUR} HOURS")
    )


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Aggregate captured and refunded payments by day and method, keeping their stored signs."""
    return (
        payments.where(has_status("CAPTURED", "REFUNDED"))
        .groupBy(to_date("processed_utc").alias("settlement_date"), "payment_method")
        .agg(
            count("*").alias("payment_count"),
            count_if(is_late()).alias("late_count"),
            total("amount").alias("gross_amount"),
        )
    )


def with_fees(
    daily_totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the processor fee on the daily gross amount and the resulting net amount."""
    rate = zero_if_null(lookup(col("payment_method"), settings.settlement_fees)).cast(
        FACTOR_TYPE
    )
    gross = col("gross_amount")
    fee = to_money(gross * rate)
    return daily_totals.withColumns(
        {"fee_amount": fee, "net_amount": to_money(gross - fee)}
    )


def build_settlements(
    payments: DataFrame, existing: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build settlements from payments, preserving `existing` ones that are no longer open."""
    closed = existing.where(~has_status("OPEN"))
    recomputed = with_fees(aggregate_daily_payments(payments), settings).withColumn(
        "status", lit("OPEN")
    )
    return (
        recomputed.join(closed, SETTLEMENT_KEY, "left_anti")
        .select(existing.columns)
        .union(closed)
    )


class Reconciliation(NamedTuple):
    """Comparisons per day and payment method, and the settlements with their updated status."""

    comparisons: DataFrame
    settlements: DataFrame


def reconcile_settlements(
    payments: DataFrame, settlements: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Reconciliation:
    """Compare settled amounts with current payment totals, treating a missing amount as 0."""
    expected = aggregate_daily_payments(payments).selectExpr(
        *SETTLEMENT_KEY, "gross_amount AS expected"
    )
    variance = to_money(zero_if_null("gross_amount") - zero_if_null("expected"))
    within_tolerance = F.abs(variance) <= settings.recon_tolerance
    is_settled = isnotnull("gross_amount")
    settlement_status = when(
        is_settled, when(within_tolerance, "RECONCILED").otherwise("DISCREPANCY")
    )
    joined = materialize(expected.join(settlements, SETTLEMENT_KEY, "full"))
    comparisons = joined.select(
        col("settlement_date").alias("recon_date"),
        "payment_method",
        zero_if_null("expected").alias("expected_amount"),
        zero_if_null("gross_amount").alias("settled_amount"),
        variance.alias("variance"),
        when(within_tolerance, "MATCHED").otherwise("UNMATCHED").alias("status"),
        settlement_status.alias("settlement_status"),
    )
    updated = (
        joined.where(is_settled)
        .withColumn("status", settlement_status)
        .select(settlements.columns)
    )
    return Reconciliation(comparisons, updated)
