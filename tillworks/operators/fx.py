"""Exchange rate loading and as-of lookups."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lead,
    lit,
    named_struct,
    struct,
    when,
)

from tillworks.functions.geography import BASE_CURRENCY
from tillworks.functions.money import WIDE_RATE_TYPE, convert_currency, divide, total
from tillworks.functions.retail import is_reportable, order_placed_date
from tillworks.functions.verdicts import is_missing
from tillworks.operators.joins import union_all

RATE_KEY = ["from_currency", "to_currency", "rate_date"]

# Decimal places for inverse rates: postings use the stored precision, analysis uses two more.
POSTING_PLACES = 8
ANALYSIS_PLACES = 10

RatePolicy = Literal["direct_first", "newest"]


def filter_valid_rates(feed: DataFrame) -> DataFrame:
    """Return the cleaned feed rows that have both currencies, a date and a rate."""
    return feed.where(~is_missing(*RATE_KEY, "rate"))


def deduplicate_feed_rates(feed: DataFrame) -> DataFrame:
    """Deduplicate a cleaned feed by currency pair and date, keeping the highest rate."""
    return filter_valid_rates(feed).groupBy(RATE_KEY).agg(F.max("rate").alias("rate"))


def upsert_rates(
    rates: DataFrame, feed: DataFrame, feed_wins: bool = True
) -> DataFrame:
    """Upsert a cleaned feed into the stored rates; without `feed_wins`, keep the higher rate."""
    candidates = union_all(
        rates.withColumn("is_fed", lit(False)),
        filter_valid_rates(feed).select(*RATE_KEY, "rate", lit(True).alias("is_fed")),
    )
    feed_rate = F.max(when(col("is_fed") & lit(feed_wins), col("rate")))
    return candidates.groupBy(RATE_KEY).agg(
        coalesce(feed_rate, F.max("rate")).alias("rate")
    )


def with_inverse_rates(rates: DataFrame, scale: int = ANALYSIS_PLACES) -> DataFrame:
    """Return each direct rate (`rate_priority` 0) and its inverse (1; null for a zero rate)."""

    def build_quote(source: str, target: str, priority: int, rate: Column) -> Column:
        return struct(
            col(source).alias("from_currency"),
            col(target).alias("to_currency"),
            "rate_date",
            lit(priority).alias("rate_priority"),
            rate.cast(WIDE_RATE_TYPE).alias("rate"),
        )

    direct = build_quote("from_currency", "to_currency", 0, col("rate"))
    inverse = build_quote(
        "to_currency", "from_currency", 1, divide(lit(1), col("rate"), scale)
    )
    return rates.select(inline(array(direct, inverse)))


def _two_week_bucket_sql(date_sql: str) -> str:
    """Return SQL for a date's two-week bucket, clamping dates before 1990 or after 2049."""
    return f"unix_date(least(greatest({date_sql}, DATE'1990-01-01'), DATE'2050-01-01')) div 14"


class RateLookup:
    """Looks up the effective exchange rate for any currency pair and date with one equi-join.

    The `direct_first` policy uses the latest direct rate regardless of age, falling back to an
    inverse rate. `newest` uses the latest of either kind, preferring the direct rate on a tie.

    Each rate is exploded into every two-week bucket in which it is effective. A row is therefore
    compared with at most fourteen candidates and matches at most one, and rows with the same
    currency pair are spread over many join keys to limit skew.
    """

    def __init__(
        self,
        rates: DataFrame,
        scale: int = POSTING_PLACES,
        policy: RatePolicy = "direct_first",
    ):
        # A currency pair has at most two rows per calendar day, so window partitions stay small.
        pair_window = Window.partitionBy("from_currency", "to_currency").orderBy(
            "rate_date", desc("rate_priority")
        )
        quotes = with_inverse_rates(rates, scale)
        if policy == "direct_first":
            best_priority = F.min("rate_priority").over(pair_window)
            quotes = quotes.withColumn("best", best_priority).where(
                "rate_priority = best"
            )
        valid_to = coalesce(
            lead("rate_date").over(pair_window) - 1, expr("DATE'9999-12-31'")
        )
        self._periods = (
            quotes.withColumn("last_day", valid_to)
            .where("rate IS NOT NULL AND rate_date <= last_day")
            .selectExpr(
                "from_currency AS _from",
                "to_currency AS _to",
                f"explode(sequence({_two_week_bucket_sql('rate_date')}, {_two_week_bucket_sql('last_day')})) AS _span",
                "struct(rate, rate_priority, rate_date, last_day) AS _quote",
            )
        )

    def attach(
        self,
        df: DataFrame,
        as_of_date: Column | str,
        source: Column | str = "currency_code",
        target: Column | str | None = None,
        name: str = "fx",
    ) -> DataFrame:
        """Add a struct column of `rate`, `kind` and `rate_date`; the target defaults to USD.

        `kind` is SAME, DIRECT, INVERSE or MISSING. The rate is 1 for SAME and MISSING, so an
        amount without a rate passes through unchanged.
        """
        lookup_key = named_struct(
            lit("source"),
            source,
            lit("target"),
            lit(BASE_CURRENCY) if target is None else target,
            lit("day"),
            as_of_date,
        )
        join_condition = expr(
            f"""_wanted.source = _from AND _wanted.target = _to AND _from <> _to
            AND {_two_week_bucket_sql("_wanted.day")} = _span
            AND _wanted.day BETWEEN _quote.rate_date AND _quote.last_day"""
        )
        rate_struct = expr("""struct(
                coalesce(_quote.rate, 1) AS rate,
                CASE WHEN _wanted.source = _wanted.target THEN 'SAME'
                     WHEN _quote.rate_priority = 0 THEN 'DIRECT'
                     WHEN _quote.rate_priority = 1 THEN 'INVERSE'
                     ELSE 'MISSING' END AS kind,
                _quote.rate_date AS rate_date)""")
        joined = df.withColumn("_wanted", lookup_key).join(
            self._periods, join_condition, "left"
        )
        return joined.select(*df.columns, rate_struct.alias(name))


def get_order_usd_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each order's USD rate as of its order date, under both rate policies."""
    order_rates = orders.select(
        "order_id", "currency_code", order_placed_date().alias("day")
    )
    order_rates = RateLookup(rates, ANALYSIS_PLACES).attach(order_rates, "day")
    order_rates = RateLookup(rates, ANALYSIS_PLACES, "newest").attach(
        order_rates, "day", name="newest"
    )
    return order_rates.selectExpr(
        "order_id",
        "fx.rate AS usd_rate",
        "fx.kind AS rate_kind",
        "fx.rate_date",
        "newest.rate AS newest_usd_rate",
    )


def compute_stale_rate_exposure(
    orders: DataFrame, rates: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compare daily foreign-currency sales in USD before and after loading a pending rate feed."""
    fx_orders = orders.where(
        is_reportable() & (col("currency_code") != BASE_CURRENCY)
    ).select(order_placed_date().alias("order_date"), "currency_code", "grand_total")
    fx_orders = RateLookup(rates).attach(fx_orders, "order_date", name="stored")
    fx_orders = RateLookup(upsert_rates(rates, feed)).attach(
        fx_orders, "order_date", name="fresh"
    )
    amount = col("grand_total")
    daily_totals = fx_orders.groupBy("order_date", "currency_code").agg(
        count("*").alias("order_count"),
        total(convert_currency(amount, col("stored.rate"))).alias("usd_before"),
        total(convert_currency(amount, col("fresh.rate"))).alias("usd_after"),
        F.max("stored.rate_date").alias("rate_date"),
    )
    return daily_totals.selectExpr(
        "* EXCEPT (rate_date)",
        "CAST(usd_after - usd_before AS decimal(18,4)) AS drift",
        "datediff(order_date, rate_date) AS rate_age_days",
    )
