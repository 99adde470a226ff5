"""Build the journal entries that summarize daily sales and returns in USD."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    md5,
    struct,
    to_date,
)

from tillworks.functions.money import (
    convert_currency,
    divide,
    to_money,
    zero_if_null,
    multiply_by_rate,
    total,
)
from tillworks.functions.retail import (
    value_at_cost,
    has_status,
    is_return_refund,
    order_placed_date,
)
from tillworks.operators.documents import doc_number
from tillworks.operators.fx import ANALYSIS_PLACES, RateLookup
from tillworks.operators.joins import find_changed_keys, union_all
from tillworks.operators.journals import (
    LINE_COLUMNS,
    AMOUNT_COLUMNS,
    journal_balance,
    reverse_lines,
)
from tillworks.operators.sequencing import add_global_row_number
from tillworks.operators.stock import with_costs
from tillworks.session import stage
from tillworks.settings import (
    ACCOUNTS,
    COST_OF_GOODS,
    INVENTORY,
    RECEIVABLES,
    REVENUE,
    SUSPENSE,
    TAX_PAYABLE,
)

PAID_STATUSES = ("PAID", "SHIPPED", "COMPLETED")

# There is at most one active daily entry per key.
ENTRY_KEY = ["entry_date", "source"]

# Account: (debit, credit), as expressions over daily totals. Any difference between gross and net
# plus tax (e.g. shipping, line discounts, rounding) is posted to suspense to balance the entry.
_SALES_LEGS = {
    RECEIVABLES: ("gross", "0"),
    REVENUE: ("0", "net"),
    TAX_PAYABLE: ("0", "tax"),
    COST_OF_GOODS: ("cost", "0"),
    INVENTORY: ("0", "cost"),
    SUSPENSE: ("greatest(net + tax - gross, 0)", "greatest(gross - net - tax, 0)"),
}
_RETURNS_LEGS = {
    REVENUE: ("gross - tax", "0"),
    TAX_PAYABLE: ("tax", "0"),
    RECEIVABLES: ("0", "gross"),
    INVENTORY: ("cost", "0"),
    COST_OF_GOODS: ("0", "cost"),
}

_ORDER_AMOUNTS = {
    "gross": "grand_total",
    "net": "subtotal - discount_total",
    "tax": "tax_total",
}


def _build_journal_lines(
    source: str, legs: dict[str, tuple[str, str]], billing: DataFrame, costs: DataFrame
) -> DataFrame:
    """Sum billing and costs by `entry_date` and emit a line per leg if gross or cost is nonzero."""
    amounts = union_all(billing, costs)
    daily_totals = amounts.groupBy("entry_date").agg(
        *(total(name).alias(name) for name in amounts.drop("entry_date").columns)
    )
    line_structs = (
        struct(
            lit(line_no).alias("line_no"),
            lit(account).alias("account_code"),
            lit(source).alias("source"),
            *(
                to_money(expr(amount)).alias(name)
                for amount, name in zip(amount_exprs, AMOUNT_COLUMNS)
            ),
        )
        for line_no, (account, amount_exprs) in enumerate(legs.items(), 1)
    )
    return daily_totals.where("gross <> 0 OR cost <> 0").select(
        "entry_date", inline(array(*line_structs))
    )


def _movement_costs(
    movements: DataFrame, products: DataFrame, movement_type: str
) -> DataFrame:
    costed_movements = with_costs(
        movements.where(col("movement_type") == movement_type), products
    )
    entry_date = to_date("created_utc").alias("entry_date")
    return costed_movements.select(
        entry_date, value_at_cost(F.abs("qty")).alias("cost")
    )


def build_sales_journal_from_activity(
    orders: DataFrame, movements: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the operational sales journal from shipments and paid orders, by last modified date.

    Currency conversion and rounding are applied per order.
    """
    paid_orders = orders.where(has_status(*PAID_STATUSES)).withColumn(
        "entry_date", to_date("modified_utc")
    )
    usd_amounts = (
        convert_currency(to_money(expr(amount)), col("fx.rate")).alias(name)
        for name, amount in _ORDER_AMOUNTS.items()
    )
    billing = (
        RateLookup(rates)
        .attach(paid_orders, "entry_date")
        .select("entry_date", *usd_amounts)
    )
    return _build_journal_lines(
        "SALES", _SALES_LEGS, billing, _movement_costs(movements, products, "SHIP")
    )


def build_returns_journal(
    payments: DataFrame,
    orders: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Build daily lines for restocks and refunds, prorating revenue and tax as on each order."""
    refunds = payments.where(is_return_refund()).select(
        "order_id", to_date("processed_utc").alias("entry_date"), "amount"
    )
    gross = convert_currency(-col("amount"), col("fx.rate"))
    tax_share = zero_if_null(divide(col("tax_total"), col("grand_total"), 6)).cast(
        "decimal(19,6)"
    )
    billing = (
        RateLookup(rates)
        .attach(refunds.join(orders, "order_id"), "entry_date")
        .select(
            "entry_date", gross.alias("gross"), to_money(gross * tax_share).alias("tax")
        )
    )
    costs = _movement_costs(movements, products, "RETURN")
    return _build_journal_lines("RETURNS", _RETURNS_LEGS, billing, costs)


def sales_journal_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the analytical sales journal: confirmed orders by order date, at current product costs.

    Amounts are rounded only after summing, so orders can be aggregated per currency before
    conversion. Zero-amount lines are dropped, and each line's key is a hash of its content.
    """
    sales = orders.where(has_status("CONFIRMED", *PAID_STATUSES)).withColumn(
        "entry_date", order_placed_date()
    )
    currency_totals = sales.groupBy("entry_date", "currency_code").agg(
        *(total(expr(amount)).alias(name) for name, amount in _ORDER_AMOUNTS.items())
    )
    usd_amounts = (
        multiply_by_rate(col(name), col("fx.rate")).alias(name)
        for name in _ORDER_AMOUNTS
    )
    billing = RateLookup(rates, ANALYSIS_PLACES).attach(currency_totals, "entry_date")
    costs = (
        lines.join(sales.select("order_id", "entry_date"), "order_id")
        .join(products.select("product_id", "unit_cost"), "product_id")
        .groupBy("entry_date")
        .agg(total(value_at_cost("qty")).alias("cost"))
    )
    hash_input = concat_ws("-", "entry_date", "source", "account_code", *AMOUNT_COLUMNS)
    return (
        _build_journal_lines(
            "SALES", _SALES_LEGS, billing.select("entry_date", *usd_amounts), costs
        )
        .where("debit_amount <> 0 OR credit_amount <> 0")
        .select(
            md5(hash_input).alias("journal_line_key"),
            "entry_date",
            "source",
            lit("Daily sales").alias("description"),
            array_position(lit(list(ACCOUNTS)), col("account_code")).alias(
                "gl_account_id"
            ),
            "account_code",
            *AMOUNT_COLUMNS,
        )
    )


def get_active_entries(journals: DataFrame) -> DataFrame:
    """Return posted daily entries, excluding reversed entries and their reversals."""
    return journals.where("journal_id < 0 AND status = 'POSTED' AND reverses IS NULL")


def _build_entry_headers(
    entries: DataFrame, order_by: list[str], last_counter: int
) -> DataFrame:
    """Build posted headers for system-generated entries.

    Each id is the negated counter, which avoids collisions with the ids of submitted entries and
    lets a reversal request reference it.
    """
    return add_global_row_number(
        entries, order_by, "counter", last_counter
    ).withColumns(
        {
            "journal_id": -col("counter"),
            "journal_no": doc_number("JNL", "entry_date"),
            "description": expr("IF(source = 'SALES', 'Daily sales', 'Daily returns')"),
            "status": lit("POSTED"),
        }
    )


def build_unposted_entries(
    lines: DataFrame, journals: DataFrame, last_counter: int
) -> DataFrame:
    """Build a numbered header for each date and source in `lines` with no active daily entry."""
    unposted = journal_balance(lines).join(
        get_active_entries(journals), ENTRY_KEY, "left_anti"
    )
    return _build_entry_headers(unposted, ENTRY_KEY, last_counter)


class JournalCorrections(NamedTuple):
    """Numbered reversals and reposts with their lines, and the stale entries marked REVERSED."""

    entries: DataFrame
    lines: DataFrame
    reversed: DataFrame


def correct_entries(
    expected_lines: DataFrame,
    journals: DataFrame,
    posted_lines: DataFrame,
    last_counter: int,
) -> JournalCorrections:
    """Build the corrections that reconcile the active daily entries with `expected_lines`.

    An entry that differs in any amount, or is no longer expected, gets a reversing entry on its
    original date. Changed and new entries are then posted. Posted lines are never modified.
    """
    active_entries = get_active_entries(journals)
    active_lines = posted_lines.join(active_entries, "journal_id", "left_semi")
    compare_cols = struct(ENTRY_KEY).alias("entry"), "account_code", *AMOUNT_COLUMNS
    changed_keys = find_changed_keys(
        active_lines.select(*compare_cols),
        expected_lines.select(*compare_cols),
        "entry",
    )
    changed_keys = stage(changed_keys.select("entry.*"))
    stale_entries = active_entries.join(changed_keys, ENTRY_KEY, "left_semi")
    new_lines = expected_lines.join(changed_keys, ENTRY_KEY, "left_semi")

    corrections = union_all(
        stale_entries.selectExpr(
            *ENTRY_KEY, "journal_id AS reverses", "false AS is_repost"
        ),
        journal_balance(new_lines).withColumn("is_repost", lit(True)),
    )
    entries = _build_entry_headers(corrections, [*ENTRY_KEY, "is_repost"], last_counter)
    reposts = entries.where("is_repost")
    reversal_description = expr("concat('REVERSAL of ', reverses, ': ', description)")
    reversals = entries.where("NOT is_repost").withColumns(
        {"source": lit("MANUAL"), "description": reversal_description}
    )
    repost_lines = new_lines.join(reposts.select(*ENTRY_KEY, "journal_id"), ENTRY_KEY)
    return JournalCorrections(
        reposts.unionByName(reversals),
        union_all(repost_lines, reverse_lines(active_lines, reversals)).select(
            LINE_COLUMNS
        ),
        stale_entries.withColumn("status", lit("REVERSED")),
    )


def build_daily_ledger(journals: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all daily entry and correction lines, labeled with `journal` and `entry_kind`."""
    daily_entries = journals.where("journal_id < 0")
    originals = daily_entries.selectExpr("journal_id AS reverses", "source AS journal")
    kind = "CASE WHEN reverses < 0 THEN 'REVERSAL' WHEN is_repost THEN 'REPOST' ELSE 'ORIGINAL' END"
    entries = daily_entries.drop(*ENTRY_KEY).join(originals, "reverses", "left")
    return lines.join(entries, "journal_id").selectExpr(
        "entry_date",
        "coalesce(journal, source) AS journal",
        f"{kind} AS entry_kind",
        "account_code",
        "journal_no",
        "source",
        "status",
        *AMOUNT_COLUMNS,
    )


def build_close_summary(
    journals: DataFrame,
    lines: DataFrame,
    settlements: DataFrame,
    reconciliations: DataFrame,
) -> DataFrame:
    """Aggregate key metrics for each closed date from its active daily entries and settlements."""

    def account_amount_expr(account: str, amount: str, name: str) -> str:
        return f"IF(account_code = '{account}', {amount}, 0) AS {name}"

    metrics = union_all(
        lines.join(get_active_entries(journals), "journal_id", "left_semi").selectExpr(
            "entry_date AS business_date",
            account_amount_expr(RECEIVABLES, "debit_amount", "sales_receivable"),
            account_amount_expr(RECEIVABLES, "credit_amount", "refunds"),
            account_amount_expr(
                COST_OF_GOODS, "debit_amount - credit_amount", "cost_of_goods"
            ),
            account_amount_expr(SUSPENSE, "credit_amount - debit_amount", "suspense"),
            "debit_amount AS total_debit",
            "credit_amount AS total_credit",
        ),
        settlements.selectExpr(
            "settlement_date AS business_date",
            "gross_amount AS settled_gross",
            "fee_amount AS settlement_fees",
        ),
    )
    matches = reconciliations.where(has_status("MATCHED")).selectExpr(
        "recon_date AS business_date", "payment_method"
    )
    return (
        union_all(metrics, matches)
        .groupBy("business_date")
        .agg(
            *(total(name).alias(name) for name in metrics.columns[1:]),
            count("payment_method").alias("matched_methods"),
        )
    )
