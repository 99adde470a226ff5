"""Journal, settlement and receivables queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.verdicts import is_accepted
from tillworks.operators import journals, payments
from tillworks.operators.joins import union_all
from tillworks.plans import finance, masters
from tillworks.plans.bookkeeping import read_pending_requests
from tillworks.queries import BUSINESS_DATE
from tillworks.sources.tables import read_tables
from tillworks.sources.warehouse import Warehouse

_DAILY_LINE_COLUMNS = ["entry_date", "account_code", "source", *journals.AMOUNT_COLUMNS]


def post_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each POST_JOURNAL request's totals and its journal number or reject reason."""
    return finance.post_journals(Warehouse.scratch(spark, folder))


def reverse_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Post submitted entries and return the reversal lines for each REVERSE_JOURNAL request."""
    warehouse = Warehouse.scratch(spark, folder)
    finance.post_journals(warehouse)
    return finance.reverse_journals(warehouse)


def sales_journal_from_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily sales journal entries posted from paid orders and shipped stock."""
    return finance.post_sales_journal(Warehouse.scratch(spark, folder)).select(
        _DAILY_LINE_COLUMNS
    )


def returns_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily returns journal entries posted from refunds and restocked goods."""
    return finance.post_returns_journal(Warehouse.scratch(spark, folder)).select(
        _DAILY_LINE_COLUMNS
    )


def repost_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily entries posted at stored FX rates, plus corrections after the FX feed load."""
    warehouse = Warehouse.scratch(spark, folder)
    finance.post_daily_journals(warehouse)
    masters.load_fx_rates(warehouse)
    return finance.repost_journals(warehouse)


def sales_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build balanced sales journal lines in USD per order date, for analysis."""
    return finance.build_sales_journal_lines(Warehouse.scratch(spark, folder))


def build_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gross, processor fee and net amounts by date and payment method."""
    return finance.build_settlements(Warehouse.scratch(spark, folder))


def finance_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily close metrics after posting journals and reconciling payments."""
    return finance.finance_close(Warehouse.scratch(spark, folder))


def fiscal_trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trial balance from daily, submitted and reversal journal entries."""
    warehouse = Warehouse.scratch(spark, folder)
    journal_requests = read_pending_requests(warehouse, "POST_JOURNAL")
    entries = journals.validate_entries(journal_requests)
    entry_lines = journals.build_entry_lines(entries, journal_requests)
    reversals = journals.validate_reversals(
        read_pending_requests(warehouse, "REVERSE_JOURNAL"),
        entries.where(is_accepted()),
    )
    ledger = union_all(
        finance.build_sales_journal(warehouse),
        finance.returns_journal(warehouse),
        entry_lines,
        journals.build_reversal_lines(reversals, entry_lines),
    )
    return journals.compute_trial_balance(ledger)


def convert_payment_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each payment to its order currency and to USD at the payment date's FX rates."""
    tables = read_tables(spark, folder, "payments", "order_headers", "fx_rates")
    return payments.convert_payment_currency(*tables)


def open_receivables(
    spark: SparkSession, folder: str, day: date = BUSINESS_DATE
) -> DataFrame:
    """Return unpaid, partially paid and overpaid sales with their age in days."""
    tables = read_tables(spark, folder, "order_headers", "payments", "fx_rates")
    return payments.compute_open_receivables(*tables, day)
