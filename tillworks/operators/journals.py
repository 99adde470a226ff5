"""General ledger operations: posting and reversing journal entries, and computing balances.

An entry posted from a request uses the request id as its `journal_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from tillworks.functions.dates import fiscal_period, fiscal_year, month_start
from tillworks.functions.money import HALF_CENT, to_money, zero_if_null, total
from tillworks.functions.verdicts import first_reason, is_accepted, is_missing
from tillworks.operators.documents import doc_number, number_accepted_requests
from tillworks.operators.joins import join_summary, union_all
from tillworks.operators.line_specs import parse_spec_items
from tillworks.settings import DEFAULT_SETTINGS, Settings

AMOUNT_COLUMNS = ("debit_amount", "credit_amount")
LINE_COLUMNS = [
    "journal_id",
    "line_no",
    "entry_date",
    "source",
    "account_code",
    *AMOUNT_COLUMNS,
]


def parse_submitted_lines(requests: DataFrame) -> DataFrame:
    """Parse each request item into a journal line, defaulting unparseable amounts to 0."""
    return parse_spec_items(requests, "POST_JOURNAL", "entry_date", "source").select(
        col("request_id").alias("journal_id"),
        col("item_no").alias("line_no"),
        "entry_date",
        "source",
        "account_code",
        *(zero_if_null(name).alias(name) for name in AMOUNT_COLUMNS),
    )


def _get_postable_lines(requests: DataFrame, settings: Settings) -> DataFrame:
    return parse_submitted_lines(requests).where(
        col("account_code").isin(*settings.accounts)
    )


def validate_entries(
    requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each entry with its totals and `reject_reason`, ignoring lines on unknown accounts."""
    entry_totals = (
        _get_postable_lines(requests, settings)
        .groupBy("journal_id")
        .agg(
            count("*").alias("line_count"),
            *(total(name).alias(name) for name in AMOUNT_COLUMNS),
        )
    )
    entries = requests.selectExpr(
        "request_id",
        "requested_utc",
        "request_id AS journal_id",
        "bigint(NULL) AS reverses",
        "entry_date",
        "source",
        "note AS description",
        "'POSTED' AS status",
    )
    reject_reason = first_reason(
        (is_missing("entry_date", "source"), "Missing date or source"),
        (
            expr("abs(debit_amount - credit_amount)") > HALF_CENT,
            "Journal does not balance",
        ),
    )
    return entries.join(entry_totals, "journal_id", "left").withColumns(
        {"reject_reason": reject_reason}
        | {name: zero_if_null(name) for name in ("line_count", *AMOUNT_COLUMNS)}
    )


def build_entry_lines(
    entries: DataFrame, requests: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the journal lines for accepted entries."""
    rejected_entries = entries.where(~is_accepted())
    return _get_postable_lines(requests, settings).join(
        rejected_entries, "journal_id", "left_anti"
    )


def validate_reversals(requests: DataFrame, journals: DataFrame) -> DataFrame:
    """Build and validate a reversing entry per request; `reverses` references the original entry.

    Only an entry's first reversal is accepted, and a reversal cannot itself be reversed.
    """
    original_entries = journals.where(isnull("reverses")).selectExpr(
        "journal_id AS reverses",
        "entry_date",
        "description AS original",
        "status AS was",
    )
    reversal_requests = requests.selectExpr(
        "request_id", "requested_utc", "target_request_id AS reverses"
    )
    first_requests = (
        reversal_requests.where("reverses < request_id")
        .groupBy("reverses")
        .agg(F.min("request_id").alias("first_request"))
        .join(original_entries, "reverses")
    )
    reject_reason = first_reason(
        (expr("was IS NULL OR reverses >= request_id"), "Journal not found"),
        (
            expr("was <> 'POSTED' OR request_id <> first_request"),
            "Only POSTED journals can be reversed",
        ),
    )
    return (
        join_summary(reversal_requests, first_requests, "reverses")
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            "request_id",
            "requested_utc",
            "reject_reason",
            "reverses",
            "request_id AS journal_id",
            "entry_date",
            "'MANUAL' AS source",
            "'POSTED' AS status",
            "concat('REVERSAL of ', reverses, ': ', coalesce(original, '')) AS description",
        )
    )


def reverse_lines(lines: DataFrame, reversals: DataFrame) -> DataFrame:
    """Build each reversing entry's lines by swapping the original's debits and credits."""
    swapped_lines = lines.selectExpr(
        "journal_id AS reverses",
        "line_no",
        "account_code",
        "credit_amount AS debit_amount",
        "debit_amount AS credit_amount",
    )
    return swapped_lines.join(reversals.drop(*AMOUNT_COLUMNS), "reverses").select(
        *LINE_COLUMNS, "description"
    )


def build_reversal_lines(reversals: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the journal lines for accepted reversals."""
    return reverse_lines(lines, reversals.where(is_accepted()))


def mark_reversed(journals: DataFrame, reversals: DataFrame) -> DataFrame:
    """Return the entries targeted by accepted reversals, with their status set to REVERSED."""
    reversed_ids = reversals.where(is_accepted()).selectExpr("reverses AS journal_id")
    return journals.join(reversed_ids, "journal_id", "left_semi").withColumn(
        "status", lit("REVERSED")
    )


def build_reversal_outcomes(
    reversals: DataFrame, reversal_lines: DataFrame
) -> DataFrame:
    """Return one row per reversal line, plus one with line number 0 per rejected request."""
    return union_all(
        reversals.where(~is_accepted()).selectExpr(
            "request_id", "0 AS line_no", "reject_reason"
        ),
        reversal_lines.selectExpr(
            "journal_id AS request_id",
            "line_no",
            "entry_date",
            "source",
            "description",
            "account_code",
            *AMOUNT_COLUMNS,
        ),
    )


def number_entries(entries: DataFrame, last_counter: int) -> DataFrame:
    """Assign a `journal_no` to each accepted entry, in request order."""
    journal_no = when(is_accepted(), doc_number("JNL", "requested_utc"))
    return number_accepted_requests(entries, "counter", last_counter).withColumn(
        "journal_no", journal_no
    )


def journal_balance(lines: DataFrame) -> DataFrame:
    """Reconcile total debits against total credits per date and source."""
    variance = to_money(col("debit_amount") - col("credit_amount"))
    return (
        lines.groupBy("entry_date", "source")
        .agg(*(total(name).alias(name) for name in AMOUNT_COLUMNS))
        .withColumns(
            {"variance_amount": variance, "is_balanced": F.abs(variance) <= HALF_CENT}
        )
    )


def compute_submitted_balance(requests: DataFrame) -> DataFrame:
    """Compute the balance as submitted, including unbalanced entries and unknown accounts."""
    return journal_balance(
        parse_submitted_lines(requests.where(~is_missing("entry_date", "source")))
    )


def compute_trial_balance(lines: DataFrame) -> DataFrame:
    """Compute debits, credits and the closing balance per account and fiscal period."""
    monthly_totals = lines.groupBy(
        month_start("entry_date").alias("month_start"), "account_code"
    ).agg(*(total(name).alias(name) for name in AMOUNT_COLUMNS))
    # Window partitions stay small: one row per calendar month, regardless of account volume.
    running_window = Window.partitionBy("account_code").orderBy("month_start")
    balance = F.sum(col("debit_amount") - col("credit_amount")).over(running_window)
    return monthly_totals.select(
        "month_start",
        "account_code",
        fiscal_year("month_start").alias("fiscal_year"),
        fiscal_period("month_start").alias("fiscal_period"),
        *AMOUNT_COLUMNS,
        to_money(balance).alias("closing_balance"),
    )
