"""Accounting jobs. Where a job takes `dates`, None selects all dates in the data."""

from pyspark.sql import DataFrame

from tillworks.functions.dates import Dates, is_on_dates
from tillworks.functions.retail import is_return_refund
from tillworks.functions.verdicts import is_accepted
from tillworks.operators import daily_journals, journals, settlements
from tillworks.operators.documents import get_final_counters
from tillworks.operators.joins import union_all
from tillworks.plans.bookkeeping import (
    append_changes,
    get_last_counter,
    read_pending_movements,
    read_pending_requests,
    publish,
    commit_request_outcomes,
    upsert_changes,
)
from tillworks.plans.history import find_partitions_for_orders, read_rows_for_dates
from tillworks.session import run_in_parallel, materialize
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import ChangeSet, Warehouse, overwrite_dates


class UnbalancedJournalError(ValueError):
    """A generated journal entry does not balance, so nothing was posted."""


def post_journals(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number and post a journal entry for each balanced POST_JOURNAL request."""
    requests = read_pending_requests(warehouse, "POST_JOURNAL")
    entries = journals.number_entries(
        journals.validate_entries(requests, settings),
        get_last_counter(warehouse, "JNL"),
    )
    lines = journals.build_entry_lines(entries, requests, settings)
    changes = append_changes(journals=entries.where(is_accepted()), journal_lines=lines)
    changes |= upsert_changes(doc_counters=get_final_counters(entries, "JNL"))
    outcomes = entries.select(
        "request_id",
        "reject_reason",
        "journal_no",
        "line_count",
        *journals.AMOUNT_COLUMNS,
    )
    return commit_request_outcomes(warehouse, "POST_JOURNAL", outcomes, changes)


def reverse_journals(warehouse: Warehouse) -> DataFrame:
    """Reverse the entry for each REVERSE_JOURNAL request and return the reversal lines."""
    posted_entries, lines = warehouse.read_all("journals", "journal_lines")
    reversals = journals.number_entries(
        journals.validate_reversals(
            read_pending_requests(warehouse, "REVERSE_JOURNAL"), posted_entries
        ),
        get_last_counter(warehouse, "JNL"),
    )
    reversal_lines = journals.build_reversal_lines(reversals, lines)
    changes = append_changes(journal_lines=reversal_lines) | upsert_changes(
        journals=union_all(
            reversals.where(is_accepted()),
            journals.mark_reversed(posted_entries, reversals),
        ),
        doc_counters=get_final_counters(reversals, "JNL"),
    )
    outcomes = reversals.select("request_id", "reject_reason", "journal_no")
    commit_request_outcomes(warehouse, "REVERSE_JOURNAL", outcomes, changes)
    return journals.build_reversal_outcomes(reversals, reversal_lines)


def build_sales_journal(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Build the sales journal lines for the given dates without posting them."""
    return daily_journals.build_sales_journal_from_activity(
        read_rows_for_dates(warehouse, "order_headers", "modified_utc", dates),
        _read_movements(warehouse, dates),
        *warehouse.read_all("products", "fx_rates"),
    )


def returns_journal(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Build the returns journal lines for the given dates without posting them."""
    refunds = _read_payments(warehouse, dates).where(is_return_refund())
    return daily_journals.build_returns_journal(
        refunds,
        warehouse.read(
            "order_headers", partitions=find_partitions_for_orders(warehouse, refunds)
        ),
        _read_movements(warehouse, dates),
        *warehouse.read_all("products", "fx_rates"),
    )


def _read_payments(warehouse: Warehouse, dates: Dates) -> DataFrame:
    return read_rows_for_dates(warehouse, "payments", "processed_utc", dates)


def _read_movements(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Read both pending and posted stock movements for the given dates."""
    pending = read_pending_movements(warehouse).where(is_on_dates("created_utc", dates))
    return union_all(
        pending, read_rows_for_dates(warehouse, "stock_ledger", "created_utc", dates)
    )


def daily_entry_changes(warehouse: Warehouse, lines: DataFrame) -> ChangeSet:
    """Build changes that post one numbered entry per date and source, skipping existing entries."""
    lines = materialize(lines)
    entries = daily_journals.build_unposted_entries(
        lines, warehouse.read("journals"), get_last_counter(warehouse, "JNL")
    )
    join_key = daily_journals.ENTRY_KEY
    entry_lines = lines.join(entries.select(*join_key, "journal_id"), join_key)
    return append_changes(
        journals=entries, journal_lines=entry_lines
    ) | _validate_and_advance_counter(entries)


def _validate_and_advance_counter(entries: DataFrame) -> ChangeSet:
    """Return the journal counter update, or fail the whole batch if any entry is unbalanced."""
    if entry := entries.where("NOT is_balanced").first():
        raise UnbalancedJournalError(
            f"The {entry.source} entry for {entry.entry_date} is off by {entry.variance_amount}"
        )
    return upsert_changes(doc_counters=get_final_counters(entries, "JNL"))


def _build_daily_journal_lines(warehouse: Warehouse, dates: Dates) -> DataFrame:
    return build_sales_journal(warehouse, dates).unionByName(
        returns_journal(warehouse, dates)
    )


def post_daily_journals(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Post each date's sales and returns entries in one commit and return the posted lines."""
    changes = daily_entry_changes(
        warehouse, _build_daily_journal_lines(warehouse, dates)
    )
    return warehouse.commit(changes)["journal_lines"]


def repost_journals(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Reverse and repost daily entries made stale by late-arriving data, such as FX rates.

    The job is idempotent and writes all corrections in one commit. Returns the daily journal
    lines for the given dates, including those of the reversed originals.
    """

    def read_ledger() -> tuple[DataFrame, DataFrame]:
        entries = warehouse.read("journals").where(is_on_dates("entry_date", dates))
        return entries, warehouse.read("journal_lines", dates)

    expected_lines = materialize(_build_daily_journal_lines(warehouse, dates))
    result = daily_journals.correct_entries(
        expected_lines, *read_ledger(), get_last_counter(warehouse, "JNL")
    )
    if not result.entries.isEmpty():
        warehouse.commit(
            upsert_changes(journals=union_all(result.entries, result.reversed))
            | append_changes(journal_lines=result.lines)
            | _validate_and_advance_counter(result.entries)
        )
    return daily_journals.build_daily_ledger(*read_ledger())


def post_sales_journal(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Post a sales entry for each date with activity and return the posted lines."""
    changes = daily_entry_changes(warehouse, build_sales_journal(warehouse, dates))
    return warehouse.commit(changes)["journal_lines"]


def post_returns_journal(warehouse: Warehouse, dates: Dates = None) -> DataFrame:
    """Post a returns entry for each date with activity and return the posted lines."""
    changes = daily_entry_changes(warehouse, returns_journal(warehouse, dates))
    return warehouse.commit(changes)["journal_lines"]


def _compute_settlements(
    warehouse: Warehouse, dates: Dates, settings: Settings
) -> DataFrame:
    existing = warehouse.read("settlements", dates)
    return settlements.build_settlements(
        _read_payments(warehouse, dates), existing, settings
    )


def build_settlements(
    warehouse: Warehouse, dates: Dates = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild open settlements for the given dates, preserving reconciled and disputed ones."""
    change = overwrite_dates(_compute_settlements(warehouse, dates, settings), dates)
    return warehouse.commit({"settlements": change})["settlements"]


def _reconciliation_changes(
    warehouse: Warehouse, settlements_df: DataFrame, dates: Dates, settings: Settings
) -> ChangeSet:
    result = settlements.reconcile_settlements(
        _read_payments(warehouse, dates), settlements_df, settings
    )
    alerts = result.comparisons.where("status = 'UNMATCHED'")
    return {
        "settlements": overwrite_dates(result.settlements, dates),
        "reconciliations": overwrite_dates(result.comparisons, dates),
        "settlement_alerts": overwrite_dates(alerts, dates),
    }


def reconcile_settlements(
    warehouse: Warehouse, dates: Dates = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile and update settlements for `dates`; write mismatches to `settlement_alerts`."""
    existing = warehouse.read("settlements", dates)
    changes = _reconciliation_changes(warehouse, existing, dates, settings)
    return warehouse.commit(changes)["reconciliations"]


def finance_close(
    warehouse: Warehouse, dates: Dates = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post sales and returns journals, build and reconcile settlements, and return a daily summary.

    The close is atomic and idempotent: a failure posts nothing, and rerunning a date adds nothing.
    """

    def build_journal_changes() -> ChangeSet:
        return daily_entry_changes(
            warehouse, _build_daily_journal_lines(warehouse, dates)
        )

    def build_settlement_changes() -> ChangeSet:
        settlements_df = materialize(_compute_settlements(warehouse, dates, settings))
        return _reconciliation_changes(warehouse, settlements_df, dates, settings)

    journal_changes, settlement_changes = run_in_parallel(
        warehouse.spark, build_journal_changes, build_settlement_changes
    )
    warehouse.commit(journal_changes | settlement_changes)
    return daily_journals.build_close_summary(
        warehouse.read("journals").where(is_on_dates("entry_date", dates)),
        warehouse.read("journal_lines", dates),
        warehouse.read("settlements", dates),
        warehouse.read("reconciliations", dates),
    )


def build_sales_journal_lines(warehouse: Warehouse) -> DataFrame:
    """Rebuild the analytical sales journal for all order history without modifying the ledger."""
    lines = daily_journals.sales_journal_lines(
        *warehouse.read_all("order_headers", "order_lines", "products", "fx_rates")
    )
    return publish(warehouse, "sales_journal_lines", lines)


def trial_balance(warehouse: Warehouse) -> DataFrame:
    """Compute the trial balance from all posted journal lines."""
    return journals.compute_trial_balance(warehouse.read("journal_lines"))
