"""Replay journal requests against the general ledger, which no other request type affects."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillworks.functions.verdicts import is_accepted
from tillworks.operators import journals
from tillworks.operators.documents import get_final_counters
from tillworks.operators.joins import upsert, union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.session import stage
from tillworks.settings import Settings


class JournalReplayResult(NamedTuple):
    """Request outcomes, inserted or updated journal entries, and new journal lines."""

    outcomes: DataFrame
    journals: DataFrame
    lines: DataFrame
    counters: DataFrame


def replay_journals(
    requests: DataFrame,
    existing_entries: DataFrame,
    existing_lines: DataFrame,
    last_counter: int,
    settings: Settings,
) -> JournalReplayResult:
    """Post and reverse journal entries, numbering both from a single sequence."""
    post_requests = filter_by_action(requests, "POST_JOURNAL")
    entries = stage(journals.validate_entries(post_requests, settings))
    reversals = journals.validate_reversals(
        filter_by_action(requests, "REVERSE_JOURNAL"),
        union_all(existing_entries, entries.where(is_accepted())),
    )
    numbered = journals.number_entries(union_all(entries, reversals), last_counter)
    posted = numbered.where(is_accepted())
    lines = journals.build_entry_lines(entries, post_requests, settings)
    return JournalReplayResult(
        numbered.selectExpr("request_id", "reject_reason", "journal_no AS doc_number"),
        upsert(
            posted,
            journals.mark_reversed(union_all(existing_entries, posted), numbered),
            "journal_id",
        ),
        union_all(
            lines,
            journals.build_reversal_lines(numbered, union_all(existing_lines, lines)),
        ),
        get_final_counters(numbered, "JNL"),
    )
