"""Shared job helpers for incremental, exactly-once processing.

Feeds and requests are append-only. A job commits its read offset and any rows to retry atomically
with its output. The next run reads only those rows and the directories added since that offset,
regardless of the size of the history.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillworks.functions.money import MONEY_TYPE, total
from tillworks.functions.verdicts import is_accepted
from tillworks.operators.addresses import ADDRESS_KEY, explode_addresses
from tillworks.operators.feeds import read_staged_feed
from tillworks.operators.joins import union_all
from tillworks.operators.line_specs import filter_by_action
from tillworks.operators.stock import assign_ledger_ids
from tillworks.sources.schemas import STAGED_FEED_FIELDS
from tillworks.sources.warehouse import (
    ChangeSet,
    ProgressMarker,
    Warehouse,
    append,
    replace,
    upsert,
)

TABLE_KEYS = {
    "addresses": ADDRESS_KEY,
    "calendar": ("calendar_date",),
    "customers": ("customer_id",),
    "doc_counters": ("prefix",),
    "fx_rates": ("from_currency", "to_currency", "rate_date"),
    "journals": ("journal_id",),
    "loyalty_transactions": ("loyalty_txn_id",),
    "order_headers": ("order_id",),
    "order_lines": ("order_line_id",),
    "payments": ("payment_id",),
    "products": ("product_id",),
    "promotions": ("promotion_id",),
    "purchase_order_lines": ("purchase_order_id", "line_no"),
    "purchase_orders": ("purchase_order_id",),
    "stock_levels": ("warehouse_id", "product_id"),
}

# Maps each table to the feeds that can append to it.
FEEDS_BY_TABLE = {"order_feed": ("order",), "staged_rows": tuple(STAGED_FEED_FIELDS)}

ACTIONS = (
    "CREATE_ORDER",
    "ADD_LINE",
    "APPLY_PROMO",
    "CONFIRM",
    "PAY",
    "SHIP",
    "CANCEL",
    "RETURN",
    "TRANSFER",
    "COUNT",
    "CREATE_PO",
    "RECEIVE_PO",
    "POST_JOURNAL",
    "REVERSE_JOURNAL",
)

# Placeholder action used when requests of all types are processed together.
REPLAY = "REPLAY"

MOVEMENT_POSTING_CONSUMER = "movement posting"


def upsert_changes(**tables: DataFrame) -> ChangeSet:
    """Build a change set that upserts into each table on its key."""
    return {name: upsert(df, *TABLE_KEYS[name]) for name, df in tables.items()}


def append_changes(**tables: DataFrame) -> ChangeSet:
    """Build a change set that appends to each table."""
    return {name: append(df) for name, df in tables.items()}


def overwrite_changes(**tables: DataFrame) -> ChangeSet:
    """Build a change set that overwrites each table."""
    return {name: replace(df) for name, df in tables.items()}


def publish(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and return its committed contents."""
    return warehouse.commit({table: replace(df)})[table]


def read_unconsumed_rows(warehouse: Warehouse, table: str, consumer: str) -> DataFrame:
    """Read the rows appended to a table since `consumer` last committed `mark_read`."""
    return warehouse.read(table, after=get_last_read_commit(warehouse, consumer))


def mark_read(warehouse: Warehouse, consumer: str) -> ChangeSet:
    """Build a change set that advances the consumer's offset to the latest commit."""
    return {f"read by {consumer}": ProgressMarker(warehouse.commits)}


def get_last_read_commit(warehouse: Warehouse, *consumers: str) -> int | None:
    """Return the latest commit read by any of the consumers, or None if none has an offset."""
    offsets = (warehouse.mark(f"read by {consumer}") for consumer in consumers)
    return max((offset for offset in offsets if offset is not None), default=None)


def feed_rows(
    warehouse: Warehouse, feed: str, after_commit: int | None = None
) -> DataFrame:
    """Read a feed's raw rows, whether submitted directly or landed from files.

    If `after_commit` is set, only rows from later commits are returned.
    """
    if feed == "order":
        df = warehouse.read("order_feed", after=after_commit).drop("submitted_id")
    else:
        df = read_staged_feed(warehouse.read("staged_rows", after=after_commit), feed)
    if warehouse.has(f"landed_{feed}"):
        return df.unionByName(
            warehouse.read(f"landed_{feed}", after=after_commit).select(df.columns)
        )
    return df


def last_row_id(warehouse: Warehouse, *feeds: str) -> int:
    """Return the last row id in the feeds' shared sequence, across all ingestion paths.

    Loads rely on this sequence: the highest id identifies the latest record, and missing customer
    numbers are generated from the id.
    """
    tables = [
        table
        for table, table_feeds in FEEDS_BY_TABLE.items()
        if {*table_feeds} & {*feeds}
    ]
    landing_and_log_tables = (
        name for feed in feeds for name in (f"landed_{feed}", f"{feed}_feed_log")
    )
    return warehouse.last_id(*tables, *landing_and_log_tables)


def read_pending_feed(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's unprocessed raw rows: new rows plus any that a previous load kept for retry."""
    new_rows = feed_rows(
        warehouse, feed, get_last_read_commit(warehouse, f"{feed} load")
    )
    retry_table = f"unprocessed_{feed}"
    return (
        new_rows.unionByName(warehouse.read(retry_table))
        if warehouse.has(retry_table)
        else new_rows
    )


def mark_processed(
    warehouse: Warehouse, feed: str, but: DataFrame | None = None
) -> ChangeSet:
    """Build a change set that marks pending feed rows processed, keeping those in `but` for retry."""
    retry_changes = {} if but is None else {f"unprocessed_{feed}": replace(but)}
    return mark_read(warehouse, f"{feed} load") | retry_changes


def read_all_addresses(warehouse: Warehouse) -> DataFrame:
    """Union the `addresses` table with any addresses still nested in customer records."""
    return warehouse.read("addresses").unionByName(
        explode_addresses(warehouse.read("customers"))
    )


def read_pending_movements(warehouse: Warehouse) -> DataFrame:
    """Read submitted stock movements that have not yet been posted to the ledger."""
    return read_unconsumed_rows(warehouse, "stock_movements", MOVEMENT_POSTING_CONSUMER)


def _outcome_table_name(action: str) -> str:
    return f"{action.lower()}_outcomes"


def read_pending_requests(warehouse: Warehouse, action: str | None = None) -> DataFrame:
    """Read requests that have not yet been accepted or rejected, optionally for a single action."""
    if action:
        new_requests = warehouse.read(
            "work_requests", after=get_last_read_commit(warehouse, action, REPLAY)
        )
        return filter_by_action(new_requests, action)
    actions_with_offsets = [
        name for name in ACTIONS if get_last_read_commit(warehouse, name) is not None
    ]
    other_requests = read_unconsumed_rows(warehouse, "work_requests", REPLAY).where(
        ~col("action").isin(actions_with_offsets)
    )
    return union_all(
        other_requests,
        *(read_pending_requests(warehouse, name) for name in actions_with_offsets),
    )


def ledger_append_changes(warehouse: Warehouse, movements: DataFrame) -> ChangeSet:
    """Build a change set that appends movements to the stock ledger.

    Ids come from the ledger's own sequence, regardless of each movement's source.
    """
    last_id = warehouse.last_id("stock_ledger")
    return {
        "stock_ledger": lambda: append(
            assign_ledger_ids(movements, last_id), in_id_order=True
        )
    }


def commit_request_outcomes(
    warehouse: Warehouse, action: str, outcomes: DataFrame, changes: ChangeSet
) -> DataFrame:
    """Atomically commit `changes`, the read offset and request outcomes with their reject reasons."""
    outcome_table = _outcome_table_name(action)
    return warehouse.commit(
        {outcome_table: append(outcomes)} | changes | mark_read(warehouse, action)
    )[outcome_table]


def rejected_requests(warehouse: Warehouse) -> DataFrame:
    """Return the full record of every rejected request, with its reject reason."""
    requests = warehouse.read("work_requests")
    empty_outcomes = requests.limit(0).selectExpr(
        "request_id", "string(NULL) AS reject_reason"
    )
    outcome_tables = filter(warehouse.has, map(_outcome_table_name, (*ACTIONS, REPLAY)))
    outcomes = union_all(
        empty_outcomes,
        *(
            warehouse.read(table).select(empty_outcomes.columns)
            for table in outcome_tables
        ),
    )
    return requests.join(outcomes.where(~is_accepted()), "request_id")


def counters(warehouse: Warehouse) -> dict[str, int]:
    """Return the last issued document counter for each prefix in use."""
    return (
        dict(warehouse.read("doc_counters").collect())
        if warehouse.has("doc_counters")
        else {}
    )


def get_last_counter(warehouse: Warehouse, prefix: str) -> int:
    """Return the last issued document counter for a prefix, or 0 if there is none."""
    return counters(warehouse).get(prefix, 0)


def compute_control_totals(
    tables: Mapping[str, tuple[DataFrame, str | None]], label_col: str
) -> DataFrame:
    """Compute each table's row count and the sum of its control column, if specified."""
    return union_all(
        *(
            df.agg(
                lit(name).alias(label_col),
                count("*").alias("row_count"),
                (
                    total(control_col) if control_col else lit(None).cast(MONEY_TYPE)
                ).alias("control_total"),
            )
            for name, (df, control_col) in tables.items()
        )
    )
