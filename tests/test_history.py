"""Tests that nightly jobs read only the relevant partitions once history is indexed."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.tables import assert_same_rows, sorted_tuples, write_tables
from tillworks import Warehouse
from tillworks.plans import finance, history, nightly, orders, replay, reports
from tillworks.plans.bookkeeping import append_changes
from tillworks.sources.partitions import IDS_PER_BLOCK

FIRST_NIGHT = date(2021, 6, 29)
SECOND_NIGHT = date(2021, 6, 30)


def order(
    block: int, ordered_at: datetime, modified_at: datetime | None = None
) -> dict:
    timestamps = {"order_date": ordered_at, "modified_utc": modified_at or ordered_at}
    return timestamps | {
        "order_id": block * IDS_PER_BLOCK,
        "status": "PAID",
        "grand_total": Decimal(9),
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables with one order in each of five ID blocks.

    On the second day, the order in block 1 is modified, the one in block 2 is refunded and the
    one in block 4 is created.
    """
    now = datetime(2021, 6, 30, 9)
    headers = [
        order(n, datetime(2021, n + 1, 1), now if n == 1 else None) for n in range(4)
    ]
    headers.append(order(4, now))
    payments = [
        {
            "order_id": row["order_id"],
            "amount": Decimal(9),
            "processed_utc": row["order_date"],
        }
        for row in headers
    ]
    refund = {
        "amount": Decimal(-3),
        "status": "REFUNDED",
        "payment_method": "STORECREDIT",
    }
    return write_tables(
        tmp_path_factory.mktemp("history"),
        products=[{"sku": "S"}],
        order_headers=headers,
        order_lines=[
            {"order_id": row["order_id"], "unit_price": Decimal(9)} for row in headers
        ],
        payments=[*payments, payments[2] | refund | {"processed_utc": now}],
    )


def track_partition_reads(warehouse: Warehouse) -> dict[str, set[str]]:
    """Patch `warehouse.read` to record which order table partitions subsequent jobs read."""
    partitions_read = {table: set() for table in history.ORDER_TABLES}
    original_read = warehouse.read

    def read_and_track(name, *args, **kwargs):
        df = original_read(name, *args, **kwargs)
        for file in df.inputFiles() if name in partitions_read else ():
            partitions_read[name].update(
                re.findall(r"partition=(\d+)", file) or ["all"]
            )
        return df

    warehouse.read = read_and_track
    return partitions_read


def test_incremental_run_reads_only_affected_partitions(spark, source, monkeypatch):
    warehouse = Warehouse.scratch(spark, source)
    unpruned_warehouse = Warehouse.scratch(spark, source)
    nightly.nightly_batch(warehouse, FIRST_NIGHT)

    partitions_read = track_partition_reads(warehouse)
    close_rows = finance.finance_close(warehouse, [SECOND_NIGHT]).collect()
    assert partitions_read == {
        "order_headers": {*"124"},
        "order_lines": set(),
        "payments": {*"24"},
    }
    assert (
        close_rows
        == finance.finance_close(unpruned_warehouse, [SECOND_NIGHT]).collect()
    )
    assert (close_rows[0].sales_receivable, close_rows[0].refunds) == (18, 3)

    # Stub out customer lifetime value, which inherently scans the full history.
    monkeypatch.setattr(reports, "build_customer_ltv", lambda *_: None)
    partitions_read = track_partition_reads(warehouse)
    for target in (warehouse, unpruned_warehouse):
        reports.refresh_reports(target, SECOND_NIGHT)
    assert partitions_read == {
        "order_headers": {*"14"},
        "order_lines": {*"14"},
        "payments": set(),
    }
    sales_df = warehouse.read("daily_sales")
    assert sorted_tuples(sales_df, "summary_date") == [
        (date(2021, 2, 1),),
        (SECOND_NIGHT,),
    ]
    assert_same_rows(
        sales_df.collect(), unpruned_warehouse.read("daily_sales").collect()
    )


@pytest.mark.parametrize("job", [orders.cancel_orders, replay.replay_work_requests])
def test_request_jobs_prune_partitions_and_later_reads_see_updates(spark, source, job):
    warehouse = Warehouse.scratch(spark, source)
    history.index_history(warehouse)
    request_df = spark.sql(
        f"""SELECT 1 AS request_id, 'CANCEL' AS action, {3 * IDS_PER_BLOCK} AS order_id,
                   TIMESTAMP_NTZ'2021-07-05 10:00:00' AS requested_utc"""
    )
    warehouse.commit(append_changes(work_requests=request_df))
    partitions_read = track_partition_reads(warehouse)
    assert sorted_tuples(job(warehouse), "reject_reason") == [(None,)]
    assert partitions_read == dict.fromkeys(history.ORDER_TABLES, {"3"})

    for _ in range(2):
        modified_df = history.read_rows_for_dates(
            warehouse, "order_headers", "modified_utc", [date(2021, 7, 5)]
        )
        assert sorted_tuples(modified_df, "order_id", "status") == [
            (3 * IDS_PER_BLOCK, "CANCELLED")
        ]
        history.index_history(warehouse)
    assert partitions_read["order_headers"] == {"3"}
