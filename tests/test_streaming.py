"""Test that streaming output is independent of batch boundaries, ordering, restarts and replays."""

import os
from collections import defaultdict
from datetime import date
from itertools import batched
from pathlib import Path

import pytest

from tests.support.sessions import precompute_in_background
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    run_sql,
    make_staged_row,
    sorted_tuples,
    write_rows,
)
from tillworks import Warehouse
from tillworks.plans.loading import land_raw_feeds
from tillworks.plans.masters import load_customers
from tillworks.queries.feeds_sql import CLEAN_ORDER_FEED
from tillworks.streaming import balances, masters, order_intake
from tillworks.streaming.runner import FeedFolder

ORDER_INDEPENDENT_JOBS = {
    masters.stream_customer_upserts: "staged_rows",
    masters.stream_fx_rate_upserts: "staged_rows",
    balances.stream_settlements: "payments",
    balances.stream_stock_balances: "stock_movements",
}


def run_stream_with_restart(
    spark, job, source_dir, work_dir, table, batches, **final_run_options
):
    """Stream the first batch, delete its checkpoint commit, then restart with the other batches."""
    feed = FeedFolder(str(work_dir / "feed"), files_per_batch=1)

    def write_batch(index):
        write_rows(Path(feed.path, f"{index}.parquet"), table, batches[index])
        os.utime(Path(feed.path, f"{index}.parquet"), (1e9 + index, 1e9 + index))

    def run_job(**options):
        return job(
            Warehouse(spark, str(work_dir / "warehouse"), source_dir), feed, **options
        )

    write_batch(0)
    if len(batches) > 1:
        run_job()
        commit_files = list(work_dir.glob("warehouse/_streams/*/commits/*0*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
    for index in range(1, len(batches)):
        write_batch(index)
    return run_job(**final_run_options)


@pytest.fixture(scope="module")
def streamed(request, spark, folders, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run(job):
        table = ORDER_INDEPENDENT_JOBS[job]
        rows = read_rows(folders["odd"], table)
        return [
            run_stream_with_restart(
                spark,
                job,
                folders["odd"],
                base_dir / job.__name__ / name,
                table,
                batches,
            )
            for name, batches in {
                "whole": [rows],
                "cut": [rows[::2], [], rows[1::2]],
            }.items()
        ]

    yield from precompute_in_background(request, run)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS, ids=lambda job: job.__name__)
def test_out_of_order_empty_and_replayed_batches_match_single_batch(streamed, job):
    single_batch_df, multi_batch_df = streamed(job=job)
    assert_same_rows(
        multi_batch_df.drop("customer_id").collect(),
        single_batch_df.drop("customer_id").collect(),
    )
    if "customer_id" in multi_batch_df.columns:
        assert (
            multi_batch_df.select("customer_id").distinct().count()
            == single_batch_df.count()
        )


def test_batch_logs_only_its_customers_and_late_row_preserves_newer_values(
    warehouse_of, tmp_path
):
    # Customer data is synthetic.
    warehouse = warehouse_of()
    feed = FeedFolder(str(tmp_path / "feed"))
    first_batch = [
        make_staged_row("customer", row_id=10 + n, customer_no=f"C{n}", phone="new")
        for n in range(9)
    ]
    late_batch = [
        make_staged_row(
            "customer", row_id=1, customer_no="C0", phone="old", first_name="Ada"
        )
    ]
    for index, rows in enumerate([first_batch, late_batch]):
        write_rows(Path(feed.path, f"{index}.parquet"), "staged_rows", rows)
        last_commit = warehouse.commits
        customers_df = masters.stream_customer_upserts(warehouse, feed)

    assert sorted_tuples(warehouse.read("customer_feed_log", after=last_commit)) == [
        (10, "C0", 2)
    ]
    assert sorted_tuples(customers_df, "customer_id", "first_name", "phone")[0] == (
        1,
        "Ada",
        "new",
    )
    state_df = warehouse.spark.read.load(
        f"{warehouse.root}/_streams/customers", "statestore"
    )
    assert state_df.count() == 9


def test_generated_customer_numbers_do_not_collide_between_stream_and_batch(
    warehouse_of, tmp_path
):
    # Customer data is synthetic.
    warehouse = warehouse_of()
    feed = FeedFolder(str(tmp_path / "feed"))

    def stream_customer(row_id, name):
        rows = [make_staged_row("customer", row_id=row_id, first_name=name)]
        write_rows(Path(feed.path, f"{name}.parquet"), "staged_rows", rows)
        return masters.stream_customer_upserts(warehouse, feed)

    stream_customer(1, "Ann")
    (tmp_path / "files/customer").mkdir(parents=True)
    (tmp_path / "files/customer/new.csv").write_text("Header\n,Bob\n")
    land_raw_feeds(warehouse, str(tmp_path / "files"))
    load_customers(warehouse)
    assert sorted_tuples(stream_customer(2, "Cy"), "customer_no", "first_name") == [
        ("CUST-1", "Ann"),
        ("CUST-2", "Bob"),
        ("CUST-S2", "Cy"),
    ]


def reference_daily_intake(source_dir):
    """Simulate daily intake and return each line's arrival date, release date and release number."""
    available_from = {}
    for row in sorted(
        read_rows(source_dir, "staged_rows"), key=lambda row: row["loaded_utc"]
    ):
        key = {"customer": "customer_no", "product": "sku"}.get(row["feed"])
        if key and (value := ((row[row["feed"]] or {}).get(key) or "").strip(" ")):
            available_from.setdefault((key, value), row["loaded_utc"].date())
    for table, key in (("customers", "customer_no"), ("products", "sku")):
        for row in read_rows(source_dir, table):
            available_from[key, row[key]] = (
                date.min if row["status"] == "ACTIVE" else date.max
            )

    arrival_dates = {
        row["row_id"]: row["loaded_utc"].date()
        for row in read_rows(source_dir, "order_feed")
    }
    columns, rows = run_sql(source_dir, CLEAN_ORDER_FEED)
    lines = [dict(zip(columns, row)) for row in rows]
    pending, release_counts, releases = defaultdict(list), defaultdict(int), {}
    for day in sorted({*arrival_dates.values(), *available_from.values()} - {date.max}):
        for line in lines:
            if arrival_dates[line["row_id"]] == day and line["external_order_ref"]:
                pending[line["external_order_ref"]].append(line)
        for ref, order_lines in list(pending.items()):
            keys = [
                (key, line[key])
                for line in order_lines
                for key in ("customer_no", "sku")
            ]
            if all(available_from.get(key, date.max) <= day for key in keys):
                if all((line["qty"] or 0) > 0 for line in order_lines):
                    release_counts[ref] += 1
                    releases |= {
                        line["row_id"]: (day, release_counts[ref])
                        for line in pending.pop(ref)
                    }
    return [
        (row_id, day, *releases.get(row_id, (None, None)))
        for row_id, day in arrival_dates.items()
    ]


def test_order_intake_matches_daily_reference_when_batches_end_mid_day(
    spark, folders, tmp_path
):
    rows = sorted(
        read_rows(folders["odd"], "order_feed"), key=lambda row: row["loaded_utc"]
    )
    batches = list(batched(rows, len(rows) // 3 + 1))
    job = order_intake.stream_order_intake
    lines = run_stream_with_restart(
        spark, job, folders["odd"], tmp_path, "order_feed", batches, exhausted=True
    ).collect()

    expected = reference_daily_intake(folders["odd"])
    assert any(
        released_on and released_on > arrived_on
        for _, arrived_on, released_on, _ in expected
    )
    assert_same_rows(
        [(r.row_id, r.arrived_on, r.released_on, r.release_no) for r in lines], expected
    )
    assert all(
        (line.released_on is None) != (line.reject_reason is None) for line in lines
    )
