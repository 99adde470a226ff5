"""Tests that jobs are idempotent when rerun or resumed after a failure."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.sessions import precompute_in_background
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    make_staged_row,
    sorted_tuples,
    write_rows,
)
from tillworks import Warehouse
from tillworks.plans import (
    finance,
    inventory,
    loading,
    loyalty,
    masters,
    nightly,
    orders,
    reports,
)
from tillworks.plans.bookkeeping import (
    append_changes,
    read_pending_feed,
    upsert_changes,
)
from tillworks.queries.batches_sql import NIGHTLY_BATCH

DAY = date(2021, 6, 30)

# Maps each job to the tables that a second run must leave unchanged.
IDEMPOTENT_JOBS = {
    masters.load_fx_rates: ["fx_rates"],
    masters.load_customers: ["customers"],
    masters.load_products: ["products", "categories", "suppliers", "rejected_products"],
    orders.recalc_order_totals: ["order_headers", "order_lines"],
    orders.reprocess_orders: ["order_headers", "order_lines"],
    loyalty.post_loyalty: ["customers", "loyalty_transactions"],
    loyalty.enroll_and_retier_loyalty: ["customers"],
    inventory.post_stock_movements: ["stock_levels", "stock_ledger"],
    inventory.allocate_stock: ["stock_levels"],
    inventory.insert_missing_stock_rows: ["stock_levels"],
    finance.finance_close: [
        "journals",
        "journal_lines",
        "settlements",
        "reconciliations",
    ],
}


@pytest.fixture(scope="module")
def run_twice(request, spark, folders):
    def run(job):
        warehouse = Warehouse.scratch(spark, folders["odd"])
        snapshots = []
        for _ in range(2):
            job(warehouse)
            tables = warehouse.read_all(*IDEMPOTENT_JOBS[job])
            snapshots.append([sorted(map(str, table.collect())) for table in tables])
        return snapshots

    yield from precompute_in_background(request, run)


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS, ids=lambda job: job.__name__)
def test_job_is_idempotent(run_twice, job):
    first, second = run_twice(job=job)
    assert all(first)
    assert first == second


def fail(*args, **kwargs):
    raise OSError("made-up outage")


def get_batch_statuses(warehouse):
    return [
        status
        for _, status in sorted_tuples(
            warehouse.read("batch_log"), "logged_utc", "status"
        )
    ]


def test_failed_batch_resumes_and_completed_batch_is_skipped(
    spark, folders, monkeypatch
):
    failed_warehouse = Warehouse.scratch(spark, folders["odd"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(finance, "finance_close", fail)
        nightly.nightly_batch(failed_warehouse, DAY, catch_up=True)

    warehouse = Warehouse(spark, failed_warehouse.root)
    monkeypatch.setattr(orders, "import_orders", fail)
    for _ in range(2):
        nightly.nightly_batch(warehouse, DAY, catch_up=True)
    assert get_batch_statuses(warehouse) == ["RUNNING", "FAILED", "RUNNING", "SUCCESS"]
    _, expected_totals = run_sql(folders["odd"], NIGHTLY_BATCH)
    assert_same_rows(nightly.compute_batch_totals(warehouse).collect(), expected_totals)


def test_report_failure_does_not_abort_batch(warehouse_of, monkeypatch):
    executed_steps = []
    steps = {
        masters: ["load_fx_rates", "load_customers", "load_products"],
        orders: ["import_orders"],
        finance: ["finance_close"],
        inventory: ["run_reorder"],
    }
    for module, names in steps.items():
        for name in names:
            monkeypatch.setattr(
                module,
                name,
                lambda *args, step=name, **kwargs: executed_steps.append(step),
            )
    monkeypatch.setattr(reports, "refresh_reports", fail)

    warehouse = warehouse_of()
    nightly.nightly_batch(warehouse, DAY)
    assert executed_steps == [name for names in steps.values() for name in names]
    assert get_batch_statuses(warehouse) == ["RUNNING", "STEP_FAILED", "SUCCESS"]


def test_rejected_order_is_imported_after_missing_product_is_loaded(warehouse_of):
    line = {
        "customer_no": "C",
        "qty": "2",
        "unit_price_text": "10",
        "promo_code": "ONCE",
    }
    promotion = {
        "promo_code": "ONCE",
        "promo_type": "AMOUNT",
        "discount_amt": Decimal(5),
    }
    warehouse = warehouse_of(
        customers=[{"customer_no": "C", "country_code": "GB"}],
        products=[{"sku": "OLD"}],
        promotions=[promotion | {"max_redemptions": 1}],
        stock_levels=[{"product_id": 1, "qty_on_hand": 5}],
        staged_rows=[
            make_staged_row(
                "product", sku="NEW", product_name="Jug", supplier_name="Kiln"
            )
        ],
        order_feed=[
            line | {"external_order_ref": ref, "sku": sku}
            for ref, sku in [("A", "NEW"), ("A", "OLD"), ("B", "OLD"), ("B", "OLD")]
        ],
    )
    columns = [
        "external_order_ref",
        "order_id",
        "currency_code",
        "grand_total",
        "qty_allocated",
    ]

    assert sorted_tuples(orders.import_orders(warehouse, DAY), *columns) == [
        ("B", 1, "GBP", 43, 4)
    ]
    assert sorted_tuples(
        warehouse.read("rejected_lines"), "row_id", "reject_reason"
    ) == [
        (1, "unknown sku NEW"),
        (2, "another line of the order was rejected"),
    ]

    masters.load_products(warehouse)
    assert sorted_tuples(warehouse.read("suppliers")) == [(1, "Kiln", None, 7, True)]
    assert sorted_tuples(orders.import_orders(warehouse, DAY), *columns) == [
        ("A", 2, "GBP", 48, 1)
    ]
    lines_df = warehouse.read("order_lines")
    assert sorted_tuples(
        lines_df, "order_line_id", "order_id", "line_no", "product_id", "line_total"
    ) == [
        (1, 1, 1, 1, 48),
        (2, 2, 1, 2, 24),
        (3, 2, 2, 1, 24),
    ]
    assert sorted_tuples(warehouse.read("refused_codes")) == [
        (2, "ONCE", "Promotion fully redeemed")
    ]
    assert sorted_tuples(
        warehouse.read("redemptions"), "order_id", "discount_applied"
    ) == [(1, 5)]
    assert sorted_tuples(warehouse.read("stock_levels"), "qty_allocated") == [(5,)]
    assert (
        warehouse.read("rejected_lines").isEmpty()
        and read_pending_feed(warehouse, "order").isEmpty()
    )


def test_late_arriving_payment_raises_alert_without_reopening_settlement(warehouse_of):
    warehouse = warehouse_of(
        payments=[
            {"amount": Decimal(100)},
            {"amount": Decimal(7), "processed_utc": datetime(2021, 6, 29)},
        ]
    )
    finance.finance_close(warehouse, [DAY])
    warehouse.commit(
        append_changes(payments=warehouse.read("payments").where("amount = 100"))
    )

    def get_settlements():
        return sorted_tuples(
            warehouse.read("settlements"), "gross_amount", "fee_amount", "status"
        )

    finance.build_settlements(warehouse)
    assert get_settlements() == [
        (7, Decimal("0.203"), "OPEN"),
        (100, Decimal("2.9"), "RECONCILED"),
    ]
    finance.reconcile_settlements(warehouse, [DAY])
    assert get_settlements() == [
        (7, Decimal("0.203"), "OPEN"),
        (100, Decimal("2.9"), "DISCREPANCY"),
    ]
    assert sorted_tuples(
        warehouse.read("settlement_alerts"), "recon_date", "variance"
    ) == [(DAY, -100)]


def test_stale_entries_are_reposted_once_per_late_change(spark, warehouse_of):
    sale = {"currency_code": "GBP", "subtotal": Decimal(10), "grand_total": Decimal(10)}
    warehouse = warehouse_of(
        order_headers=[sale, sale | {"modified_utc": datetime(2021, 6, 1)}]
    )
    finance.finance_close(warehouse)

    def repost_receivables(rate):
        rate_key_sql = (
            "'GBP' from_currency, 'USD' to_currency, DATE'2021-06-15' rate_date"
        )
        warehouse.commit(
            upsert_changes(fx_rates=spark.sql(f"SELECT {rate_key_sql}, {rate} rate"))
        )
        receivables_df = finance.repost_journals(warehouse).where(
            "account_code = '1200'"
        )
        columns = (
            "right(journal_no, 1)",
            "entry_kind",
            "status",
            "debit_amount - credit_amount",
        )
        return sorted_tuples(receivables_df, *columns)

    assert (
        repost_receivables(2)
        == repost_receivables(2)
        == [
            ("1", "ORIGINAL", "POSTED", 10),
            ("2", "ORIGINAL", "REVERSED", 10),
            ("3", "REVERSAL", "POSTED", -10),
            ("4", "REPOST", "POSTED", 20),
        ]
    )
    assert sorted_tuples(finance.finance_close(warehouse, [DAY]), "total_debit") == [
        (20,)
    ]
    assert repost_receivables(0)[3:] == [
        ("4", "REPOST", "REVERSED", 20),
        ("5", "REVERSAL", "POSTED", -20),
    ]
    assert repost_receivables(3)[5:] == [("6", "REPOST", "POSTED", 30)]


def test_unbalanced_daily_entry_raises_error(spark, warehouse_of):
    lines_df = spark.sql("""SELECT DATE'2021-06-30' AS entry_date, 'SALES' AS source,
                  1.0051 AS debit_amount, 1.0 AS credit_amount""")
    with pytest.raises(finance.UnbalancedJournalError, match="off by 0.0051"):
        finance.daily_entry_changes(warehouse_of(), lines_df)


def test_refresh_rebuilds_dates_with_changed_orders_and_keeps_old_snapshots(
    warehouse_of,
):
    old_timestamp = datetime(2021, 1, 5)
    previous_day = date(2021, 6, 29)
    warehouse = warehouse_of(
        products=[{"sku": "S"}],
        stock_levels=[{"product_id": 1}],
        order_headers=[
            {"order_date": old_timestamp, "modified_utc": old_timestamp},
            {"order_date": datetime(2021, 3, 1)},
        ],
        order_lines=[{"order_id": 1}, {"order_id": 2}],
    )
    reports.build_inventory_snapshot(warehouse, previous_day)
    for _ in range(2):
        reports.refresh_reports(warehouse, DAY)
    assert sorted_tuples(warehouse.read("daily_sales"), "summary_date") == [
        (date(2021, 3, 1),)
    ]
    assert sorted_tuples(warehouse.read("inventory_snapshot"), "snapshot_date") == [
        (previous_day,),
        (DAY,),
    ]


def test_restatement_rewrites_only_partitions_with_cancellations(spark, folders):
    warehouse = Warehouse.scratch(spark, folders["sf0.001"])

    def get_partition_files():
        files_df = warehouse.read("daily_sales").select(
            "summary_date", "_metadata.file_path"
        )
        return set(sorted_tuples(files_df))

    reports.build_daily_sales(warehouse)
    before = get_partition_files()
    restated_dates = reports.restate_daily_sales(warehouse)
    after = get_partition_files()
    assert len(before) == len(dict(before)) and len(after) == len(dict(after))
    assert before & after == {
        (day, file) for day, file in before if day not in restated_dates
    }
    assert before & after and before - after


def test_import_can_skip_confirmation_and_use_run_date(warehouse_of):
    line = {"customer_no": "C", "sku": "S", "qty": "2", "order_date_text": "2020-01-01"}
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        products=[{"sku": "S"}],
        stock_levels=[{"product_id": 1, "qty_on_hand": 5}],
        order_feed=[
            line | {"external_order_ref": "A", "unit_price_text": "10"},
            line | {"external_order_ref": "B"},
            line,
        ],
    )
    imported_df = orders.import_orders(
        warehouse, DAY, auto_confirm=False, feed_dates=False
    )
    assert sorted_tuples(imported_df, "order_date", "status", "qty_allocated") == [
        (DAY, "NEW", 0)
    ]
    assert sorted_tuples(
        warehouse.read("rejected_lines"), "row_id", "reject_reason"
    ) == [
        (2, "a line of the order has no price"),
        (3, "missing order reference"),
    ]


def test_only_new_requests_are_appended_and_applied(warehouse_of, tmp_path):
    count_requests = [
        {"action": "COUNT", "warehouse_id": 1, "product_id": 1, "qty": n}
        for n in (7, 9)
    ]
    warehouse = warehouse_of(work_requests=count_requests[:1])
    inventory.apply_stock_counts(warehouse)
    write_rows(tmp_path / "new.parquet", "work_requests", count_requests)
    assert (
        loading.append_new_rows(
            warehouse, "work_requests", str(tmp_path / "new.parquet")
        )
        == 1
    )
    assert sorted_tuples(
        inventory.apply_stock_counts(warehouse), "request_id", "adjustment"
    ) == [(2, 2)]


def test_row_is_loaded_when_its_id_collides_with_processed_row(warehouse_of, tmp_path):
    warehouse = warehouse_of(
        staged_rows=[make_staged_row("customer", customer_no="GIVEN")]
    )
    (tmp_path / "files/customer").mkdir(parents=True)
    (tmp_path / "files/customer/new.csv").write_text("Header\nLANDED\n")
    loading.land_raw_feeds(warehouse, str(tmp_path / "files"))
    assert sorted_tuples(
        loading.landed_rows(warehouse, "customer"), "is_processed"
    ) == [(False,)]
    masters.load_customers(warehouse)
    assert sorted_tuples(
        loading.landed_rows(warehouse, "customer"), "is_processed"
    ) == [(True,)]
    assert read_pending_feed(warehouse, "customer").inputFiles() == []

    write_rows(
        tmp_path / "new.parquet",
        "staged_rows",
        [make_staged_row("customer", row_id=2, customer_no="LATE")],
    )
    loading.append_new_rows(warehouse, "staged_rows", str(tmp_path / "new.parquet"))
    assert all(
        "/out/staged_rows/" in file
        for file in read_pending_feed(warehouse, "customer").inputFiles()
    )
    assert sorted_tuples(
        masters.load_customers(warehouse), "customer_no", "load_action"
    ) == [("GIVEN", "UNTOUCHED"), ("LANDED", "UNTOUCHED"), ("LATE", "INSERTED")]


def test_landed_and_appended_rows_share_id_sequence(warehouse_of, tmp_path):
    # These synthetic customers have no customer number, so one is generated from each row ID.
    warehouse = warehouse_of()
    (tmp_path / "files/customer").mkdir(parents=True)

    def land_and_load_customer(name):
        (tmp_path / f"files/customer/{name}.csv").write_text(f"Header\n,{name}\n")
        loading.land_raw_feeds(warehouse, str(tmp_path / "files"))
        masters.load_customers(warehouse)

    def append_customers(**row_ids):
        rows = [
            make_staged_row("customer", row_id=row_ids[name], first_name=name)
            for name in row_ids
        ]
        write_rows(
            path := tmp_path / f"{'-'.join(row_ids)}.parquet", "staged_rows", rows
        )
        return loading.append_new_rows(warehouse, "staged_rows", str(path))

    land_and_load_customer("Ann")
    assert append_customers(Bob=1) == 1
    land_and_load_customer("Cy")
    assert append_customers(Fay=None, Eve=3, Bob=1, Dee=2) == 3
    assert append_customers(Gus=6, Eve=3) == 1
    assert sorted_tuples(
        masters.load_customers(warehouse), "customer_no", "first_name"
    ) == [
        (f"CUST-{n}", name)
        for n, name in enumerate("Ann Bob Cy Dee Eve Fay Gus".split(), 1)
    ]


def test_confirming_allocated_order_does_not_reserve_stock_twice(warehouse_of):
    warehouse = warehouse_of(
        order_headers=[{"status": "NEW"}],
        order_lines=[{"qty": 4}],
        stock_levels=[{"product_id": 1, "qty_on_hand": 5}],
        work_requests=[{"action": "CONFIRM", "order_id": 1}],
    )
    inventory.allocate_stock(warehouse)
    confirmed_df = orders.confirm_orders(warehouse)
    assert sorted_tuples(confirmed_df, "new_status", "qty_allocated") == [
        ("CONFIRMED", 4)
    ]
    assert sorted_tuples(warehouse.read("stock_levels"), "qty_allocated") == [(4,)]


def test_stock_and_loyalty_ledger_ids_are_sequential_across_jobs(
    warehouse_of, tmp_path
):
    movement = {"movement_id": 2, "movement_type": "ADJUST", "qty": 1}
    warehouse = warehouse_of(
        customers=[{"customer_no": "C"}],
        order_headers=[
            {"status": "PAID", "subtotal": Decimal(30)},
            {"subtotal": Decimal(5)},
        ],
        order_lines=[{}, {}],
        stock_movements=[movement],
        work_requests=[
            {"action": "SHIP", "order_id": 1},
            {"action": "COUNT", "warehouse_id": 1, "product_id": 1, "qty": 9},
        ],
    )
    orders.ship_orders(warehouse)
    inventory.apply_stock_counts(warehouse)
    inventory.post_stock_movements(warehouse)
    loyalty.post_loyalty(warehouse)
    assert sorted_tuples(
        warehouse.read("stock_ledger"), "ledger_id", "submitted_id", "request_id"
    ) == [(1, None, 1), (2, None, 1), (3, None, 2), (4, 2, None)]
    columns = "loyalty_txn_id", "loyalty_account_id", "points", "balance_after"
    assert sorted_tuples(warehouse.read("loyalty_transactions"), *columns) == [
        (1, 1, 30, 30),
        (2, 1, 5, 35),
    ]

    # The source system's next movement ID collides with a ledger ID already assigned to a request.
    write_rows(
        tmp_path / "new.parquet", "stock_movements", [movement | {"movement_id": 3}]
    )
    assert (
        loading.append_new_rows(
            warehouse, "stock_movements", str(tmp_path / "new.parquet")
        )
        == 1
    )
    inventory.post_stock_movements(warehouse)
    assert sorted_tuples(warehouse.read("stock_ledger"), "ledger_id", "submitted_id")[
        -1
    ] == (5, 3)
    assert sorted_tuples(warehouse.read("stock_levels"), "qty_on_hand") == [(11,)]
