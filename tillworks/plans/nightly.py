"""Nightly batch: turns raw feeds into master data, orders, journals, reports and purchase orders."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillworks.functions.dates import moment, utc_now
from tillworks.plans import finance, history, inventory, masters, orders, reports
from tillworks.plans.bookkeeping import append_changes, compute_control_totals
from tillworks.session import ScratchDirectory
from tillworks.settings import DEFAULT_SETTINGS, Settings
from tillworks.sources.warehouse import ProgressMarker, Warehouse

log = logging.getLogger(__name__)

# Maps each output table to the column summed for its control total.
OUTPUT_CONTROL_COLUMNS = {
    "fx_rates": None,
    "customers": None,
    "products": "list_price",
    "order_headers": "grand_total",
    "order_lines": "line_total",
    "stock_levels": "qty_allocated",
    "rejected_lines": None,
    "journal_lines": "debit_amount",
    "settlements": "net_amount",
    "reconciliations": "variance",
    "daily_sales": "net_revenue",
    "inventory_snapshot": "stock_value",
    "customer_ltv": "total_net_spend",
    "purchase_orders": "total_cost",
}


def nightly_batch(
    warehouse: Warehouse,
    business_date: date,
    catch_up: bool = False,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Run one business date, or with `catch_up` backfill the close and reports for all dates.

    Each step commits atomically with its progress marker, so an interrupted batch resumes at the
    failed step and a completed batch is skipped. The loads, order import and finance close must
    succeed. Reports, reordering and history indexing (which lets later runs skip most historical
    data) can be rerun manually, so their failures are only logged. See `batch_log`.
    """
    dates = None if catch_up else [business_date]
    required_steps = {
        "load_fx_rates": lambda: masters.load_fx_rates(warehouse),
        "load_customers": lambda: masters.load_customers(warehouse),
        "load_products": lambda: masters.load_products(warehouse),
        "import_orders": lambda: orders.import_orders(
            warehouse, business_date, settings=settings
        ),
        "finance_close": lambda: finance.finance_close(warehouse, dates, settings),
    }
    optional_steps = {
        "refresh_reports": lambda: reports.refresh_reports(
            warehouse, business_date, catch_up, settings
        ),
        "run_reorder": lambda: inventory.run_reorder(
            warehouse, business_date, settings=settings
        ),
        "index_history": lambda: history.index_history(warehouse),
    }
    steps = required_steps | optional_steps
    progress_key = f"nightly_batch {business_date}"
    last_completed_step = warehouse.mark(progress_key) or 0
    if last_completed_step > len(steps):
        log.info("The batch for %s has already finished", business_date)
        return

    def run_step(step_number: int, step_fn: Callable[[], object]) -> None:
        with ScratchDirectory(warehouse.spark) as scratch, warehouse.together():
            step_fn()
            warehouse.commit({progress_key: ProgressMarker(step_number)})
        scratch.release()

    _write_batch_log(warehouse, business_date, "RUNNING")
    for step_number, (name, step_fn) in list(enumerate(steps.items(), 1))[
        last_completed_step:
    ]:
        log.info("Batch for %s: %s", business_date, name)
        try:
            run_step(step_number, step_fn)
        except Exception as error:
            log.exception("Step %s of the batch for %s failed", name, business_date)
            status = "FAILED" if name in required_steps else "STEP_FAILED"
            _write_batch_log(warehouse, business_date, status, f"{name}: {error}")
            if name in required_steps:
                raise
    run_step(
        len(steps) + 1, lambda: _write_batch_log(warehouse, business_date, "SUCCESS")
    )


def compute_batch_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each table the batch has written."""
    outputs = {
        name: (warehouse.read(name), column)
        for name, column in OUTPUT_CONTROL_COLUMNS.items()
        if warehouse.has(name)
    }
    return compute_control_totals(outputs, "output_name")


def _write_batch_log(
    warehouse: Warehouse, business_date: date, status: str, message: str | None = None
) -> None:
    entry = warehouse.spark.range(1, numPartitions=1).select(
        lit(business_date).alias("business_date"),
        lit(status).alias("status"),
        lit(message).cast("string").alias("message"),
        moment(utc_now()).alias("logged_utc"),
    )
    warehouse.commit(append_changes(batch_log=entry))
