"""Command-line interface for running warehouse jobs.

Options are derived from each job's function signature, so `business_date` becomes `--business-date`.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillworks.functions.dates import Dates
from tillworks.plans import (
    bookkeeping,
    data_tests,
    finance,
    history,
    inventory,
    loading,
    loyalty,
    marts,
    masters,
    merging,
    nightly,
    orders,
    replay,
    reports,
)
from tillworks.session import build_session
from tillworks.sources.csv import CsvFormat
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming import balances, order_intake
from tillworks.streaming import masters as master_streams
from tillworks.streaming.runner import FeedFolder

JOBS: Sequence[Callable] = (
    nightly.nightly_batch,
    marts.build_marts,
    replay.replay_work_requests,
    data_tests.run_data_tests,
    history.index_history,
    loading.load_master_files,
    loading.load_entity_files,
    loading.land_raw_feeds,
    loading.landed_rows,
    loading.append_new_rows,
    loading.build_calendar,
    loading.assign_doc_numbers,
    masters.load_fx_rates,
    masters.load_customers,
    masters.load_products,
    masters.audit_customer_load_parity,
    merging.fix_duplicate_customers,
    merging.merge_customers,
    merging.maintain_customers,
    orders.import_orders,
    orders.create_orders,
    orders.add_order_lines,
    orders.redeem_promotions,
    orders.confirm_orders,
    orders.capture_payments,
    orders.ship_orders,
    orders.cancel_orders,
    orders.process_returns,
    orders.recalc_order_totals,
    orders.reprocess_orders,
    orders.repair_chosen_orders,
    loyalty.build_loyalty_accruals,
    loyalty.post_loyalty,
    loyalty.enroll_and_retier_loyalty,
    inventory.post_stock_movements,
    inventory.allocate_stock,
    inventory.insert_missing_stock_rows,
    inventory.transfer_stock,
    inventory.apply_stock_counts,
    inventory.create_purchase_orders,
    inventory.receive_purchase_orders,
    inventory.run_reorder,
    finance.post_journals,
    finance.reverse_journals,
    finance.post_sales_journal,
    finance.post_returns_journal,
    finance.post_daily_journals,
    finance.repost_journals,
    finance.build_settlements,
    finance.reconcile_settlements,
    finance.finance_close,
    finance.build_sales_journal_lines,
    finance.trial_balance,
    reports.refresh_reports,
    reports.build_daily_sales,
    reports.restate_daily_sales,
    reports.build_daily_sales_summary,
    reports.build_inventory_snapshot,
    reports.build_customer_ltv,
    reports.build_product_revenue,
    reports.build_reorder_recommendations,
    reports.low_stock,
    reports.load_order_profitability,
    bookkeeping.rejected_requests,
    order_intake.stream_order_intake,
    master_streams.stream_customer_upserts,
    master_streams.stream_fx_rate_upserts,
    balances.stream_settlements,
    balances.stream_stock_balances,
)

# argparse options by parameter type annotation. Parameters of other types keep their defaults.
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS_BY_TYPE = {
    date: _DATE_OPTION,
    date | None: _DATE_OPTION,
    datetime
    | None: {"type": datetime.fromisoformat, "help": "a time in UTC; default: now"},
    Dates: _DATE_OPTION | {"nargs": "+", "help": "default: every date in the data"},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {},
    FeedFolder: {
        "type": FeedFolder,
        "help": "folder that the feed's Parquet files arrive in",
    },
    DataFrame: {"metavar": "PATH", "help": "a Parquet file or folder"},
}
_LINE_ENDINGS = {"detect": None, "lf": "\n", "crlf": "\r\n", "cr": "\r"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a job on a warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--warehouse", required=True, help="folder that holds the warehouse"
        )
        subparser.add_argument(
            "--source", help="input tables that a new warehouse starts from"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "settings":
                help_text = (
                    "use the warehouse's key and value settings instead of the defaults"
                )
                subparser.add_argument(
                    "--stored-settings", action="store_true", help=help_text
                )
            elif parameter.annotation is CsvFormat:
                help_text = "fields may hold line breaks; without, files are read with no shuffle"
                subparser.add_argument(
                    "--multiline",
                    default=True,
                    help=help_text,
                    **_OPTIONS_BY_TYPE[bool],
                )
                subparser.add_argument(
                    "--line-end", choices=_LINE_ENDINGS, default="detect"
                )
            elif parameter.annotation in _OPTIONS_BY_TYPE:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and show the first rows of its result. Return exit code 1 if data tests fail."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)

    job = options.pop("job")
    warehouse = Warehouse(
        build_session(), options.pop("warehouse"), options.pop("source")
    )
    if options.pop("stored_settings", False):
        options["settings"] = loading.read_settings(warehouse)
    if "line_end" in options:
        options["layout"] = CsvFormat(
            options.pop("multiline"), _LINE_ENDINGS[options.pop("line_end")]
        )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = warehouse.spark.read.parquet(options[name])
    result = job(warehouse, **options)
    if isinstance(result, DataFrame):
        result.show()
    return int(isinstance(result, data_tests.Findings) and not result.passed)
