"""Jobs that ingest files into the warehouse and maintain the reference tables other jobs use."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tillworks.functions.dates import moment, utc_now
from tillworks.functions.verdicts import is_accepted
from tillworks.operators import assembly, calendar, documents
from tillworks.operators.config import resolve_config
from tillworks.operators.feeds import ingest_new_rows
from tillworks.operators.joins import get_rows_to_insert, upsert, union_all
from tillworks.plans.bookkeeping import (
    FEEDS_BY_TABLE,
    TABLE_KEYS,
    append_changes,
    counters,
    feed_rows,
    last_row_id,
    mark_read,
    read_pending_feed,
    overwrite_changes,
    read_unconsumed_rows,
    upsert_changes,
)
from tillworks.session import run_in_parallel, materialize, stage
from tillworks.settings import Country, Settings
from tillworks.sources.csv import (
    CsvFormat,
    LandedBatch,
    land_feed,
    read_text,
    read_typed_csv,
    parse_columns,
)
from tillworks.sources.files import TextFileStore
from tillworks.sources.master_files import (
    COMPOSITE_KEYS,
    ENTITY_FILE_SCHEMAS,
    TABLE_EXPORT_SCHEMAS,
)
from tillworks.sources.schemas import (
    INPUT_TABLES,
    ORDER_FEED_FIELDS,
    STAGED_FEED_FIELDS,
)
from tillworks.sources.warehouse import ChangeSet, Warehouse, CommitResult

log = logging.getLogger(__name__)

FEED_FIELDS = {"order": ORDER_FEED_FIELDS, **STAGED_FEED_FIELDS}


def _log_counts(counts: dict[str, int]) -> dict[str, int]:
    for name, count in counts.items():
        log.info("Loaded %d rows into %s", count, name)
    return counts


def _clear_address_changes(warehouse: Warehouse) -> ChangeSet:
    """Build the changes that truncate `addresses` for a full reload of customers."""
    truncate_changes = overwrite_changes(addresses=warehouse.read("addresses").limit(0))
    return truncate_changes if warehouse.has("addresses") else {}


def load_master_files(
    warehouse: Warehouse, folder: str, layout: CsvFormat = CsvFormat()
) -> dict[str, int]:
    """Overwrite the five master tables from their `<table>.csv` exports; return the row counts.

    Exports exclude addresses, loyalty accounts and price lists; `load_entity_files` loads those too.
    """
    tables = {
        name: read_typed_csv(warehouse.spark, f"{folder}/{name}.csv", schema, layout)
        for name, schema in TABLE_EXPORT_SCHEMAS.items()
    }
    counts = warehouse.commit(
        overwrite_changes(**tables) | _clear_address_changes(warehouse)
    ).counts
    return _log_counts({name: counts[name] for name in tables})


def load_entity_files(
    warehouse: Warehouse, folder: str, layout: CsvFormat = CsvFormat()
) -> dict[str, int]:
    """Overwrite the master tables from one `<entity>.csv` file per entity; return the row counts.

    Each file is loaded into a typed table of the same name, from which customers, products and stock
    levels are built. Rows with missing or duplicate keys go to `quarantined_rows` with their raw values.
    """

    def read_and_validate(entity: str) -> DataFrame:
        columns = StructType.fromDDL(ENTITY_FILE_SCHEMAS[entity]).names
        raw_df = stage(
            read_text(warehouse.spark, f"{folder}/{entity}.csv", columns, layout)
        )
        parsed_df = raw_df.select(
            *parse_columns(ENTITY_FILE_SCHEMAS[entity]),
            struct(columns).alias("written"),
        )
        return assembly.validate_keys(
            parsed_df, COMPOSITE_KEYS.get(entity, columns[:1])
        )

    validated_dfs = run_in_parallel(
        warehouse.spark,
        *(partial(read_and_validate, entity) for entity in ENTITY_FILE_SCHEMAS),
    )
    tables, quarantined = {}, []
    for entity, df in zip(ENTITY_FILE_SCHEMAS, validated_dfs):
        tables[entity] = df.where(is_accepted()).drop("written", "reject_reason")
        quarantine_exprs = (
            f"'{entity}' AS entity",
            "reject_reason",
            "to_json(written) AS written",
        )
        quarantined.append(df.where(~is_accepted()).selectExpr(*quarantine_exprs))
    tables["promotion"] = tables["promotion"].withColumn("times_redeemed", lit(0))
    with warehouse.together():
        commit_result = warehouse.commit(
            overwrite_changes(**tables, quarantined_rows=union_all(*quarantined))
        )
        warehouse.commit(
            _master_table_changes(commit_result) | _clear_address_changes(warehouse)
        )
    return _log_counts(commit_result.counts)


def compute_entity_totals(warehouse: Warehouse) -> DataFrame:
    """Compute counts and a control total for each stored column populated by `load_entity_files`."""
    generated_columns = (
        "times_redeemed",
        "merged_into_id",
        "created_utc",
        "modified_utc",
        "last_counted_utc",
    )

    def compute_table_totals(table: str) -> DataFrame:
        column_totals = assembly.compute_control_totals(
            warehouse.read(table).drop(*generated_columns)
        )
        return column_totals.select(lit(table).alias("table_name"), "*")

    return union_all(
        *map(
            compute_table_totals,
            [*ENTITY_FILE_SCHEMAS, "customers", "products", "stock_levels"],
        )
    )


def _master_table_changes(entities: CommitResult) -> ChangeSet:
    def get_tables(*names: str) -> list[DataFrame]:
        return [entities[name] for name in names]

    customers = assembly.assemble_customers(
        *get_tables("customer", "customer_address", "loyalty_account")
    )
    return overwrite_changes(
        customers=customers.withColumn("created_utc", moment(utc_now())),
        products=assembly.assemble_products(
            *get_tables(
                "product",
                "product_category",
                "supplier",
                "price_list",
                "price_list_item",
            )
        ),
        stock_levels=assembly.assemble_stock(*get_tables("stock_level", "warehouse")),
        suppliers=assembly.rename_supplier_columns(entities["supplier"]),
        categories=entities["product_category"],
        countries=entities["country"],
        fx_rates=entities["fx_rate"],
        promotions=entities["promotion"],
        warehouses=entities["warehouse"],
    )


def land_raw_feeds(
    warehouse: Warehouse, folder: str, layout: CsvFormat = CsvFormat()
) -> dict[str, int]:
    """Ingest new files under `<folder>/<feed>/` as text into `landed_<feed>`; return the row counts.

    Each file is ingested once. Row IDs continue from the current maximum, and rows stay unprocessed
    until a load job consumes them; `landed_rows` reports their status.
    """

    def ingest_feed(feed: str) -> LandedBatch:
        path = f"{folder}/{feed}"
        ingested_files = warehouse.read("landed_files")
        last_id = last_row_id(warehouse, feed)
        return land_feed(
            warehouse.spark, path, FEED_FIELDS[feed], last_id, layout, ingested_files
        )

    feeds = [
        name
        for name in TextFileStore(warehouse.spark, folder).names("*")
        if name in FEED_FIELDS
    ]
    batches = run_in_parallel(
        warehouse.spark, *(partial(ingest_feed, feed) for feed in feeds)
    )
    load_timestamp = coalesce(col("file_date").cast("timestamp_ntz"), moment(utc_now()))
    landing_tables = {
        f"landed_{feed}": batch.rows.withColumn("loaded_utc", load_timestamp)
        for feed, batch in zip(feeds, batches)
    }
    new_files = union_all(
        warehouse.read("landed_files").limit(0), *(batch.files for batch in batches)
    )
    counts = warehouse.commit(
        append_changes(**landing_tables, landed_files=new_files)
    ).counts
    return _log_counts({name: counts[name] for name in landing_tables})


def landed_rows(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return a feed's landed rows with an `is_processed` flag."""
    join_key = ["row_id", "loaded_utc"]
    pending = (
        read_pending_feed(warehouse, feed)
        .selectExpr(*join_key, "false AS is_processed")
        .distinct()
    )
    landed = warehouse.read(f"landed_{feed}").join(pending, join_key, "left")
    return landed.fillna({"is_processed": True})


def append_new_rows(warehouse: Warehouse, table: str, path: str) -> int:
    """Append Parquet rows, such as new requests, to an input table and return the number inserted.

    Rows with existing keys are skipped, so reloading the same files is idempotent. Feed rows get a
    `row_id` from the same sequence as landed rows and keep their original ID as `submitted_id`.
    """
    incoming = warehouse.spark.read.schema(INPUT_TABLES[table]).parquet(path)
    key_columns = list(TABLE_KEYS.get(table, incoming.columns[:1]))
    if table in FEEDS_BY_TABLE:
        new_rows = ingest_new_rows(
            warehouse.read(table),
            incoming,
            last_row_id(warehouse, *FEEDS_BY_TABLE[table]),
        )
    else:
        new_rows = get_rows_to_insert(warehouse.read(table), incoming, key_columns)
    return _log_counts(warehouse.commit(append_changes(**{table: new_rows})).counts)[
        table
    ]


def read_settings(warehouse: Warehouse) -> Settings:
    """Read settings from the warehouse's key-value config rows and lookup tables."""
    params = feed_rows(warehouse, "setting")
    if warehouse.has("config_param"):
        params = union_all(params, warehouse.read("config_param"))
    config = resolve_config(params).collect()[0].asDict()
    default_warehouse_code = config.pop("default_warehouse_code")
    fees = {name: config.pop(name) for name in list(config) if name.startswith("fee_")}
    if warehouse.has("warehouses"):
        matching_warehouses = warehouse.read("warehouses").where(
            col("warehouse_code") == default_warehouse_code
        )
        config["default_warehouse_id"] = matching_warehouses.agg(
            F.min("warehouse_id")
        ).first()[0]
    if warehouse.has("countries"):
        countries = warehouse.read("countries").orderBy("country_id", "country_code")
        config["countries"] = tuple(
            Country(*row) for row in countries.drop("country_id").collect()
        )
    if warehouse.has("gl_account"):
        account_codes = warehouse.read("gl_account").select("account_code").distinct()
        config["accounts"] = tuple(
            sorted(code for (code,) in account_codes.dropna().collect())
        )
    fees_by_method = {
        name.removeprefix("fee_").upper(): fee for name, fee in fees.items()
    }
    return Settings(settlement_fees=fees_by_method, **config)


def build_calendar(
    warehouse: Warehouse,
    first_day: date = calendar.FIRST_DAY,
    last_day: date | None = None,
) -> DataFrame:
    """Extend the stored calendar, by default to two years past the latest order."""
    orders, existing_calendar = warehouse.read_all("order_headers", "calendar")
    days = calendar.build_calendar(orders, existing_calendar, first_day, last_day)
    return warehouse.commit(upsert_changes(calendar=days))["calendar"]


def assign_doc_numbers(
    warehouse: Warehouse, starting_counters: Mapping[str, int] | None = None
) -> DataFrame:
    """Reserve a document number for each unnumbered request that creates a document.

    Numbering continues from the stored counters, or from `starting_counters` where given.
    """
    requests = read_unconsumed_rows(warehouse, "work_requests", "document numbering")
    initial_counters = {**counters(warehouse), **(starting_counters or {})}
    doc_numbers = materialize(documents.assign_doc_numbers(requests, initial_counters))
    initial_df = warehouse.spark.createDataFrame(
        initial_counters.items(), "prefix string, counter bigint"
    )
    final_counters = upsert(
        initial_df, documents.get_final_counters(doc_numbers, col("prefix")), "prefix"
    )
    warehouse.commit(
        append_changes(doc_numbers=doc_numbers)
        | overwrite_changes(doc_counters=final_counters)
        | mark_read(warehouse, "document numbering")
    )
    return doc_numbers
