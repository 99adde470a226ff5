"""Table schema definitions.

Quantities are read as bigint, even from files that store them as int, so that their sums and
differences cannot overflow. Declared columns that are missing from a file are read as null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ORDER_FEED_FIELDS = (
    "external_order_ref",
    "customer_no",
    "order_date_text",
    "sku",
    "qty",
    "unit_price_text",
    "promo_code",
    "currency_code",
    "source_system",
)

# The string fields of each feed that lands in `staged_rows`.
STAGED_FEED_FIELDS = {
    "customer": ("customer_no", "first_name", "last_name", "email", "phone", "country"),
    "product": (
        "sku",
        "product_name",
        "category_name",
        "supplier_name",
        "unit_cost",
        "list_price",
    ),
    "fx": ("from_currency", "to_currency", "rate_date", "rate"),
    "shop": ("shop_id", "shop_name", "city", "region", "opened_at"),
    "shop_customer": (
        "customer_id",
        "full_name",
        "email",
        "home_region",
        "signed_up_at",
        "birth_year",
        "favored_discipline",
    ),
    "shop_membership": (
        "membership_id",
        "customer_id",
        "guild_id",
        "tier",
        "valid_from",
        "valid_to",
    ),
    "shop_order": (
        "order_id",
        "customer_id",
        "shop_id",
        "ordered_at",
        "status",
        "channel",
        "discount_copper",
    ),
    "shop_item": (
        "order_item_id",
        "order_id",
        "potion_sku",
        "quantity",
        "unit_price_copper",
    ),
    "shop_payment": (
        "payment_id",
        "order_id",
        "method",
        "amount_copper",
        "status",
        "paid_at",
    ),
    "setting": ("param_key", "param_value"),
}


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{name} string" for name in fields)


ADDRESS_SCHEMA = """
    address_id bigint, address_type string, line1 string, city string, country_code string,
    is_default boolean, line2 string, post_code string"""

LOYALTY_SCHEMA = "loyalty_account_id bigint, tier string, points_balance bigint, lifetime_points bigint"

PRICE_SCHEMA = """
    price_list_id bigint, currency_code string, effective_from date, effective_to date,
    is_active boolean, unit_price decimal(18,4)"""

_STAGED_FEEDS_SCHEMA = ", ".join(
    f"{feed} struct<{build_string_schema(names)}>"
    for feed, names in STAGED_FEED_FIELDS.items()
)

# Input tables that seed a warehouse. Feed rows appended later get a warehouse-assigned `row_id`
# and keep the source system's ID as `submitted_id`.
INPUT_TABLES = {
    "order_feed": f"""
        row_id bigint, {build_string_schema(ORDER_FEED_FIELDS)}, loaded_utc timestamp_ntz,
        submitted_id bigint""",
    "staged_rows": f"""
        row_id bigint, feed string, source_file string, loaded_utc timestamp_ntz, {_STAGED_FEEDS_SCHEMA},
        submitted_id bigint""",
    "customers": f"""
        customer_id bigint, customer_no string, first_name string, last_name string, email string,
        phone string, country_code string, status string, merged_into_id bigint,
        created_utc timestamp_ntz, addresses array<struct<{ADDRESS_SCHEMA}>>, loyalty struct<{LOYALTY_SCHEMA}>,
        modified_utc timestamp_ntz""",
    "products": f"""
        product_id bigint, sku string, product_name string, category_id bigint,
        category_name string, supplier_id bigint, supplier_name string, supplier_country string,
        lead_time_days int, supplier_active boolean, unit_cost decimal(18,4),
        list_price decimal(18,4), weight_g int, status string, prices array<struct<{PRICE_SCHEMA}>>""",
    "fx_rates": "from_currency string, to_currency string, rate_date date, rate decimal(18,8)",
    "promotions": """
        promotion_id bigint, promo_code string, description string, promo_type string,
        discount_pct decimal(6,3), discount_amt decimal(18,4), min_spend decimal(18,4),
        category_id bigint, effective_from date, effective_to date, max_redemptions bigint,
        times_redeemed bigint, is_active boolean""",
    "stock_levels": """
        warehouse_id bigint, product_id bigint, warehouse_active boolean, qty_on_hand bigint,
        qty_allocated bigint, qty_on_order bigint, reorder_point int, reorder_qty int,
        last_counted_utc timestamp_ntz""",
    "order_headers": """
        order_id bigint, order_no string, customer_id bigint, order_date timestamp_ntz,
        status string, currency_code string, promotion_id bigint, warehouse_id bigint,
        subtotal decimal(18,4), discount_total decimal(18,4), tax_total decimal(18,4),
        shipping_total decimal(18,4), grand_total decimal(18,4), paid_amount decimal(18,4),
        created_utc timestamp_ntz, modified_utc timestamp_ntz, ship_address_id bigint,
        bill_address_id bigint, external_order_ref string, discount_apportioned boolean""",
    "order_lines": """
        order_line_id bigint, order_id bigint, line_no int, product_id bigint, qty bigint,
        unit_price decimal(18,4), line_discount decimal(18,4), tax_rate decimal(6,4),
        line_tax decimal(18,4), line_total decimal(18,4), qty_shipped bigint,
        qty_returned bigint""",
    "payments": """
        payment_id bigint, order_id bigint, payment_method string, amount decimal(18,4),
        currency_code string, status string, auth_code string, processed_utc timestamp_ntz,
        loaded_utc timestamp_ntz""",
    "stock_movements": """
        movement_id bigint, warehouse_id bigint, product_id bigint, movement_type string,
        qty bigint, ref_type string, ref_id bigint, unit_cost decimal(18,4),
        created_utc timestamp_ntz""",
    "work_requests": """
        request_id bigint, action string, requested_utc timestamp_ntz, customer_id bigint,
        order_id bigint, product_id bigint, warehouse_id bigint, to_warehouse_id bigint,
        supplier_id bigint, target_request_id bigint, qty bigint, amount decimal(18,4),
        override_price decimal(18,4), currency_code string, payment_method string,
        promo_code string, allow_backorder boolean, restock boolean, entry_date date,
        source string, line_spec string, note string, ship_address_id bigint,
        bill_address_id bigint, auth_code string, carrier string, tracking_no string""",
    "merge_requests": """
        request_id bigint, source_id bigint, target_id bigint, requested_utc timestamp_ntz""",
    "warehouses": """
        warehouse_id bigint, warehouse_code string, warehouse_name string, country_code string,
        is_active boolean""",
    "countries": """
        country_id bigint, country_code string, country_name string, region string,
        default_currency string""",
}

# Tables that jobs both read and write. They are empty until first written.
WORKING_TABLES = {
    "addresses": f"first_customer_id bigint, list_position int, customer_id bigint, {ADDRESS_SCHEMA}",
    "doc_counters": "prefix string, counter bigint",
    "calendar": """
        calendar_date date, day_of_week int, day_name string, is_weekend boolean, month_num int,
        month_name string, quarter_num int, year_num int, fiscal_year int, fiscal_period int,
        is_holiday boolean""",
    "categories": "category_id bigint, category_name string",
    "suppliers": """
        supplier_id bigint, supplier_name string, supplier_country string, lead_time_days int,
        supplier_active boolean""",
    "history_days": "time_column string, day date, partition_name string",
    "landed_files": "source_file string",
    "loyalty_transactions": """
        loyalty_txn_id bigint, loyalty_account_id bigint, customer_id bigint, txn_type string,
        points bigint, order_id bigint, payment_id bigint, created_utc timestamp_ntz,
        balance_after bigint""",
    "allocations": """
        order_line_id bigint, warehouse_id bigint, product_id bigint, qty_requested bigint,
        qty_allocated bigint, qty_short bigint, available_after bigint""",
    "redemptions": """
        promotion_id bigint, order_id bigint, request_id bigint, discount_applied decimal(18,4),
        redeemed_utc timestamp_ntz""",
    "stock_ledger": """
        ledger_id bigint, submitted_id bigint, request_id bigint, created_utc timestamp_ntz,
        warehouse_id bigint, product_id bigint, movement_type string, qty bigint, ref_type string,
        ref_id bigint, unit_cost decimal(18,4)""",
    "purchase_orders": """
        purchase_order_id bigint, po_number string, supplier_id bigint, warehouse_id bigint,
        status string, order_date date, expected_date date, currency_code string,
        line_count bigint, total_qty bigint, total_cost decimal(18,4)""",
    "purchase_order_lines": """
        purchase_order_id bigint, line_no int, product_id bigint, qty_ordered bigint,
        qty_received bigint, unit_cost decimal(18,4)""",
    "journals": """
        journal_id bigint, journal_no string, entry_date date, source string, description string,
        status string, reverses bigint, is_repost boolean""",
    "journal_lines": """
        journal_id bigint, line_no int, entry_date date, source string, account_code string,
        debit_amount decimal(18,4), credit_amount decimal(18,4)""",
    "settlements": """
        settlement_date date, payment_method string, gross_amount decimal(18,4),
        fee_amount decimal(18,4), net_amount decimal(18,4), status string""",
    "inventory_snapshot": """
        snapshot_date date, warehouse_id bigint, product_id bigint, qty_on_hand bigint,
        qty_allocated bigint, qty_available bigint, stock_value decimal(18,4),
        below_reorder int""",
}

_INTAKE_LINE_SCHEMA = """
    row_id bigint, external_order_ref string, customer_no string, order_date date, sku string,
    qty int, unit_price decimal(18,4), promo_code string, currency_code string,
    source_system string, arrived_on date"""

# Tables that persist streaming state between micro-batches.
STREAM_TABLES = {
    "customer_feed_log": "last_row_id bigint, customer_no string, feed_rows bigint",
    "fx_feed_state": INPUT_TABLES["fx_rates"] + ", loaded_on date, feed_rows bigint",
    "live_settlements": """
        settlement_date date, payment_method string, payment_count bigint, late_count bigint,
        gross_amount decimal(18,4), fee_amount decimal(18,4), net_amount decimal(18,4)""",
    "stock_balances": """
        warehouse_id bigint, product_id bigint, movement_count bigint,
        last_movement_utc timestamp_ntz, qty_on_hand bigint, qty_available bigint,
        below_reorder int""",
    "held_lines": f"{_INTAKE_LINE_SCHEMA}, reject_reason string",
    "released_lines": f"{_INTAKE_LINE_SCHEMA}, released_on date, release_no int",
    "order_releases": "external_order_ref string, release_no int",
}

DECLARED_TABLES = INPUT_TABLES | WORKING_TABLES | STREAM_TABLES


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )
