"""Schemas of the master data files, with columns in file order."""

from tillworks.sources.schemas import INPUT_TABLES

# Exports of the five master tables, excluding array and struct columns.
TABLE_EXPORT_SCHEMAS = {
    "products": """
        product_id bigint, sku string, product_name string, category_id bigint,
        category_name string, supplier_id bigint, supplier_name string, supplier_country string,
        lead_time_days int, supplier_active boolean, unit_cost decimal(18,4),
        list_price decimal(18,4), weight_g int, status string""",
    "customers": """
        customer_id bigint, customer_no string, first_name string, last_name string, email string,
        phone string, country_code string, status string, merged_into_id bigint,
        created_utc timestamp_ntz""",
    "promotions": INPUT_TABLES["promotions"],
    "stock_levels": INPUT_TABLES["stock_levels"],
    "fx_rates": INPUT_TABLES["fx_rates"],
}

# One file per entity, as exported from a relational database.
ENTITY_FILE_SCHEMAS = {
    "config_param": "param_key string, param_value string, param_type string, description string",
    "country": "country_code string, country_name string, region string, default_currency string",
    "currency": "currency_code string, currency_name string, minor_units int",
    "fx_rate": INPUT_TABLES["fx_rates"],
    "gl_account": """
        gl_account_id bigint, account_code string, account_name string, account_type string,
        is_active boolean""",
    "warehouse": INPUT_TABLES["warehouses"],
    "customer": """
        customer_id bigint, customer_no string, first_name string, last_name string, email string,
        phone string, country_code string, status string""",
    "customer_address": """
        address_id bigint, customer_id bigint, address_type string, line1 string, line2 string,
        city string, post_code string, country_code string, is_default boolean""",
    "loyalty_account": """
        loyalty_account_id bigint, customer_id bigint, tier string, points_balance bigint,
        lifetime_points bigint""",
    "product_category": """
        category_id bigint, category_name string, parent_category_id bigint,
        default_margin_pct decimal(6,3)""",
    "supplier": """
        supplier_id bigint, supplier_name string, country_code string, lead_time_days int,
        is_active boolean""",
    "product": """
        product_id bigint, sku string, product_name string, category_id bigint, supplier_id bigint,
        unit_cost decimal(18,4), list_price decimal(18,4), weight_g int, status string""",
    "price_list": """
        price_list_id bigint, price_list_name string, currency_code string, effective_from date,
        effective_to date, is_active boolean""",
    "price_list_item": """
        price_list_item_id bigint, price_list_id bigint, product_id bigint,
        unit_price decimal(18,4)""",
    "promotion": """
        promotion_id bigint, promo_code string, description string, promo_type string,
        discount_pct decimal(6,3), discount_amt decimal(18,4), min_spend decimal(18,4),
        category_id bigint, effective_from date, effective_to date, max_redemptions bigint,
        is_active boolean""",
    "stock_level": """
        warehouse_id bigint, product_id bigint, qty_on_hand bigint, qty_allocated bigint,
        qty_on_order bigint, reorder_point int, reorder_qty int""",
}

# Entities with composite primary keys. All others are keyed by their first column.
COMPOSITE_KEYS = {
    "fx_rate": ["from_currency", "to_currency", "rate_date"],
    "stock_level": ["warehouse_id", "product_id"],
}
