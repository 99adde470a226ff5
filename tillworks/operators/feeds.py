"""Clean the raw text feeds and parse them into typed columns.

Cleaning never drops a row and never fails: text is trimmed, and blank or unparseable values become
null. Each cleaned row also gets a `content_order` sort key based on its raw text, so ordering is
deterministic regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillworks.functions.geography import BASE_CURRENCY
from tillworks.functions.money import MONEY_TYPE, RATE_TYPE
from tillworks.functions.text import (
    cleaned,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_rounded,
)
from tillworks.operators.joins import get_rows_to_insert
from tillworks.operators.sequencing import add_global_row_number

# The raw columns that make up each feed's `content_order` sort key.
CONTENT_SORT_COLUMNS = {
    "order": ("external_order_ref", "sku", "qty", "unit_price_text"),
    "customer": ("customer_no", "email"),
    "product": ("sku", "product_name"),
    "fx": ("from_currency", "to_currency", "rate_date"),
}

# The `submitted_id` of a row submitted without an id. Null already means the row kept its own id.
_NULL_ID_SENTINEL = 2**63 - 1


def read_staged_feed(staged_rows: DataFrame, feed: str) -> DataFrame:
    """Return the raw rows of one feed, with its text fields flattened into columns."""
    return staged_rows.where(col("feed") == feed).select(
        "row_id", "loaded_utc", f"{feed}.*"
    )


def ingest_new_rows(
    existing: DataFrame, incoming: DataFrame, last_row_id: int
) -> DataFrame:
    """Return the incoming feed rows not yet stored, with sequential ids after `last_row_id`.

    A row's original id becomes its `submitted_id`, which is used for ordering and to deduplicate
    resubmissions. Rows without an id sort last and are always ingested.
    """
    existing_ids = existing.selectExpr("coalesce(submitted_id, row_id) AS submitted_id")
    submitted = incoming.withColumn("submitted_id", col("row_id")).drop("row_id")
    new_rows = get_rows_to_insert(
        existing_ids, submitted.dropna(subset="submitted_id"), ["submitted_id"]
    )
    null_id_rows = submitted.where(isnull("submitted_id")).withColumn(
        "submitted_id", lit(_NULL_ID_SENTINEL)
    )
    order_by = ["submitted_id", "loaded_utc", xxhash64(*submitted.columns)]
    return add_global_row_number(
        new_rows.unionByName(null_id_rows), order_by, "row_id", last_row_id
    )


def add_line_sequence(raw: DataFrame, feed: str) -> DataFrame:
    """Add `line_seq`, a 1-based row number in content order."""
    order_by = [*map(asc_nulls_last, CONTENT_SORT_COLUMNS[feed]), "row_id"]
    return add_global_row_number(raw, order_by, "line_seq")


def _clean_columns(*names: str) -> list[Column]:
    return [cleaned(name).alias(name) for name in names]


def _build_typed_feed(raw: DataFrame, feed: str, *typed_cols: Column) -> DataFrame:
    metadata_cols = [
        name for name in ("row_id", "line_seq", "loaded_utc") if name in raw.columns
    ]
    nulls_last = "".join(
        f"{name} IS NULL AS no_{name}, {name}, " for name in CONTENT_SORT_COLUMNS[feed]
    )
    return raw.select(
        *metadata_cols,
        *typed_cols,
        F.expr(f"struct({nulls_last}row_id) AS content_order"),
    )


def clean_order_feed(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the raw order feed into typed order lines.

    For analysis, fractional quantities are rounded and a missing currency defaults to the base
    currency. Imports use `strict` mode, which parses only integer quantities and leaves a missing
    currency null, to be derived from the customer's country.
    """
    currency = cleaned("currency_code")
    return _build_typed_feed(
        raw,
        "order",
        *_clean_columns("external_order_ref", "customer_no"),
        parse_date("order_date_text").alias("order_date"),
        *_clean_columns("sku"),
        (parse_integer if strict else parse_rounded)("qty", "int").alias("qty"),
        parse_decimal("unit_price_text", MONEY_TYPE).alias("unit_price"),
        *_clean_columns("promo_code"),
        (currency if strict else coalesce(currency, lit(BASE_CURRENCY))).alias(
            "currency_code"
        ),
        *_clean_columns("source_system"),
    )


def _derive_content_order() -> Column:
    """Derive an order line's `content_order`, assuming its raw text equals its formatted values."""
    price_expr = (
        "left(string(unit_price), length(string(unit_price)) - _unwritten_digits)"
    )
    text_exprs = zip(
        CONTENT_SORT_COLUMNS["order"],
        ("external_order_ref", "sku", "string(qty)", price_expr),
    )
    nulls_last = "".join(
        f"{expr} IS NULL AS no_{name}, {expr} AS {name}, " for name, expr in text_exprs
    )
    return F.expr(f"struct({nulls_last}row_id)")


def compact_content_order(lines: DataFrame) -> DataFrame:
    """Null out `content_order` on cleaned order lines where it can be derived from their values.

    The raw text would otherwise be a third of every shuffle. `restore_content_order` rebuilds it.
    """
    if "_unwritten_digits" in lines.columns:
        return lines
    padding_length = F.expr(
        "length(string(unit_price)) - length(content_order.unit_price_text)"
    )
    sort_key = col("content_order")
    with_padding_length = lines.withColumn("_unwritten_digits", padding_length)
    return with_padding_length.withColumn(
        "content_order", when(sort_key != _derive_content_order(), sort_key)
    )


def restore_content_order() -> Column:
    """Restore `content_order` after `compact_content_order`, even if a null price was filled."""
    return coalesce("content_order", _derive_content_order())


def clean_customer_feed(raw: DataFrame) -> DataFrame:
    """Clean the customer feed's text columns; the country remains free text."""
    text_cols = _clean_columns(
        "customer_no", "first_name", "last_name", "email", "phone", "country"
    )
    return _build_typed_feed(raw, "customer", *text_cols)


def clean_product_feed(raw: DataFrame) -> DataFrame:
    """Clean the product feed's text columns and parse its cost and price."""
    return _build_typed_feed(
        raw,
        "product",
        *_clean_columns("sku", "product_name", "category_name", "supplier_name"),
        parse_decimal("unit_cost", MONEY_TYPE).alias("unit_cost"),
        parse_decimal("list_price", MONEY_TYPE).alias("list_price"),
    )


def clean_fx_feed(raw: DataFrame) -> DataFrame:
    """Clean the exchange rate feed, parsing its date and its rate (to eight decimal places)."""
    return _build_typed_feed(
        raw,
        "fx",
        *_clean_columns("from_currency", "to_currency"),
        parse_date("rate_date").alias("rate_date"),
        parse_decimal("rate", RATE_TYPE).alias("rate"),
    )
