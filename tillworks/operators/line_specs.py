"""Parse a request's `line_spec`, such as '5:100:41.40,6:20', into typed items."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode, split

from tillworks.functions.money import MONEY_TYPE
from tillworks.functions.text import cleaned, parse_decimal, parse_integer
from tillworks.operators.joins import union_all

_parse_money = partial(parse_decimal, data_type=MONEY_TYPE)

# Parsers for an item's colon-separated fields, keyed by request action. `ref_id` is an order line
# id (RETURN), a purchase order line number (RECEIVE_PO) or a product id (CREATE_PO).
ITEM_FIELD_PARSERS: dict[str, dict[str, Callable[[Column], Column]]] = {
    "RETURN": {"ref_id": parse_integer, "qty": parse_integer},
    "RECEIVE_PO": {"ref_id": parse_integer, "qty": parse_integer},
    "CREATE_PO": {
        "ref_id": parse_integer,
        "qty": parse_integer,
        "unit_cost": _parse_money,
    },
    "POST_JOURNAL": {
        "account_code": cleaned,
        "debit_amount": _parse_money,
        "credit_amount": _parse_money,
    },
}


def filter_by_action(requests: DataFrame, action: str) -> DataFrame:
    """Return the requests with the given action."""
    return requests.where(col("action") == action)


def parse_spec_items(
    requests: DataFrame, action: str, *passthrough_columns: str
) -> DataFrame:
    """Return a row per non-blank item: `request_id`, passthrough columns, `item_no` and its fields.

    Missing or unparseable fields are null, and extra fields are ignored.
    """
    raw_items = expr("filter(split(line_spec, ','), piece -> trim(piece) <> '')")
    items = requests.select(
        "request_id",
        *passthrough_columns,
        posexplode(raw_items).alias("position", "item")
    )
    fields = [
        parse(get("fields", index)).alias(name)
        for index, (name, parse) in enumerate(ITEM_FIELD_PARSERS[action].items())
    ]
    return items.withColumn("fields", split("item", ":")).select(
        "request_id",
        *passthrough_columns,
        (col("position") + 1).alias("item_no"),
        *fields
    )


def explode_line_specs(requests: DataFrame) -> DataFrame:
    """Explode all line specs into one DataFrame; fields that do not apply to an action are null."""
    items = union_all(
        *(
            parse_spec_items(filter_by_action(requests, a), a, "action")
            for a in ITEM_FIELD_PARSERS
        )
    )
    leading_columns = ["request_id", "item_no", "action"]
    return items.select(*leading_columns, *items.drop(*leading_columns).columns)
