"""Pivot key-value settings into a single typed row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillworks.functions.money import FACTOR_TYPE, MONEY_TYPE
from tillworks.functions.text import cleaned, parse_decimal, parse_rounded

# Column name: (setting key, type, default).
PARAMETERS = {
    "default_warehouse_code": ("default.warehouse.code", "string", "WH01"),
    "points_rate": ("loyalty.points.per.currency.unit", FACTOR_TYPE, "1"),
    "default_reorder_point": ("reorder.default.point", "int", "10"),
    "default_reorder_qty": ("reorder.default.qty", "int", "50"),
    "count_alert_threshold": ("stockcount.variance.alert", "int", "25"),
    "recon_tolerance": ("recon.tolerance", MONEY_TYPE, "0.01"),
    "fee_card": ("settlement.fee.CARD", FACTOR_TYPE, "0"),
    "fee_paypal": ("settlement.fee.PAYPAL", FACTOR_TYPE, "0"),
    "fee_giftcard": ("settlement.fee.GIFTCARD", FACTOR_TYPE, "0"),
    "fee_storecredit": ("settlement.fee.STORECREDIT", FACTOR_TYPE, "0"),
}


def _parse_value(col_name: str, data_type: str) -> Column:
    if data_type == "string":
        return cleaned(col_name)
    return (parse_rounded if data_type == "int" else parse_decimal)(col_name, data_type)


def resolve_config(params: DataFrame) -> DataFrame:
    """Return exactly one config row, using defaults for missing, blank or unparseable settings.

    Zero is a valid value. For duplicate keys, the lexicographically greatest value is used.
    """
    raw_values = params.agg(
        *(
            F.max(when(col("param_key") == key, col("param_value"))).alias(name)
            for name, (key, _, _) in PARAMETERS.items()
        )
    )
    return raw_values.select(
        *(
            coalesce(_parse_value(name, data_type), lit(default).cast(data_type)).alias(
                name
            )
            for name, (_, data_type, default) in PARAMETERS.items()
        )
    )
