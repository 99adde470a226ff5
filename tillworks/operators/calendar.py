"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_format,
    dayofweek,
    explode,
    lit,
    month,
    quarter,
    sequence,
    year,
)

from tillworks.functions.dates import FIRST_PERIOD_MONTH, fiscal_period, fiscal_year
from tillworks.functions.retail import order_placed_date
from tillworks.functions.verdicts import is_true

FIRST_DAY = date(2015, 1, 1)

_SUNDAY, _SATURDAY = 1, 7


def build_calendar(
    orders: DataFrame,
    existing_calendar: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date | None = None,
    first_period_month: int = FIRST_PERIOD_MONTH,
) -> DataFrame:
    """Build a calendar with one row per day, by default ending two years after the latest order.

    Holiday flags are maintained manually, so they are carried over from `existing_calendar`.
    """
    end_date = coalesce(lit(last_day), add_months(F.max(order_placed_date()), 24))
    date_col = "calendar_date"
    date_spine = (
        orders.agg(end_date.alias("last_day"))
        .where(col("last_day") >= first_day)
        .select(explode(sequence(lit(first_day), "last_day")).alias(date_col))
    )
    return date_spine.join(
        existing_calendar.select(date_col, "is_holiday"), date_col, "left"
    ).select(
        date_col,
        dayofweek(date_col).alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        dayofweek(date_col).isin(_SATURDAY, _SUNDAY).alias("is_weekend"),
        month(date_col).alias("month_num"),
        date_format(date_col, "MMMM").alias("month_name"),
        quarter(date_col).alias("quarter_num"),
        year(date_col).alias("year_num"),
        fiscal_year(date_col).alias("fiscal_year"),
        fiscal_period(date_col, first_period_month).alias("fiscal_period"),
        is_true("is_holiday").alias("is_holiday"),
    )
