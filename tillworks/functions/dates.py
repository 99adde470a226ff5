"""Business date and fiscal calendar helpers."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, pmod, to_date, trunc, year

FISCAL_YEAR_START_MONTH = 2
FIRST_PERIOD_MONTH = 3

# The dates that a job should rebuild; None means every date in the data.
Dates = Collection[date] | None


def is_on_dates(column: str, dates: Dates) -> Column:
    """Return a predicate that checks whether a date or timestamp column falls on one of `dates`.

    The BETWEEN filter is redundant with the IN list, but lets Parquet skip row groups.
    """
    if not dates:
        return lit(dates is None)
    literals = [f"DATE'{day.isoformat()}'" for day in sorted(dates)]
    date_expr = f"CAST(`{column}` AS DATE)"
    return expr(
        f"{date_expr} BETWEEN {literals[0]} AND {literals[-1]} AND {date_expr} IN ({', '.join(literals)})"
    )


def date_literal(value: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports `date.min` and `date.max`."""
    return expr(f"DATE'{value.isoformat()}'")


def moment(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal, regardless of session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def fiscal_year(date_col: Column | str) -> Column:
    """Return the calendar year in which the date's fiscal year began."""
    return year(date_col) - (month(date_col) < FISCAL_YEAR_START_MONTH).cast("int")


def fiscal_period(
    date_col: Column | str, first_month: int = FIRST_PERIOD_MONTH
) -> Column:
    """Return the fiscal period (1-12). Period 1 defaults to March, though the year starts in February."""
    return pmod(month(date_col) - first_month, lit(12)) + 1
