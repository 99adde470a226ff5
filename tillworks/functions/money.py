"""Exact decimal arithmetic for monetary amounts. Results are rounded once, half away from zero.

Spark silently reduces the scale when a product or quotient needs more than 38 digits of precision,
so rounding it afterwards would cause double rounding. These helpers limit operand precision to
prevent that.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(18,8)"
WIDE_RATE_TYPE = "decimal(20,10)"
FACTOR_TYPE = "decimal(18,6)"
TAX_RATE_TYPE = "decimal(6,4)"

# Ledger tolerance: amounts that differ by no more than this are treated as equal.
HALF_CENT = Decimal("0.005")


def to_money(amount: Column | Decimal | int) -> Column:
    """Cast the amount to `MONEY_TYPE`, rounding to four decimal places. Overflow fails the job."""
    return lit(amount).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts as `MONEY_TYPE`, returning 0 if there are no non-null values."""
    return to_money(zero_if_null(F.sum(amount)))


def divide(dividend: Column, divisor: Column, places: int = 4) -> Column:
    """Return the exact quotient rounded to `places` decimals (at most ten), or null for a zero divisor.

    Spark rounds the quotient of two 38-digit operands to exactly six decimal places. The divisor
    is scaled so that this rounding falls on the requested digit, which avoids double rounding.
    """
    scale_factor = Decimal(10) ** (6 - places)
    operands = dividend.cast("decimal(38,8)"), (divisor * scale_factor).cast(
        "decimal(38,12)"
    )
    quotient = try_divide(*operands).cast("decimal(28,6)") * scale_factor
    return quotient.cast(f"decimal({20 + places},{places})")


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate of up to ten decimal places, without rounding.

    The product of `MONEY_TYPE` and a 19-digit rate just fits in 38 digits. Any larger rate is a
    quoted rate with only eight decimal places, so its product is also exact.
    """
    narrow_product = amount * rate.try_cast("decimal(19,10)")
    return coalesce(narrow_product, (amount * rate).cast("decimal(38,14)"))


def convert_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount at the given exchange rate and round it to `MONEY_TYPE`."""
    return to_money(multiply_by_rate(amount, rate))
