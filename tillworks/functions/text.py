"""Strict parsers for feed text that return null instead of raising.

Spark's casts accept values such as '1e3', '2020-1' and tab-padded digits. These are invalid in
feeds, so every parser validates the format first. Malformed or out-of-range values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, initcap, lower, trim, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def cleaned(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text. Empty strings stay empty."""
    return lower(trim(text))


def titled(text: Column | str) -> Column:
    """Trim the text and convert each space-separated word to title case."""
    return initcap(trim(text))


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse digits with an optional sign. Values such as '2.5' and '3.0' become null."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_decimal(text: Column | str, data_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero to the scale of `data_type`."""
    return _cast_if_matches(text, _NUMBER_PATTERN, data_type)


def parse_rounded(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a plain decimal number and round it to an integer, so '2.5' becomes 3."""
    return parse_decimal(text, "decimal(19,0)").try_cast(data_type)


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp: a date, optionally followed by a space or 'T' and HH:mm:ss."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_flag(text: Column | str) -> Column:
    """Parse '1' or '0' as a boolean."""
    return _cast_if_matches(text, r"\A[01]\z", "boolean")


def parse_as(text: str, data_type: str) -> Column:
    """Parse a file column as `data_type`. Strings are unchanged; seconds may be fractional."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    if data_type == "timestamp_ntz":
        return _cast_if_matches(text, _DATE_PREFIX_PATTERN, data_type)
    return {"string": col, "date": parse_date, "boolean": parse_flag}[data_type](text)
