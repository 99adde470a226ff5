"""Row validation helpers. Rejected rows are tagged with a reject reason, never dropped."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when


def first_reason(*checks: tuple[Column, Column | str]) -> Column:
    """Return the reason of the first check whose condition is true, treating null as false."""
    (condition, reason), *remaining_checks = checks
    reject_reason = when(condition, reason)
    for condition, reason in remaining_checks:
        reject_reason = reject_reason.when(condition, reason)
    return reject_reason


def is_missing(*columns: str) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_accepted() -> Column:
    """Return whether the row has no reject reason."""
    return isnull("reject_reason")


def outcome(*columns: str, **computed: Column) -> list[Column | str]:
    """Return a request's result columns. If it was rejected, all but the id and reason are null."""
    values = {name: col(name) for name in columns} | computed
    accepted = is_accepted()
    result_cols = [when(accepted, value).alias(name) for name, value in values.items()]
    return ["request_id", "reject_reason", *result_cols]
