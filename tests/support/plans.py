"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as text, with one line per operator."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()
