"""Data quality tests. Each returns the rows that violate its rules; an empty result is a pass."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from tillworks.functions.money import HALF_CENT, total
from tillworks.functions.retail import line_gross
from tillworks.functions.verdicts import is_missing
from tillworks.operators.joins import union_all

# Reads a table by name.
TableReader = Callable[[str], DataFrame]

_ROW_COUNT_EXPR = "count AS row_count"


@dataclass(frozen=True)
class DataTest:
    """A set of named rules checked in one table scan. Failing rows include a `rule` column."""

    check_name: str
    rules: Sequence[str]
    failures: Callable[[TableReader], DataFrame]


def expect_not_null(table: str, id_col: str, columns: Sequence[str]) -> DataTest:
    """Expect no nulls in `columns`. Failing rows are identified by `id_col`."""
    rules = {column: f"{table}.{column}" for column in columns}
    null_checks = ", ".join(
        f"IF({column} IS NULL, '{rule}', NULL)" for column, rule in rules.items()
    )

    def find_failures(read_table: TableReader) -> DataFrame:
        rows_with_nulls = read_table(table).where(is_missing(*columns))
        rule_results = rows_with_nulls.selectExpr(
            f"explode(array({null_checks})) AS rule", f"{id_col} AS record_id"
        )
        return rule_results.where(isnotnull("rule"))

    return DataTest("check_required_values", list(rules.values()), find_failures)


def expect_unique(table: str, *key: str) -> DataTest:
    """Expect the key to be unique, ignoring rows with a null in any key column."""
    rule = f"{table}.{'+'.join(key)}"

    def find_failures(read_table: TableReader) -> DataFrame:
        counts = read_table(table).where(~is_missing(*key)).groupBy(*key).count()
        return counts.where("count > 1").selectExpr(
            f"'{rule}' AS rule",
            f"concat_ws('|', {', '.join(key)}) AS key_value",
            _ROW_COUNT_EXPR,
        )

    return DataTest("check_unique_keys", [rule], find_failures)


def expect_foreign_key(
    table: str, column: str, parent_table: str, parent_key: str | None = None
) -> DataTest:
    """Expect every non-null value to exist in `parent_table`. `parent_key` defaults to `column`."""
    rule = f"{table}.{column}"

    def find_failures(read_table: TableReader) -> DataFrame:
        key_counts = read_table(table).where(isnotnull(column)).groupBy(column).count()
        parent_ids = read_table(parent_table).selectExpr(
            f"{parent_key or column} AS {column}"
        )
        return key_counts.join(parent_ids, column, "left_anti").selectExpr(
            f"'{rule}' AS rule", f"{column} AS missing_id", _ROW_COUNT_EXPR
        )

    return DataTest("check_relationships", [rule], find_failures)


def expect_accepted_values(
    table: str, id_col: str, column: str, values: Iterable[str]
) -> DataTest:
    """Expect every non-null value to exactly match one of `values`."""
    rule = f"{table}.{column}"

    def find_failures(read_table: TableReader) -> DataFrame:
        invalid_rows = read_table(table).where(~col(column).isin(*values))
        return invalid_rows.selectExpr(
            f"'{rule}' AS rule", f"{id_col} AS record_id", f"{column} AS found_value"
        )

    return DataTest("check_accepted_values", [rule], find_failures)


def expect_totals_match(orders_table: str, lines_table: str) -> DataTest:
    """Expect each order's subtotal and tax to equal the sums of its lines."""

    def find_failures(read_table: TableReader) -> DataFrame:
        mismatches = find_mismatched_order_totals(
            read_table(orders_table), read_table(lines_table)
        )
        return mismatches.withColumn("rule", lit("order_totals"))

    return DataTest("check_order_totals", ["order_totals"], find_failures)


def expect_balanced(get_balance: Callable[[TableReader], DataFrame]) -> DataTest:
    """Expect debits to equal credits in every row of a journal balance."""

    def find_failures(read_table: TableReader) -> DataFrame:
        return find_unbalanced_journals(get_balance(read_table)).withColumn(
            "rule", lit("balanced")
        )

    return DataTest("journal_balance", ["balanced"], find_failures)


def find_unbalanced_journals(journal_balance: DataFrame) -> DataFrame:
    """Return the dates and sources whose debits and credits differ."""
    return journal_balance.where("NOT is_balanced")


def find_mismatched_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the orders whose stored subtotal or tax does not match the sum of their lines."""
    line_totals = lines.groupBy("order_id").agg(
        total(line_gross()).alias("line_subtotal"),
        total("line_tax").alias("line_tax_total"),
    )
    max_abs_diff = expr(
        "greatest(abs(subtotal - line_subtotal), abs(tax_total - line_tax_total))"
    )
    return (
        orders.join(line_totals, "order_id")
        .where(max_abs_diff > HALF_CENT)
        .select("order_id", "subtotal", "line_subtotal", "tax_total", "line_tax_total")
    )


def union_failures(tests: Iterable[DataTest], read_table: TableReader) -> DataFrame:
    """Union the failing rows from tests of the same type."""
    return union_all(*(test.failures(read_table) for test in tests))


def get_failing_rows(tests: Iterable[DataTest], read_table: TableReader) -> DataFrame:
    """Return failures from tests of any type as `check_name`, `rule` and `offender` (JSON)."""

    def serialize_failures(test: DataTest) -> DataFrame:
        row_json_expr = "to_json(struct(* EXCEPT (rule))) AS offender"
        return test.failures(read_table).selectExpr(
            f"'{test.check_name}' AS check_name", "rule", row_json_expr
        )

    return union_all(*map(serialize_failures, tests))


def summarize_failures(tests: Iterable[DataTest], failing_rows: DataFrame) -> DataFrame:
    """Return the failure count for each rule, including rules that passed."""
    rules = ", ".join(
        f"('{test.check_name}', '{rule}')" for test in tests for rule in test.rules
    )
    declared_rules = failing_rows.sparkSession.sql(
        f"VALUES {rules} AS declared(check_name, rule)"
    )
    return (
        union_all(
            declared_rules,
            failing_rows.selectExpr("check_name", "rule", "true AS failed"),
        )
        .groupBy("check_name", "rule")
        .agg(count("failed").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )
