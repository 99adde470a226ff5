"""Verify that each query with a reference SQL statement returns exactly the same result."""

import importlib
import inspect
import pkgutil

import pytest

from tests.support.sessions import precompute_in_background
from tests.support.tables import assert_same_rows, run_sql
from tillworks import queries
from tillworks.queries import shop, shop_sql


def _discover_sql_queries():
    """Pair each query function with the same-named constant in its sibling `*_sql` module."""
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, function in inspect.getmembers(query_module, inspect.isfunction):
                if (
                    inspect.getmodule(function) is query_module
                    and name.upper() in statements
                ):
                    yield name, (function, statements[name.upper()])


QUERIES = dict(_discover_sql_queries()) | {
    "order_profitability": (
        lambda spark, folder: shop.order_profitability(spark, folder).drop("loaded_at"),
        shop_sql.SHOP_ORDERS,
    )
}


@pytest.fixture(scope="module")
def result_of(request, spark, folders):
    def run_query(name, tables):
        df = QUERIES[name][0](spark, folders[tables])
        return df.columns, df.collect()

    yield from precompute_in_background(request, run_query)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(result_of, folders, name, tables):
    expected_columns, expected_rows = run_sql(folders[tables], QUERIES[name][1])
    columns, rows = result_of(name=name, tables=tables)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    if tables == "odd":
        assert rows, "two empty results prove nothing"
