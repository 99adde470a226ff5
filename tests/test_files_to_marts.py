"""End-to-end tests from CSV files to marts, using a small dataset with hand-calculated amounts.

All names and malformed values in these files are synthetic.
"""

import csv
from datetime import date
from decimal import Decimal

import pytest

from tests.support.sessions import configured
from tests.support.tables import sorted_tuples
from tillworks import Warehouse
from tillworks.plans import loading, marts
from tillworks.plans.bookkeeping import read_pending_feed
from tillworks.sources.csv import CsvFormat, land_feed, read_typed_csv
from tillworks.sources.master_files import ENTITY_FILE_SCHEMAS, TABLE_EXPORT_SCHEMAS

COSTS = ["41.40", "52.56", "79.34", "346.99", "144.04", "292.46", "162.26", "160.07"]

MASTER_DATA = {
    "config_param": ["default.warehouse.code,EAST,text,"],
    "gl_account": ["1,1200,Owed to us,ASSET,1", "2,6100,Rent,EXPENSE,1"],
    "country": ["FR,France,EU,EUR", "IE,Ireland,EU,EUR"],
    "currency": ["EUR,Euro,2", "EUR,Euro,two", ",Nothing,0", "GBP,Pound,2"],
    "warehouse": ["1,WEST,West,US,0", "2,EAST,East,US,1"],
    "fx_rate": ["USD,EUR,2026-06-01,0.92", "USD,GBP,2026-06-01,0.79"],
    "customer": [
        f"{n},C{n},,,,,{code},ACTIVE"
        for n, code in enumerate(["IE", "FR", "FR", "IE"], 1)
    ],
    "customer_address": [
        "7,1,SHIP,1 Quay,Loft,Cork,007,IE,1",
        "8,1,BILL,2 Quay,,Cork,,IE,0",
    ],
    "loyalty_account": ["3,1,GOLD,5,10000"],
    "product_category": ["1,Pots,,", "2,Pans,,", "3,Lids,,"],
    "supplier": ["1,Kiln,GB,5,1"],
    "product": [
        f"{n},S{n},Item {n},{(n + 2) // 3},1,{cost},500,heavy,ACTIVE"
        for n, cost in enumerate(COSTS, 1)
    ],
    "price_list": ["1,Sterling,GBP,2026-01-01,,1"],
    "price_list_item": ["1,1,3,120.00"],
    "promotion": [
        "1,TEN,,PCT,10,,,,2026-01-01,,,1",
        "2,FIFTEEN,,PCT,15,,50,,2026-01-01,,,1",
        "3,TWENTY,,AMOUNT,,20,100,,2026-01-01,,,1",
        "4,QUARTER,,PCT,25,,200,,2026-01-01,,,1",
    ],
    "stock_level": ["2,1,5,0,0,,", "1,2,50,0,0,10,20"],
}

FEEDS = {
    "customer": ["C5,,,,,France"],
    "order": [
        "A,C1,2026-06-29,S1,2,29.99,TEN,USD,web",
        "A,C1,2026-06-29,S2,1,59.99,TEN,USD,web",
        "B,C2,2026-06-29,S3,1,,,GBP,web",
        "C,C3,2026-06-28,S4,3,15.50,FIFTEEN,EUR,web",
        "C,C3,2026-06-28,S5,2,42.00,FIFTEEN,EUR,web",
        "D,C4,2026-06-28,S6,5,9.99,TWENTY,,web",
        "E,C5,2026-06-27,S7,1,399.00,QUARTER,USD,web",
        "E,C5,2026-06-27,S8,1,89.00,QUARTER,USD,web",
        "F,C1,2026-06-27,S0,1,1,,USD,web",
        "G,C9,2026-06-27,S1,1,1,,USD,web",
        "H,C1,2026-06-27,S1,0,1,,USD,web",
    ],
}


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\r\n".join(["Header", *lines, ""]), newline="")


def amounts(text):
    return tuple(map(Decimal, text.split()))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    for name in ENTITY_FILE_SCHEMAS:
        write_lines(folder / "masters" / f"{name}.csv", MASTER_DATA.get(name, []))
    for feed, lines in FEEDS.items():
        write_lines(folder / "feeds" / feed / "2026-06-30.csv", lines)

    warehouse = Warehouse(spark, str(folder / "warehouse"))
    counts = loading.load_entity_files(warehouse, str(folder / "masters"))
    counts |= loading.land_raw_feeds(warehouse, str(folder / "feeds"))
    data_test_results = marts.build_marts(
        warehouse, date(2026, 6, 30), loading.read_settings(warehouse)
    )
    return warehouse, counts, data_test_results


def test_loads_entity_files_into_master_tables(built):
    warehouse, counts, _ = built
    assert (counts["product"], counts["landed_order"]) == (8, 11)
    customer_df = warehouse.read("customers").where("customer_id = 1")
    assert sorted_tuples(customer_df, "addresses.address_id", "loyalty.tier") == [
        ([7, 8], "GOLD")
    ]
    assert sorted_tuples(
        customer_df, "addresses[0].line2", "addresses[0].post_code"
    ) == [("Loft", "007")]
    assert sorted_tuples(warehouse.read("currency"), "currency_code") == [("GBP",)]
    assert sorted_tuples(
        warehouse.read("quarantined_rows"), "reject_reason", "written LIKE '%two%'"
    ) == [("Missing key", False), ("Repeated key", False), ("Repeated key", True)]
    product_df = warehouse.read("products").where("sku = 'S3'")
    assert sorted_tuples(
        product_df, "category_name", "supplier_name", "weight_g", "prices.unit_price"
    ) == [("Pots", "Kiln", None, [120])]
    stock_df = warehouse.read("stock_levels")
    assert sorted_tuples(stock_df, "warehouse_id", "warehouse_active") == [
        (1, False),
        (2, True),
    ]
    assert loading.read_settings(warehouse).accounts == ("1200", "6100")


def test_marts_have_expected_rows_and_pass_data_tests(built):
    warehouse, _, data_test_results = built
    assert data_test_results.passed
    assert dict(
        sorted_tuples(marts.compute_mart_totals(warehouse), "mart", "row_count")
    ) == {
        "orders_fact": 5,
        "order_lines_fact": 8,
        "loyalty_accruals": 5,
        "sales_journal_lines": 17,
        "journal_balance": 3,
        "daily_sales_summary": 3,
        "customer_ltv": 5,
        "product_revenue": 8,
        "inventory_snapshot": 2,
        "low_stock_report": 1,
        "reorder_recommendations": 1,
    }
    assert sorted_tuples(warehouse.read("mart_rejected_lines").drop("row_id")) == [
        ("F", "unknown sku S0"),
        ("G", "unknown customer C9"),
        ("H", "bad qty"),
    ]


def test_order_totals(built):
    orders_df = built[0].read("mart_orders_fact").where("warehouse_id = 2")
    assert sorted_tuples(
        orders_df, "order_id", "subtotal", "discount_total", "tax_total", "grand_total"
    ) == [
        amounts("100001 119.97 11.997 27.5931 135.5661"),
        amounts("100002 120 0 24 144"),
        amounts("100003 130.5 19.575 26.1 137.025"),
        amounts("100004 49.95 0 11.4885 61.4385"),
        amounts("100005 488 122 97.6 463.6"),
    ]


def test_daily_sales(built):
    summary_df = built[0].read("mart_daily_sales_summary")
    assert sorted_tuples(summary_df.drop("summary_date", "warehouse_id")) == [
        amounts("1 2 4 239.97 11.997 227.973 13.273"),
        amounts("2 2 10 180.45 19.575 160.875 -2630.475"),
        amounts("3 1 2 488 122 366 43.67"),
    ]


def test_rounding_differences_post_to_suspense_account(built):
    journal_df = (
        built[0]
        .read("mart_sales_journal_lines")
        .where("account_code IN ('1200', '9999')")
    )
    assert sorted_tuples(
        journal_df, "day(entry_date)", "debit_amount", "credit_amount"
    ) == [
        amounts("27 463.6 0"),
        amounts("28 0.0001 0"),
        amounts("28 210.3787 0"),
        amounts("29 0 0.0001"),
        amounts("29 317.8446 0"),
    ]


def test_ingestion_preserves_special_characters_and_loads_each_file_once(
    spark, tmp_path
):
    rows = [
        ["#a,b", ' "c" ', "d\\", "\te\nf\r\ng\r"],
        [None] * 4,
        [None] * 4,
        ["青 ", '\\"', "  ", "null"],
    ]
    (tmp_path / "fx").mkdir()

    def write_feed_file(filename, batch):
        with open(tmp_path / "fx" / filename, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([list("ABCD"), *batch])

    warehouse = Warehouse.scratch(spark)
    csv_format = CsvFormat()
    write_feed_file("z_2021-01-01.csv", rows[:2])
    write_feed_file("a_2021-01-02.csv", rows[2:3])
    assert loading.land_raw_feeds(warehouse, str(tmp_path), csv_format) == {
        "landed_fx": 3
    }
    write_feed_file("a 2021-01-03.csv", rows[3:])
    assert loading.land_raw_feeds(warehouse, str(tmp_path), csv_format) == {
        "landed_fx": 1
    }
    assert loading.land_raw_feeds(warehouse, str(tmp_path), csv_format) == {
        "landed_fx": 0
    }

    landed_df = read_pending_feed(warehouse, "fx").drop("loaded_utc")
    assert sorted_tuples(landed_df) == [
        (row_id, *row) for row_id, row in enumerate(rows, 1)
    ]


def test_preserves_row_order_when_file_is_split_across_tasks(spark, tmp_path):
    write_lines(tmp_path / "big.csv", map(str, range(1, 3001)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        landed_df = land_feed(
            spark, str(tmp_path), ["n"], layout=CsvFormat(multiline=False)
        ).rows
    assert sorted_tuples(landed_df, "count(*)", "count_if(row_id = n)") == [
        (3000, 3000)
    ]


def test_uncastable_values_become_null(spark, tmp_path):
    write_lines(
        tmp_path / "t.csv", ["1,12 g,1,2021-02-30", "2,7,maybe,2021-02-28", "3"]
    )
    df = read_typed_csv(
        spark, str(tmp_path), "id bigint, grams int, flag boolean, day date"
    )
    assert sorted_tuples(df) == [
        (1, None, True, None),
        (2, 7, None, date(2021, 2, 28)),
        (3, None, None, None),
    ]


def test_table_exports_overwrite_master_tables(spark, tmp_path):
    exports = {
        "products": ['7,S7,"Jug, ""tall""",,,,,,3,1,1.5,2,9 g,ACTIVE'],
        "customers": ["4,C4,,,,,GB,ACTIVE,,2021-06-30 12:00:00.25"],
    }
    for name in TABLE_EXPORT_SCHEMAS:
        write_lines(tmp_path / f"{name}.csv", exports.get(name, []))
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        assert sum(loading.load_master_files(warehouse, str(tmp_path)).values()) == 2
    columns = "product_name", "supplier_active", "unit_cost", "weight_g"
    assert sorted_tuples(warehouse.read("products"), *columns) == [
        ('Jug, "tall"', True, 1.5, None)
    ]
    assert sorted_tuples(
        warehouse.read("customers"), "extract(SECONDS FROM created_utc)"
    ) == [(0.25,)]
