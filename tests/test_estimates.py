"""Compare sketch estimates with exact results, and models with baselines on holdout periods."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest

from tests.support.tables import run_sql, sorted_tuples
from tillworks.operators import forecasting
from tillworks.queries import reports
from tillworks.sources.tables import read_table, read_tables

SALES = """(SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM order_headers
            WHERE status NOT IN ('CANCELLED', 'NEW'))"""


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_buyer_estimates_are_within_five_percent(spark, folders, tables):
    _, exact_rows = run_sql(
        folders[tables],
        f"""SELECT DISTINCT month_start, category, count(*) OVER this,
                   count(DISTINCT customer_id) OVER this, count(DISTINCT customer_id) OVER twelve
            FROM {SALES} JOIN order_lines USING (order_id)
            JOIN (SELECT product_id, ifnull(category_id, 0) AS category FROM products)
                USING (product_id)
            WINDOW this AS (PARTITION BY category, month_start),
                   twelve AS (PARTITION BY category ORDER BY month_start
                              RANGE INTERVAL 11 MONTH PRECEDING)""",
    )
    estimates = sorted_tuples(reports.approx_distinct_buyers(spark, folders[tables]))
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert all(
            abs(a - b) <= max(3, 0.05 * b) for a, b in zip(estimate[3:], exact[3:])
        )


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, folders, tables
):
    _, exact_rows = run_sql(
        folders[tables],
        "SELECT month_start, currency_code, list(grand_total ORDER BY grand_total) "
        f"FROM {SALES} GROUP BY ALL",
    )
    estimates = sorted_tuples(
        reports.approx_order_value_quantiles(spark, folders[tables])
    )
    for estimate, (*group_key, totals) in zip(
        estimates, sorted(exact_rows), strict=True
    ):
        assert estimate[:3] == (*group_key, len(totals))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.001 * len(totals) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(totals)
                <= max_rank + tolerance
            )


def test_churn_scores_meet_auc_and_calibration_baselines_without_leakage(
    spark, folders
):
    result_df = reports.lapse_risk_model(spark, folders["sf0.1"])
    scores = result_df.toPandas()
    lapsed = scores.lapsed

    def compute_roc_auc(values):
        u_statistic = (
            values.rank()[lapsed].sum() - lapsed.sum() * (lapsed.sum() + 1) / 2
        )
        return u_statistic / (lapsed.sum() * (~lapsed).sum())

    recency_auc = compute_roc_auc(scores.days_since_last)
    assert compute_roc_auc(scores.lapse_probability) > recency_auc - 0.01
    assert ((scores.lapse_probability - lapsed) ** 2).mean() < 0.9 * lapsed.var()

    history_df = read_table(spark, folders["sf0.1"], "order_headers").where(
        "order_date < '2020-07-01'"
    )
    backtest_df = forecasting.predict_churn_risk(history_df, date(2020, 6, 30))
    columns = ["customer_id", "lapse_probability"]
    assert sorted_tuples(backtest_df, *columns) == sorted_tuples(result_df, *columns)


def test_demand_forecast_beats_naive_baselines_without_leakage(spark, folders):
    result_df = reports.demand_forecast(spark, folders["sf0.1"])
    sse_exprs = (
        f"sum(pow(actual_units - {prediction}, 2))"
        for prediction in ("forecast_units", "previous_units", 0)
    )
    [(model_sse, previous_period_sse, zero_forecast_sse)] = sorted_tuples(
        result_df, *sse_exprs
    )
    assert model_sse < 0.8 * min(previous_period_sse, zero_forecast_sse)

    stock_df, orders_df, lines_df = read_tables(
        spark, folders["sf0.1"], "stock_levels", "order_headers", "order_lines"
    )
    history_df = orders_df.where("order_date < '2021-06-03'")
    backtest_df = forecasting.forecast_demand(
        stock_df, history_df, lines_df, date(2021, 6, 30)
    )
    assert sorted_tuples(backtest_df.drop("actual_units")) == sorted_tuples(
        result_df.drop("actual_units")
    )


@pytest.mark.parametrize("has_turned", [True, False])
def test_forecast_learns_recency_weighting(warehouse_of, has_turned):
    """Demand either shifted from one product to the other six months ago, or alternates."""

    def get_sold_product_id(period):
        return 1 if (period <= 7 if has_turned else period % 2) else 2

    periods = range(1, 30)
    warehouse = warehouse_of(
        stock_levels=[{"product_id": 1}, {"product_id": 2}],
        order_headers=[
            {"order_date": datetime(2021, 6, 30) - timedelta(28 * n)} for n in periods
        ],
        order_lines=[
            {"order_id": n, "product_id": get_sold_product_id(n), "qty": 100}
            for n in periods
        ],
    )
    tables = warehouse.read_all("stock_levels", "order_headers", "order_lines")
    forecast_df = forecasting.forecast_demand(*tables, date(2021, 6, 30))
    expected = {1: 100, 2: 0} if has_turned else {1: 50, 2: 50}
    actual = dict(sorted_tuples(forecast_df, "product_id", "forecast_units"))
    assert actual == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_predictions_are_in_range_with_sparse_or_empty_history(spark, folders, tables):
    risks = reports.lapse_risk_model(spark, folders[tables]).collect()
    forecasts = reports.demand_forecast(spark, folders[tables]).collect()
    assert all(0 <= row.lapse_probability <= 1 for row in risks)
    assert all(0 <= row.forecast_units < float("inf") for row in forecasts)
