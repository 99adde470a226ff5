"""Churn and demand models, each backtested on a holdout period.

Coefficients are rounded before use to keep scores reproducible, because floating-point sums depend
on the order in which partitions finish.
"""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from tillworks.functions.money import zero_if_null
from tillworks.functions.retail import (
    LAPSE_DAYS,
    STOCK_KEY,
    is_reportable,
    order_placed_date,
)
from tillworks.session import materialize

RECENT_DAYS = 180

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13
TRAINING_PERIODS = (1, 2, 3)
LOOKBACK_PERIODS = (3, 26)

_COEFFICIENT_PLACES = 5


def _dot_product(weights: list[float], features: list[Column]) -> Column:
    terms = (
        x * round(float(w), _COEFFICIENT_PLACES) for w, x in zip(weights, features)
    )
    return sum(terms, lit(0.0))


def _customer_features_as_of(cutoff: date) -> Column:
    """Aggregate a customer's orders into features as of `cutoff` and the subsequent churn label."""
    age_days = datediff(lit(cutoff), order_placed_date())
    return struct(
        count_if(age_days >= 0).alias("order_count"),
        F.min(when(age_days >= 0, age_days)).alias("days_since_last"),
        count_if(age_days.between(0, RECENT_DAYS - 1)).alias("recent_orders"),
        (count_if(age_days.between(-LAPSE_DAYS, -1)) == 0).alias("lapsed"),
    )


def _churn_features() -> list[Column]:
    """Return the log-scaled recency and recent frequency features.

    The lifetime order count is excluded because it grows with the length of the history, which is
    a year longer when scoring than when training.
    """
    return [log1p("days_since_last"), log1p("recent_orders")]


def fit_churn_model(examples: DataFrame) -> list[float]:
    """Fit a logistic intercept and weights, using the base rate with fewer than two classes."""
    example_counts = examples.groupBy(
        "days_since_last", "recent_orders", "lapsed"
    ).count()
    training = materialize(
        example_counts.select(
            array_to_vector(array(_churn_features())).alias("features"),
            col("lapsed").cast("double").alias("label"),
            "count",
        )
    )
    label_counts = dict(training.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return [
            math.log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)),
            0.0,
            0.0,
        ]
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(training)
    return [model.intercept, *model.coefficients]


def predict_churn_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's probability of not ordering in the year after `cutoff`, and the label.

    The model is trained on a customer snapshot from a year earlier, whose labels were fully
    observed by the cutoff.
    """
    customers = materialize(
        orders.where(is_reportable())
        .groupBy("customer_id")
        .agg(
            _customer_features_as_of(cutoff - timedelta(LAPSE_DAYS)).alias("past"),
            _customer_features_as_of(cutoff).alias("now"),
        )
    )
    weights = fit_churn_model(customers.select("past.*").where("order_count > 0"))
    log_odds = _dot_product(weights, [lit(1.0), *_churn_features()])
    return (
        customers.select("customer_id", "now.*")
        .where("order_count > 0")
        .withColumn("lapse_probability", 1 / (1 + exp(-log_odds)))
        .drop("recent_orders")
    )


def _build_demand_history(
    stock: DataFrame, orders: DataFrame, lines: DataFrame, end_date: date
) -> DataFrame:
    """Sum demand per stock row for recent periods and lookbacks; period 0 ends on `end_date`."""
    period = floor(datediff(lit(end_date), order_placed_date()) / PERIOD_DAYS)
    start_date = end_date - timedelta(
        (max(TRAINING_PERIODS) + max(LOOKBACK_PERIODS) + 1) * PERIOD_DAYS
    )
    sales = orders.where(
        is_reportable() & order_placed_date().between(start_date, end_date)
    ).select("order_id", "warehouse_id", period.alias("period"))
    period_filters = {
        "in_season": f"period > 0 AND period % {PERIODS_PER_YEAR} = 0",
        "before_season": f"period > 1 AND period % {PERIODS_PER_YEAR} = 1",
    }
    for target_period in (0, *TRAINING_PERIODS):
        period_filters[f"in_{target_period}"] = f"period = {target_period}"
        for lookback in LOOKBACK_PERIODS:
            period_filters[f"{lookback}_before_{target_period}"] = (
                f"period - {target_period} BETWEEN 1 AND {lookback}"
            )
    demand = (
        lines.join(sales, "order_id")
        .groupBy(STOCK_KEY)
        .agg(
            *(
                expr(f"sum(IF({condition}, qty, 0))").alias(name)
                for name, condition in period_filters.items()
            )
        )
    )
    return stock.select(STOCK_KEY).join(demand, STOCK_KEY, "left").fillna(0)


def _lookback_share_features(
    totals: Row, target_period: int, total_demand: float
) -> list[Column]:
    """Scale `total_demand` by the row's share of demand in each lookback before `target_period`."""
    names = [f"{lookback}_before_{target_period}" for lookback in LOOKBACK_PERIODS]
    return [
        col(name) * (total_demand / totals[name] if totals[name] > 0 else 0.0)
        for name in names
    ]


def fit_demand_model(history: DataFrame, totals: Row) -> list[float]:
    """Fit the short and long lookback weights by non-negative least squares.

    The variance of demand is roughly its mean, so rows are weighted to keep a few best-sellers from
    dominating the fit. Falls back to the long lookback alone only when there is no training
    data.
    """

    def build_example(target_period: int) -> Column:
        features = _lookback_share_features(
            totals, target_period, totals[f"in_{target_period}"]
        )
        return array(*features, col(f"in_{target_period}").cast("double"))

    num_features = len(LOOKBACK_PERIODS)
    x = col("example")
    expected = x[num_features - 1]
    sums = (
        F.sum(x[i] * x[j] / (1 + expected))
        for i in range(num_features)
        for j in range(num_features + 1)
    )
    moments = (
        history.select(
            explode(array(*map(build_example, TRAINING_PERIODS))).alias("example")
        )
        .where(expected > 0)
        .agg(*sums)
        .first()
    )
    if moments[0] is None:
        return [0.0] * (num_features - 1) + [1.0]
    moments = np.reshape(list(moments), (num_features, num_features + 1))
    return _fit_non_negative_least_squares(
        moments[:, :num_features], moments[:, num_features]
    ).tolist()


def _fit_non_negative_least_squares(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Fit every feature subset and return the best solution with non-negative weights."""
    feature_masks = map(np.array, product((0.0, 1.0), repeat=len(gram)))
    fits = (
        mask * (np.linalg.pinv(gram * np.outer(mask, mask)) @ xty)
        for mask in feature_masks
    )
    return min(
        (w for w in fits if (w >= 0).all()), key=lambda w: w @ gram @ w - 2 * w @ xty
    )


def forecast_demand(
    stock: DataFrame, orders: DataFrame, lines: DataFrame, end_date: date
) -> DataFrame:
    """Return each stock row's forecast and actual demand for the 28 days ending on `end_date`.

    Total demand is the previous period's, scaled by the square root of the seasonal ratio in prior
    years. Each row's share of that total is a learned blend of its recent and long-run shares.
    """
    history = materialize(_build_demand_history(stock, orders, lines, end_date))
    demand_columns = history.drop(*STOCK_KEY).columns
    totals = history.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in demand_columns)
    ).collect()[0]

    total_demand = (
        totals["in_1"]
        or totals[f"{LOOKBACK_PERIODS[0]}_before_0"] / LOOKBACK_PERIODS[0]
    )
    if min(totals["in_season"], totals["before_season"]) > 0:
        total_demand *= math.sqrt(totals["in_season"] / totals["before_season"])
    forecast = _dot_product(
        fit_demand_model(history, totals),
        _lookback_share_features(totals, 0, total_demand),
    )
    return history.select(
        *STOCK_KEY,
        col("in_1").alias("previous_units"),
        col("in_0").alias("actual_units"),
        greatest(forecast, lit(0.0)).alias("forecast_units"),
    )
