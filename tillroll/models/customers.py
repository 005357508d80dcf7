"""Predict customer churn and future revenue.

Both models are trained on earlier cutoff dates whose outcomes were already known on the prediction date. Actual
outcomes after that date are returned alongside the predictions for evaluation, and never leak into training.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    median,
    when,
)

from tillroll.functions.money import line_total, zero_if_null, ratio, total
from tillroll.operators.sales import filter_customer_sales
from tillroll.sources.scratch import materialize

DAYS_PER_YEAR = 365

# Smooth spend rates with this many idle days before the first order, to avoid extrapolating from one recent order.
_IDLE_DAYS = 60
_RIDGE_PENALTY = 1e-4
# The low-order bits of floating-point sums depend on row order. Rounding makes runs reproducible.
_COEFFICIENT_PLACES = 6


def predict_churn(fact: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return each existing customer's `churn_probability` and `churned` label for the `horizon_days` from `cutoff`."""
    cutoffs = [cutoff, *_get_training_cutoffs(cutoff, horizon_days)]
    dataset = materialize(
        _build_features_and_labels(
            _aggregate_daily_customer_revenue(fact), cutoffs, horizon_days
        )
    )
    probability = _fit_churn_model(dataset.filter(col("cutoff") < cutoff)).alias(
        "churn_probability"
    )
    return dataset.filter(col("cutoff") == cutoff).select(
        "customer_id", "recency_days", "churned", probability
    )


def predict_value(fact: DataFrame, cutoff: date, horizon_days: int = 180) -> DataFrame:
    """Return each existing customer's `predicted_revenue` and `actual_revenue` for the `horizon_days` from `cutoff`.

    The prediction is the customer's spend per weighted trading day, discounted by churn risk, and calibrated
    against actual revenue for the same season of the previous year.
    """
    train_cutoffs = _get_training_cutoffs(cutoff, horizon_days)
    daily_revenue = materialize(_aggregate_daily_customer_revenue(fact))
    dataset = _build_features_and_labels(
        daily_revenue, [cutoff, *train_cutoffs], horizon_days
    )
    dataset = materialize(
        dataset.join(
            _count_weighted_trading_days(daily_revenue, [cutoff, *train_cutoffs]),
            ["cutoff", "first_day"],
        )
    )
    train = dataset.filter(col("cutoff") < cutoff)

    spend_rate = ratio(
        greatest("lifetime_revenue", lit(0)), col("trading_days") + _IDLE_DAYS
    )
    # Squaring shrinks the estimates for high-risk customers toward zero, their most likely outcome.
    estimate = spend_rate * (1 - _fit_churn_model(train)) ** 2
    scales = train.groupBy("cutoff").agg(
        ratio(F.sum("actual_revenue"), F.sum(estimate)).alias("scale")
    )
    earliest = scales.filter(col("scale") > 0).orderBy("cutoff").first()
    scale = round(earliest.scale, _COEFFICIENT_PLACES) if earliest else horizon_days
    predictions = dataset.filter(col("cutoff") == cutoff).withColumn(
        "predicted_revenue", estimate * scale
    )
    return predictions.select(
        "customer_id", "past_revenue", "actual_revenue", "predicted_revenue"
    )


def _get_training_cutoffs(cutoff: date, horizon_days: int) -> set[date]:
    """Return the latest cutoff with a fully observed horizon, plus the cutoff a year ago if that is earlier."""
    return {
        cutoff - timedelta(days=days)
        for days in (horizon_days, max(horizon_days, DAYS_PER_YEAR))
    }


def _aggregate_daily_customer_revenue(fact: DataFrame) -> DataFrame:
    return (
        filter_customer_sales(fact)
        .groupBy("customer_id", "date_id")
        .agg(zero_if_null(line_total()).alias("revenue"))
    )


def _build_features_and_labels(
    daily_revenue: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build purchase history features and horizon labels for each cutoff and each customer seen before it."""
    days_ago = datediff("cutoff", "date_id")
    is_before_cutoff = days_ago > 0
    is_in_horizon = days_ago.between(1 - horizon_days, 0)

    def sum_revenue(condition: Column) -> Column:
        return zero_if_null(total(when(condition, col("revenue"))))

    return (
        daily_revenue.withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("cutoff", "customer_id")
        .agg(
            F.min("date_id").alias("first_day"),
            F.min(when(is_before_cutoff, days_ago)).alias("recency_days"),
            count_if(is_before_cutoff).alias("lifetime_visits"),
            count_if(days_ago.between(1, DAYS_PER_YEAR)).alias("year_visits"),
            count_if(days_ago.between(1, DAYS_PER_YEAR // 4)).alias("quarter_visits"),
            sum_revenue(is_before_cutoff).alias("lifetime_revenue"),
            sum_revenue(days_ago.between(1, horizon_days)).alias("past_revenue"),
            sum_revenue(is_in_horizon).alias("actual_revenue"),
            (count_if(is_in_horizon) == 0).alias("churned"),
        )
        .filter(col("first_day") < col("cutoff"))
    )


def _count_weighted_trading_days(
    daily_revenue: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Count trading days from each `first_day` to each cutoff, weighted by revenue relative to the daily median."""
    daily_totals = (
        daily_revenue.groupBy("date_id")
        .agg(greatest(total("revenue"), lit(0)))
        .toDF("first_day", "revenue")
    )
    history = daily_totals.withColumn("cutoff", explode(lit(list(cutoffs)))).filter(
        col("first_day") < col("cutoff")
    )
    window = Window.partitionBy("cutoff")
    weighted_days = ratio(
        F.sum("revenue").over(window.orderBy(desc("first_day"))),
        median("revenue").over(window),
    )
    calendar_days = datediff("cutoff", "first_day")
    return history.select(
        "cutoff",
        "first_day",
        coalesce(weighted_days, calendar_days).alias("trading_days"),
    )


def _fit_churn_model(train: DataFrame) -> Column:
    """Fit a logistic regression and return a churn probability expression over `_build_features_and_labels` rows."""
    n_rows, n_churned = train.agg(count("*"), count_if("churned")).first()
    if n_churned in (0, n_rows):
        return lit((n_churned + 1) / (n_rows + 2))

    recency = col("recency_days")
    tenure = datediff("cutoff", "first_day")
    missed_visits = recency * col("lifetime_visits") / (tenure - recency + _IDLE_DAYS)
    raw_features = (
        recency,
        tenure,
        missed_visits,
        "lifetime_visits",
        "year_visits",
        "quarter_visits",
    )
    features = {
        f"feature_{i}": log1p(feature) for i, feature in enumerate(raw_features)
    }
    examples = train.withColumns(features | {"label": col("churned").cast("double")})
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(examples)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * feature for weight, feature in zip(weights, features.values())
    )
    return 1 / (1 + exp(-log_odds))
