"""Models trained on historical data, with results shown alongside the latest period for evaluation."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    categories,
    clusters,
    customers,
    elasticity,
    forecast,
    recommendations,
)
from tillroll.queries.common import AS_OF
from tillroll.sources.tables import read_fact, read_products


def cluster_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group customers into eight clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(read_fact(spark, data_dir), as_of)


def predict_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the last `days` days, using only earlier data."""
    return customers.predict_churn(
        read_fact(spark, data_dir), as_of - timedelta(days=days), days
    )


def predict_customer_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 180
) -> DataFrame:
    """Predict each customer's revenue over the last `days` days, using only earlier data."""
    return customers.predict_value(
        read_fact(spark, data_dir), as_of - timedelta(days=days), days
    )


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend ten products new to each customer, training on purchases before the `as_of` year."""
    return recommendations.recommend(read_fact(spark, data_dir), date(as_of.year, 1, 1))


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 28
) -> DataFrame:
    """Forecast daily revenue by category for the last `days` days, using only earlier data."""
    fact = read_fact(spark, data_dir)
    products = read_products(spark, data_dir)
    return forecast.forecast_revenue(fact, products, as_of - timedelta(days=days), days)


def classify_product_category(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each product's category, training on products loaded before the start of the previous year."""
    return categories.classify_products(
        read_products(spark, data_dir), datetime(as_of.year - 1, 1, 1)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return elasticity.estimate_price_elasticity(read_fact(spark, data_dir))
