"""Readers for input tables stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import INPUT_TABLES
from tillroll.star import STAR_TABLES, Star


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_sales")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_product")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_customer")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_invoice_lines")


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(*(read_table(spark, data_dir, name) for name in STAR_TABLES))
