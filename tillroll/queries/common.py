"""Shared defaults and helpers for the query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.setup import import_star
from tillroll.sources.scratch import scratch_path
from tillroll.sources.warehouse import Warehouse
from tillroll.star import Star

# Default business date for queries.
AS_OF = date(2025, 6, 18)


def open_warehouse(
    spark: SparkSession, location: str | None, **initial_tables: DataFrame
) -> Warehouse:
    """Open the warehouse at `location`, or a new scratch warehouse, and seed missing tables from `initial_tables`."""
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    with warehouse.change() as txn:
        for table, df in initial_tables.items():
            if table not in txn:
                txn.replace(table, df)
    return warehouse


def open_warehouse_with_star(star: Star, location: str | None) -> Warehouse:
    """Open the warehouse at `location`, or a new scratch warehouse, and import `star` if `fact_sales` is missing."""
    warehouse = open_warehouse(star.fact.sparkSession, location)
    if "fact_sales" not in warehouse.snapshot():
        import_star(warehouse, star)
    return warehouse
