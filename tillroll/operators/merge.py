"""Upsert products and customers from a new export into the stored dimensions, preserving surrogate keys."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.operators.dimensions import (
    extract_customers,
    extract_products,
    with_surrogate_key,
)
from tillroll.sources.scratch import materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def merge_products(
    stored: DataFrame, lines: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert products and return the merged dimension with each row's `action`.

    Matched products are marked active and take the new median price. Description and category are only set when
    null, to preserve manual edits.
    """
    updates = {
        "unit_price": col("incoming.unit_price"),
        "is_active": lit(True),
        "description": coalesce("description", "incoming.description"),
        "category": coalesce("category", "incoming.category"),
    }
    return _upsert_dimension(
        stored, extract_products(lines), "stock_code", "product_id", updates, loaded_at
    )


def merge_customers(
    stored: DataFrame, lines: DataFrame, fact: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Upsert customers and return the merged dimension with each row's `action`.

    An incoming customer's `first_order_date` becomes the earliest across the dimension, the export and the fact table.
    """
    first_sales = fact.groupBy(col("customer_id").alias("customer_code")).agg(
        F.min("date_id").alias("first_sale")
    )
    incoming = (
        extract_customers(lines)
        .join(first_sales, "customer_code", "left")
        .withColumn("first_order_date", least("first_order_date", "first_sale"))
        .drop("first_sale")
    )
    updates = {
        "country": coalesce("country", "incoming.country"),
        "first_order_date": least("first_order_date", "incoming.first_order_date"),
    }
    return _upsert_dimension(
        stored, incoming, "customer_code", "customer_key", updates, loaded_at
    )


def _upsert_dimension(
    stored: DataFrame,
    incoming: DataFrame,
    natural_key: str,
    surrogate_key: str,
    updates: Mapping[str, Column],
    loaded_at: datetime,
) -> DataFrame:
    """Apply `updates` to rows matched on `natural_key`, and insert new rows with surrogate keys above the maximum."""
    incoming = materialize(incoming)
    is_matched = col("incoming").isNotNull()
    existing = (
        stored.join(
            incoming.select(natural_key, struct("*").alias("incoming")),
            natural_key,
            "left",
        )
        .withColumns(
            {
                name: when(is_matched, expr).otherwise(col(name))
                for name, expr in updates.items()
            }
        )
        .select(
            *stored.columns, when(is_matched, UPDATED).otherwise(KEPT).alias("action")
        )
    )
    max_key = stored.agg(F.max(surrogate_key)).first()[0] or 0
    new_rows = with_surrogate_key(
        incoming.join(stored, natural_key, "left_anti"), surrogate_key, after=max_key
    )
    inserts = new_rows.withColumns(
        {"created_at": timestamp_ntz_literal(loaded_at), "action": lit(INSERTED)}
    )
    return existing.unionByName(inserts, allowMissingColumns=True)
