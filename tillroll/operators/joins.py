"""Joins on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join `customer_id` to `customer_code`, salting null keys by invoice to avoid skew.

    Guest lines have a null key and never match, but a plain join would shuffle them all to one partition.
    """
    salt = xxhash64(*sorted({"customer_id", "invoice_no"} & set(lines.columns))).cast(
        "string"
    )
    left_key, right_key = (
        concat(lit("="), name) for name in ("customer_id", "customer_code")
    )
    return lines.join(customers, coalesce(left_key, salt) == right_key, "left").drop(
        "customer_code"
    )
