"""Estimate the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    log,
    try_divide,
    var_pop,
)

from tillroll.operators.sales import filter_purchases


def estimate_price_elasticity(fact: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least squares regression of ln(quantity) on ln(price) per product. The slope is the `elasticity`.

    Products are included only if they have at least `min_lines` purchase lines and both price and quantity vary.
    """
    has_variance = (F.min("unit_price") < F.max("unit_price")) & (
        F.min("quantity") < F.max("quantity")
    )
    slope = try_divide(covar_pop("x", "y"), var_pop("x"))
    return (
        filter_purchases(fact)
        .filter(col("unit_price") > 0)
        .withColumns({"x": log("unit_price"), "y": log("quantity")})
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            slope.alias("elasticity"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            least(
                try_divide(slope * covar_pop("x", "y"), var_pop("y")), lit(1.0)
            ).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("n_lines") >= min_lines))
        .drop("varies")
    )
