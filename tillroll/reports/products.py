"""Product reports: revenue rankings (overall and per market), ABC classes, return rates and price outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import (
    amount_parts,
    line_total,
    zero_if_null,
    ratio,
    sum_amount_parts,
)
from tillroll.operators.joins import join_null_safe
from tillroll.operators.ordering import (
    select_top_k_per_group,
    select_top_k_with_ties,
    rank_distinct_values,
    with_position,
    with_running_total,
)
from tillroll.operators.quantiles import compute_exact_median
from tillroll.operators.sales import filter_purchases, valid_sales, with_category
from tillroll.operators.tasks import repartition_by_keys
from tillroll.operators.timeline import look_up
from tillroll.sources.scratch import materialize

# ABC thresholds: a product qualifies if the products before it account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _revenue() -> Column:
    return line_total().alias("revenue")


def _unit_and_order_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("units_sold"),
        count_distinct("invoice_no").alias("nb_orders"),
    ]


def _order_by_revenue_rank(ranked: DataFrame) -> DataFrame:
    columns = [
        "stock_code",
        "description",
        "category",
        "revenue",
        "units_sold",
        "nb_orders",
    ]
    return ranked.select(*columns, col("rank").alias("revenue_rank")).orderBy(
        "revenue_rank", "stock_code"
    )


def _join_product_attributes(totals: DataFrame, products: DataFrame) -> DataFrame:
    return totals.join(
        products.select("product_id", "stock_code", "description", "category"),
        "product_id",
    )


def product_totals(fact: DataFrame) -> DataFrame:
    """Aggregate purchase revenue, units and orders per product with a valid line. Revenue is null without purchases."""
    is_purchase = col("quantity") > 0
    lines = valid_sales(fact).withColumns(
        {name: when(is_purchase, col(name)) for name in ("quantity", "invoice_no")}
    )
    measures = dict(
        zip(("units", "fractions", "quantity"), (*amount_parts(), col("quantity")))
    )
    by_order = repartition_by_keys(lines, "product_id", "invoice_no").groupBy(
        "product_id", "invoice_no"
    )
    orders = by_order.agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    return orders.groupBy("product_id").agg(
        sum_amount_parts(col("units"), col("fractions")).alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count("invoice_no").alias("nb_orders"),
    )


def compute_top_k_totals(fact: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Compute `product_totals` for a top-`k` ranking. Units and orders are null for products outside the top `k`.

    This requires a second scan, but shuffles only the lines of the top `k` products.
    """
    purchase_revenue = line_total(where=col("quantity") > 0).alias("revenue")
    revenues = materialize(
        valid_sales(fact).groupBy("product_id").agg(purchase_revenue)
    )
    top_k = materialize(
        select_top_k_with_ties(
            materialize(_join_product_attributes(revenues.dropna(), products)),
            "revenue",
            k,
        )
    )
    return revenues.join(_aggregate_units_and_orders(fact, top_k), "product_id", "left")


def _aggregate_units_and_orders(fact: DataFrame, top_k: DataFrame) -> DataFrame:
    return (
        filter_purchases(fact)
        .join(top_k, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(*_unit_and_order_aggregates())
    )


def rank_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all sold products in the product dimension by descending revenue. Ties share a rank and leave a gap."""
    return rank_totals(product_totals(filter_purchases(fact)), products)


def rank_totals(
    totals: DataFrame, products: DataFrame, k: int | None = None
) -> DataFrame:
    """Build the `rank_products` report from `product_totals`, optionally limited to ranks up to `k`."""
    sold = materialize(
        _join_product_attributes(totals.filter(col("revenue").isNotNull()), products)
    )
    return _order_by_revenue_rank(
        select_top_k_with_ties(sold, "revenue", k)
        if k
        else sold.join(rank_distinct_values(sold, "revenue"), "revenue")
    )


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the rows of `rank_products` with a rank of at most `k`.

    Counting every product's orders would shuffle nearly every line, so a second scan counts them for the top `k` only.
    """
    revenues = _join_product_attributes(
        filter_purchases(fact).groupBy("product_id").agg(_revenue()), products
    )
    top_k = materialize(select_top_k_with_ties(materialize(revenues), "revenue", k))
    return _order_by_revenue_rank(
        top_k.join(_aggregate_units_and_orders(fact, top_k), "product_id")
    )


def rank_top_products_per_market(
    fact: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products per country and month, including ties, with their uncapped previous-month rank."""
    market_keys = ["month", "country"]
    totals = materialize(
        filter_purchases(fact)
        .groupBy(truncate_to_month("date_id").alias("month"), "country", "product_id")
        .agg(_revenue(), F.sum("quantity").alias("units_sold"))
        .join(products, "product_id", "left_semi")
    )
    top_k = materialize(
        select_top_k_per_group(
            totals, "revenue", k, within=market_keys
        ).withColumnRenamed("rank", "revenue_rank")
    )
    prev_month = add_months("month", -1)
    prev_totals = join_null_safe(
        totals,
        top_k.withColumn("month", prev_month),
        [*market_keys, "product_id"],
        "left_semi",
    )
    prev_totals = join_null_safe(
        prev_totals,
        rank_distinct_values(totals, "revenue", within=market_keys),
        [*market_keys, "revenue"],
    )
    return (
        look_up(
            top_k,
            prev_totals,
            "month",
            ["country", "product_id"],
            prev_month,
            prev_rank="rank",
        )
        .join(products, "product_id")
        .select(
            *market_keys,
            "stock_code",
            "revenue",
            "units_sold",
            "revenue_rank",
            "prev_rank"
        )
    )


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share, in descending order of revenue."""
    revenues = (
        filter_purchases(fact)
        .groupBy("product_id")
        .agg(_revenue())
        .filter(col("revenue") > 0)
    )
    ranked = with_position(revenues, [desc("revenue"), "product_id"])
    preceding_revenue_x100 = (col("running_total") - col("revenue")) * 100
    total_revenue = col("group_total")
    abc_class = when(
        preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A"
    ).when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
    return with_running_total(ranked, ["position"], "revenue").select(
        "product_id",
        "revenue",
        "position",
        ratio("running_total", total_revenue).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_return_rates(
    fact: DataFrame, products: DataFrame, prior_lines: int = 50
) -> DataFrame:
    """Compute the ratio of cancelled to purchased lines for each sold product and for its category.

    A single cancellation inflates the `return_rate` of a low-volume product. Rank by `adjusted_rate` instead, which
    smooths the rate by adding `prior_lines` purchases at the category's rate.
    """
    is_cancelled = col("is_cancelled")
    counts = fact.groupBy("product_id").agg(
        count_if(~is_cancelled & (col("quantity") > 0)).alias("n_purchased"),
        count_if(is_cancelled).alias("n_cancelled"),
        zero_if_null(line_total(where=is_cancelled)).alias("cancelled_amount"),
    )
    sold = materialize(with_category(counts.filter(col("n_purchased") > 0), products))
    category_rates = sold.groupBy("category").agg(
        ratio(F.sum("n_cancelled"), F.sum("n_purchased")).alias("category_rate")
    )
    adjusted_rate = ratio(
        col("n_cancelled") + prior_lines * col("category_rate"),
        col("n_purchased") + prior_lines,
    )
    return join_null_safe(sold, materialize(category_rates), ["category"]).withColumns(
        {
            "return_rate": ratio("n_cancelled", "n_purchased"),
            "adjusted_rate": adjusted_rate,
        }
    )


def find_price_outliers(fact: DataFrame, factor: int = 5) -> DataFrame:
    """Find likely data entry errors: lines priced more than `factor` times above or below their product's median."""
    medians = compute_exact_median(fact, "product_id", "unit_price").withColumnRenamed(
        "median", "median_price"
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        fact.join(materialize(medians.filter(median > 0)), "product_id")
        .select("sale_id", "product_id", price, median, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )
