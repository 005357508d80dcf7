"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import affinity, products
from tillroll.sources.tables import read_fact, read_products


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue, with units sold and order counts."""
    return products.rank_products(
        read_fact(spark, data_dir), read_products(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue, including ties."""
    return products.top_products(
        read_fact(spark, data_dir), read_products(spark, data_dir), k
    )


def top_products_limit(
    spark: SparkSession, data_dir: str, n_rows: int = 50
) -> DataFrame:
    """Return at most `n_rows` top products, breaking ties by stock code."""
    return top_products(spark, data_dir, n_rows).limit(n_rows)


def top_products_per_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per country and month, with each product's rank in the previous month."""
    return products.rank_top_products_per_market(
        read_fact(spark, data_dir), read_products(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(read_fact(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's cancellation rate with its category baseline."""
    return products.compute_return_rates(
        read_fact(spark, data_dir), read_products(spark, data_dir)
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five baskets, with confidence and lift."""
    return affinity.cross_selling_pairs(read_fact(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that co-occur in at least twenty baskets."""
    return affinity.bundle_candidates(read_fact(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: the connected components of the frequent co-purchase graph."""
    return affinity.families(read_fact(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return affinity.centrality(read_fact(spark, data_dir))
