"""Market basket analysis. A basket is the set of products purchased on one invoice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size

from tillroll.functions.money import ratio
from tillroll.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from tillroll.operators.graph import connected_components, page_rank
from tillroll.sources.scratch import stored_result

_EDGE_COLUMN_MAPPING = {"product_a": "a", "product_b": "b", "n_both": "weight"}


@stored_result
def cross_selling_pairs(fact: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    baskets = Baskets.of(fact)
    return baskets.with_counts(find_frequent_pairs(baskets, min_baskets)).select(
        "product_a",
        "product_b",
        "n_both",
        "n_a",
        "n_b",
        ratio("n_both", "n_a").alias("confidence_ab"),
        ratio("n_both", "n_b").alias("confidence_ba"),
        (ratio("n_both", "n_a") * ratio(lit(baskets.count()), "n_b")).alias("lift"),
    )


@stored_result
def bundle_candidates(
    fact: DataFrame, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return all itemsets of two to `max_size` products that occur in at least `min_baskets` baskets."""
    itemsets = find_frequent_itemsets(Baskets.of(fact), min_baskets, max_size)
    return itemsets.select(
        "product_ids", size("product_ids").alias("n_products"), "n_baskets"
    )


@stored_result
def families(
    fact: DataFrame, min_baskets: int = 5, min_overlap_percent: int = 8
) -> DataFrame:
    """Assign each product to a family, defined as its connected component in the co-purchase graph.

    An edge requires at least `min_baskets` shared baskets and a Jaccard similarity of at least `min_overlap_percent`.
    """
    baskets = Baskets.of(fact)
    pairs = baskets.with_counts(find_frequent_pairs(baskets, min_baskets))
    union_size = col("n_a") + col("n_b") - col("n_both")
    edges = pairs.filter(
        col("n_both") * 100 >= union_size * min_overlap_percent
    ).withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    return baskets.products.join(
        connected_components(edges), col("product_id") == col("node"), "left"
    ).select(
        "product_id",
        coalesce("component", "product_id").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


@stored_result
def centrality(fact: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    edges = find_frequent_pairs(Baskets.of(fact), min_baskets).withColumnsRenamed(
        _EDGE_COLUMN_MAPPING
    )
    return page_rank(edges).withColumnRenamed("node", "product_id")
