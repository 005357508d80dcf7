"""Recommend products from basket co-occurrence, without scoring every customer-product pair."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.money import whole_quotient
from tillroll.operators.baskets import Baskets, find_frequent_pairs
from tillroll.operators.graph import symmetrize_edges
from tillroll.operators.ordering import with_position
from tillroll.operators.sales import filter_purchases
from tillroll.operators.tasks import estimate_task_count
from tillroll.sources.scratch import materialize, stored_result

_MIN_SHARED_BASKETS = 2
# Pseudocount added to each product's basket count to shrink the confidence of rarely sold products.
_PRIOR_BASKETS = 10
# Confidence is stored as a fixed-point integer so that its sums do not depend on row order.
_CONFIDENCE_SCALE = 1_000_000

# Candidate thresholds, and the length of the validation period at the end of the history. A product's rule count is
# at most its average basket size divided by the threshold, so lower thresholds are much more expensive to score.
CONFIDENCE_THRESHOLDS = (0.05, 0.1, 0.2)
_VALIDATION_DAYS = 180

# To limit skew, candidates for a customer who bought most of the catalogue are spread over tasks in blocks this size.
_PRODUCTS_PER_BLOCK = 10_000

# Approximate number of hash buckets that each task scores, one at a time.
_BUCKETS_PER_TASK = 16
# Sentinel confidence on a product's rule to itself, which excludes it for customers who already bought it.
_EXCLUSION_MARKER = -1

_RECOMMENDATION_KEYS = ["customer_id", "product_id"]
_RANKING_KEYS = ["customer_id", "threshold"]


@stored_result
def recommend(
    fact: DataFrame,
    cutoff: date,
    n_products: int = 10,
    min_confidence: float | None = None,
) -> DataFrame:
    """Return the top `n_products` unpurchased products for each customer seen before `cutoff`, ranked by `position`.

    The model is a set of association rules: a product's consequents are the products found in at least
    `min_confidence` of its baskets. By default, `tune_confidence_threshold` selects the threshold. Candidates are
    scored by summing rule confidences over the customer's purchased products. If there are too few candidates, the
    list is padded with the most popular products.
    """
    if min_confidence is None:
        min_confidence = tune_confidence_threshold(fact, cutoff, n_products)
    recommendations = _build_recommendations(
        _get_purchases_before(fact, cutoff), [min_confidence], n_products
    )
    return recommendations.select("customer_id", "position", "product_id")


def tune_confidence_threshold(
    fact: DataFrame, cutoff: date, n_products: int = 10
) -> float:
    """Return the threshold with the most hits in the validation period before `cutoff`, training on earlier data."""
    validation_start = cutoff - timedelta(days=_VALIDATION_DAYS)
    validation = _get_purchases_before(fact, cutoff).filter(
        col("date_id") >= validation_start
    )
    # Skip customers with no validation purchases, since they have no hits at any threshold.
    buyers = materialize(validation.select("customer_id").distinct())
    recommendations = _build_recommendations(
        _get_purchases_before(fact, validation_start),
        CONFIDENCE_THRESHOLDS,
        n_products,
        buyers,
    )
    hits = dict(
        recommendations.join(validation, _RECOMMENDATION_KEYS, "semi")
        .groupBy("threshold")
        .count()
        .collect()
    )
    return max(
        CONFIDENCE_THRESHOLDS, key=lambda threshold: (hits.get(threshold, 0), threshold)
    )


def _get_purchases_before(fact: DataFrame, day: date) -> DataFrame:
    return filter_purchases(fact).filter(
        col("customer_id").isNotNull() & (col("date_id") < day)
    )


def _build_recommendations(
    history: DataFrame,
    thresholds: Sequence[float],
    n_products: int,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build recommendations per confidence `threshold` for `customers` (default: all), training on all of `history`."""
    n_tasks = estimate_task_count(history)
    purchased = materialize(
        history.select(*_RECOMMENDATION_KEYS)
        .repartition(n_tasks, *_RECOMMENDATION_KEYS)
        .distinct()
    )
    buyer_counts = purchased.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity = with_position(buyer_counts, [desc("buyers"), "product_id"]).select(
        "product_id", "position"
    )
    if customers is not None:
        purchased = materialize(purchased.join(customers, "customer_id", "semi"))
    product_counts = materialize(
        purchased.groupBy("customer_id").agg(count("*").alias("n_owned"))
    )

    scaled_thresholds = {
        float(threshold): int(max(threshold, 0) * _CONFIDENCE_SCALE + 0.5)
        for threshold in thresholds
    }
    bucketed = _bucket_candidates(
        purchased,
        product_counts,
        materialize(_build_association_rules(history, min(scaled_thresholds.values()))),
        n_tasks * _BUCKETS_PER_TASK,
    )
    scored = materialize(
        bucketed.repartition(n_tasks, "box")
        .groupBy("box")
        .applyInArrow(
            _make_candidate_scorer(scaled_thresholds, n_products),
            "customer_id string, threshold double, product_id long, score long",
        )
    )
    full_lists = (
        scored.groupBy(*_RANKING_KEYS).count().filter(col("count") >= n_products)
    )
    covered_customers = (
        full_lists.groupBy("customer_id")
        .count()
        .filter(col("count") == len(scaled_thresholds))
    )
    fallbacks = _get_popular_fallbacks(
        purchased,
        product_counts.join(covered_customers, "customer_id", "left_anti"),
        popularity,
        n_products,
    )
    candidates = scored.unionByName(
        fallbacks.withColumn("threshold", explode(lit(list(scaled_thresholds))))
    )
    deduplicated = (
        candidates.repartition(n_tasks, "customer_id")
        .groupBy(*_RANKING_KEYS, "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _select_top_recommendations(deduplicated, _RANKING_KEYS, n_products)


def _select_top_recommendations(
    candidates: DataFrame, partition_cols: Sequence[str], n: int
) -> DataFrame:
    # Spark applies the per-group top-n limit within each task before the shuffle.
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), "product_id"
    )
    return candidates.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= n
    )


def _build_association_rules(
    history: DataFrame, min_scaled_confidence: int
) -> DataFrame:
    """Return one row per product, with arrays of its rule consequents (`companions`) and their `confidences`."""
    baskets = Baskets.of(history)
    directed_pairs = symmetrize_edges(
        find_frequent_pairs(baskets, _MIN_SHARED_BASKETS).toDF("a", "b", "n_both")
    )
    confidence = whole_quotient(
        col("n_both") * _CONFIDENCE_SCALE, col("n_baskets") + _PRIOR_BASKETS
    )
    rules = (
        directed_pairs.withColumnRenamed("node", "product_id")
        .join(baskets.products, "product_id")
        .withColumn("confidence", confidence.cast("int"))
        .filter(col("confidence") >= min_scaled_confidence)
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("confidence", "neighbour"))).alias("rules"))
    )
    self_exclusion = array(
        struct(
            lit(_EXCLUSION_MARKER).alias("confidence"),
            col("product_id").alias("neighbour"),
        )
    )
    all_rules = coalesce(concat(self_exclusion, "rules"), self_exclusion)
    return baskets.products.join(rules, "product_id", "left").select(
        "product_id",
        all_rules["neighbour"].alias("companions"),
        all_rules["confidence"].alias("confidences"),
    )


def _bucket_candidates(
    purchased: DataFrame, product_counts: DataFrame, rules: DataFrame, n_buckets: int
) -> DataFrame:
    """Hash-bucket the rules of purchased products so that all rules for a customer-candidate pair share a `box`.

    A product's rules are shuffled as one row. To limit skew, they are exploded across buckets only for customers who
    bought more than `_PRODUCTS_PER_BLOCK` products.
    """
    skewed_customers = materialize(
        product_counts.filter(col("n_owned") > _PRODUCTS_PER_BLOCK)
    )
    customer_rules = purchased.join(skewed_customers, "customer_id", "left").join(
        rules, "product_id"
    )
    is_skewed = isnotnull("n_owned")
    n_rules = size("companions")
    slice_size = when(is_skewed, 1).otherwise(n_rules)
    exploded = customer_rules.withColumn(
        "start", explode(sequence(lit(1), n_rules, slice_size))
    )
    bucket_hash = xxhash64(
        "customer_id", when(is_skewed, element_at("companions", col("start")))
    )
    slices = (
        F.slice(name, col("start"), slice_size).alias(name)
        for name in ("companions", "confidences")
    )
    return exploded.select(
        pmod(bucket_hash, lit(n_buckets)).alias("box"), "customer_id", *slices
    )


def _make_candidate_scorer(
    scaled_thresholds: dict[float, int], n: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that scores a bucket and keeps the top `n` unpurchased products per customer and threshold.

    A candidate's score is the sum of its rule confidences that meet the threshold. The function is a closure so that
    Spark serializes it by value, and executors do not need this package installed.
    """

    def score_bucket(bucket):
        customers = bucket["customer_id"].combine_chunks().dictionary_encode()
        consequents = bucket["companions"].combine_chunks()
        confidences = bucket["confidences"].combine_chunks().flatten().to_numpy()
        products, rule_product_idx = np.unique(
            consequents.flatten(), return_inverse=True
        )
        rule_customer_idx = np.repeat(
            customers.indices.to_numpy().astype("int64"), consequents.value_lengths()
        )
        candidate_keys, rule_candidate_idx = np.unique(
            rule_customer_idx * len(products) + rule_product_idx, return_inverse=True
        )
        customer_idx, product_idx = np.divmod(candidate_keys, len(products))

        tables = []
        for threshold, scaled_threshold in scaled_thresholds.items():
            meets_threshold = confidences >= scaled_threshold
            is_eligible = np.zeros(len(candidate_keys), bool)
            scores = np.bincount(
                rule_candidate_idx, confidences * meets_threshold
            ).astype("int64")
            is_eligible[rule_candidate_idx[meets_threshold]] = True
            is_eligible[rule_candidate_idx[confidences == _EXCLUSION_MARKER]] = False
            ranked = np.flatnonzero(is_eligible)
            ranked = ranked[
                np.argsort(
                    customer_idx[ranked] * (scores.max() + 1) - scores[ranked],
                    kind="stable",
                )
            ]
            top_n = ranked[
                np.arange(len(ranked))
                - np.searchsorted(customer_idx[ranked], customer_idx[ranked])
                < n
            ]
            columns = [
                customers.dictionary.take(customer_idx[top_n]),
                np.full(len(top_n), threshold),
            ]
            tables.append(
                pa.table(
                    [*columns, products[product_idx[top_n]], scores[top_n]],
                    [*_RANKING_KEYS, "product_id", "score"],
                )
            )
        return pa.concat_tables(tables)

    return score_bucket


def _get_popular_fallbacks(
    purchased: DataFrame,
    product_counts: DataFrame,
    popularity: DataFrame,
    n_products: int,
) -> DataFrame:
    """Return the most popular unpurchased products per customer in `product_counts`, scored below all rule matches.

    For a customer who bought m products, checking the m + n most popular is enough to find n unpurchased ones.
    """
    start = col("start")
    max_position = col("n_owned") + n_products
    unpurchased = (
        product_counts.withColumn(
            "start", explode(sequence(lit(1), max_position, lit(_PRODUCTS_PER_BLOCK)))
        )
        .repartition("customer_id", "start")
        .withColumn(
            "position",
            explode(
                sequence(start, least(start + _PRODUCTS_PER_BLOCK - 1, max_position))
            ),
        )
        .join(popularity, "position")
        .join(purchased, _RECOMMENDATION_KEYS, "left_anti")
        .select(*_RECOMMENDATION_KEYS, (-col("position")).alias("score"))
    )
    return _select_top_recommendations(unpurchased, ["customer_id"], n_products).drop(
        "position"
    )
