"""Classify products into categories from their descriptions, training on products labelled by staff.

The model is a table of counts per word and category, and products are scored by joining their words to it. The
vocabulary size is therefore unbounded, and the model is never collected to a single machine.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    log,
    min_by,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.sources.scratch import materialize, stored_result

# Logarithms are stored as fixed-point integers so that their sums do not depend on row order.
_LOG_SCALE = 1_000_000


@stored_result
def classify_products(products: DataFrame, trained_before: datetime) -> DataFrame:
    """Return each product's naive Bayes `predicted_category` and its `split`.

    Candidate categories are those whose training data contains at least one word of the description. If there are
    none, the prediction falls back to the most frequent category.

    Labelled products created before `trained_before` are `train`. The other labelled products are `test`, and measure
    how well the model generalizes to new products. The rest are `unlabelled`.
    """
    is_before_cutoff = col("created_at") < timestamp_ntz_literal(trained_before)
    split = (
        when(isnull("category"), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    words = array_distinct(
        regexp_extract_all(upper("description"), lit(r"([\p{L}\p{N}]+)"))
    )
    word = explode(words).alias("word")

    train = products.filter(split == "train")
    word_counts = materialize(
        train.select("category", word).groupBy("word", "category").count()
    )
    count_exprs = F.count("*").alias("n_products"), F.sum(array_size(words)).alias(
        "n_words"
    )
    category_counts = materialize(train.groupBy("category").agg(*count_exprs))
    vocabulary = materialize(word_counts.select("word").distinct())

    known_words = materialize(
        products.select("product_id", word).join(vocabulary, "word", "semi")
    )
    grouped_matches = known_words.join(word_counts, "word").groupBy(
        "product_id", "category"
    )
    candidates = (
        grouped_matches.agg(F.sum(_fixed_point_log(col("count") + 1)).alias("evidence"))
        .join(
            known_words.groupBy("product_id").agg(F.count("*").alias("n_known")),
            "product_id",
        )
        .join(category_counts, "category")
    )
    log_denominator = _fixed_point_log(col("n_words") + vocabulary.count())
    score = (
        _fixed_point_log(col("n_products"))
        + col("evidence")
        - col("n_known") * log_denominator
    )
    predictions = candidates.groupBy("product_id").agg(
        _argmax_category(score).alias("likeliest")
    )
    predicted = coalesce(
        "likeliest", category_counts.agg(_argmax_category(col("n_products"))).scalar()
    )
    classified = products.join(predictions, "product_id", "left")
    return classified.select(
        "product_id",
        split.alias("split"),
        "category",
        predicted.alias("predicted_category"),
    )


def _fixed_point_log(count: Column) -> Column:
    return floor(log(count) * _LOG_SCALE)


def _argmax_category(score: Column) -> Column:
    return min_by("category", struct(-score, "category"))
