"""Reject documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    zeroifnull,
)

from tillroll.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_models,
    squared_distance,
)
from tillroll.llm.text_statistics import text_statistics
from tillroll.sources.scratch import materialize, stored_result

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each feature pairs a transform that makes a statistic approximately normal with a floor on its spread, below which
# differences say nothing about quality.
FEATURES = (
    ("ln(word_chars / n_words)", 0.05),
    ("asin(sqrt(n_symbols / word_chars))", 0.04),
    ("asin(sqrt(n_capitals / word_chars))", 0.05),
    ("asin(sqrt(n_repeat_words / n_words))", 0.15),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.25),
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@stored_result
def judge_quality(
    docs: DataFrame, tail: float = 1e-6, support: float = 0.75, min_cohort: int = 50
) -> DataFrame:
    """Run quality checks on each row of `docs`. Requires `doc_id`, `text`, `lang` and `source`. Uses no Python UDFs.

    Returns `doc_id`, five of the `text_statistics` columns, and:

    - `base_failed`: the text has fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` of them are in repeats
    - `kept`: it passes the base rules, and its distance has a tail probability above `tail`, assuming normal data
    - `distance`: its Mahalanobis distance under a robust fit to all texts in its cohort that pass the base rules

    Cohorts are grouped by language and source. A cohort with fewer than `min_cohort` passing texts falls back to the
    language, then to the whole corpus. If the corpus is also too small, `distance` is null and only base rules apply.

    Null text is treated as empty and therefore fails. A null language or source is grouped like any other value. Ids
    are passed through, so rows with a null or duplicate id are checked individually. Other columns are ignored.
    """
    failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    stats = materialize(text_statistics(docs, "doc_id", "lang", "source")).withColumn(
        "base_failed", failed
    )
    feature_vector = array(*(expr(transform) for transform, _ in FEATURES))
    valid_docs = stats.filter(~failed).withColumns(
        {"point": feature_vector, "own": _cohort_key("lang", "source")}
    )

    cohorts = materialize(_find_eligible_cohorts(valid_docs, min_cohort))
    scoring_cohorts = cohorts.groupBy("own").agg(
        min_by("cohort", "breadth").alias("cohort")
    )
    training_cohorts = materialize(
        cohorts.join(scoring_cohorts, "cohort", "semi").select("own", "cohort")
    )
    points = materialize(
        valid_docs.join(training_cohorts, "own").select("cohort", "point")
    )
    models = fit_robust_models(points, [floor for _, floor in FEATURES], support)

    with_models = valid_docs.join(
        materialize(scoring_cohorts.join(models, "cohort")), "own", "left"
    )
    scored = with_models.select(
        *stats.columns, sqrt(squared_distance(len(FEATURES))).alias("distance")
    )
    max_distance = chi_square_quantile(1 - tail, len(FEATURES)) ** 0.5
    is_accepted = ~failed & (zeroifnull("distance") <= max_distance)
    all_docs = scored.unionByName(stats.filter(failed), allowMissingColumns=True)
    return all_docs.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", is_accepted.alias("kept"), "distance"
    )


def _cohort_key(*columns: str) -> Column:
    return (
        to_json(array(*(col(name).cast("string") for name in columns)))
        if columns
        else lit("[]")
    )


def _find_eligible_cohorts(valid_docs: DataFrame, min_cohort: int) -> DataFrame:
    """Map each language and source (`own`) to every large enough `cohort` containing it, with its level (`breadth`)."""
    levels = posexplode(array("own", _cohort_key("lang"), _cohort_key())).alias(
        "breadth", "cohort"
    )
    group_counts = materialize(
        valid_docs.groupBy("own", "lang").count().select("own", "count", levels)
    )
    eligible = (
        group_counts.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_cohort)
    )
    return group_counts.join(eligible, "cohort", "semi")
