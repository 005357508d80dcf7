"""Categorize descriptions using a table of prioritized keyword rules."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    isnull,
    lit,
    sequence,
    struct,
    substring,
    transform,
    upper,
)

from tillroll.functions.categories import fallback_category, first_keyword_match

# Maximum number of rules to inline in a single expression. Larger rule sets are matched with a join.
MAX_INLINE_RULES = 100

_KEYWORD_PREFIX_LENGTH = 4


def categorize_by_rules(
    lines: DataFrame, rules_df: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return each distinct description with its `n_lines` and the `rule_id` and `category` of the first matching rule.

    Keywords match as case-insensitive literal substrings. Rules are ordered by ascending priority, nulls last, and
    then by `rule_id`. Rules without a keyword or a category are ignored.
    """
    valid_rules_df = rules_df.filter(
        (F.length("keyword") > 0) & col("category").isNotNull()
    ).select(
        upper("keyword").alias("keyword"),
        struct(
            isnull("priority").alias("unranked"), "priority", "rule_id", "category"
        ).alias("rule"),
    )
    descriptions_df = lines.groupBy("description").agg(
        count("*").alias("n_lines"), upper("description").alias("text")
    )
    top_rules = valid_rules_df.orderBy("rule").take(max_inline_rules + 1)
    if 0 < len(top_rules) <= max_inline_rules:
        matched_df = _match_inline(descriptions_df, top_rules)
    else:
        matched_df = _match_by_join(descriptions_df, valid_rules_df)
    category = coalesce("rule.category", fallback_category(col("description")))
    return matched_df.select(
        "description", "n_lines", "rule.rule_id", category.alias("category")
    )


def _match_inline(descriptions_df: DataFrame, rules: list[Row]) -> DataFrame:
    keyword_rules = [
        (
            keyword,
            struct(
                lit(rule.rule_id).cast("long").alias("rule_id"),
                lit(rule.category).alias("category"),
            ),
        )
        for keyword, rule in rules
    ]
    return descriptions_df.withColumn(
        "rule", first_keyword_match(col("text"), keyword_rules)
    )


def _match_by_join(descriptions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join description n-grams to keyword prefixes, so each description is tested only against candidate rules."""

    def build_ngrams(length: int):
        return transform(
            sequence(lit(1), F.length("text")),
            lambda start: substring("text", start, length),
        )

    ngrams = array_distinct(
        concat(
            *(build_ngrams(length) for length in range(1, _KEYWORD_PREFIX_LENGTH + 1))
        )
    )
    join_condition = (
        col("anchor") == substring("keyword", 1, _KEYWORD_PREFIX_LENGTH)
    ) & col("text").contains(col("keyword"))
    return (
        descriptions_df.withColumn("anchor", explode_outer(ngrams))
        .join(rules_df, join_condition, "left")
        .groupBy("description", "n_lines")
        .agg(F.min("rule").alias("rule"))
    )
