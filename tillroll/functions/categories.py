"""Keyword-based categorization of product descriptions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# The retailer's (keyword, category) rules, highest priority first.
KEYWORD_RULES = (
    ("GLASS", "Home & Decoration"),
    ("WOODEN", "Home & Decoration"),
    ("METAL", "Home & Decoration"),
    ("CERAMIC", "Home & Decoration"),
    ("SET", "Sets & Bundles"),
    ("BAG", "Bags & Accessories"),
    ("BOX", "Storage"),
    ("CARD", "Stationery"),
    ("CANDLE", "Home & Decoration"),
    ("CHRISTMAS", "Seasonal"),
    ("HEART", "Gifts"),
    ("VINTAGE", "Collectibles"),
)
NO_DESCRIPTION_CATEGORY = "Uncategorized"
NO_MATCH_CATEGORY = "Other"


def first_keyword_match(
    upper_text: Column, rules: Sequence[tuple[str, object]]
) -> Column:
    """Return the value of the first rule whose keyword occurs in the uppercased text, or null if none matches.

    Precedence follows rule order, not the keyword's position in the text.
    """
    matches = [
        when(upper_text.contains(keyword.upper()), value) for keyword, value in rules
    ]
    return coalesce(*matches, lit(None))


def fallback_category(description: Column) -> Column:
    """Return the default category for a null or unmatched description."""
    return when(description.isNull(), NO_DESCRIPTION_CATEGORY).otherwise(
        NO_MATCH_CATEGORY
    )
