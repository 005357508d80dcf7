"""Parse and validate invoice lines from raw exports. Every step is a projection or a filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, upper, when

from tillroll.functions.categories import (
    KEYWORD_RULES,
    fallback_category,
    first_keyword_match,
)
from tillroll.functions.parsing import (
    parse_customer_id,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from tillroll.operators.columns import with_columns_no_pushdown
from tillroll.schemas import INT, LINE_FIELDS, PRICE

# Product codes start with three uppercase letters or digits; manual entries and vouchers do not.
PRODUCT_CODE_PATTERN = r"\A[A-Z0-9]{3}"
CANCELLATION_PREFIX = "C"

# Exported column names may or may not include underscores.
FIELD_ALIASES = {
    alias: field for field in LINE_FIELDS for alias in (field, field.replace("_", ""))
}


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Normalize headers such as `InvoiceNo` or ` Invoice No ` to `invoice_no`. Unknown columns are kept."""
    names = (name.strip().lower().replace(" ", "_") for name in raw.columns)
    return raw.toDF(*(FIELD_ALIASES.get(name, name) for name in names))


def coerce_types(lines: DataFrame) -> DataFrame:
    """Parse the date, quantity and price. Unparseable values become null."""
    parsed_columns = {
        "invoice_date": parse_timestamp(col("invoice_date")),
        "unit_price": parse_decimal(col("unit_price"), PRICE),
    }
    return with_columns_no_pushdown(lines, parsed_columns).withColumn(
        "quantity", parse_integer(col("quantity"), INT)
    )


def normalize_customer_id(lines: DataFrame) -> DataFrame:
    """Convert `customer_id` to its canonical form, or null for guests."""
    return lines.withColumn("customer_id", parse_customer_id(col("customer_id")))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Normalize the column names and types of raw lines without dropping any rows."""
    return (
        raw.transform(normalize_columns)
        .transform(coerce_types)
        .transform(normalize_customer_id)
    )


def _build_validation_rules(pattern: str = PRODUCT_CODE_PATTERN) -> dict[str, Column]:
    """Return the predicates a parsed line must satisfy, keyed by rejection reason."""
    return {
        "missing_invoice": col("invoice_no").isNotNull(),
        "missing_stock_code": col("stock_code").isNotNull(),
        "bad_date": col("invoice_date").isNotNull(),
        "bad_price": coalesce(col("unit_price") > 0, lit(False)),
        "bad_stock_code": col("stock_code").rlike(pattern),
    }


def rejection_reason() -> Column:
    """Return the name of the first validation rule a parsed line fails, or null if it is valid."""
    return coalesce(
        *(
            when(~is_valid, reason)
            for reason, is_valid in _build_validation_rules().items()
        )
    )


def drop_missing_keys(lines: DataFrame) -> DataFrame:
    """Drop lines without an invoice number, a stock code or a date."""
    rules = _build_validation_rules()
    return lines.filter(
        rules["missing_invoice"] & rules["missing_stock_code"] & rules["bad_date"]
    )


def filter_positive_price(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null, positive price."""
    return lines.filter(_build_validation_rules()["bad_price"])


def filter_stock_code(
    lines: DataFrame, pattern: str = PRODUCT_CODE_PATTERN
) -> DataFrame:
    """Keep lines whose stock code matches the product code pattern."""
    return lines.filter(_build_validation_rules(pattern)["bad_stock_code"])


def keep_valid(lines: DataFrame) -> DataFrame:
    """Keep parsed lines that have no `rejection_reason`."""
    return (
        lines.transform(drop_missing_keys)
        .transform(filter_positive_price)
        .transform(filter_stock_code)
    )


def flag_cancelled(lines: DataFrame) -> DataFrame:
    """Add `is_cancelled`, which is never null."""
    is_cancelled = col("invoice_no").startswith(CANCELLATION_PREFIX)
    return lines.withColumn("is_cancelled", coalesce(is_cancelled, lit(False)))


def categorize_products(
    lines: DataFrame, rules: Sequence[tuple[str, str]] = KEYWORD_RULES
) -> DataFrame:
    """Add `category` from the first (keyword, category) rule that matches the description, ignoring case."""
    category = coalesce(
        first_keyword_match(col("_upper"), rules), fallback_category(col("description"))
    )
    return (
        lines.withColumn("_upper", upper("description"))
        .withColumn("category", category)
        .drop("_upper")
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Parse, validate, flag and categorize lines. Duplicates, guest lines and unusual quantities are kept."""
    return (
        parse_lines(raw)
        .transform(keep_valid)
        .transform(flag_cancelled)
        .transform(categorize_products)
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the rows that `clean_lines` drops, with their raw values and a rejection `reason`."""
    parsed = parse_lines(raw.withColumn("_original", struct("*")))
    return parsed.select("_original.*", rejection_reason().alias("reason")).filter(
        col("reason").isNotNull()
    )
