"""Standalone queries for each transformation step from the raw export to the star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import augment, calendar, cleaning, dimensions, sales
from tillroll.operators.rules import categorize_by_rules
from tillroll.operators.sampling import sample_exact
from tillroll.queries.common import AS_OF
from tillroll.schemas import LINE_FIELDS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import (
    read_customers,
    read_fact,
    read_products,
    read_raw_lines,
    read_table,
)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the raw export's column names, leaving values as strings."""
    return cleaning.normalize_columns(read_raw_lines(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates, quantities and prices in the raw export."""
    return cleaning.coerce_types(normalize_columns(spark, data_dir))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw export's customer IDs to a canonical format."""
    return cleaning.normalize_customer_id(normalize_columns(spark, data_dir))


def parse_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every source line into typed columns, setting unparseable values to null."""
    return cleaning.parse_lines(read_raw_lines(spark, data_dir))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed lines that are missing an invoice number, stock code or date."""
    return cleaning.drop_missing_keys(parse_invoice_lines(spark, data_dir))


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed lines with a positive price."""
    return cleaning.filter_positive_price(parse_invoice_lines(spark, data_dir))


def filter_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed lines whose stock code identifies a product."""
    return cleaning.filter_stock_code(parse_invoice_lines(spark, data_dir))


def flag_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each source line is a cancellation."""
    return cleaning.flag_cancelled(
        normalize_columns(spark, data_dir).select("row_id", "invoice_no")
    )


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each source line by keywords in its description."""
    return cleaning.categorize_products(
        read_raw_lines(spark, data_dir).select("row_id", "description")
    )


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid source lines with typed columns, a cancellation flag and a category."""
    return cleaning.clean_lines(read_raw_lines(spark, data_dir))


def recategorize_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each source description using the merchandising team's custom rules."""
    return categorize_by_rules(
        read_raw_lines(spark, data_dir), read_table(spark, data_dir, "category_rules")
    )


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled sales from the fact table with their line amounts."""
    return sales.valid_sales(read_fact(spark, data_dir))


def sample_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 10% of valid sales."""
    return sample_exact(valid_sales(spark, data_dir), "sale_id").drop(
        "is_cancelled", "created_at", "amount"
    )


def redate_sales(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Assign each cleaned line a random date within the last 18 months."""
    return augment.redate(clean_invoice_lines(spark, data_dir), as_of)


def rekey_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned line a synthetic invoice number."""
    return augment.renumber_invoices(clean_invoice_lines(spark, data_dir))


def jitter_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a small random jitter to each cleaned line's price and quantity."""
    return augment.jitter(clean_invoice_lines(spark, data_dir))


def augment_recent_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Augment the cleaned lines with recently dated synthetic copies of 10% of the non-cancelled lines."""
    columns = [*(name for name in LINE_FIELDS if name != "description"), "is_cancelled"]
    lines = materialize(clean_invoice_lines(spark, data_dir).select("row_id", *columns))
    return augment.augment(lines, as_of).select(
        "source_row_id", "is_synthetic", *columns
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering the full calendar years with sales."""
    return calendar.build_calendar_rows(
        calendar.generate_covering_date_range(
            read_fact(spark, data_dir), whole_years=True
        )
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the manual calendar entries with any missing sales dates."""
    manual_entries = calendar.build_calendar_rows(
        read_table(spark, data_dir, "calendar_entries")
    )
    return calendar.extend_calendar(manual_entries, read_fact(spark, data_dir))


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each source invoice's header fields from its first cleaned line."""
    header_columns = ["invoice_date", "customer_id", "country"]
    return dimensions.get_first_row_per_key(
        clean_invoice_lines(spark, data_dir), ["invoice_no"], header_columns
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys 1 to n to the source invoices in order of first appearance."""
    invoices = (
        clean_invoice_lines(spark, data_dir)
        .groupBy("invoice_no")
        .agg(F.min("row_id").alias("row_id"))
    )
    return dimensions.with_surrogate_key(invoices, "invoice_key")


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median price of each source product."""
    return dimensions.compute_median_prices(clean_invoice_lines(spark, data_dir))


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source customer's first order date, including cancellations."""
    return dimensions.extract_customers(clean_invoice_lines(spark, data_dir)).select(
        "customer_code", "first_order_date"
    )


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: sequential surrogate keys, first description and category, and median price."""
    return dimensions.build_products(clean_invoice_lines(spark, data_dir))


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: sequential surrogate keys, first country and first order date."""
    customers = dimensions.build_customers(clean_invoice_lines(spark, data_dir))
    return customers.select(
        "customer_key",
        "customer_code",
        "country",
        "segment",
        "first_order_date",
        "is_active",
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from source lines using existing dimension keys, dropping unmatched products."""
    lines = clean_invoice_lines(spark, data_dir)
    fact = dimensions.build_fact(
        lines, read_products(spark, data_dir), read_customers(spark, data_dir)
    )
    key_columns = [
        "sale_id",
        "invoice_no",
        "date_id",
        "product_id",
        "customer_id",
        "customer_key",
    ]
    return fact.select(
        *key_columns, "quantity", "unit_price", "is_cancelled", "country"
    )
