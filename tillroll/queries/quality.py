"""Data quality checks on the source data and the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.calendar import generate_date_range
from tillroll.reports import products, quality
from tillroll.sources.deliveries import deliver_files
from tillroll.sources.invoice_csv import read_lines, parse_records
from tillroll.sources.scratch import scratch_path
from tillroll.sources.tables import read_fact, read_raw_lines, read_star, read_table


def check_star_constraints(
    spark: SparkSession, data_dir: str, scores: DataFrame | None = None
) -> DataFrame:
    """Count key, not-null, foreign key and string length violations in the star schema and, if given, `scores`."""
    return quality.count_constraint_violations(
        read_star(spark, data_dir), generate_date_range(spark), scores
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, rejected and clean records in each delivered file."""
    files = read_table(spark, data_dir, "invoice_files")
    records = parse_records(
        read_lines(spark, deliver_files(files, scratch_path(spark, "inbox")))
    )
    return quality.audit_files(records, files.select("file_id", "file_name"))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate lines that remain after cleaning and the amount they add."""
    return quality.find_duplicate_lines(read_fact(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw export."""
    return quality.profile_columns(read_raw_lines(spark, data_dir))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced above five times or below one fifth of their product's median price."""
    return products.find_price_outliers(read_fact(spark, data_dir))
