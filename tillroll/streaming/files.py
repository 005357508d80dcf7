"""Streaming ingestion of invoice CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillroll.functions.money import line_total
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.load import find_invalid_records
from tillroll.sources.invoice_csv import stream_lines, parse_records, filter_well_formed
from tillroll.streaming.job import FILE_SOURCE_OPTIONS, StreamJob, make_append_sink

FILE_LINES = "file_lines"
FILE_QUARANTINE = "file_quarantine"


def load_landing_files(spark: SparkSession, folder: str, **options: str) -> StreamJob:
    """Build a job that appends each new file's cleaned lines to `file_lines` and invalid records to `file_quarantine`.

    `options` are passed to Spark's file source.
    """

    def route_records(lines_df: DataFrame) -> dict[str, DataFrame]:
        records_df = parse_records(lines_df)
        return {
            FILE_LINES: clean_lines(filter_well_formed(records_df)),
            FILE_QUARANTINE: find_invalid_records(records_df),
        }

    return StreamJob(
        FILE_LINES,
        stream_lines(spark, folder, FILE_SOURCE_OPTIONS | options),
        make_append_sink(route_records, cache=False),
    )


def summarize_daily_ingestion(file_lines_df: DataFrame) -> DataFrame:
    """Aggregate line count, cancelled line count, distinct source file count and revenue by invoice date."""
    return file_lines_df.groupBy(col("invoice_date").cast("date").alias("date_id")).agg(
        count("*").alias("n_lines"),
        count_if("is_cancelled").alias("n_cancelled"),
        count_distinct("file_name").alias("n_files"),
        line_total(where=~col("is_cancelled")).alias("revenue"),
    )
