"""CSV reports for spreadsheet and dashboard tools: header row, UTF-8 with BOM, and nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession

BYTE_ORDER_MARK = "\ufeff"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new folder. Reading the files in name order preserves row order."""
    first_col = report.columns[0]
    report.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col).write.options(
        **_DIALECT
    ).csv(folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV report as string columns, taking column names from the header."""
    report = spark.read.options(**_DIALECT, multiLine=True, lineSep="\n").csv(folder)
    return report.toDF(*(name.removeprefix(BYTE_ORDER_MARK) for name in report.columns))
