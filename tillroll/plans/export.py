"""Export the standard reports as a bundle of CSV files."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.plans.views import REPORTS, Basis, Report
from tillroll.session import run_concurrently
from tillroll.sources.fixed_paths import overwrite_tables
from tillroll.sources.report_csv import read_report, write_report
from tillroll.sources.scratch import scratch_scope
from tillroll.star import Star


def export_reports(
    star: Star, output_folder: str, as_of: date, basis: Basis | None = None
) -> None:
    """Write each report to `<output_folder>/<report>/`, overwriting its previous export. Other files are preserved.

    Pass `basis` to reuse one already computed for `star`.
    """
    spark = star.fact.sparkSession
    with scratch_scope(spark):
        basis = basis or Basis.of(star)
        report_builders = {
            report.export: partial(report.for_export, basis, as_of)
            for report in REPORTS
        }
        overwrite_tables(spark, output_folder, report_builders, write_report, "csv")


def manifest(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each report's row count, header and control total, read from the exported files."""

    def summarize_report(report: Report) -> DataFrame:
        report_df = read_report(spark, f"{output_folder}/{report.export}")
        n_rows, control_total = report.control_figures()
        header = lit(",".join(report_df.columns)).alias("header")
        return report_df.agg(
            lit(report.export).alias("report"), n_rows, header, control_total
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(summarize_report, report) for report in REPORTS]
        ),
    )
