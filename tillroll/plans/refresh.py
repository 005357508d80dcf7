"""Scheduled refresh job: ingest new files, score customers, export reports and log the run."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tillroll.functions.segments import CHAMPIONS
from tillroll.plans.export import export_reports
from tillroll.plans.incremental import DUPLICATE, FILE_LEDGER, LOADED, append_new_files
from tillroll.plans.lasting import reported_star, star_change
from tillroll.plans.scoring import score_customers
from tillroll.plans.setup import set_up
from tillroll.plans.views import Basis
from tillroll.schemas import AMOUNT
from tillroll.session import run_concurrently
from tillroll.sources.report_csv import read_report
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.warehouse import Snapshot, Warehouse
from tillroll.star import LIVE_SALES

RUN_LOG = "refresh_runs"


def run_refresh(
    warehouse: Warehouse, input_folder: str, export_folder: str, run_date: date
) -> DataFrame:
    """Run the refresh for `run_date` and return its row from `refresh_runs`.

    New files in `input_folder` are loaded into the star schema, all customers are scored as of that date, and the
    exported reports are overwritten. Every step either skips completed work or overwrites its own output, so an
    interrupted run can be restarted. Repeating a completed run with no new files is a no-op.
    """
    if "fact_sales" not in warehouse.snapshot():
        set_up(warehouse)
    append_new_files(warehouse, input_folder, to_star=True, run_date=run_date)
    if _is_run_complete(warehouse.snapshot(), run_date):
        return warehouse.read(RUN_LOG, [run_date.isoformat()])
    with scratch_scope(warehouse.spark), star_change(warehouse) as txn:
        star = reported_star(txn)
        basis = Basis.for_export(star)
        # Reuse the reports' order totals for scoring, unless they include streamed sales, which are not scored.
        run_scoring = partial(
            score_customers,
            txn,
            txn.star().fact if LIVE_SALES in txn else basis.orders,
            run_date,
        )
        # No report shows the stored segments, so the export can run concurrently with scoring.
        run_concurrently(
            warehouse.spark,
            [
                run_scoring,
                partial(export_reports, star, export_folder, run_date, basis),
            ],
        )
    with warehouse.change() as txn:
        txn.put_part(
            RUN_LOG,
            run_date.isoformat(),
            _compute_run_metrics(txn, export_folder, run_date),
        )
    return txn.read(RUN_LOG, [run_date.isoformat()])


def _is_run_complete(snapshot: Snapshot, run_date: date) -> bool:
    """Return whether the run log has an entry for `run_date` whose file count matches the ledger."""
    if run_date.isoformat() not in snapshot.parts(RUN_LOG):
        return False
    log_entry = snapshot.read(RUN_LOG, [run_date.isoformat()]).first()
    return (
        log_entry.files_loaded + log_entry.files_skipped
        == _get_run_files(snapshot, run_date).count()
    )


def _get_run_files(snapshot: Snapshot, run_date: date) -> DataFrame:
    return snapshot.read(FILE_LEDGER).filter(col("run_date") == run_date)


def _compute_run_metrics(
    snapshot: Snapshot, export_folder: str, run_date: date
) -> DataFrame:
    """Return the run's ingestion counts from the ledger, with the resulting warehouse counts and exported revenue."""

    def count_rows(df: DataFrame) -> Column:
        return df.groupBy().count().scalar()

    star, status = snapshot.star(), col("status")
    summary_df = read_report(snapshot.warehouse.spark, f"{export_folder}/kpis_summary")
    ingestion_metrics_df = _get_run_files(snapshot, run_date).agg(
        lit(run_date).alias("run_date"),
        count_if(status == LOADED).alias("files_loaded"),
        count_if(status == DUPLICATE).alias("files_skipped"),
        zeroifnull(F.sum("n_lines")).alias("lines_appended"),
    )
    return ingestion_metrics_df.withColumns(
        {
            "n_sales": count_rows(star.fact),
            "n_products": count_rows(star.products),
            "n_customers": count_rows(star.customers),
            "n_scored": count_rows(snapshot.read("rfm_scores", [run_date.isoformat()])),
            "n_champions": count_rows(
                star.customers.filter(col("segment") == CHAMPIONS)
            ),
            "total_revenue": summary_df.select(
                col("total_revenue").cast(AMOUNT)
            ).scalar(),
        }
    )
