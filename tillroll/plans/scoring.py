"""Persist dated snapshots of customer RFM scores."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.reports import rfm
from tillroll.reports.segments import apply_segments, count_customers_by_segment
from tillroll.session import run_concurrently
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def score_customers(
    change: Transaction, fact: DataFrame, analysis_date: date
) -> dict[str, int]:
    """Compute RFM scores for the customers in `fact` and write them with `store_scores`."""
    return store_scores(change, rfm.scores(fact, analysis_date), analysis_date)


def store_scores(
    change: Transaction, scores: DataFrame, analysis_date: date
) -> dict[str, int]:
    """Overwrite the date's score partition, update `dim_customer` segments, and return customer counts per segment."""
    partition = analysis_date.isoformat()
    change.put_part("rfm_scores", partition, scores)
    scores = change.read("rfm_scores", [partition])
    update_segments = partial(
        change.replace,
        "dim_customer",
        apply_segments(change.read("dim_customer"), scores),
    )
    counts = dict(
        run_concurrently(
            change.warehouse.spark,
            [count_customers_by_segment(scores).collect, update_segments],
        )[0]
    )
    log.info("customers per segment on %s: %s", analysis_date, counts)
    return counts


def backfill_scores(
    warehouse: Warehouse,
    fact: DataFrame,
    dates: Sequence[date],
    redo: bool = False,
    batch_size: int = 12,
) -> list[date]:
    """Backfill point-in-time scores for past dates and return the dates processed.

    Dates with an existing partition are skipped unless `redo` is set, so an interrupted job can resume.
    Each batch scores up to `batch_size` dates in a single scan of the fact table.
    """
    existing_partitions = [] if redo else warehouse.snapshot().parts("rfm_scores")
    pending_dates = sorted(
        {day for day in dates if day.isoformat() not in existing_partitions}
    )
    for start in range(0, len(pending_dates), batch_size):
        batch_dates = pending_dates[start : start + batch_size]
        with scratch_scope(warehouse.spark), warehouse.change() as txn:
            txn.drop_parts("rfm_scores", [day.isoformat() for day in batch_dates])
            txn.put_parts(
                "rfm_scores",
                col("analysis_date"),
                rfm.compute_historical_scores(fact, batch_dates),
            )
    return pending_dates


def get_previous_month_ends(day: date, months: int) -> list[date]:
    """Return the end dates of the `months` months before the month containing `day`, oldest first."""
    month_ends = []
    for _ in range(months):
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.append(day)
    return month_ends[::-1]
