"""Full load: read an export, clean it, replace the star schema and score the customers."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillroll.operators.augment import (
    AugmentationConfig,
    generate_synthetic_lines,
    ensure_row_id_capacity,
)
from tillroll.operators.cleaning import (
    clean_lines,
    parse_lines,
    rejected_lines,
    rejection_reason,
)
from tillroll.operators.dimensions import with_date_id
from tillroll.plans.lasting import star_change
from tillroll.plans.reload import StarReload
from tillroll.plans.scoring import store_scores
from tillroll.reports import rfm
from tillroll.session import run_concurrently
from tillroll.sources.invoice_csv import read_lines, parse_records, filter_well_formed
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED_RECORDS = "malformed_records"
REJECTED_LINES = "rejected_lines"

_RECORD_COLUMNS = ["file_name", "file_id", "record_no", "line"]


@dataclass(frozen=True)
class LoadReport:
    """Row counts per load stage and stored table, and customer counts per segment."""

    row_counts: dict[str, int]
    segments: dict[str, int]


def ingest_files(
    warehouse: Warehouse, folder: str, with_row_id: bool = False
) -> DataFrame:
    """Read a folder of invoice CSV files as strings, quarantining over-long records in `malformed_records`."""
    records = _read_records(warehouse, folder, with_row_id)
    _quarantine_malformed(warehouse, records)
    return filter_well_formed(records)


def _read_records(warehouse: Warehouse, folder: str, with_row_id: bool) -> DataFrame:
    lines = read_lines(warehouse.spark, folder)
    if lines.isEmpty():
        raise FileNotFoundError(f"no invoice CSV file with any content in {folder}")
    return parse_records(lines, with_row_id)


def _quarantine_malformed(warehouse: Warehouse, records: DataFrame) -> None:
    with warehouse.change() as txn:
        txn.replace(
            MALFORMED_RECORDS, records.filter("is_malformed").select(*_RECORD_COLUMNS)
        )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that are malformed or rejected by cleaning, with their raw text and the `reason`."""
    reason = when(col("is_malformed"), "malformed").otherwise(rejection_reason())
    return (
        parse_lines(records)
        .select(*_RECORD_COLUMNS, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def quarantine_rejects(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite `rejected_lines` with the lines of `raw` that cleaning rejects, and return that table."""
    with warehouse.change() as txn:
        txn.replace(REJECTED_LINES, rejected_lines(raw))
    return txn.read(REJECTED_LINES)


def load_files(
    warehouse: Warehouse,
    folder: str,
    analysis_date: date,
    augmentation: AugmentationConfig | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Run `load_lines` on a folder of invoice CSV files."""
    with scratch_scope(warehouse.spark):
        records = _read_records(warehouse, folder, with_row_id=True)
        run_load = partial(
            load_lines,
            warehouse,
            filter_well_formed(records),
            analysis_date,
            augmentation,
            load_id,
        )
        return run_concurrently(
            warehouse.spark,
            [run_load, partial(_quarantine_malformed, warehouse, records)],
        )[0]


def load_lines(
    warehouse: Warehouse,
    raw: DataFrame,
    analysis_date: date,
    augmentation: AugmentationConfig | None = None,
    load_id: str | None = None,
) -> LoadReport:
    """Rebuild the star schema from raw lines, score its customers, and publish both atomically.

    `raw` must have a unique `row_id` in export order. If `augmentation` is set, synthetic recent sales are added first.
    Pass the `load_id` of an interrupted load to resume from its staged tables.
    """
    reload = StarReload(warehouse, load_id)
    log.info("load id: %s", reload.load_id)
    lines = clean_df = reload.stage_input("clean", clean_lines(raw))
    if augmentation:
        lines = ensure_row_id_capacity(clean_df)
        lines = lines.unionByName(
            reload.stage_input(
                "synthetic",
                generate_synthetic_lines(lines, analysis_date, augmentation),
            )
        )

    def stage_star() -> None:
        reload.stage_dimensions(lines)
        reload.stage_fact(lines)

    def compute_scores() -> DataFrame:
        return materialize(rfm.scores(with_date_id(lines), analysis_date))

    with scratch_scope(warehouse.spark):
        # Scores need no dimension keys, so compute them from the lines while the star schema is being built.
        _, scores = run_concurrently(warehouse.spark, [stage_star, compute_scores])
        with star_change(warehouse) as txn:
            (segment_counts,) = reload.publish(
                txn, partial(store_scores, txn, scores, analysis_date)
            )

    tables = txn.star().tables() | {
        "rfm_scores": txn.read("rfm_scores", [analysis_date.isoformat()])
    }
    row_counts = _count_rows(raw, clean_df, lines, tables)
    log.info("rows per stage and table: %s", row_counts)
    return LoadReport(row_counts, segment_counts)


def _count_rows(
    raw: DataFrame,
    clean_df: DataFrame,
    loaded_df: DataFrame,
    tables: dict[str, DataFrame],
) -> dict[str, int]:
    dfs = [raw, clean_df, loaded_df, *tables.values()]
    n_read, n_clean, n_loaded, *table_counts = run_concurrently(
        raw.sparkSession, [df.count for df in dfs]
    )
    return {
        "read": n_read,
        "rejected": n_read - n_clean,
        "clean": n_clean,
        "synthetic": n_loaded - n_clean,
        "augmented": n_loaded,
        **dict(zip(tables, table_counts)),
    }
