"""Idempotent jobs that incrementally update a warehouse with data added since their last run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from tillroll import schemas
from tillroll.functions.money import line_total
from tillroll.operators import merge
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.conform import conform, load_time
from tillroll.operators.dimensions import build_fact, with_customer_key
from tillroll.operators.orders import to_additive_sales
from tillroll.plans.lasting import star_change
from tillroll.plans.load import find_invalid_records
from tillroll.plans.setup import DAILY_REVENUE, add_calendar_days
from tillroll.reports.revenue import daily_aggregates
from tillroll.session import run_concurrently
from tillroll.sources.invoice_csv import (
    file_sort_keys,
    list_files,
    read_lines,
    parse_records,
    filter_well_formed,
    with_digests,
)
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.warehouse import Transaction, Warehouse
from tillroll.star import STAR_TABLES

INVOICE_LINES = "invoice_lines"
FILE_LEDGER = "file_ledger"
RECORD_QUARANTINE = "record_quarantine"
LOADED, DUPLICATE = "loaded", "duplicate"

_PENDING_STAR_FILES = "files_due_for_star"


def append_new_files(
    warehouse: Warehouse,
    folder: str,
    to_star: bool = False,
    files_per_batch: int = 10_000,
    run_date: date | None = None,
) -> int:
    """Ingest the files that are not yet in the ledger, and return the number of those files.

    Clean lines are appended to `invoice_lines` and invalid records to `record_quarantine`. The ledger identifies files
    by their path relative to `folder` and records the `run_date`, which defaults to today. A file that is byte-identical
    to an earlier one is marked as its duplicate and adds no lines. Each batch commits its lines and ledger entries
    atomically, so an interruption neither loses nor duplicates data. With `to_star`, the lines of all batches are then
    merged into the star schema as a single export.
    """
    source_files = list_files(warehouse.spark, folder)
    n_processed = 0
    while True:
        with scratch_scope(warehouse.spark), warehouse.change() as txn:
            txn.create_if_absent(FILE_LEDGER, schemas.FILE_LEDGER)
            new_files = source_files.join(
                txn.read(FILE_LEDGER), "file_name", "left_anti"
            )
            batch_files = materialize(
                new_files.orderBy(*file_sort_keys()).limit(files_per_batch)
            )
            if paths := _collect_file_paths(batch_files):
                batch_id = f"files-{txn.version}"
                _append_batch(
                    txn,
                    batch_id,
                    folder,
                    with_digests(batch_files, folder, paths),
                    run_date or date.today(),
                )
                if to_star:
                    txn.put_part(_PENDING_STAR_FILES, batch_id, batch_files)
        n_processed += len(paths)
        if len(paths) < files_per_batch:
            break
    if to_star:
        _merge_into_star(warehouse)
    return n_processed


def _collect_file_paths(files: DataFrame) -> list[str]:
    return [row.file_path for row in files.select("file_path").collect()]


def _append_batch(
    txn: Transaction, batch_id: str, folder: str, files: DataFrame, run_date: date
) -> None:
    files = _with_duplicate_of(materialize(files), txn.read(FILE_LEDGER))
    is_original = isnull("duplicate_of")
    records = parse_records(
        read_lines(
            txn.warehouse.spark, folder, _collect_file_paths(files.filter(is_original))
        ),
        with_row_id=True,
    )
    if pending_batches := txn.parts(_PENDING_STAR_FILES):
        max_row_id = (
            txn.read(INVOICE_LINES, pending_batches)
            .agg(zeroifnull(F.max("row_id")))
            .first()[0]
        )
        records = records.withColumn("row_id", col("row_id") + max_row_id)
    tables = {
        INVOICE_LINES: clean_lines(filter_well_formed(records)),
        RECORD_QUARANTINE: find_invalid_records(records),
    }
    run_concurrently(
        files.sparkSession,
        [partial(txn.put_part, table, batch_id, df) for table, df in tables.items()],
    )

    by_file = txn.read(INVOICE_LINES, [batch_id]).groupBy("file_name")
    file_totals_df = by_file.agg(
        count("*").alias("n_lines"), line_total().alias("net_amount")
    )
    audit_columns = {
        "status": when(is_original, LOADED).otherwise(DUPLICATE),
        "run_date": lit(run_date),
    }
    ledger_entries = (
        files.join(file_totals_df, "file_name", "left")
        .withColumns(audit_columns)
        .fillna(0, ["n_lines"])
    )
    txn.put_part(
        FILE_LEDGER, batch_id, ledger_entries.select(*schemas.FILE_LEDGER.names)
    )


def _with_duplicate_of(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `duplicate_of`: the name of the earliest file with the same digest, or null if the file is the original."""
    loaded_df = ledger.filter(isnull("duplicate_of")).select(
        "file_name", "digest", lit(False).alias("is_new")
    )
    originals_df = (
        loaded_df.union(files.select("file_name", "digest", lit(True)))
        .groupBy("digest")
        .agg(min_by("file_name", struct("is_new", *file_sort_keys())).alias("original"))
    )
    duplicate_of = nullif(col("original"), col("file_name")).alias("duplicate_of")
    return materialize(
        files.join(originals_df, "digest").select(*files.columns, duplicate_of)
    )


def _merge_into_star(warehouse: Warehouse) -> None:
    with scratch_scope(warehouse.spark), star_change(warehouse) as txn:
        if pending_batches := txn.parts(_PENDING_STAR_FILES):
            append_sales(
                txn, txn.read(INVOICE_LINES, pending_batches), f"files-{txn.version}"
            )
            txn.drop(_PENDING_STAR_FILES)


def append_fact(warehouse: Warehouse, sales: DataFrame, batch_id: str) -> None:
    """Append sales that already have ids and product keys to the fact table, as part `batch_id`."""
    with star_change(warehouse) as txn:
        keyed_df = with_customer_key(sales, txn.read("dim_customer"))
        txn.put_part(
            "fact_sales", batch_id, conform(keyed_df, "fact_sales", load_time())
        )
        add_calendar_days(txn, txn.read("fact_sales", [batch_id]))


def append_sales(txn: Transaction, lines: DataFrame, batch_id: str) -> None:
    """Incrementally load clean lines into the star schema: upsert both dimensions, then append to the fact table.

    The sales are written as part `batch_id`, with ids above the current maximum. This is a no-op if that part exists.
    `lines` is read several times, so materialize it first.
    """
    for table in STAR_TABLES:
        txn.create_if_absent(table, schemas.WAREHOUSE_TABLES[table])
    if batch_id in txn.parts("fact_sales"):
        return
    star, loaded_at = txn.star(), load_time()
    merge_fns = {
        "dim_product": partial(merge.merge_products, star.products, lines, loaded_at),
        "dim_customer": partial(
            merge.merge_customers, star.customers, lines, star.fact, loaded_at
        ),
    }

    def upsert_dimension(table: str) -> None:
        txn.replace(table, conform(merge_fns[table](), table, loaded_at))

    run_concurrently(
        lines.sparkSession, [partial(upsert_dimension, table) for table in merge_fns]
    )
    id_offset = (
        star.fact.agg(zeroifnull(F.max("sale_id"))).scalar()
        - lines.agg(F.min("row_id")).scalar()
        + 1
    )
    sales = build_fact(lines, txn.read("dim_product"), txn.read("dim_customer"))
    sales = conform(
        sales.withColumn("sale_id", col("sale_id") + id_offset), "fact_sales", loaded_at
    )
    txn.put_part("fact_sales", batch_id, sales)
    add_calendar_days(txn, txn.read("fact_sales", [batch_id]))


def refresh_daily_revenue(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Recompute daily revenue only for the days with sales loaded since the last refresh.

    Returns the refreshed table with each day's `action` and `previous_ca_day`. A day is stale if its valid line count
    differs from the stored count, regardless of load timestamps; this check reads only the date and cancellation flag.
    Stale days are recomputed from all their lines, because distinct counts are not additive.
    """
    sales = to_additive_sales(fact)
    with warehouse.change() as txn:
        is_first_run = DAILY_REVENUE not in txn
        existing_df = (
            _aggregate_daily_metrics(sales.limit(0))
            if is_first_run
            else txn.read(DAILY_REVENUE)
        )
        if not is_first_run:
            line_counts_df = sales.groupBy("date_id").agg(count("*").alias("n_lines"))
            stale_days_df = line_counts_df.join(
                existing_df, ["date_id", "n_lines"], "left_anti"
            )
            # A literal date list lets the scan skip the files of other days. Its size is bounded by the calendar.
            sales = sales.filter(
                col("date_id").isin([row.date_id for row in stale_days_df.collect()])
            )
        if is_first_run or not sales.isEmpty():
            txn.upsert(DAILY_REVENUE, ["date_id"], _aggregate_daily_metrics(sales))

    previous_df = existing_df.select("date_id", "ca_day", "n_lines").toDF(
        "date_id", "previous_ca_day", "covered"
    )
    action = (
        when(isnull("covered"), merge.INSERTED)
        .when(col("n_lines") != col("covered"), merge.UPDATED)
        .otherwise(merge.KEPT)
    )
    refreshed_df = txn.read(DAILY_REVENUE).join(previous_df, "date_id", "left")
    return refreshed_df.withColumn("action", action).drop("n_lines", "covered")


def _aggregate_daily_metrics(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date_id").agg(
        *daily_aggregates(), count("*").alias("n_lines")
    )


def merge_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the products from clean lines into `dim_product`. Returns the stored rows with their `action`."""
    with star_change(warehouse) as txn:
        merged_df = merge.merge_products(txn.read("dim_product"), lines, load_time())
        return _store_merged(txn, "dim_product", "product_id", merged_df)


def merge_customers(
    warehouse: Warehouse, lines: DataFrame, fact: DataFrame
) -> DataFrame:
    """Upsert the customers from clean lines into `dim_customer`. Returns the stored rows with their `action`."""
    with star_change(warehouse) as txn:
        merged_df = merge.merge_customers(
            txn.read("dim_customer"), lines, fact, load_time()
        )
        return _store_merged(txn, "dim_customer", "customer_key", merged_df)


def _store_merged(
    txn: Transaction, table: str, key: str, merged_df: DataFrame
) -> DataFrame:
    merged_df = materialize(merged_df)
    txn.replace(table, conform(merged_df, table, load_time()))
    return txn.read(table).join(merged_df.select(key, "action"), key)
