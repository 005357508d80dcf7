"""Warehouse load and maintenance jobs. Each returns the resulting warehouse data or a summary of it."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, count_distinct, lit

from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.functions.money import line_total
from tillroll.operators.augment import AugmentationConfig
from tillroll.operators.calendar import build_calendar_rows
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import incremental, load
from tillroll.plans.lasting import star_change
from tillroll.plans.refresh import RUN_LOG, run_refresh
from tillroll.plans.reload import StarReload
from tillroll.plans.setup import import_star, set_up
from tillroll.queries.common import AS_OF, open_warehouse, open_warehouse_with_star
from tillroll.sources.deliveries import deliver_files
from tillroll.sources.invoice_csv import file_id
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.tables import (
    read_customers,
    read_fact,
    read_products,
    read_raw_lines,
    read_star,
    read_table,
)
from tillroll.sources.warehouse import Snapshot
from tillroll.streaming.replay import deliver_in_waves


def setup_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialize a warehouse seeded with the manual calendar entries and return its date dimension."""
    manual_entries = build_calendar_rows(
        read_table(spark, data_dir, "calendar_entries")
    )
    warehouse = open_warehouse(spark, location, dim_date=manual_entries)
    set_up(warehouse)
    return warehouse.read("dim_date")


def ingest_invoice_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Extract the invoice files to a landing directory and ingest their records, quarantining oversized records."""
    landing_dir = deliver_files(
        read_table(spark, data_dir, "invoice_files"), scratch_path(spark, "inbox")
    )
    return load.ingest_files(open_warehouse(spark, location), landing_dir).drop(
        "file_name"
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine source lines that fail validation, with their raw values and rejection reason."""
    raw_df = read_raw_lines(spark, data_dir)
    rejected_df = load.quarantine_rejects(open_warehouse(spark, location), raw_df)
    return rejected_df.select("row_id", "reason", *raw_df.drop("row_id").columns)


def load_warehouse_from_csv(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run a full load from the invoice files and return each loaded customer's line count and net amount."""
    warehouse = open_warehouse(spark, location)
    landing_dir = deliver_files(
        read_table(spark, data_dir, "invoice_files"), scratch_path(spark, "inbox")
    )
    load.load_files(warehouse, landing_dir, as_of)
    star = warehouse.snapshot().star()
    agg_exprs = count("*").alias("n_lines"), line_total().alias("net_amount")
    customer_totals = star.fact.groupBy("customer_key").agg(*agg_exprs)
    return star.customers.join(customer_totals, "customer_key").select(
        "customer_code",
        "customer_key",
        "country",
        "first_order_date",
        "segment",
        "n_lines",
        "net_amount",
    )


def load_warehouse_augmented(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    as_of: date = AS_OF,
    augmentation: AugmentationConfig | None = AugmentationConfig(),
) -> DataFrame:
    """Run a full load of the raw export plus synthetic recent sales and return row counts per stage."""
    report = load.load_lines(
        open_warehouse(spark, location),
        read_raw_lines(spark, data_dir),
        as_of,
        augmentation,
    )
    stages = lit(list(report.row_counts))
    counts = lit(list(report.row_counts.values())).cast("array<long>")
    return spark.tvf.inline(arrays_zip(stages, counts)).toDF("stage", "n_rows")


def refresh_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the raw export and return the fact table with stock codes."""
    warehouse = open_warehouse(spark, location)
    StarReload(warehouse).run(clean_lines(read_raw_lines(spark, data_dir)))
    star = warehouse.snapshot().star()
    sales = star.fact.join(
        star.products.select("product_id", "stock_code"), "product_id"
    )
    key_columns = [
        "sale_id",
        "invoice_no",
        "date_id",
        "product_id",
        "stock_code",
        "customer_id",
    ]
    return sales.select(
        *key_columns,
        "quantity",
        "unit_price",
        "total_amount",
        "is_cancelled",
        "country",
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Interrupt a reload after staging dimensions, resume it, and return committed table counts at both points."""
    warehouse = open_warehouse(spark, location, **read_star(spark, data_dir).tables())
    lines = clean_lines(read_raw_lines(spark, data_dir))

    interrupted_load = StarReload(warehouse)
    interrupted_load.stage_dimensions(interrupted_load.stage_input("lines", lines))
    after_stop = warehouse.snapshot()

    StarReload(warehouse, interrupted_load.load_id).run(lines)
    return _count_table_rows("after_stop", after_stop).union(
        _count_table_rows("after_restart", warehouse.snapshot())
    )


def _count_table_rows(phase: str, snapshot: Snapshot) -> DataFrame:
    business_keys = {
        "fact_sales": "invoice_no",
        "dim_product": "stock_code",
        "dim_customer": "customer_code",
    }
    table_counts = (
        snapshot.read(table).agg(
            lit(phase).alias("phase"),
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(business_key).alias("n_codes"),
        )
        for table, business_key in business_keys.items()
    )
    return reduce(DataFrame.union, table_counts)


def conform_fact_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Import the star schema with its declared types, line totals and customer keys, and return the fact table."""
    warehouse = open_warehouse(spark, location)
    import_star(warehouse, read_star(spark, data_dir))
    return warehouse.read("fact_sales")


def merge_dim_product(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert source products into the product dimension and return the merge outcome for each product."""
    warehouse = open_warehouse(
        spark, location, dim_product=read_products(spark, data_dir)
    )
    return incremental.merge_products(
        warehouse, clean_lines(read_raw_lines(spark, data_dir))
    ).drop("created_at")


def merge_dim_customer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert source customers into the customer dimension and return the merge outcome for each customer."""
    warehouse = open_warehouse(
        spark, location, dim_customer=read_customers(spark, data_dir)
    )
    lines = clean_lines(read_raw_lines(spark, data_dir))
    merged_df = incremental.merge_customers(
        warehouse, lines, read_fact(spark, data_dir)
    )
    return merged_df.drop("city", "is_active", "created_at")


def append_export_to_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the raw export into the star schema and return the appended sales."""
    warehouse = open_warehouse_with_star(read_star(spark, data_dir), location)
    with star_change(warehouse) as txn:
        incremental.append_sales(
            txn, materialize(clean_lines(read_raw_lines(spark, data_dir))), "export"
        )
    return warehouse.read("fact_sales", ["export"]).drop("created_at")


def append_new_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the invoice files in two incremental batches and return the file ledger."""
    warehouse = open_warehouse(spark, location)
    for landing_dir in deliver_in_waves(
        read_table(spark, data_dir, "invoice_files"), scratch_path(spark, "inbox")
    ):
        incremental.append_new_files(warehouse, landing_dir)
    return warehouse.read(incremental.FILE_LEDGER).select(
        file_id("file_name").alias("file_id"),
        "status",
        file_id("duplicate_of").alias("duplicate_of"),
        "n_lines",
        "net_amount",
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the scheduled refresh at month start and on `as_of` with the files received by then; return the run log."""
    warehouse = open_warehouse_with_star(read_star(spark, data_dir), location)
    files = read_table(spark, data_dir, "invoice_files")
    landing_dir, export_dir = (
        f"{warehouse.root.uri}/{name}" for name in ("inbox/deliveries", "export")
    )
    before_month_start = col("arrived_at") < timestamp_ntz_literal(
        datetime(as_of.year, as_of.month, 1)
    )
    for run_date, arrival_filter in (
        (as_of.replace(day=1), before_month_start),
        (as_of, ~before_month_start),
    ):
        if run_date.isoformat() not in warehouse.snapshot().parts(RUN_LOG):
            run_refresh(
                warehouse,
                deliver_files(files.filter(arrival_filter), landing_dir),
                export_dir,
                run_date,
            )
    return warehouse.read(RUN_LOG)


def restate_late_days(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Build the daily revenue table from sales loaded before the `as_of` month, then refresh it with later arrivals."""
    warehouse = open_warehouse(spark, location)
    fact = read_fact(spark, data_dir)
    month_start = timestamp_ntz_literal(datetime(as_of.year, as_of.month, 1))
    incremental.refresh_daily_revenue(
        warehouse, fact.filter(col("created_at") < month_start)
    )
    return incremental.refresh_daily_revenue(warehouse, fact)
