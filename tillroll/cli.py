"""Load, report on and publish a retail sales warehouse."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillroll.operators.augment import AugmentationConfig
from tillroll.plans import (
    database,
    export,
    incremental,
    lasting,
    load,
    refresh,
    scoring,
    setup,
    views,
)
from tillroll.queries.catalog import discover_queries
from tillroll.reports.quality import count_constraint_violations
from tillroll.session import create_session, local_mode_settings
from tillroll.sources.database import SETTINGS_PREFIX, Database, get_configured_database
from tillroll.sources.warehouse import MissingTableError, Warehouse
from tillroll.streaming import feed, files, kpis

FEED_JOBS = {
    "clean-feed": feed.clean_feed,
    "quick-cancellations": feed.quick_cancellations,
    "daily-kpis": kpis.daily_kpis,
    "hourly-revenue": kpis.hourly_revenue,
    "late-lines": kpis.late_lines,
    "customer-metrics": kpis.customer_metrics,
    "top-products": kpis.top_products,
}


def _setup(warehouse: Warehouse, _) -> None:
    """Create missing tables and populate the date dimension."""
    print(*setup.set_up(warehouse), sep="\n")


def _load(warehouse: Warehouse, args) -> None:
    """Rebuild the star schema from a directory of invoice CSV files and score customers."""
    augmentation = (
        AugmentationConfig(months=args.enrich_months, seed=args.seed)
        if args.enrich
        else None
    )
    report = load.load_files(
        warehouse, args.input, args.as_of, augmentation, args.load_id
    )
    _print_counts(report.row_counts | report.segments)


def _append(warehouse: Warehouse, args) -> None:
    """Append invoice lines from the CSV files added since the last run."""
    _print_counts(
        {"new files": incremental.append_new_files(warehouse, args.input, args.to_star)}
    )


def _refresh(warehouse: Warehouse, args) -> None:
    """Load new invoice CSV files into the star schema, score customers, export reports and log the run."""
    refresh.run_refresh(warehouse, args.input, args.output, args.as_of).show(
        vertical=True
    )


def _restate(warehouse: Warehouse, _) -> None:
    """Update the daily revenue table with newly loaded sales."""
    days_df = incremental.refresh_daily_revenue(warehouse, warehouse.read("fact_sales"))
    _print_counts(dict(days_df.groupBy("action").count().collect()))


def _score(warehouse: Warehouse, args) -> None:
    """Save customer RFM scores for the analysis date and update customer segments."""
    with lasting.star_change(warehouse) as change:
        segments = scoring.score_customers(
            change, change.read("fact_sales"), args.as_of
        )
    _print_counts(segments)


def _backfill(warehouse: Warehouse, args) -> None:
    """Backfill RFM scores for previous month ends."""
    dates = scoring.get_previous_month_ends(args.as_of, args.months)
    print(
        *scoring.backfill_scores(
            warehouse, warehouse.read("fact_sales"), dates, args.redo
        ),
        sep="\n",
    )


def _check(warehouse: Warehouse, _) -> None:
    """Count violations of the declared constraints."""
    snapshot = warehouse.snapshot()
    scores_df = snapshot.read("rfm_scores") if "rfm_scores" in snapshot else None
    checks_df = count_constraint_violations(
        snapshot.star(), snapshot.read("dim_date"), scores_df
    )
    _print_counts(
        {
            f"{table}.{column} {rule}": violations
            for table, column, rule, violations in checks_df.collect()
        }
    )


def _sql(warehouse: Warehouse, args) -> None:
    """Run SQL against the warehouse tables and report views."""
    snapshot = warehouse.snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table)
    if referenced_views := [
        view for view in views.REPORTS_BY_VIEW if view in args.statement.lower()
    ]:
        views.publish_views(
            lasting.reported_star(snapshot), args.as_of, referenced_views
        )
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _preview(warehouse: Warehouse, args) -> None:
    """Show the first rows of a report view."""
    views.publish_views(
        lasting.reported_star(warehouse.snapshot()), args.as_of, [args.view]
    )
    views.preview(warehouse.spark, args.view, args.rows).show(args.rows, truncate=False)


def _export(warehouse: Warehouse, args) -> None:
    """Export the eight reports as CSV."""
    export.export_reports(
        lasting.reported_star(warehouse.snapshot()), args.output, args.as_of
    )
    export.manifest(warehouse.spark, args.output).drop("header").show(truncate=False)


def _keep_reports(warehouse: Warehouse, args) -> None:
    """Materialize the eight reports as Parquet in a directory that every subsequent load refreshes."""
    lasting.publish_lasting(warehouse, args.output, args.as_of)
    views.verify_views(
        partial(lasting.read_published, warehouse.spark, args.output)
    ).show(truncate=False)


def _publish(warehouse: Warehouse, _) -> None:
    """Copy the star schema, date dimension and RFM scores to the database configured by spark.tillroll.jdbc.*."""
    target_db = _require_database(warehouse.spark)
    snapshot = warehouse.snapshot()
    for table in ("dim_date", "rfm_scores"):
        if table in snapshot:
            target_db.replace(table, snapshot.read(table))
    database.publish_star(target_db, snapshot.star())
    database.measure_copies(warehouse.spark, target_db).show(truncate=False)


def _publish_reports(warehouse: Warehouse, args) -> None:
    """Write the eight reports to the database configured by spark.tillroll.jdbc.*."""
    target_db = _require_database(warehouse.spark)
    database.publish_reports(
        target_db, lasting.reported_star(warehouse.snapshot()), args.as_of
    )
    database.measure_reports(warehouse.spark, target_db).show(truncate=False)


def _require_database(spark: SparkSession) -> Database:
    return get_configured_database(spark) or sys.exit(
        f"error: set {SETTINGS_PREFIX}url"
    )


def _stream(warehouse: Warehouse, args) -> None:
    """Run a streaming job on a directory of invoice CSV files or Parquet feed files."""
    if args.job == "files":
        job = files.load_landing_files(warehouse.spark, args.input)
    elif args.job == "load-fact":
        job = feed.load_fact(
            feed.read_feed(warehouse.spark, args.input), warehouse.read
        )
    else:
        job = FEED_JOBS[args.job](feed.read_feed(warehouse.spark, args.input))
    job.start(warehouse, args.every).awaitTermination()


def _release(warehouse: Warehouse, _) -> None:
    """Load pending streamed invoice lines whose product now exists in the product dimension."""
    feed.release_pending(warehouse)
    _print_counts({"still pending": warehouse.read(feed.PENDING_SALES).count()})


def _unused(warehouse: Warehouse, _) -> None:
    """List directories referenced only by earlier warehouse versions."""
    print(*warehouse.unused_folders(), sep="\n")


def _query(spark: SparkSession, args) -> None:
    """Run a named query on a directory of Parquet tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name:<48}{count:>16,}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    master_group = parser.add_mutually_exclusive_group()
    master_group.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    master_group.add_argument(
        "--local",
        metavar="MEMORY",
        help="run on this machine with this much memory, such as 8g",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared_options = {
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--input": {"required": True, "help": "folder of input files"},
        "--output": {"required": True, "help": "folder of the reports"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "analysis date; by default today",
        },
        "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    }

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    add_command("setup", _setup, "--warehouse")
    load_parser = add_command("load", _load, "--warehouse", "--input", "--as-of")
    load_parser.add_argument(
        "--no-enrich",
        dest="enrich",
        action="store_false",
        help="add no synthetic recent sales",
    )
    load_parser.add_argument(
        "--enrich-months",
        type=int,
        default=AugmentationConfig.months,
        help="months that they cover",
    )
    load_parser.add_argument(
        "--seed",
        type=int,
        default=AugmentationConfig.seed,
        help="seed of their random draws",
    )
    load_parser.add_argument(
        "--load-id", help="go on with the stopped load that logged this id"
    )
    append_parser = add_command("append", _append, "--warehouse", "--input")
    append_parser.add_argument(
        "--to-star", action="store_true", help="merge the lines into the star as well"
    )
    add_command("refresh", _refresh, "--warehouse", "--input", "--output", "--as-of")
    add_command("restate", _restate, "--warehouse")
    add_command("score", _score, "--warehouse", "--as-of")
    backfill_parser = add_command("backfill", _backfill, "--warehouse", "--as-of")
    backfill_parser.add_argument(
        "--months",
        type=int,
        default=12,
        help="number of month ends before the analysis date",
    )
    backfill_parser.add_argument(
        "--redo",
        action="store_true",
        help="replace the snapshots that are stored already",
    )
    add_command("check", _check, "--warehouse")
    add_command("sql", _sql, "--warehouse", "--as-of", "--rows").add_argument(
        "statement"
    )
    add_command("preview", _preview, "--warehouse", "--as-of", "--rows").add_argument(
        "view", choices=views.REPORTS_BY_VIEW
    )
    add_command("export", _export, "--warehouse", "--as-of", "--output")
    keep_reports_parser = add_command(
        "keep-reports", _keep_reports, "--warehouse", "--output"
    )
    keep_reports_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="a fixed analysis date; by default that of each update",
    )
    add_command("publish", _publish, "--warehouse")
    add_command("publish-reports", _publish_reports, "--warehouse", "--as-of")
    stream_parser = add_command("stream", _stream, "--warehouse", "--input")
    stream_parser.add_argument("job", choices=["files", "load-fact", *FEED_JOBS])
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default only catch up",
    )
    add_command("release", _release, "--warehouse")
    add_command("unused", _unused, "--warehouse")
    query_parser = add_command("query", _query, "--rows")
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _build_session(args) -> SparkSession:
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    if args.local:
        return create_session(
            "local[*]", local_mode_settings(os.cpu_count(), args.local) | spark_conf
        )
    return create_session(args.master, spark_conf)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:<32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = _build_session(args)
    try:
        args.run(
            Warehouse(spark, args.warehouse) if "warehouse" in args else spark, args
        )
    except (FileNotFoundError, MissingTableError) as exc:
        sys.exit(f"error: {exc}")
