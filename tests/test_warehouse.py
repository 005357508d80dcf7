"""Test warehouse transaction atomicity, job idempotency and recovery of interrupted jobs."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_fact_df,
    create_df,
    make_sale,
    collect_tuples,
)
from tillroll.operators.calendar import generate_date_range
from tillroll.operators.cleaning import clean_lines
from tillroll.plans import incremental, reload, scoring
from tillroll.queries import loading, segments
from tillroll.reports.quality import count_constraint_violations
from tillroll.schemas import RFM_SCORES, WAREHOUSE_TABLES
from tillroll.session import run_concurrently, session_settings
from tillroll.sources import warehouse as store
from tillroll.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillroll.sources.tables import read_fact, read_raw_lines, read_star
from tillroll.star import Star


def test_failed_transaction_rolls_back_and_snapshots_are_immutable(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("numbers", spark.range(2))
    initial_snapshot = warehouse.snapshot()
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.replace("numbers", spark.range(5))
        raise ZeroDivisionError
    assert warehouse.read("numbers").count() == 2

    with warehouse.change() as txn:
        txn.replace("numbers", txn.read("numbers").union(spark.range(1)))
    assert (
        initial_snapshot.read("numbers").count(),
        warehouse.read("numbers").count(),
    ) == (2, 3)
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in warehouse.unused_folders()
    ] == [True, True]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as first_txn, warehouse.change() as second_txn:
        first_txn.replace("a", spark.range(1))
        second_txn.replace("b", spark.range(1))
    assert warehouse.snapshot().tables() == ["a", "b"]
    with pytest.raises(
        store.ConcurrentModificationError
    ), warehouse.change() as first_txn, warehouse.change() as second_txn:
        first_txn.drop("a")
        second_txn.rename("b", "a")


def test_snapshot_returns_latest_version(spark, warehouse):
    for version in range(1, 20):
        with warehouse.change() as txn:
            txn.create_if_absent(f"table{version}", RFM_SCORES)
        assert warehouse.snapshot().version == version


def test_upsert_replaces_all_rows_per_key_and_compacts_layers(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    for rows in (
        [("a", 1), ("a", 2), (None, 1), ("b", 1)],
        [("a", 3)],
        [(None, 4), (None, 5)],
        [("c", 6)],
    ):
        with warehouse.change() as txn:
            txn.upsert(
                "lists", ["key"], create_df(spark, "key string, value int", rows)
            )
    assert_same_rows(
        warehouse.read("lists"), [("a", 3), ("b", 1), ("c", 6), (None, 4), (None, 5)]
    )
    assert len(warehouse.snapshot().parts("lists")) == 2


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    session = spark.newSession()
    with session_settings(session, settings), session_settings(
        session, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert all(
            str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
        )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3 and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )


def test_scratch_scope_deletes_tables_from_concurrent_steps(spark):
    with scratch_scope(spark):
        (files,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()]
        )
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_reload_removes_stale_daily_revenue_and_orphaned_staging_tables(
    spark, warehouse, awkward_dir
):
    incremental.refresh_daily_revenue(
        warehouse, create_fact_df(spark, [make_sale("1999-01-01")])
    )
    lines_df = clean_lines(read_raw_lines(spark, awkward_dir))
    reload.StarReload(warehouse, "given up").stage_input("lines", lines_df)
    reload.StarReload(warehouse).run(lines_df)
    assert warehouse.snapshot().staged_tables() == []

    fact_df = warehouse.read("fact_sales")
    days_df = incremental.refresh_daily_revenue(warehouse, fact_df).select("date_id")
    assert_same_rows(
        days_df, fact_df.filter("NOT is_cancelled").select("date_id").distinct()
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (loading.merge_dim_product, "dim_product"),
        (loading.merge_dim_customer, "dim_customer"),
        (loading.quarantine_rejected_lines, "rejected_lines"),
        (loading.restate_late_days, incremental.DAILY_REVENUE),
        (segments.rfm_scoring, "rfm_scores"),
    ],
)
def test_job_is_idempotent(spark, warehouse, awkward_dir, job, table):
    job(spark, awkward_dir, warehouse.root.uri)
    first_run_df = warehouse.read(table)
    job(spark, awkward_dir, warehouse.root.uri)
    assert_same_rows(warehouse.read(table), first_run_df)


def test_refresh_writes_only_affected_days(spark, warehouse):
    initial_sales = [
        make_sale("2025-01-01", invoice="1"),
        make_sale("2025-01-02", invoice="2"),
    ]
    late_sales = [
        make_sale(day, invoice="2", created_at=datetime(2025, 2, 1))
        for day in ("2025-01-02", "2025-01-03")
    ]
    incremental.refresh_daily_revenue(warehouse, create_fact_df(spark, initial_sales))
    refreshed_df = incremental.refresh_daily_revenue(
        warehouse, create_fact_df(spark, initial_sales + late_sales)
    ).orderBy("date_id")
    assert collect_tuples(refreshed_df.drop("date_id")) == [
        (10, 1, 1, 10, "kept"),
        (20, 1, 1, 10, "updated"),
        (10, 1, 1, None, "inserted"),
    ]
    assert warehouse.read(incremental.DAILY_REVENUE, ["1"]).count() == 2


def test_refresh_detects_new_sales_with_already_seen_timestamp(spark, warehouse):
    initial_sales = [make_sale("2025-01-01")]
    new_sales = [make_sale("2025-01-01"), make_sale("2025-01-02")]
    incremental.refresh_daily_revenue(warehouse, create_fact_df(spark, initial_sales))
    refreshed_df = incremental.refresh_daily_revenue(
        warehouse, create_fact_df(spark, initial_sales + new_sales)
    ).orderBy("date_id")
    assert collect_tuples(refreshed_df, "ca_day", "action") == [
        (20, "updated"),
        (10, "inserted"),
    ]


def test_backfill_fills_missing_dates_and_recomputes_only_requested_dates(
    spark, warehouse, awkward_dir
):
    fact_df = read_fact(spark, awkward_dir)
    first_date, *later_dates = scoring.get_previous_month_ends(date(2024, 4, 15), 3)
    assert [first_date, *later_dates] == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    scoring.backfill_scores(warehouse, fact_df, [first_date])
    assert (
        scoring.backfill_scores(warehouse, fact_df, [first_date, *later_dates])
        == later_dates
    )
    row_counts = dict(
        collect_tuples(warehouse.read("rfm_scores").groupBy("analysis_date").count())
    )
    scoring.backfill_scores(
        warehouse, fact_df.filter("customer_id = '7001'"), [first_date], redo=True
    )
    assert dict(
        collect_tuples(warehouse.read("rfm_scores").groupBy("analysis_date").count())
    ) == row_counts | {first_date: 1}
    scoring.backfill_scores(
        warehouse, fact_df.filter("is_cancelled"), later_dates, redo=True
    )
    assert collect_tuples(warehouse.read("rfm_scores"), "analysis_date") == [
        (first_date,)
    ]


def test_injected_constraint_violations_are_reported(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    invalid_star = Star(
        star.products.union(star.products.filter("product_id = 1")),
        star.customers,
        star.fact,
    )
    scores_df = create_df(
        spark,
        RFM_SCORES,
        [{"customer_code": "1", "r_score": score, "f_score": 5} for score in (0, 3, 6)],
    )
    violation_counts = {
        row[:3]: row[3]
        for row in collect_tuples(
            count_constraint_violations(
                invalid_star, generate_date_range(spark, date(2022, 1, 1)), scores_df
            )
        )
    }
    assert (
        violation_counts["dim_product", "product_id", "unique"]
        == violation_counts["dim_product", "stock_code", "unique"]
        == 1
    )
    assert violation_counts["fact_sales", "date_id", "foreign_key"] == 1
    assert (
        violation_counts["rfm_scores", "r_score", "range"],
        violation_counts["rfm_scores", "f_score", "range"],
    ) == (2, 0)
    assert violation_counts["rfm_scores", "customer_code,analysis_date", "unique"] == 2
