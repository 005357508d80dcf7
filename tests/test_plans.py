"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import get_physical_plan, collect_tuples, written_plans
from tillroll.operators.dimensions import with_customer_key
from tillroll.queries import (
    customers,
    dashboard,
    loading,
    preparation,
    products,
    revenue,
    segments,
)
from tillroll.session import session_settings
from tillroll.sources.scratch import materialize


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(revenue.revenue_monthly_yoy(spark, small_dir))
    assert "EqualTo(is_cancelled,true)" in plan
    assert (
        "struct<date_id:date,quantity:int,unit_price:decimal(18,4),is_cancelled:boolean>"
        in plan
    )


def test_cleaning_parses_each_date_once_without_shuffle(spark, small_dir):
    plan = get_physical_plan(preparation.clean_invoice_lines(spark, small_dir))
    assert plan.count("overlay(") == 1 and "Exchange" not in plan


def test_sampling_does_not_shuffle_or_sort(spark, small_dir):
    assert not re.search(
        "Exchange|Sort",
        get_physical_plan(preparation.sample_valid_lines(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.build_dim_product,
        products.product_ranking,
        products.product_abc_classes,
        segments.rfm_current,
        customers.customer_country_history,
    ],
)
def test_global_ordering_avoids_single_partition_windows(
    spark, small_dir, monkeypatch, query
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    for module in ("operators.ordering", "reports.customers"):
        monkeypatch.setattr(f"tillroll.{module}.materialize", materialize_spy)
    plans.append(get_physical_plan(query(spark, small_dir)))
    assert "rangepartitioning" in plans[0]
    assert not any("SinglePartition" in plan for plan in plans)


def test_skew_join_splits_hot_customer_when_dimension_is_too_large_to_broadcast(spread):
    customer_code = col("id").cast("string")
    dimension_df = spread.range(30_000).select(
        customer_code.alias("customer_code"), col("id").alias("customer_key")
    )
    lines_df = spread.range(30_000).select(
        when(col("id") % 3 == 0, "7").otherwise(customer_code).alias("customer_id"),
        "id",
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spread, skew_settings):
        joined_df = with_customer_key(lines_df, dimension_df)
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_customer_ids_are_balanced_across_partitions_without_aqe(spread):
    dimension_df = (
        spread.range(9)
        .select(col("id").cast("string"), "id")
        .toDF("customer_code", "customer_key")
    )
    nullable_customer_id = when(col("id") == 0, "0").alias("customer_id")
    lines_df = spread.range(7000).select(
        nullable_customer_id, col("id").cast("string").alias("invoice_no")
    )
    with session_settings(spread, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = collect_tuples(
            with_customer_key(lines_df, dimension_df)
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert max(partition_sizes)[0] < 1200


@pytest.mark.parametrize(
    "query",
    [dashboard.kpi_cube, dashboard.measures_by_grain],
)
def test_fact_table_is_scanned_at_most_twice(spark, small_dir, query):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        plans.append(get_physical_plan(query(spark, small_dir)))
    assert 0 < sum(plan.count("fact_sales.parquet") for plan in plans) <= 2


def test_full_load_parses_each_csv_line_once(spark, small_dir):
    with written_plans() as plans:
        loading.load_warehouse_from_csv(spark, small_dir)
    assert sum(plan.count("regexp_extract_all(") for plan in plans) == 1
