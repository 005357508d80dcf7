"""High-cardinality aggregations must use more tasks, rather than larger ones, as the tables grow."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    create_duckdb_from_dir,
    get_physical_plan,
    collect_tuples,
    written_plans,
)
from tillroll.operators import tasks
from tillroll.operators.sales import with_category
from tillroll.queries.catalog import discover_queries, render_equivalent_sql
from tillroll.session import session_settings
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_fact

N_TASKS = 11


@pytest.fixture
def sized_shuffles(spark, small_dir, monkeypatch):
    """Run and verify a query sized for `N_TASKS` tasks; return the keys of shuffles with at least that many partitions."""
    n_bytes = Path(small_dir, "fact_sales.parquet").stat().st_size
    monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", math.ceil(n_bytes / N_TASKS))

    def get_shuffle_keys(query_name):
        with written_plans() as plans:
            result_df = discover_queries()[query_name](spark, small_dir)
        plan = "\n".join([*plans, get_physical_plan(result_df)])
        assert_matches_sql(
            result_df,
            create_duckdb_from_dir(small_dir),
            render_equivalent_sql(query_name),
        )
        shuffles = re.findall(r"Exchange \w+\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
        return {
            tuple(re.findall(r"(\w+)#", keys))
            for keys, n_tasks in shuffles
            if int(n_tasks) >= N_TASKS
        }

    return get_shuffle_keys


@pytest.fixture
def scan_tasks(spark, small_dir, sized_shuffles):
    """Run a query sized for `N_TASKS` tasks; return the task counts of its fact table scans."""

    def get_scan_task_counts(query_name):
        task_counts = set()

        def record_task_count(plan):
            if "fact_sales.parquet" in plan:
                task_counts.add(read_fact(spark, small_dir).rdd.getNumPartitions())

        with session_settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ), written_plans(record_task_count):
            record_task_count(
                get_physical_plan(discover_queries()[query_name](spark, small_dir))
            )
        return task_counts

    return get_scan_task_counts


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(spread):
    assert (
        tasks.estimate_task_count(
            spread.createDataFrame(spread.sparkContext.parallelize([(1,)]), "id int")
        )
        == 7
    )


def test_repartition_bounded_spreads_hot_key_across_partitions(spark):
    repartitioned_df = tasks.repartition_bounded(
        spark.range(4000, numPartitions=40).withColumn("key", lit("hot")), "key"
    )
    partition_sizes = [
        size
        for size, in collect_tuples(
            repartitioned_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000


def test_limit_task_size_keeps_stricter_settings_and_restores_session_conf(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        original_conf = spark.conf.getAll
        with tasks.limit_task_size(spark.range(9)):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        assert spark.conf.getAll == original_conf


def test_category_join_spreads_hot_product_across_partitions(spread, monkeypatch):
    monkeypatch.setattr(tasks, "STORED_BYTES_PER_TASK", 2**15)
    skewed_product_expr = "if(id % 5 = 0, 0, id % 1000) AS product_id"
    lines_df = materialize(
        spread.range(60_000, numPartitions=20).selectExpr(
            skewed_product_expr, "xxhash64(id) AS invoice_no"
        )
    )
    products_df = spread.range(1000).selectExpr(
        "id AS product_id", "string(id % 9) AS category"
    )
    joined_df = with_category(lines_df, products_df).withColumn(
        "joined_in", spark_partition_id()
    )
    materialized_df = tasks.materialize_bounded(
        tasks.repartition_bounded(joined_df, "invoice_no")
    )
    partition_sizes = [
        size
        for size, in collect_tuples(
            materialized_df.groupBy("joined_in").count(), "count"
        )
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 9000
