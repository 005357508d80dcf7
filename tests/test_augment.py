import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.operators import sampling
from tillroll.operators.augment import AugmentationConfig, augment, jitter
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.load import load_lines
from tillroll.queries import preparation
from tillroll.sources.tables import read_raw_lines


@pytest.mark.parametrize("n, expected", [(0, 0), (5, 0), (15, 2), (25, 2), (26, 3)])
def test_sample_size_rounds_half_to_even(spark, n, expected):
    assert sampling.sample_exact(spark.range(n), "id").count() == expected


def test_sample_depends_only_on_keys_and_seed(spark, monkeypatch):
    df = spark.range(-20_000, 20_000)
    sampled_rows = set(collect_tuples(sampling.sample_exact(df, "id")))
    assert len(sampled_rows) == 4_000
    assert (
        len(sampled_rows & set(collect_tuples(sampling.sample_exact(df, "id", seed=1))))
        < 600
    )
    monkeypatch.setattr(sampling, "_MAX_LISTED_TICKETS", 1)
    assert (
        set(collect_tuples(sampling.sample_exact(df.repartition(9), "id")))
        == sampled_rows
    )
    with pytest.raises(ValueError, match="not unique"):
        sampling.sample_exact(df.select(lit(1).alias("id")), "id")


def test_months_and_countries_are_sampled_proportionally(spark, data_dir, duck):
    sample_df = preparation.sample_valid_lines(spark, data_dir)
    population = duck.sql(
        f"SELECT {', '.join(sample_df.columns)} FROM fact_sales WHERE NOT is_cancelled"
    )
    sampled_rows = set(collect_tuples(sample_df))
    assert sampled_rows <= set(population.fetchall()) and len(sampled_rows) == round(
        len(population) / 10
    )
    for group_expr in ("year(date_id) * 12 + month(date_id)", "country"):
        sample_counts = dict(
            collect_tuples(sample_df.groupBy(expr(group_expr)).count())
        )
        for group_key, group_size in population.aggregate(
            f"{group_expr}, count(*)"
        ).fetchall():
            assert group_size < 500 or abs(
                sample_counts[group_key] - group_size / 10
            ) <= 1.5 * math.sqrt(group_size)


def test_synthetic_lines_stay_within_augmentation_bounds(spark, data_dir):
    rows = preparation.augment_recent_sales(spark, data_dir).collect()
    source_rows = {row.source_row_id: row for row in rows if not row.is_synthetic}
    synthetic_rows = {row.source_row_id: row for row in rows if row.is_synthetic}
    assert (
        len(source_rows)
        == preparation.clean_invoice_lines(spark, data_dir).count()
        == len(rows) - len(synthetic_rows)
    )
    assert len(synthetic_rows) == round(
        sum(not row.is_cancelled for row in source_rows.values()) / 10
    )
    for row_id, synthetic in synthetic_rows.items():
        source = source_rows[row_id]
        assert (synthetic.stock_code, synthetic.customer_id, synthetic.country) == (
            source.stock_code,
            source.customer_id,
            source.country,
        )
        assert not synthetic.is_cancelled and not source.is_cancelled
        assert 100_000 <= int(synthetic.invoice_no.removeprefix("SYN")) <= 999_999
        assert abs(
            synthetic.unit_price - source.unit_price
        ) <= source.unit_price * Decimal("0.15") + Decimal("0.00005")
        assert (
            max(1, int((source.quantity or 0) * 0.8))
            <= synthetic.quantity
            <= max(1, (source.quantity or 0) * 1.2)
        )
    ages = [
        datetime(2025, 6, 18) - synthetic.invoice_date
        for synthetic in synthetic_rows.values()
    ]
    assert all(0 <= age.days <= 540 and not age.seconds for age in ages)
    assert abs(sum(age.days for age in ages) / len(ages) - 270) < 800 / math.sqrt(
        len(ages)
    )


def test_synthetic_rows_sort_last_and_are_independent_of_partitioning(
    spark, spread, awkward_dir
):
    def augment_lines(lines_df):
        return augment(
            lines_df, date(2025, 1, 1), AugmentationConfig(months=1, fraction=0.5)
        )

    augmented_df = augment_lines(preparation.clean_invoice_lines(spark, awkward_dir))
    row_ids, synthetic_flags = zip(
        *sorted(collect_tuples(augmented_df, "row_id", "is_synthetic"))
    )
    assert len(set(row_ids)) == len(row_ids) and list(synthetic_flags) == sorted(
        synthetic_flags
    )
    assert_same_rows(
        augment_lines(
            preparation.clean_invoice_lines(spread, awkward_dir).repartition(5)
        ),
        augmented_df,
    )


@pytest.mark.parametrize(
    "step, changed",
    [
        (preparation.redate_sales, ["invoice_date"]),
        (preparation.rekey_invoices, ["invoice_no"]),
        (preparation.jitter_measures, ["unit_price", "quantity"]),
    ],
)
def test_each_step_changes_only_its_target_columns(spark, awkward_dir, step, changed):
    before_df = preparation.clean_invoice_lines(spark, awkward_dir)
    after_df = step(spark, awkward_dir)
    assert after_df.dtypes == before_df.dtypes
    assert_same_rows(after_df.drop(*changed), before_df.drop(*changed))
    assert (
        len(set(collect_tuples(after_df)) & set(collect_tuples(before_df)))
        < 0.1 * before_df.count()
    )


@pytest.mark.parametrize("largest_id", [2**62 + 5, 2**63 - 1])
def test_load_orders_synthetic_rows_after_very_large_row_ids(
    spark, warehouse, awkward_dir, largest_id
):
    raw_df = read_raw_lines(spark, awkward_dir)
    last_id = clean_lines(raw_df).agg(F.max("row_id")).first()[0]
    raw_df = raw_df.withColumn(
        "row_id", when(col("row_id") == last_id, largest_id).otherwise(col("row_id"))
    )
    counts = load_lines(
        warehouse, raw_df, date(2025, 1, 1), AugmentationConfig()
    ).row_counts
    sale_ids, invoices = zip(
        *sorted(collect_tuples(warehouse.read("fact_sales"), "sale_id", "invoice_no"))
    )
    assert len(set(sale_ids)) == counts["augmented"] > counts["clean"]
    assert [number.startswith("SYN") for number in invoices] == [False] * counts[
        "clean"
    ] + [True] * counts["synthetic"]


def test_jitter_preserves_null_price(spark):
    lines_df = create_df(
        spark, "row_id long, quantity int, unit_price decimal(18,4)", [(1, 1, None)]
    )
    assert collect_tuples(jitter(lines_df), "unit_price") == [(None,)]
