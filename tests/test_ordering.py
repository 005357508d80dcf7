"""Test distributed ranks and quantiles against plain Python and pandas."""

import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    rank,
    row_number,
)

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.functions.segments import rfm_segment
from tillroll.operators.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    select_top_k_per_group,
    rank_distinct_values,
    with_position,
    with_running_total,
)
from tillroll.operators.quantiles import (
    compute_exact_median,
    quantile_bins,
    rank_bins,
    tile_bins,
    with_bins,
)

_rng = random.Random(1)
ROWS = [
    (
        i,
        _rng.choice(["hot", "hot", None, f"k{i % 40}"]),
        Decimal(_rng.choice([5, 5, _rng.randint(-30, 30)])) / 10_000,
    )
    for i in range(700)
]


@pytest.fixture(scope="module")
def rows(spread):
    return create_df(spread, "id long, key string, value decimal(18,4)", ROWS)


def test_range_partitions_are_balanced_for_skewed_key(rows):
    range_sizes = dict(
        collect_tuples(
            partition_by_range(rows, ["key", "value", "id"])
            .groupBy(RANGE_ID_COLUMN)
            .count()
        )
    )
    assert len(range_sizes) == 7 and max(range_sizes.values()) < 0.2 * len(ROWS)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_positions_running_totals_and_ranks_match_window_functions(rows, within):
    order_by = [desc("value"), "id"]
    group_window = Window.partitionBy(*within)
    ordered_window = group_window.orderBy(*order_by)
    assert_same_rows(
        with_position(rows, order_by, within),
        rows.select(
            "*", row_number().over(ordered_window), count("*").over(group_window)
        ),
    )
    assert_same_rows(
        with_running_total(rows, order_by, "value", within),
        rows.select(
            "*", F.sum("value").over(ordered_window), F.sum("value").over(group_window)
        ),
    )
    expected_ranks_df = rows.select(
        *within, "value", rank().over(group_window.orderBy(desc("value")))
    ).distinct()
    assert_same_rows(rank_distinct_values(rows, "value", within), expected_ranks_df)


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k_includes_ties(rows, k):
    ranked = [
        (i, key, value, 1 + sum(other[1] == key and other[2] > value for other in ROWS))
        for i, key, value in ROWS
    ]
    assert_same_rows(
        select_top_k_per_group(rows, "value", k, ["key"]),
        [row for row in ranked if row[3] <= k],
    )


def test_medians_are_exact(rows):
    def compute_expected_median(key):
        return statistics.median(
            value for _, row_key, value in ROWS if row_key == key
        ).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    assert dict(collect_tuples(compute_exact_median(rows, "key", "value"))) == {
        key: compute_expected_median(key) for _, key, _ in ROWS
    }


def compute_bins(spark, groups):
    """Return one pandas DataFrame per group of values, with its quantile, rank and ntile bins."""
    values_df = create_df(
        spark,
        "n int, id int, value int",
        [
            (n, i, value)
            for n, group in enumerate(groups)
            for i, value in enumerate(group)
        ],
    )
    binnings = {
        bin_fn.__name__: bin_fn(col("value"))
        for bin_fn in (quantile_bins, rank_bins, tile_bins)
    }
    result_df = with_bins(
        values_df.withColumn("day", date_from_unix_date("n")), binnings, "id", "day"
    )
    return [group for _, group in result_df.orderBy("n", "id").toPandas().groupby("n")]


def test_bins_match_qcut_and_ntile_across_group_sizes(spread):
    for group in compute_bins(
        spread, [[i * i for i in range(n)] for n in range(2, 40)]
    ):
        n = len(group)
        assert list(group.rank_bins) == list(
            pd.qcut(group.value.rank(), 5, labels=False) + 1
        )
        assert list(group.quantile_bins) == list(
            pd.qcut(group.value, 5, labels=False) + 1
        )
        assert list(group.tile_bins) == sorted(i % 5 + 1 for i in range(n))


def test_binning_handles_ties_and_single_row_groups(spread):
    tied_pdf, constant_pdf, single_row_pdf = compute_bins(
        spread, [[1, 4, 4, 9, 15, 22, 40, 41, 90], [3] * 7, [8]]
    )
    assert list(tied_pdf.quantile_bins) == [1, 1, 1, 2, 3, 4, 4, 5, 5]
    assert list(constant_pdf.quantile_bins) == [1] * 7
    assert list(constant_pdf.rank_bins) == [1, 1, 2, 3, 4, 5, 5]
    assert list(constant_pdf.tile_bins) == [1, 1, 2, 2, 3, 4, 5]
    assert single_row_pdf[
        ["quantile_bins", "rank_bins", "tile_bins"]
    ].values.tolist() == [[1, 1, 1]]


def test_every_rfm_score_combination_maps_to_a_segment(spark):
    scores_df = create_df(
        spark,
        "r_score int, f_score int, m_score int",
        list(product(range(1, 6), repeat=3)),
    )
    assert Counter(
        segment for (segment,) in collect_tuples(scores_df, rfm_segment())
    ) == {
        "Champions": 20,
        "Loyal Customers": 25,
        "Recent Customers": 20,
        "Potential Loyalist": 6,
        "At Risk": 20,
        "Cant Lose Them": 5,
        "Hibernating": 8,
        "Needs Attention": 21,
    }
