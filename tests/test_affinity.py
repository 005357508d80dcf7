"""Test frequent itemset counts and graph algorithms against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    create_fact_df,
    create_df,
    get_physical_plan,
    make_sale,
    collect_tuples,
    written_plans,
)
from tillroll.operators import graph
from tillroll.operators.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from tillroll.operators.graph import connected_components, page_rank
from tillroll.reports import affinity
from tillroll.session import session_settings

_rng = random.Random(3)
BASKETS = [
    set(_rng.sample(range(-3, 22), _rng.choice([1, 2, 3, 4, 5, 9, 14])))
    for _ in range(70)
] + [set(range(-3, 60))]


def create_basket_sales_df(spark, baskets):
    sales = [
        make_sale("2024-01-01", invoice=str(i), product=product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    ignored_sales = [
        make_sale("2024-01-01", invoice="0", product=7, **overrides)
        for overrides in ({"cancelled": True}, {"quantity": None})
    ]
    return create_fact_df(spark, sales + sales[:20] + ignored_sales)


def brute_force_itemsets(size, min_baskets):
    counts = Counter(
        itemset
        for basket in BASKETS[:-1]
        for itemset in combinations(sorted(basket), size)
    )
    return {
        itemset: count + 1
        for itemset, count in counts.items()
        if count + 1 >= min_baskets
    }


@pytest.mark.parametrize(
    "min_baskets, lines_per_block", [(2, 100), (5, 20), (2, 4), (5, 4), (5, 1)]
)
def test_pair_counts_are_exact_for_any_block_size(spread, min_baskets, lines_per_block):
    expected = [
        (*pair, count) for pair, count in brute_force_itemsets(2, min_baskets).items()
    ]
    assert_same_rows(
        find_frequent_pairs(
            Baskets.of(create_basket_sales_df(spread, BASKETS), lines_per_block),
            min_baskets,
        ),
        expected,
    )


def test_pair_counts_are_exact_when_products_span_chunks_and_arrow_batches(
    spread, monkeypatch
):
    monkeypatch.setattr("tillroll.operators.baskets.PARTNERS_PER_PIECE", 190)
    expected = [(*pair, count) for pair, count in brute_force_itemsets(2, 5).items()]
    with session_settings(
        spread, {"spark.sql.execution.arrow.maxBytesPerBatch": "200"}
    ):
        assert_same_rows(
            find_frequent_pairs(Baskets.of(create_basket_sales_df(spread, BASKETS)), 5),
            expected,
        )


@pytest.mark.parametrize("probe_cost", [0, 0.15])
def test_pair_counts_include_skipped_baskets_when_products_span_chunks(
    spread, monkeypatch, probe_cost
):
    monkeypatch.setattr("tillroll.operators.baskets.PARTNERS_PER_PIECE", 190)
    monkeypatch.setattr("tillroll.operators.baskets.PROBE_COST", probe_cost)
    expected = [(*pair, count) for pair, count in brute_force_itemsets(2, 7).items()]
    assert_same_rows(
        find_frequent_pairs(
            Baskets.of(create_basket_sales_df(spread, BASKETS), lines_per_block=10), 7
        ),
        expected,
    )


def test_itemset_counts_are_exact(spread):
    expected = [
        (list(itemset), count)
        for size in (2, 3, 4)
        for itemset, count in brute_force_itemsets(size, 4).items()
    ]
    assert any(len(itemset) == 4 for itemset, _ in expected)
    baskets = Baskets.of(create_basket_sales_df(spread, BASKETS), lines_per_block=10)
    assert_same_rows(find_frequent_itemsets(baskets, 4, max_size=4), expected)


def test_many_large_baskets_are_counted_without_semi_join(spark):
    large_baskets = [set(_rng.sample(range(100, 400), 130)) for _ in range(40)]
    with written_plans() as plans:
        pairs = find_frequent_pairs(
            Baskets.of(
                create_basket_sales_df(spark, large_baskets), lines_per_block=64
            ),
            5,
        )
    counts = Counter(
        pair for basket in large_baskets for pair in combinations(sorted(basket), 2)
    )
    assert sorted(collect_tuples(pairs)) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 5
    )
    assert not any("LeftSemi" in plan for plan in [*plans, get_physical_plan(pairs)])


def test_oversized_baskets_are_counted_without_generating_all_pairs(spark):
    """Generating all product pairs for these four invoices would produce over three billion rows."""
    all_products = range(40_000)
    fact_df = create_basket_sales_df(
        spark, [all_products] * 4 + [{product} for product in all_products] + [{1, 2}]
    )
    assert collect_tuples(find_frequent_pairs(Baskets.of(fact_df), 5)) == [(1, 2, 5)]


def test_long_path_and_star_each_form_one_connected_component(spark):
    path_nodes = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(path_nodes),
        *((1000, leaf) for leaf in range(900, 1000)),
        (-1, -2),
    ]
    expected = (
        [(node, 0, 300) for node in path_nodes]
        + [(node, 900, 101) for node in range(900, 1001)]
        + [
            (-1, -2, 2),
            (-2, -2, 2),
        ]
    )
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def exact_page_rank(edges):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes,
            (weights > 0).sum(axis=0),
            (pytest.approx(score, rel=0.001) for score in scores),
        )
    )


def test_centrality_matches_exact_page_rank(spark):
    actual = sorted(
        collect_tuples(affinity.centrality(create_basket_sales_df(spark, BASKETS)))
    )
    assert actual == exact_page_rank(
        [(*pair, count) for pair, count in brute_force_itemsets(2, 2).items()]
    )
    assert sum(score for _, _, score in actual) == pytest.approx(1)


def test_page_rank_converges_on_chunked_hub_with_attached_path(spark):
    edges = (
        [(0, leaf, leaf) for leaf in range(1, 30)]
        + [(a, b, 2) for a, b in pairwise(range(29, 40))]
        + [(50, 51, 1000)]
    )
    ranks_df = page_rank(
        create_df(spark, "a long, b long, weight long", edges), max_links_per_piece=4
    )
    assert sorted(collect_tuples(ranks_df)) == exact_page_rank(edges)


def test_small_disconnected_component_does_not_slow_page_rank_convergence(
    spark, monkeypatch
):
    """Scores on a three-node path oscillate, so plain power iteration would need over 40 iterations to converge."""
    edges = [(a, b, 50 + a) for a, b in combinations(range(8), 2)] + [
        (20, 21, 2),
        (21, 22, 2),
    ]
    monkeypatch.setattr(graph, "_step", spy_step := Mock(wraps=graph._step))
    assert sorted(
        collect_tuples(
            page_rank(create_df(spark, "a long, b long, weight long", edges))
        )
    ) == exact_page_rank(edges)
    assert spy_step.call_count <= 24


def test_page_rank_iteration_processes_few_rows_regardless_of_edge_count(
    spread, monkeypatch
):
    row_counts = set()

    def spy_step(edge_chunks, scores, *args, wrapped=graph._step):
        row_counts.update((edge_chunks.count(), scores.count()))
        return wrapped(edge_chunks, scores, *args)

    monkeypatch.setattr(graph, "_step", spy_step)
    edges = [(a, b, 1 + a * b % 7) for a, b in combinations(range(60), 2)]
    assert sorted(
        collect_tuples(
            page_rank(create_df(spread, "a long, b long, weight long", edges))
        )
    ) == exact_page_rank(edges)
    assert max(row_counts) <= 3
