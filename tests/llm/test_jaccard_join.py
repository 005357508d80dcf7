"""Test the Jaccard similarity join against a brute-force comparison of all documents that share a shingle."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import find_similar_groups
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_documents,
    edge_case_texts,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.llm.count_tree import CountTree
from tillroll.llm.jaccard_join import link_similar
from tillroll.llm.queries import similar_documents


def test_sample_matches_brute_force(spark, data_dir, sample):
    expected = find_similar_groups(
        dict(collect_tuples(sample("documents"), "doc_id", "text")), 3, 90
    )
    assert sorted(collect_tuples(similar_documents(spark, data_dir))) == expected


def test_count_tree_returns_exactly_the_pairs_whose_bound_meets_threshold():
    points = np.random.default_rng(1).poisson(6, (700, 4)).astype(np.uint8)
    point_ids = np.arange(len(points))
    counts = points.astype(int)
    actual = np.concatenate(
        list(CountTree(points, point_ids).search(points, point_ids, 80))
    )
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    expected = np.argwhere(
        100 * overlap
        >= 80 * (counts.sum(axis=1)[:, None] + counts.sum(axis=1) - overlap)
    )
    assert sorted(actual.tolist()) == expected.tolist()


def make_skewed_texts():
    """Generate many borderline near-duplicates, an edit chain, exact duplicates, and texts dominated by one passage."""
    rng = random.Random(9)
    original, chain_text, passage = (
        generate_text(rng, 100),
        generate_text(rng, 100),
        generate_text(rng, 60),
    )
    texts = [replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(150)]
    texts += [chain_text := replace_random_words(rng, chain_text, 2) for _ in range(25)]
    texts += [
        f"{passage} {generate_text(rng, rng.choice([10, 20, 60]))[: rng.randint(5, 300)]}"
        for _ in range(80)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("count_links", [True, False])
def test_tiling_skewed_blocks_does_not_drop_or_duplicate_links(spark, count_links):
    texts = make_skewed_texts()
    actual = link_similar(
        documents(spark, texts), count_links=count_links, n_groups=8, chunk_size=6
    )
    assert sorted(collect_tuples(actual)) == [
        row[: 3 + count_links] for row in find_similar_groups(texts, 5, 80)
    ]


@pytest.mark.parametrize("width, min_percent", [(1, 50), (2, 100)])
def test_short_texts_with_small_vocabulary_match_brute_force(
    spread, width, min_percent
):
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(rng.choices("aAbcdefghijkl", k=rng.randint(0, 5)))
        for doc_id in range(150)
    }
    actual = link_similar(documents(spread, texts), width, min_percent)
    assert sorted(collect_tuples(actual)) == find_similar_groups(
        texts, width, min_percent
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        3 * size + variant: " ".join(f"{size}:{word}" for word in range(length))
        for size in range(1, 40)
        for variant, length in enumerate([10 * size, 9 * size - size % 2])
    }
    expected = find_similar_groups(texts, 1, 90)
    assert (
        sorted(collect_tuples(link_similar(documents(spark, texts), 1, 90))) == expected
    )
    assert [n_links for _, _, _, n_links in expected[:4]] == [0, 0, 1, 1]


def test_handles_edge_cases_and_empty_input(spark):
    assert sorted(
        collect_tuples(link_similar(edge_case_documents(spark), 3, 90))
    ) == find_similar_groups(edge_case_texts(), 3, 90)
    assert collect_tuples(link_similar(documents(spark, {}))) == []
