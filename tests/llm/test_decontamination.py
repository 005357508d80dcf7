"""Test benchmark decontamination against a reference dynamic-programming edit distance."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import edit_distance
from tests.llm.support import (
    ITEMS_SCHEMA,
    documents,
    edge_case_documents,
    edge_case_rows,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.llm.decontamination import find_leaks, flag_contaminated
from tillroll.llm.edit_search import Normaliser, PassageIndex, edit_distances
from tillroll.llm.queries import contaminated_documents


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.casefold()))


def add_typos(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@given(
    st.text("abc", min_size=1, max_size=150), st.text("abc", min_size=1, max_size=150)
)
def test_bit_parallel_edit_distance_matches_reference_for_ints_and_arrays(
    pattern, text
):
    def build_match_masks(pattern):
        return [
            sum(
                1 << i for i, pattern_char in enumerate(pattern) if pattern_char == char
            )
            for char in text
        ]

    assert min(
        edit_distances(build_match_masks(pattern), len(pattern))
    ) == edit_distance(pattern, text, anywhere=True)
    pattern_64 = (pattern * 64)[:64]
    distances = edit_distances(
        np.array(build_match_masks(pattern_64), np.uint64)[:, None],
        np.array([64], np.uint64),
    )
    assert min(distances)[0] == edit_distance(pattern_64, text, anywhere=True)


@pytest.mark.parametrize("error_percent", [0, 1, 10, 30])
def test_search_returns_exactly_the_matches_within_edit_threshold(error_percent):
    rng = random.Random(error_percent)
    normaliser = Normaliser()
    passages = [
        normalise_text("".join(rng.choices("abcé ", k=size)))
        for size in (6, 19, 20, 45, 70, 130)
    ]
    texts = ["", "...", passages[3][:25], passages[3][25:]]
    for passage in passages * 12:
        mutated = add_typos(
            rng,
            passage,
            rng.randint(0, 2 + len(passage) * error_percent // 60),
            "abcX-",
        )
        texts.append(
            "".join(rng.choices("ab ", k=rng.choice([0, 9])))
            + mutated.upper()
            + "b" * rng.choice([0, 9])
        )
    expected = [
        (text_index, passage_index, distance)
        for text_index, text in enumerate(texts)
        for passage_index, passage in enumerate(passages)
        if (distance := edit_distance(passage, normalise_text(text), anywhere=True))
        <= len(passage) * error_percent // 100
    ]
    assert (
        sorted(PassageIndex(passages, error_percent).search(*normaliser.joined(texts)))
        == expected
    )
    assert 10 < len(expected)


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir, sample):
    items = [
        (item_id, normalise_text(text))
        for item_id, text in sorted(
            collect_tuples(sample("benchmark"), "item_id", "text")
        )
    ]
    texts = [
        (doc_id, normalise_text(text))
        for doc_id, text in collect_tuples(sample("documents"), "doc_id", "text")
    ]
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts
    }
    actual = contaminated_documents(spark, data_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in actual)


def test_finds_fuzzy_matches_across_multiple_item_blocks(spread):
    rng = random.Random(7)
    items = [generate_text(rng, 30) for _ in range(6)]
    texts = {
        i: f"{generate_text(rng, 50)} {add_typos(rng, item, 8, 'xyz')}"
        for i, item in enumerate(items)
    }
    expected = [
        (i, i, edit_distance(normalise_text(items[i]), normalise_text(texts[i]), True))
        for i in texts
    ]
    docs = documents(spread, texts | {10: items[0][:100], 11: generate_text(rng, 500)})
    assert_same_rows(
        find_leaks(
            docs,
            create_df(spread, ITEMS_SCHEMA, list(enumerate(items))),
            block_chars=500,
        ),
        expected,
    )


def test_handles_edge_cases_and_empty_input(spark):
    texts = edge_case_texts()
    docs = edge_case_documents(spark)
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, texts[11][:90]),
        (5, texts[2**63 - 1][-200:]),
        (6, "a" * 50),
    ]
    items = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, rows + rows))
    leaks = find_leaks(docs, items)
    assert_same_rows(
        leaks,
        [(None, None, 0), (10, 6, 0), (11, None, 0), (12, None, 0), (2**63 - 1, 5, 0)],
    )
    expected_flags = [
        (doc_id, doc_id in (None, 10, 11, 12, 2**63 - 1))
        for doc_id, _ in edge_case_rows()
    ]
    assert_same_rows(
        flag_contaminated(docs, leaks).select("doc_id", "contaminated"), expected_flags
    )
    assert (
        collect_tuples(find_leaks(docs, create_df(spark, ITEMS_SCHEMA, [])))
        == collect_tuples(find_leaks(documents(spark, {}), items))
        == []
    )
