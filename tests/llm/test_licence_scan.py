"""Test the suffix automaton against naive substring search, and licence detection on realistic text variations."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    create_duckdb_with_tables,
    replace_random_words,
    edge_case_documents,
    edge_case_rows,
    edge_case_texts,
    generate_text,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_tuples
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.licences import TEMPLATES
from tillroll.llm.queries import equivalent_sql, licence_labels
from tillroll.llm.suffix_automaton import SuffixAutomaton

MIT_TEXT = next(text for label, text in TEMPLATES if label == "mit")


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    def find_matches(query):
        return [
            (i, end)
            for i, seq in enumerate(sequences)
            for end in range(len(seq) + 1)
            if seq[:end].endswith(query)
        ]

    longest_matches = [
        (
            end,
            max(
                (
                    size
                    for size in range(1, end + 1)
                    if find_matches(text[end - size : end])
                ),
                default=0,
            ),
        )
        for end in range(len(text) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    actual = [
        (end, size, automaton.ends[state])
        for end, size, state in automaton.matching_statistics(text)
    ]
    assert actual == [
        (end, size, find_matches(text[end - size : end]))
        for end, size in longest_matches
        if size
    ]


def test_sample_matches_sql_without_shuffle(spark, data_dir, sample):
    actual = licence_labels(spark, data_dir)
    connection = create_duckdb_with_tables(documents=sample("documents"))
    assert_matches_sql(
        actual.drop("labels", "score"), connection, equivalent_sql("licence_mentions")
    )
    assert ("cc-by", "cc-by,cc-by-nc") in collect_tuples(
        actual, "base_labels", "labels"
    )
    assert "Exchange" not in get_physical_plan(actual)


def test_mentions_in_edge_case_texts_match_sql(spark, tmp_path):
    texts = edge_case_texts() | {
        1: "cc cc BY_cc-by;MIT\nLicense",
        2: "mit licenses, émit license, MİT license, mit license",
        3: "GNU General Public GNU General Public License apache license",
        4: generate_text(random.Random(1), 30_000) + " Apache License",
    }
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = licence_labels(spark, str(tmp_path))
    assert_matches_sql(
        actual.drop("labels", "score"),
        create_duckdb_with_tables(documents=docs),
        equivalent_sql("licence_mentions"),
    )


def test_distinguishes_each_template_from_similar_licences(spark):
    rng = random.Random(2)
    texts = {
        i: f"{generate_text(rng, 20)} {text} {generate_text(rng, 20)}"
        for i, (_, text) in enumerate(TEMPLATES)
    }
    for row in scan_licences(documents(spark, texts)).collect():
        assert list(map(tuple, row.notices)) == [
            (TEMPLATES[row.doc_id][0], 20, row.n_words - 20, 1.0)
        ]


def test_chains_matches_across_edits_only_when_ordered_and_nearby(spark):
    rng, words = random.Random(3), MIT_TEXT.split()
    prefix = " ".join(words[:80])
    suffix = " ".join(words[80:])
    texts = {
        1: replace_random_words(rng, " ".join(words), 8),
        2: f"# {prefix}\n# {generate_text(rng, 20)}\n# {suffix}",
        3: f"{prefix} {generate_text(rng, 40)} {suffix}",
        4: f"{suffix} {prefix}",
        5: f"{MIT_TEXT} All rights reserved. {MIT_TEXT}",
        6: generate_text(rng, 500),
    }
    actual = sorted(scan_licences(documents(spark, texts)).collect())
    labels = [[notice.label for notice in row.notices] for row in actual]
    assert labels == [
        ["mit"],
        ["mit"],
        [],
        [],
        ["mit", "all-rights-reserved", "mit"],
        [],
    ]
    assert [round(row.score, 1) for row in actual] == [0.9, 1.0, 0.5, 0.5, 1.0, 0.0]


def test_handles_edge_cases_blank_template_and_empty_input(spark):
    assert collect_tuples(
        scan_licences(edge_case_documents(spark)), "doc_id", "score"
    ) == [(doc_id, 0.0) for doc_id, _ in edge_case_rows()]
    assert collect_tuples(
        scan_licences(documents(spark, {1: "cc by"}), [("blank", "")], {})
    ) == [(1, 2, [], [], 0.0)]
    assert collect_tuples(scan_licences(documents(spark, {}))) == []
