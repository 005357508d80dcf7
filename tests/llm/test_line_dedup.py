"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
from itertools import combinations

import pytest
import regex

from tests.llm.brute_force import components, edit_distance
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_documents,
    edge_case_texts,
    words,
)
from tests.support import (
    get_join_row_counts,
    get_physical_plan,
    collect_tuples,
    written_plans,
)
from tillroll.llm import line_dedup
from tillroll.llm.line_dedup import _Linker, remove_similar_lines
from tillroll.llm.queries import deduplicated_lines
from tillroll.llm.tables import read_corpus_table
from tillroll.sources.scratch import materialize


def reference_line_dedup(texts, min_percent=80):
    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
    }
    tokens = {
        pos: tuple(regex.findall(r"[\p{L}\p{Nd}\p{M}]+", line.lower()))
        for pos, line in lines.items()
    }
    first_positions = {
        tokens[pos]: pos
        for pos in sorted(lines, reverse=True)
        if len(" ".join(tokens[pos])) >= 10
    }
    token_sets = {line: set(line) for line in first_positions}

    def is_similar(a, b):
        """Check a lower bound first to skip the slow edit distance for most pairs: each missing word costs an edit."""
        max_edits = (100 - min_percent) * max(len(a), len(b)) // 100
        lower_bound = max(abs(len(a) - len(b)), len(token_sets[a] - token_sets[b]))
        return lower_bound <= max_edits and edit_distance(a, b) <= max_edits

    links = [
        (first_positions[a], first_positions[b])
        for a, b in combinations(first_positions, 2)
        if is_similar(a, b)
    ]
    representatives = set(components(first_positions.values(), links).values())
    for doc_id, text in sorted(texts.items()):
        positions = [(doc_id, i) for i in range((text or "").count("\n") + 1)]
        retained = [
            lines[pos]
            for pos in positions
            if pos in representatives or tokens[pos] not in first_positions
        ]
        yield doc_id, "\n".join(retained), len(positions), len(positions) - len(
            retained
        )


def test_sample_matches_brute_force_without_python_udfs(spark, small_dir):
    with written_plans() as plans:
        cleaned = deduplicated_lines(spark, small_dir)
    plans.append(get_physical_plan(cleaned))
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian")
    )
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    assert sorted(collect_tuples(cleaned)) == list(reference_line_dedup(texts))


@pytest.mark.parametrize("min_percent", [80, 55])
def test_matches_pairs_at_similarity_threshold_but_not_below(spark, min_percent):
    """Pair each synthetic line, some with few distinct words, with a copy that has words replaced, added or deleted."""
    rng, texts = random.Random(5), {}
    for doc_id in range(400):
        length = 4 + doc_id % 50
        line = (
            words(rng, length) if doc_id % 7 else rng.choices(words(rng, 3), k=length)
        )
        mutated = list(line)
        edit_ops = rng.choice([[(1, 1)], [(1, 0)], [(0, 1)], [(1, 1), (1, 0), (0, 1)]])
        for pos in sorted(
            rng.sample(
                range(length), length * (100 - min_percent) // 100 + doc_id // 300
            ),
            reverse=True,
        ):
            n_deleted, n_inserted = rng.choice(edit_ops)
            mutated[pos : pos + n_deleted] = words(rng, n_inserted)
        texts[doc_id] = f"{' '.join(line)}\n{' '.join(mutated)}"
    expected = list(reference_line_dedup(texts, min_percent))
    assert (
        sorted(
            collect_tuples(remove_similar_lines(documents(spark, texts), min_percent))
        )
        == expected
    )
    assert 300 <= sum(n_removed for _, _, _, n_removed in expected) < 400


@pytest.mark.parametrize("crowd_size", [2, 1000])
def test_large_clusters_are_identical_with_or_without_pairwise_bucket_comparison(
    spark, crowd_size
):
    """The two base lines have the same words, and thus the same SimHash, but word order keeps their clusters apart."""
    rng = random.Random(3)
    original = words(rng, 60)
    lines = [
        replace_random_words(rng, " ".join(line), rng.randint(0, 4))
        for line in (original, original[::-1])
        for _ in range(60)
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}
    expected = list(reference_line_dedup(texts, min_percent=92))
    actual = remove_similar_lines(
        documents(spark, texts), min_percent=92, crowd_size=crowd_size
    )
    assert sorted(collect_tuples(actual)) == expected
    assert (
        len(lines) - len(set(lines)) + 10
        < sum(n_removed for _, _, _, n_removed in expected)
        == len(lines) - 2
    )


def embed_passage(rng, passage, filler_words):
    pos = rng.randint(0, len(filler_words))
    return " ".join(filler_words[:pos] + passage + filler_words[pos:])


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    """All synthetic lines contain the same passage, and ten of them have a near-duplicate."""
    rng, pair_counts = random.Random(6), []
    passage = words(rng, 30)
    texts = {
        doc_id: embed_passage(rng, passage, words(rng, 30)) for doc_id in range(400)
    }
    texts |= {
        400 + doc_id: replace_random_words(rng, texts[doc_id], 12)
        for doc_id in range(10)
    }

    def spy_on_verified(linker, pairs, lines, original_verified=_Linker._verified):
        pair_counts.append(pairs.count())
        return original_verified(linker, pairs, lines)

    monkeypatch.setattr(_Linker, "_verified", spy_on_verified)
    removed = remove_similar_lines(documents(spark, texts)).where("n_removed > 0")
    assert sorted(collect_tuples(removed, "doc_id")) == [
        (doc_id,) for doc_id in range(400, 410)
    ]
    assert sum(pair_counts) < 3 * len(texts)


def test_merges_split_cluster_without_all_pairs_join(spark, monkeypatch):
    """Patch cluster detection to split synthetic near-duplicates of a single line into two clusters."""
    rng, join_counts = random.Random(9), []
    original = " ".join(words(rng, 50))
    texts = {doc_id: replace_random_words(rng, original, 2) for doc_id in range(300)}

    def split_into_two_clusters(linker, hot_bucket_lines):
        return hot_bucket_lines.selectExpr(
            "line", "min(line) OVER (PARTITION BY place.doc_id % 2) AS flood"
        )

    def spy_on_verified(linker, pairs, lines, original_verified=_Linker._verified):
        join_counts.extend(get_join_row_counts(pairs))
        return original_verified(linker, pairs, lines)

    monkeypatch.setattr(_Linker, "_floods", split_into_two_clusters)
    monkeypatch.setattr(_Linker, "_verified", spy_on_verified)
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: join_counts.extend(get_join_row_counts(df)) or materialize(df),
    )
    assert collect_tuples(
        remove_similar_lines(documents(spark, texts)).where("n_removed = 0"), "doc_id"
    ) == [(0,)]
    assert max(join_counts) <= 50 * len(texts)


@pytest.mark.parametrize(("min_percent", "crowd_size"), [(80, 0), (80, 4), (55, 2)])
def test_finds_all_matches_among_lines_dominated_by_shared_passage(
    spark, min_percent, crowd_size
):
    """The synthetic lines are so close to the threshold that a single chance word match decides the outcome."""
    rng, texts = random.Random(7), {}
    for length in range(5, 35):
        vocabulary = words(rng, rng.choice([3, 8, 30]))
        passage = (
            words(rng, length) if length % 4 else rng.choices(vocabulary, k=length)
        )
        for _ in range(12):
            filler_words = rng.choices(
                vocabulary,
                k=length * (100 - min_percent) // min_percent + rng.randint(-1, 3),
            )
            texts[len(texts)] = replace_random_words(
                rng, embed_passage(rng, passage, filler_words), rng.randint(0, 1)
            )
    expected = list(reference_line_dedup(texts, min_percent))
    assert (
        sorted(
            collect_tuples(
                remove_similar_lines(
                    documents(spark, texts), min_percent, crowd_size=crowd_size
                )
            )
        )
        == expected
    )
    assert 40 < sum(n_removed for _, _, _, n_removed in expected) < 280


def test_each_segment_is_probed_once_when_all_candidates_are_in_one_pass(
    spark, monkeypatch
):
    """Each synthetic line splits into 15 segments, and ten lines have a near-duplicate."""
    rng, segment_counts = random.Random(12), []
    texts = {doc_id: " ".join(words(rng, 60)) for doc_id in range(200)}
    texts |= {
        200 + doc_id: replace_random_words(rng, texts[doc_id], 12)
        for doc_id in range(10)
    }

    def spy_on_pieces(linker, *args, original_pieces=_Linker._pieces):
        segments = original_pieces(linker, *args)
        segment_counts.append(segments.count())
        return segments

    monkeypatch.setattr(_Linker, "_pieces", spy_on_pieces)
    removed = remove_similar_lines(documents(spark, texts)).where("n_removed > 0")
    assert sorted(collect_tuples(removed, "doc_id")) == [
        (doc_id,) for doc_id in range(200, 210)
    ]
    assert sum(segment_counts) == 15 * len(texts)


def test_repetitive_lines_do_not_cause_join_explosion(spark, monkeypatch):
    """Each synthetic line repeats a single word. Only the first two are close enough in length to match."""
    texts = {1: "again " * 3000, 2: "again " * 2400, 3: "again " * 1919}
    join_counts = []
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: join_counts.extend(get_join_row_counts(df)) or materialize(df),
    )
    assert collect_tuples(
        remove_similar_lines(documents(spark, texts)).where("n_removed > 0"), "doc_id"
    ) == [(2,)]
    assert max(join_counts) <= 3000 + 2400 + 1919


def test_ignores_case_and_punctuation_and_keeps_short_lines(spread):
    texts = {
        2: "SIGN UP -- for our newsletter!\r\n\nYes.\nOwn words here",
        1: "Yes.\n\nSign up for our newsletter\n" * 2,
    }
    assert sorted(collect_tuples(remove_similar_lines(documents(spread, texts)))) == [
        (1, "Yes.\n\nSign up for our newsletter\nYes.\n\n", 7, 1),
        (2, "\nYes.\nOwn words here", 4, 1),
    ]


def test_compares_very_long_lines_without_truncation(spark):
    rng = random.Random(4)
    tokens = words(rng, 6000)
    huge_line = " ".join(words(rng, 150_000))
    texts = {
        1: " ".join(tokens),
        2: replace_random_words(rng, " ".join(tokens), 3),
        3: " ".join(tokens[:4000] + tokens[:3999:-1]),
    }
    texts |= {
        4: " ".join(tokens[-500:] + tokens),
        5: huge_line,
        6: replace_random_words(rng, f"more {huge_line}", 3),
    }
    removed = remove_similar_lines(documents(spark, texts)).where("n_removed > 0")
    assert sorted(collect_tuples(removed, "doc_id")) == [(2,), (4,), (6,)]


def test_handles_edge_cases_and_empty_input(spark):
    assert sorted(
        collect_tuples(remove_similar_lines(edge_case_documents(spark)))
    ) == list(reference_line_dedup(edge_case_texts()))
    assert collect_tuples(remove_similar_lines(documents(spark, {}))) == []
