"""Tests for the corpus pipeline stages on injected cases, edge-case rows and empty input."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    ITEMS_SCHEMA,
    documents,
    replace_random_words,
    edge_case_documents,
    edge_case_texts,
    generate_text,
    words,
)
from tests.support import create_df, collect_tuples
from tillroll.llm.line_dedup import _Linker
from tillroll.sources.scratch import materialize


def write_corpus(spark, corpus_dir, docs, benchmark_items):
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_df(spark, ITEMS_SCHEMA, list(enumerate(benchmark_items))).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(60)}
    benchmark_item = generate_text(rng, 90)
    footer = "Subscribe to our newsletter."
    injected_texts = {
        100: "too short",
        101: generate_text(rng, 150).replace(" ", "$$$ "),
        102: f"{generate_text(rng, 150)}\n{footer}",
        103: f"{generate_text(rng, 150)}\n{footer.upper()}",
        104: clean_texts[0],
        105: replace_random_words(rng, clean_texts[1].replace("\n", " "), 2),
        106: f"{generate_text(rng, 90)} {replace_random_words(rng, benchmark_item, 1)} {generate_text(rng, 60)}",
        107: f"{generate_text(rng, 90)} {benchmark_item} {generate_text(rng, 60)}",
        108: f"{generate_text(rng, 90)} {benchmark_item} {generate_text(rng, 60)}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, create_df(spark, DOCUMENTS_SCHEMA, rows), [benchmark_item]
    )
    stage_inputs = []

    def capture_inputs(stage):
        return lambda spark, docs, corpus_dir: stage_inputs.append(
            sorted(collect_tuples(docs))
        ) or stage(spark, docs, corpus_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)

    ids_by_stage = [{row[0] for row in stage_rows} for stage_rows in stage_inputs] + [
        {doc_id for doc_id, in collect_tuples(packed_df, "doc_id")}
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{100, 101}, {104}, {105}, {106, 107, 108}, set()]
    without_footer = injected_texts[103].rpartition("\n")[0]
    assert stage_inputs[-1] == [
        *rows[:60],
        rows[62],
        (103, without_footer, "en", "web", len(without_footer)),
    ]


def test_near_duplicate_with_multiple_edited_lines_is_not_packed(spark, tmp_path):
    """The synthetic near-duplicate keeps the original line breaks and has two words replaced in every third line."""
    rng = random.Random(2)
    clean_texts = {doc_id: generate_text(rng, 900) for doc_id in range(60)}
    near_duplicate = "\n".join(
        line if i % 3 else replace_random_words(rng, line, 2)
        for i, line in enumerate(clean_texts[0].split("\n"))
    )
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | {100: near_duplicate}).items()
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    corpus_dir = write_corpus(spark, tmp_path, docs, [generate_text(rng, 90)])
    assert (100,) in collect_tuples(
        corpus_pipeline.drop_low_quality(spark, docs, corpus_dir), "doc_id"
    )
    assert {
        doc_id
        for doc_id, in collect_tuples(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    } == set(clean_texts)


@pytest.mark.parametrize(
    "name, gone",
    [
        ("quality_rules", set(edge_case_texts()) - {11, 12, 2**63 - 1}),
        ("line_dedup", {12}),
        ("near_duplicates", {12}),
        ("decontamination", {10}),
        ("packing", set()),
    ],
)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, tmp_path, name, gone
):
    docs = edge_case_documents(spark)
    corpus_dir = write_corpus(spark, tmp_path, docs, ["a" * 40, None])
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes and all(
            row.n_removed == {"n_removed": 1} for row in result_df.collect()
        )
    assert sorted(doc_id for doc_id, in collect_tuples(result_df, "doc_id")) == sorted(
        set(edge_case_texts()) - gone
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, {}), [])
    ).isEmpty()


def test_line_dedup_finds_near_duplicate_without_all_pairs_comparison(
    spark, monkeypatch
):
    """Uses synthetic lines that all end with the same passage."""
    rng, pair_counts = random.Random(8), []
    passage = words(rng, 40)
    texts = {doc_id: " ".join(words(rng, 40) + passage) for doc_id in range(200)}

    def spy_verify_pairs(linker, pairs, lines, wrapped=_Linker._verified):
        pair_counts.append(pairs.count())
        return wrapped(linker, pairs, lines)

    monkeypatch.setattr(_Linker, "_verified", spy_verify_pairs)
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark,
        documents(spark, texts | {200: replace_random_words(rng, texts[7], 16)}),
        "",
    )
    assert dict(collect_tuples(deduplicated_df, "doc_id", "text")) == texts
    assert sum(pair_counts) < 3 * len(texts)


def test_line_dedup_skips_word_ranking_for_lines_with_low_overlap_with_large_cluster(
    spark, monkeypatch
):
    """Uses synthetic near-duplicates of one line, plus lines sharing one aligned or three shifted n-grams with it."""
    rng, ranked_ids = random.Random(9), []
    original = words(rng, 60)
    texts = {doc_id: " ".join(original[:4] + words(rng, 56)) for doc_id in range(50)}
    texts |= {
        doc_id: " ".join(words(rng, 47) + original[:12] + words(rng, 1))
        for doc_id in range(50, 100)
    }
    near_duplicates = {
        doc_id: replace_random_words(rng, " ".join(original), 1)
        for doc_id in range(100, 160)
    }

    def spy_rarest_words(
        linker, candidate_lines, hot_keys, wrapped=_Linker._rarest_words
    ):
        ranked_ids.extend(
            doc_id for doc_id, in collect_tuples(candidate_lines, "place.doc_id")
        )
        return wrapped(linker, candidate_lines, hot_keys)

    monkeypatch.setattr(_Linker, "_rarest_words", spy_rarest_words)
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, documents(spark, texts | near_duplicates), ""
    )
    assert dict(collect_tuples(deduplicated_df, "doc_id", "text")) == texts | {
        100: near_duplicates[100]
    }
    assert sorted(ranked_ids) == list(near_duplicates)
