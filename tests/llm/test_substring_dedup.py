"""Test external suffix sorting against Python's built-in sort, and substring deduplication against brute-force window counts."""

import heapq
import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pyarrow.fs
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_documents,
    edge_case_texts,
    generate_text,
)
from tests.support import collect_tuples
from tillroll.llm.induced_sort import sort_suffixes
from tillroll.llm.queries import repeated_substrings
from tillroll.llm.spill import DiskQueue, SpillSpace
from tillroll.llm.substring_dedup import remove_duplicate_substrings
from tillroll.llm.tables import read_corpus_table


def assert_suffixes_sorted(text, max_lcp, spill_space):
    batches = sort_suffixes([np.frombuffer(text, np.uint8)], 256, max_lcp, spill_space)
    actual = [
        tuple(row) for batch in batches for row in np.column_stack(batch).tolist()
    ]
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )

    def common_prefix_length(a, b):
        return len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))

    assert actual == [
        (start, prev_start, common_prefix_length(start, prev_start))
        for start, prev_start in zip(expected_order, [len(text), *expected_order])
    ]


@settings(max_examples=150, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(
            [b"a", b"b", b"ab", b"\0", b"\xff", b"cabbac", b"b" * 30, b"ba" * 20]
        ),
        max_size=25,
    ),
    limit=st.sampled_from([1, 5, 255, 400]),
    memory_bytes=st.sampled_from([1500, 2**20]),
)
def test_suffix_order_and_common_prefix_lengths_are_exact(
    tmp_path_factory, parts, limit, memory_bytes
):
    with SpillSpace(str(tmp_path_factory.getbasetemp()), memory_bytes) as spill_space:
        assert_suffixes_sorted(b"".join(parts), limit, spill_space)


@pytest.mark.parametrize("mounted", [True, False])
def test_deeply_recursive_sort_spills_and_cleans_up_files(
    tmp_path, monkeypatch, mounted
):
    if not mounted:
        remote_fs = pyarrow.fs.SubTreeFileSystem("/", pyarrow.fs.LocalFileSystem())
        monkeypatch.setattr(
            "tillroll.llm.spill.open_store", lambda uri: (remote_fs, uri.lstrip("/"))
        )
    prev_text, text = b"b", b"a"
    while len(text) < 4000:
        prev_text, text = text, text + prev_text
    with SpillSpace(str(tmp_path), memory_bytes=6000) as spill_space:
        assert_suffixes_sorted(text, 400, spill_space)
        assert spill_space.n_files > 20
    assert not list(tmp_path.iterdir())


def test_shard_sort_peak_memory_is_below_half_of_total_tuple_size(tmp_path):
    blocks = (
        np.random.default_rng(block % 7).integers(0, 20, 10_000) for block in range(50)
    )
    tracemalloc.start()
    with SpillSpace(str(tmp_path), memory_bytes=2**19) as spill_space:
        n_suffixes = sum(
            len(batch.position) for batch in sort_suffixes(blocks, 20, 400, spill_space)
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == 500_000 and peak_bytes < 24 * n_suffixes / 2


def test_disk_queue_matches_heap_with_pushes_between_batches(tmp_path):
    rng, heap = np.random.default_rng(3), []
    with SpillSpace(str(tmp_path), memory_bytes=1000) as spill_space:
        queue = DiskQueue(spill_space, batch_rows=200)

        def push_random_rows(count):
            keys = rng.integers(0, 300, count)
            queue.push(np.column_stack([keys, -keys]))
            for key in keys.tolist():
                heapq.heappush(heap, [key, -key])

        push_random_rows(3000)
        for batch_index, batch in enumerate(queue.drain()):
            assert batch.tolist() == [heapq.heappop(heap) for _ in batch]
            push_random_rows(max(0, 90 - 5 * batch_index))
        assert not heap and spill_space.n_files > 3


def assert_matches_brute_force(docs, texts, min_bytes, **options):
    rows = remove_duplicate_substrings(docs, min_bytes, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    ]
    assert sorted(actual) == sorted(remove_repeated_substrings(texts, min_bytes))


def test_sample_matches_brute_force(spark, small_dir):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in remove_repeated_substrings(
            texts, 400
        )
    ]
    assert sorted(collect_tuples(repeated_substrings(spark, small_dir))) == sorted(
        expected
    )
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)


def test_handles_length_threshold_document_boundaries_and_long_near_duplicates(spread):
    rng = random.Random(5)
    shared_text, split_text, long_text = (
        generate_text(rng, size).encode("ascii", "ignore").decode()
        for size in (200, 120, 30_000)
    )
    texts = {
        1: f"<{shared_text[:400]}>",
        2: f"[{shared_text[:400]}]",
        3: f"<{shared_text[500:899]}>",
        4: f"[{shared_text[500:899]}]",
    }
    texts |= {
        5: split_text[:300],
        6: split_text[300:],
        7: split_text,
        8: "ab" * 200,
        9: "cd" * 201,
        10: "é" + "e" * 401 + "è",
    }
    texts |= {11: long_text, 12: replace_random_words(rng, long_text, 200)}
    assert_matches_brute_force(documents(spread, texts).coalesce(1), texts, 400)


@pytest.mark.parametrize("min_bytes", [1, 12])
def test_removes_short_duplicates_in_small_alphabet_with_spilling(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = {
        doc_id: "".join(rng.choices("aabé", k=rng.randint(0, 150))) + chr(48 + doc_id)
        for doc_id in range(30)
    }
    assert_matches_brute_force(
        documents(spark, texts), texts, min_bytes, shard_bytes=2000, memory_bytes=20_000
    )


def test_frequent_passage_is_split_using_longer_anchors(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 20)
    texts = {
        doc_id: f"{generate_text(rng, 10)}{passage[rng.randrange(30) :]}{generate_text(rng, 10)}"
        for doc_id in range(120)
    }
    assert_matches_brute_force(
        documents(spark, texts), texts, 60, max_passages_per_anchor=3
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(edge_case_documents(spark), edge_case_texts(), 400)
    assert collect_tuples(remove_duplicate_substrings(documents(spark, {}))) == []
