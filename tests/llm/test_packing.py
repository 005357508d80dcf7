"""Test sequence packing against the reference tokenizer, and verify the Hilbert curve invariants."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_documents, edge_case_texts, words
from tests.support import collect_tuples
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.packing import assemble_sequences, pack_in_hilbert_order
from tillroll.llm.queries import VOCABULARY_FILE, packed_pieces
from tillroll.llm.tokenizing import Encoder, get_tokenizer_path


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return Encoder(
        Path(path).read_text(encoding="utf-8"), max_words=60
    ), Tokenizer.from_file(path)


TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "e",
    "́",
    "Σ",
    "İ",
    "7",
    ".",
    "The",
    "<|endoftext|>",
    "😀",
]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_with_word_cache_matches_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    actual = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def tokenize_to_bytes(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: np.array(token_ids, "<u4").tobytes()
        for doc_id, token_ids in ids.items()
    }


def assert_packed_without_padding(pieces, expected, sequence_length):
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            seq_lengths[piece.sequence_id],
        ) and piece.length > 0
        assert 4 * piece.doc_tokens == len(expected[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert {doc_id: 4 * count for doc_id, count in doc_lengths.items()} == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    n_full, remainder = divmod(sum(doc_lengths.values()), sequence_length)
    tail_lengths = [
        2**bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    assert seq_lengths == dict(enumerate([sequence_length] * n_full + tail_lengths))


def test_packs_each_sample_token_exactly_once(spark, data_dir, sample):
    expected = tokenize_to_bytes(
        dict(collect_tuples(sample("documents"), "doc_id", "text"))
    )
    pieces = packed_pieces(spark, data_dir).collect()
    assert_packed_without_padding(pieces, expected, 2048)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            expected[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, spread):
    expected = tokenize_to_bytes(edge_case_texts())
    pieces = pack_in_hilbert_order(
        edge_case_documents(spread).repartition(5),
        get_tokenizer_path(VOCABULARY_FILE),
        sequence_length=100,
    )
    assert_packed_without_padding(pieces.collect(), expected, 100)
    reconstructed = defaultdict(bytes)
    for _, token_bytes, doc_ids, offsets in sorted(
        collect_tuples(assemble_sequences(pieces))
    ):
        for doc_id, (start, end) in zip(
            doc_ids, pairwise([*offsets, len(token_bytes)])
        ):
            reconstructed[doc_id] += token_bytes[4 * start : 4 * end]
    assert reconstructed == expected
    baseline = pack_in_hilbert_order(
        edge_case_documents(spark),
        get_tokenizer_path(VOCABULARY_FILE),
        sequence_length=100,
    )
    assert sorted(collect_tuples(baseline)) == sorted(collect_tuples(pieces))


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(8)
    topics = [words(rng, 40) for _ in range(8)]
    texts = {
        doc_id: " ".join(rng.choices(topics[doc_id % 8], k=150) + words(rng, 20))
        for doc_id in range(400)
    }
    first_pieces = pack_in_hilbert_order(
        documents(spark, texts), get_tokenizer_path(VOCABULARY_FILE)
    ).filter("start = 0")
    topic_order = [
        doc_id % 8
        for doc_id, in collect_tuples(
            first_pieces.orderBy("sequence_id", "offset"), "doc_id"
        )
    ]
    assert np.mean([a == b for a, b in pairwise(topic_order)]) > 4 / 8


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_tuples(
            pack_in_hilbert_order(
                documents(spark, {}), get_tokenizer_path(VOCABULARY_FILE)
            )
        )
        == []
    )
