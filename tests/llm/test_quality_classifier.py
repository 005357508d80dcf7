"""Test the byte network against a loop-based reference, numerical gradients and held-out labels."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tillroll.llm import queries
from tillroll.llm.byte_network import CHUNK_STRIDE, PADDING, ByteNetwork, chunk_text
from tillroll.llm.quality_classifier import score_quality, train_classifier

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(
    spark, data_dir, sample, monkeypatch
):
    def spy_train_classifier(docs, labels):
        training_ids.update(doc_id for doc_id, in collect_tuples(labels, "doc_id"))
        return train_classifier(docs, labels)

    training_ids = set()
    monkeypatch.setattr(queries, "train_classifier", spy_train_classifier)
    predictions = (
        queries.quality_scores(spark, data_dir)
        .join(sample("labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(predictions) == sample("documents").count()
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].dropna(subset="quality")
    assert training_ids and training_ids.isdisjoint(held_out.doc_id)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().mean() > 0.9


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_overlap_and_cover_the_whole_text(size):
    text = random.Random(size).randbytes(size)
    unpadded_chunks = [
        bytes(symbol for symbol in chunk.tolist() if symbol != PADDING)
        for chunk in chunk_text(text)
    ]
    assert (
        b"".join(chunk[:CHUNK_STRIDE] for chunk in unpadded_chunks[:-1])
        + unpadded_chunks[-1]
        == text
    )
    assert all(
        any(text[offset : offset + 17] in chunk for chunk in unpadded_chunks)
        for offset in range(size)
    )


@pytest.fixture
def network():
    network = ByteNetwork(n_filters=3, width=2)
    network.filters = network.filters.astype(np.float64) * 10
    network.filter_bias, network.output_bias = np.array([0.1, -0.5, 0.0]), np.array(
        [0.2]
    )
    network.output = np.linspace(-1, 1, 6)
    return network


CHUNKED_TEXTS = [
    chunk_text(random.Random(size).randbytes(size)) for size in (0, 40, 700, 9000)
]


def test_probabilities_match_reference_implementation(network):
    def reference_probability(chunks):
        first_weights, second_weights = network.filters
        max_pooled = [
            np.max(
                [
                    first_weights[a] + second_weights[b]
                    for a, b in zip(chunk, chunk[1:])
                ],
                axis=0,
            )
            for chunk in chunks
        ]
        activations = np.maximum(max_pooled + network.filter_bias, 0)
        return 1 / (
            1
            + np.exp(
                -(
                    np.append(activations.mean(axis=0), activations.max(axis=0))
                    @ network.output
                    + 0.2
                )
            )
        )

    assert network.probabilities(CHUNKED_TEXTS) == pytest.approx(
        list(map(reference_probability, CHUNKED_TEXTS))
    )


def test_gradients_match_finite_differences(network):
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(CHUNKED_TEXTS))).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(CHUNKED_TEXTS, labels)
    ):
        for index in np.argsort(-np.abs(gradient), axis=None)[:5]:
            baseline_loss = compute_loss()
            parameter.flat[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], abs=1e-4
            )


def test_end_of_long_text_affects_score(spark):
    rng = random.Random(2)
    texts = {
        doc_id: generate_text(rng, rng.choice([30, 300, 900]))
        + " $$$ ###" * (doc_id % 2)
        for doc_id in range(100)
    }
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in texts]
    )
    network = train_classifier(
        documents(spark, texts), labels, max_examples=60, steps=80
    )
    long_text = generate_text(rng, 20_000)
    scores = dict(
        collect_tuples(
            score_quality(
                documents(spark, {0: long_text, 1: long_text + " $$$ ###"}), network
            )
        )
    )
    assert scores[1] < 0.5 < scores[0]


@pytest.mark.parametrize(
    "bounds, n_examples",
    [({}, 6), ({"max_examples": 4}, 4), ({"max_bytes": 70_000}, 3)],
)
def test_training_sample_respects_row_and_byte_limits_without_truncating_texts(
    spark, monkeypatch, bounds, n_examples
):
    rng, training_examples = random.Random(3), []
    texts = {doc_id: rng.randbytes(10_000).hex() for doc_id in range(6)}
    monkeypatch.setattr(
        ByteNetwork,
        "train",
        lambda self, examples, labels, steps: training_examples.extend(examples),
    )
    train_classifier(
        documents(spark, texts),
        create_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in texts]),
        **bounds,
    )
    assert len(training_examples) == n_examples
    assert {chunks.tobytes() for chunks in training_examples} <= {
        chunk_text(text.encode()).tobytes() for text in texts.values()
    }


def test_edge_case_rows_are_scored_independently_of_partitioning(spark, spread):
    def train_and_score(session, n_partitions):
        docs = edge_case_documents(session).repartition(n_partitions)
        label_rows = [
            (None, 1),
            (0, None),
            (-(2**63), 0),
            (6, 1),
            (11, 1),
            (11, 1),
            (12, 0),
            (12, 1),
            (9, 7),
            (99, 1),
        ]
        network = train_classifier(
            docs,
            with_conflicting_columns(create_df(session, LABELS_SCHEMA, label_rows)),
            steps=5,
        )
        return Counter(collect_tuples(score_quality(docs, network)))

    actual = train_and_score(spark, 1)
    assert actual == train_and_score(spread, 5)
    assert Counter(doc_id for doc_id, _ in actual.elements()) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert (
        all(0 <= score <= 1 for _, score in actual)
        and dict(actual.keys())[-1] == dict(actual.keys())[-(2**63)]
    )


def test_score_is_one_half_without_training_labels(spark):
    network = train_classifier(
        documents(spark, {}), create_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_tuples(score_quality(documents(spark, {1: "text"}), network)) == [
        (1, 0.5)
    ]
    assert collect_tuples(score_quality(documents(spark, {}), network)) == []
