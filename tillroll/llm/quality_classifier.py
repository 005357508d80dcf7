"""Train a byte-level quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length

from tillroll.functions.draws import ticket
from tillroll.llm.batches import split_batches
from tillroll.llm.byte_network import ByteNetwork, chunk_text
from tillroll.llm.tables import text_or_empty
from tillroll.sources.scratch import materialize, scratch_scope

_BATCH_BYTES = 2**21


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 4000,
    max_bytes: int = 2**25,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on the `text` of a reproducible random sample of the documents labelled 0 or 1 in `labels`.

    The sample is limited to `max_examples` documents and `max_bytes` of text. Only the sample is collected to the
    driver, regardless of corpus size. Documents are never truncated; any over the remaining byte budget are skipped.

    Null labels and labels with no matching document are dropped. Multiple labels for a document are averaged, and rows
    with the same id count as one example. If there are no examples, the network is returned untrained.
    """
    valid_labels = labels.filter(col(label).cast("double").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col(label).cast("double")).alias("target")
    )
    sort_keys = [ticket("doc_id", seed, "examples"), "doc_id"]
    labelled = _select_content_bytes(docs).join(
        broadcast(targets.orderBy(*sort_keys).limit(max_examples)), "doc_id"
    )

    with scratch_scope(docs.sparkSession):
        sample = materialize(
            labelled.groupBy("doc_id", "target").agg(F.max("content").alias("content"))
        )
        remaining_bytes, skipped_ids = max_bytes, []
        for doc_id, size in (
            sample.select("doc_id", length("content")).orderBy(*sort_keys).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                skipped_ids.append(doc_id)
        examples = sorted(sample.filter(~col("doc_id").isin(skipped_ids)).collect())

    network = ByteNetwork(seed=seed)
    if examples:
        texts = [chunk_text(example.content) for example in examples]
        network.train(texts, np.array([example.target for example in examples]), steps)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 based solely on its full `text`.

    Requires no shuffle. Null text is scored as empty. Rows with a null or duplicate id are scored individually.
    Other columns are ignored.
    """

    def score_batches(batches):
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            scores = network.probabilities(
                [chunk_text(text) for text in batch["content"].to_pylist()]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return _select_content_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _select_content_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("content")
    )
