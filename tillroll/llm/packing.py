"""Pack documents into training sequences so that similar documents are adjacent."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    unhex,
)

from tillroll.llm.batches import ddl_to_arrow_schema, to_record_batch, split_batches
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.tables import sanitise_utf8, select_texts_by_id
from tillroll.llm.tokenizing import Encoder
from tillroll.operators.ordering import with_running_total
from tillroll.sources.scratch import materialize

_HASHED_DIMENSIONS = 1024
_BATCH_BYTES = 2**23
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_in_hilbert_order(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Concatenate all documents in Hilbert curve order and split the token stream into sequences.

    Each document is encoded as the token ids of its `text` followed by `end_id`. Its hashed token counts are randomly
    projected down to `dimensions`, and the Hilbert index of that point is its sort key. Ties are broken by `doc_id`, so
    the result is independent of input partitioning. Only keys and lengths are range-sorted; the ids are shuffled once.

    No sequence needs padding: the remainder of the stream is split into sequences whose lengths are powers of two.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, its `ids` as little-endian 32-bit
    integers, the document's token count (`doc_tokens`), its `sequence_id` (consecutive from 0) and its `offset` in
    that sequence.

    Null or empty text is encoded as just `end_id`. Rows with a null id are dropped, and rows with the same id form one
    document (see `select_texts_by_id`). Other columns are ignored.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 63:
        raise ValueError(
            "sequence_length must be positive, and dimensions must lie from 1 to 63"
        )
    encoded = materialize(
        _encode(select_texts_by_id(docs), tokenizer_path, dimensions, seed)
    )
    totals = with_running_total(
        encoded.select("doc_id", "key", "doc_tokens"), ["key", "doc_id"], "doc_tokens"
    )
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

    def split_docs(batches):
        for batch in split_batches(batches, "ids", _BATCH_BYTES // 4):
            pieces = (
                piece
                for row in batch.to_pylist()
                for piece in _pieces(sequence_length, end_id, **row)
            )
            yield to_record_batch(list(pieces), schema)

    return (
        encoded.select("doc_id", "ids", "id_bytes")
        .join(totals.drop("key"), "doc_id")
        .mapInArrow(split_docs, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, and its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", F.hex("ids").alias("digits")))
    )
    ids = unhex(array_join("pieces.digits", "")).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    boundary_columns = col("pieces.doc_id").alias("doc_ids"), col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids, *boundary_columns)


def _encode(
    texts: DataFrame, tokenizer_path: str, dimensions: int, seed: int
) -> DataFrame:
    """Return each text's Hilbert `key` and token `ids`, stored in the smallest type that fits the vocabulary."""
    # Workers cache broadcast values across tasks, so storing the encoder there also preserves its word cache.
    state = texts.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches):
        if "encoder" not in state.value:
            state.value["encoder"] = Encoder(state.value["definition"])
        encoder = state.value["encoder"]
        projection = np.random.default_rng(seed).standard_normal(
            (_HASHED_DIMENSIONS, dimensions)
        )
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            documents = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": _compute_document_hilbert_keys(documents, projection),
                    "doc_tokens": [len(ids) + 1 for ids in documents],
                    "id_bytes": [encoder.id_type.itemsize] * len(documents),
                    "ids": [ids.tobytes() for ids in documents],
                }
            )

    schema = "doc_id long, key long, doc_tokens long, id_bytes long, ids binary"
    return texts.select("doc_id", sanitise_utf8()).mapInArrow(encode_batches, schema)


def _compute_document_hilbert_keys(
    documents: Sequence[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    def project(ids: np.ndarray) -> np.ndarray:
        buckets = ids * np.uint32(0x9E3779B1) // np.uint32(2**32 // _HASHED_DIMENSIONS)
        vector = np.sqrt(np.bincount(buckets, minlength=_HASHED_DIMENSIONS))
        vector -= vector.mean()
        return vector @ projection / (np.sqrt(vector @ vector) or 1)

    # Projections of a unit vector are standard normal, so this logistic function spreads them evenly over the grid.
    bits = min(63 // projection.shape[1], 32)
    uniform_coords = 0.5 + 0.5 * np.tanh(
        0.85 * np.array([project(ids) for ids in documents])
    )
    return hilbert_keys((uniform_coords * (2**bits - 1)).round().astype(np.int64), bits)


def _pieces(
    sequence_length: int,
    end_id: int,
    doc_id: int,
    ids: bytes,
    id_bytes: int,
    doc_tokens: int,
    running_total: int,
    group_total: int,
) -> Iterator[tuple]:
    tokens = np.full(doc_tokens, end_id, "<u4")
    start = 0
    tokens[:-1] = np.frombuffer(ids, f"u{id_bytes}")
    while start < doc_tokens:
        sequence_id, offset, size = _locate_sequence(
            running_total - doc_tokens + start, group_total, sequence_length
        )
        piece = tokens[start : start + size - offset]
        yield doc_id, start, len(
            piece
        ), piece.tobytes(), doc_tokens, sequence_id, offset
        start += len(piece)


def _locate_sequence(
    position: int, total_tokens: int, sequence_length: int
) -> tuple[int, int, int]:
    """Return the sequence id, offset within the sequence and sequence size for a position in the token stream."""
    sequence_id, offset = divmod(position, sequence_length)
    remaining = total_tokens - sequence_id * sequence_length
    if remaining >= sequence_length:
        return sequence_id, offset, sequence_length
    while offset >= (size := 2 ** (remaining.bit_length() - 1)):
        sequence_id = sequence_id + 1
        offset = offset - size
        remaining = remaining - size
    return sequence_id, offset, size
