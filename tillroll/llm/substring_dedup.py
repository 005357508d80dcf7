"""Exact substring deduplication: remove long repeated byte strings from a corpus using sharded suffix sorting.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash among its substrings of
a fixed shorter length, so equal windows have equal anchors. A *passage* is a run of windows with the same anchor.
Sharding passages by anchor therefore co-locates all occurrences of a window, and suffix sorting makes them adjacent.

Before any text is shuffled, passages with a unique anchor are dropped and identical passages are counted and
deduplicated. Anchors that are still skewed are split by re-segmenting their passages with longer anchor substrings.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    lit,
    struct,
    zeroifnull,
)

from tillroll.llm.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    split_batches,
    counts_to_offsets,
    concat_ranges,
)
from tillroll.llm.induced_sort import sort_suffixes
from tillroll.llm.spill import DiskQueue, SpillSpace
from tillroll.llm.tables import select_texts_by_id
from tillroll.sources.scratch import materialize, release, scratch_path, stored_result

_SPAN_SCHEMA = "doc_id long, start long, length long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
_BATCH_BYTES = 2**22
_MIN_BYTES_PER_TASK = 2**18
_WINDOWS_PER_BATCH = 2**17
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**21,
    memory_bytes: int = 2**24,
    max_passages_per_anchor: int = 2000,
) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `min_bytes` bytes that occurs elsewhere in the corpus.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans`, and the `kept` bytes. All
    occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries. Spans are byte ranges, so `kept` may not be valid UTF-8.

    Each task sorts shards of about `shard_bytes` sequentially. The sort tuples take 24 times that much space; each
    queue holds `memory_bytes` in memory and spills the rest to shared storage. Anchors with more than
    `max_passages_per_anchor` passages are split. These tuning parameters do not affect the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with a null id are dropped,
    and the rest are deduplicated by id (see `select_texts_by_id`). Other columns are ignored.
    """
    if min(min_bytes, shard_bytes, memory_bytes, max_passages_per_anchor) < 1:
        raise ValueError("all sizes must be positive")
    texts = select_texts_by_id(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    spans = _find_repeated_spans(
        texts, min_bytes, shard_bytes, memory_bytes, max_passages_per_anchor
    )
    result_schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def apply_removals(batches):
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            rows = zip(
                *(batch[name].to_pylist() for name in ("doc_id", "content", "spans"))
            )
            yield to_record_batch(
                [
                    (doc_id, len(text), *_remove_spans(text, spans or ()))
                    for doc_id, text, spans in rows
                ],
                result_schema,
            )

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(array("start", "length")).alias("spans")
    )
    return texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        apply_removals, _RESULT_SCHEMA
    )


@stored_result
def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    shard_bytes: int,
    memory_bytes: int,
    max_passages: int,
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated windows."""
    spill_dir = scratch_path(texts.sparkSession, "spill")
    max_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sort_shards(batches):
        for _, shard in groupby(_assign_shards(batches, shard_bytes), itemgetter(0)):
            with SpillSpace(spill_dir, memory_bytes) as spill_space:
                yield from _find_repeats_in_shard(
                    map(itemgetter(1), shard), min_bytes, spill_space
                )

    # `choices` is the number of candidate anchor substrings per window. At 1, only equal windows share an anchor.
    segments = texts.withColumn("start", lit(0).cast("long"))
    choices = max(1, min_bytes * 16 // 25)
    span_dfs = []
    while True:
        passages = _find_candidate_passages(segments, min_bytes, choices)
        first_span = F.min(struct("doc_id", "start", "length")).alias("first")
        distinct = materialize(
            passages.groupBy("anchor", "digest").agg(
                first_span, count("*").alias("copies")
            )
        )
        duplicates = passages.join(
            distinct.filter(col("copies") > 1), ["anchor", "digest"], "semi"
        )
        span_dfs.append(duplicates.select("doc_id", "start", "length"))

        anchor_stats = distinct.groupBy("anchor").agg(
            count("*").alias("size"), F.min("copies").alias("fewest")
        )
        is_skewed = (col("size") > max_passages) & lit(choices > 1)
        unresolved = materialize(
            anchor_stats.filter(col("fewest") == 1).select(
                "anchor", is_skewed.alias("crowded")
            )
        )
        candidate_spans = distinct.join(unresolved, "anchor").select(
            "first.*", "anchor", "crowded"
        )
        candidates = materialize(_with_content(candidate_spans, texts))
        total_bytes, n_skewed = candidates.agg(
            zeroifnull(F.sum("length")), count_if("crowded")
        ).first()
        # Suffix sorting costs far more per byte than adaptive query execution assumes when it coalesces partitions.
        n_tasks = min(1 + total_bytes // _MIN_BYTES_PER_TASK, max_tasks)
        partitioned = candidates.filter(~col("crowded")).repartition(n_tasks, "anchor")
        span_dfs.append(
            partitioned.sortWithinPartitions("anchor").mapInArrow(
                sort_shards, _SPAN_SCHEMA
            )
        )
        if not n_skewed:
            return reduce(DataFrame.unionByName, span_dfs)
        segments = candidates.filter("crowded")
        choices = max(1, choices // 16)


def _find_candidate_passages(
    segments: DataFrame, min_bytes: int, choices: int
) -> DataFrame:
    """Return the span, `anchor` and `digest` of each passage whose anchor repeats, even within the same passage."""

    def split_passages(batches):
        splitter = _PassageSplitter(min_bytes, choices)
        for batch in split_batches(batches, "content", _WINDOWS_PER_BATCH // 2):
            yield from splitter.passages(batch)

    schema = f"{_SPAN_SCHEMA}, anchor long, digest long, sites int"
    passages = materialize(
        segments.select("doc_id", "start", "content").mapInArrow(split_passages, schema)
    )
    anchors = materialize(
        passages.groupBy("anchor")
        .agg(F.sum("sites").alias("sites"))
        .filter(col("sites") > 1)
    )
    candidates = materialize(passages.drop("sites").join(anchors, "anchor", "semi"))
    release(passages, anchors)
    return candidates


class _PassageSplitter:
    """Splits texts into passages of at most `choices` windows."""

    def __init__(self, min_bytes: int, choices: int):
        self._min_bytes = min_bytes
        self._choices = choices
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_BATCH + min_bytes, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def passages(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        content, offsets = _concat_with_offsets(batch["content"])
        window_ends = np.maximum(offsets[:-1], offsets[1:] - self._min_bytes + 1)
        for chunk_start in range(
            0, len(content) - self._min_bytes + 1, _WINDOWS_PER_BATCH
        ):
            anchor, anchor_at_end = self._anchors(
                content[
                    chunk_start : chunk_start + _WINDOWS_PER_BATCH + self._min_bytes - 1
                ]
            )
            boundaries = np.clip(
                np.append(offsets, window_ends) - chunk_start, 0, len(anchor)
            )
            runs = np.union1d(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, boundaries)
            n_splits = -(-np.diff(runs) // self._choices)
            splits = np.repeat(runs[:-1], n_splits) + self._choices * concat_ranges(
                np.zeros_like(n_splits), n_splits
            )

            # Two windows in a passage can only be equal if the anchor recurs at the end of a window after the first.
            anchor_at_end[splits] = False
            sites = 1 + np.logical_or.reduceat(anchor_at_end, splits).astype(np.int32)
            start = chunk_start + splits
            length = np.diff(splits, append=len(anchor)) + self._min_bytes - 1
            row = offsets.searchsorted(start, "right") - 1
            in_bounds = start < window_ends[row]
            row = row[in_bounds]
            start = start[in_bounds]
            length = length[in_bounds]
            byte_ranges = zip(start.tolist(), (start + length).tolist())
            digest = np.array(
                [xxhash.xxh3_64_intdigest(content[a:b]) for a, b in byte_ranges],
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": batch["start"].to_numpy()[row] + start - offsets[row],
                    "length": length,
                    "anchor": anchor[splits[in_bounds]].view(np.int64),
                    "digest": digest.view(np.int64),
                    "sites": sites[in_bounds],
                }
            )

    def _anchors(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether it equals the hash of the window's last substring."""
        width = self._min_bytes - self._choices + 1
        prefix_sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(content, np.uint8) * self._powers[1 : len(content) + 1],
            out=prefix_sums[1:],
        )
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * self._inverse_powers[
            : len(prefix_sums) - width
        ]
        min_hashes, n_covered = hashes, 1
        while n_covered < self._choices:
            step = min(n_covered, self._choices - n_covered)
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            n_covered = n_covered + step
        return min_hashes, min_hashes == hashes[self._choices - 1 :]


def _concat_with_offsets(contents: pa.Array) -> tuple[bytes, np.ndarray]:
    return b"".join(contents.to_pylist()), counts_to_offsets(
        pc.binary_length(contents).to_numpy()
    )


def _with_content(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each passage's bytes as `content`. Passages are grouped by document so a long text is processed once."""

    def extract_content(batches):
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            passage_batch, contents = (
                pa.RecordBatch.from_struct_array(batch["wanted"].flatten()),
                batch["content"].to_pylist(),
            )
            row_indices = np.repeat(
                np.arange(len(batch)), batch["wanted"].value_lengths()
            )
            spans = zip(
                row_indices.tolist(),
                passage_batch["start"].to_pylist(),
                passage_batch["length"].to_pylist(),
            )
            yield passage_batch.append_column(
                "content",
                pa.array([contents[row][start : start + n] for row, start, n in spans]),
            )

    passages_by_doc = passages.groupBy("doc_id").agg(
        collect_list(struct(*passages.columns)).alias("wanted")
    )
    schema = passages.withColumn("content", lit(None).cast("binary")).schema
    return texts.join(passages_by_doc.hint("shuffle_hash"), "doc_id").mapInArrow(
        extract_content, schema
    )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to passages sorted by anchor. A full shard only ends at an anchor boundary."""
    shard_id, n_bytes, last_anchor = 0, 0, None
    for batch in split_batches(batches, "content", 1 + shard_bytes // 16):
        anchors = batch["anchor"].to_numpy()
        if n_bytes >= shard_bytes and anchors[-1] != last_anchor:
            boundary = anchors.searchsorted(last_anchor, "right")
            yield shard_id, batch[:boundary]
            shard_id = shard_id + 1
            n_bytes = 0
            batch = batch[boundary:]
        yield shard_id, batch
        n_bytes = n_bytes + pc.sum(batch["length"]).as_py()
        last_anchor = anchors[-1]


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], min_bytes: int, spill_space: SpillSpace
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort the passages, each terminated by a non-byte sentinel, and yield the spans of repeated windows."""
    passage_spans = [np.empty((0, 3), np.int64)]

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in split_batches(batches, "content", _BATCH_BYTES):
            passage_spans.append(
                np.column_stack(
                    [batch[name].to_numpy() for name in ("doc_id", "start", "length")]
                )
            )
            content, offsets = _concat_with_offsets(batch["content"])
            yield np.insert(
                np.frombuffer(content, np.uint8).astype(np.uint16) + 1, offsets[1:], 0
            )

    repeat_queue = DiskQueue(spill_space, _WINDOWS_PER_BATCH)
    for position, previous_position, lcp in sort_suffixes(
        iter_symbols(), 257, min_bytes, spill_space
    ):
        is_repeat = lcp == min_bytes
        repeat_queue.push(
            np.sort(np.append(position[is_repeat], previous_position[is_repeat]))[
                :, None
            ]
        )

    doc_id, start, length = np.concatenate(passage_spans).T
    offsets = counts_to_offsets(length + 1)
    for rows in repeat_queue.drain():
        window = rows[:, 0]
        passage = offsets.searchsorted(window, "right") - 1
        in_bounds = window + min_bytes < offsets[passage + 1]
        window = window[in_bounds]
        passage = passage[in_bounds]
        is_run_start = np.diff(window, prepend=-2) > 1
        is_run_end = np.diff(window, append=offsets[-1] + 2) > 1
        passage = passage[is_run_start]
        first = window[is_run_start]
        last = window[is_run_end]
        span = {
            "start": start[passage] + first - offsets[passage],
            "length": last - first + min_bytes,
        }
        yield pa.record_batch({"doc_id": doc_id[passage], **span})


def _remove_spans(
    text: bytes, spans: Iterable[list[int]]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans, and return the merged spans and the text with them removed."""
    merged_spans, kept_chunks, merged_end = [], [], 0
    for start, length in sorted(spans):
        if merged_spans and start <= merged_end:
            merged_start = merged_spans.pop()[0]
        else:
            merged_start = start
            kept_chunks.append(text[merged_end:start])
        merged_end = max(merged_end, start + length)
        merged_spans.append((merged_start, merged_end - merged_start))
    return merged_spans, b"".join([*kept_chunks, text[merged_end:]])
