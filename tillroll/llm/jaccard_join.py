"""Exact Jaccard similarity self-join on document word shingles, using count-vector R-trees.

1. Documents with identical shingle sets are deduplicated to one representative with a copy count.
2. Sets are assigned to *blocks* by their rarest non-unique shingles (prefix filtering), which guarantees that similar
   sets share a block. Common lines and passages therefore do not produce large blocks.
3. Large blocks are split into *tiles* of bounded size. In each tile, an R-tree over the count vectors finds candidate
   pairs whose similarity upper bound meets the threshold. These are then verified against the full sets.
4. Each tile emits its connected components and per-member link counts, never the individual pairs.

Counting all shingles would shuffle several times the corpus size, so steps 2 and 3 first run on *sketches*: a set's
count vector and its smallest shingles. Full sets are only materialized for the candidates found in that pass.
"""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.batches import split_batches, counts_to_offsets, slice_by_weight
from tillroll.llm.count_tree import CountTree, count_vector
from tillroll.llm.crowds import with_largest_component_flag
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.tables import select_texts_by_id
from tillroll.operators.graph import connected_components
from tillroll.sources.scratch import materialize, release, stored_result

_BATCH_BYTES = 2**21
_SHINGLES_PER_MEMBER = 500
_BLOCKS_PER_CHUNK = 4

# A sketch extends past the prefix required by prefix filtering by about 1 / _LOOKAHEAD of the minimum overlap.
_LOOKAHEAD = 20

Size = TypeVar("Size", int, Column)


class _JoinSettings(NamedTuple):
    width: int
    min_percent: int
    n_groups: int
    chunk_size: int

    def min_overlap(self, size: Size) -> Size:
        """Return the minimum overlap between a set of this size and any match, which is also a match's minimum size."""
        return _int_div(size * self.min_percent + 99, 100)

    def early_overlap(self, size: Size) -> Size:
        """Return how many of the smallest shingles shared with a match are guaranteed to be in the set's sketch."""
        return _int_div(self.min_overlap(size) - 1, _LOOKAHEAD) + 1

    def sketch_size(self, size: int) -> int:
        return size - self.min_overlap(size) + self.early_overlap(size)


@stored_result
def link_similar(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    n_groups: int = 64,
    chunk_size: int = 512,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `min_percent`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `n_links` (the number of other documents it matches). Counting links is quadratic in the size of a near-duplicate
    cluster. With `count_links=False`, that column is omitted and the cost is linear in the cluster size.

    `n_groups` is the dimension of the count vectors, and a tile holds two chunks of about `chunk_size` documents.
    Neither affects the result.

    Null texts and texts without words have no shingles and no links (see `shingle_sets`). Rows with a null id are
    dropped, and rows with the same id are treated as one document (see `select_texts_by_id`). Other columns are ignored.
    """
    if min(width, n_groups, chunk_size) < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "sizes must be positive, and min_percent must lie from 1 to 100"
        )
    settings = _JoinSettings(width, min_percent, n_groups, chunk_size)
    texts = select_texts_by_id(docs)
    sketches = materialize(_compute_shingle_sets(texts, settings, settings.sketch_size))
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    classes = materialize(
        by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    candidates = _find_candidates(sketches, classes, settings).hint("shuffle_hash")
    # Release the sketches before shuffling the texts so that both never occupy disk at the same time.
    digests = materialize(sketches.select("doc_id", "n_shingles", "digest"))
    release(sketches)
    sets = materialize(
        _compute_shingle_sets(
            texts.join(candidates, "doc_id", "semi"), settings, lambda size: size
        )
    )
    blocks = _blocks(sets, settings.min_overlap(col("n_shingles")), settings)
    members = materialize(blocks.join(classes.drop("digest"), "doc_id"))
    tile_results = (_search_all if count_links else _search_until_connected)(
        members, sets, settings
    )

    representatives = classes.join(
        _compute_components(tile_results).select(
            col("node").alias("doc_id"), "component"
        ),
        "doc_id",
        "left",
    )
    representatives = representatives.join(
        tile_results.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
        "doc_id",
        "left",
    ).select(
        "digest",
        coalesce("component", "doc_id").alias("component"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    linked = digests.join(
        materialize(representatives.filter(col("n_links") > 0)), "digest", "left"
    )
    count_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
    return linked.select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        *count_cols
    )


def _int_div(value: Size, divisor: int) -> Size:
    return (
        call_function("div", value, lit(divisor))
        if isinstance(value, Column)
        else value // divisor
    )


def _compute_shingle_sets(
    texts: DataFrame, settings: _JoinSettings, prefix_length: Callable[[int], int]
) -> DataFrame:
    """Compute each set's size, 128-bit `digest`, count vector (`point`) and `prefix_length(size)` smallest `shingles`."""

    def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, arrays))), np.concatenate(arrays)
        )

    def shingle_batches(batches):
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            sets = list(shingle_sets(batch["text"], settings.width))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "point": to_list_array(
                        [count_vector(shingles, settings.n_groups) for shingles in sets]
                    ),
                    "shingles": to_list_array(
                        [shingles[: prefix_length(len(shingles))] for shingles in sets]
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, point array<int>, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


@stored_result
def _find_candidates(
    sketches: DataFrame, classes: DataFrame, settings: _JoinSettings
) -> DataFrame:
    """Return the ids of distinct sets that may have a match. Members of oversized blocks are included without a search."""

    def search_block(block: pa.Table) -> pa.Table:
        members = block.combine_chunks().to_batches()[0]
        all_indices = np.arange(len(block))
        query, member = _candidates(members, all_indices, all_indices, settings).T
        return block.select(["doc_id"]).take(np.unique(query[query != member]))

    min_sketch_overlap = settings.early_overlap(settings.min_overlap(col("n_shingles")))
    blocks = _blocks(
        sketches.join(classes, "doc_id", "semi"), min_sketch_overlap, settings
    )
    members = materialize(blocks.select("doc_id", "block"))
    oversized_blocks = materialize(
        members.groupBy("block").count().filter(col("count") > 2 * settings.chunk_size)
    )
    points = members.join(oversized_blocks, "block", "anti").join(
        sketches.select("doc_id", "point"), "doc_id"
    )
    candidates = points.groupBy("block").applyInArrow(search_block, "doc_id long")
    return candidates.union(
        members.join(oversized_blocks, "block", "semi").select("doc_id")
    ).distinct()


def _blocks(sets: DataFrame, min_overlap: Column, settings: _JoinSettings) -> DataFrame:
    """Return one row per set and `block`, with its `earlier_blocks`. A pair is verified only in its first common block.

    When sets are ordered by document frequency, the rarest shingle a pair shares precedes all its other shared shingles.
    A set therefore only needs the blocks of shingles with at least `min_overlap` shingles remaining, inclusive. The
    blocking key is the smallest id containing the shingle, so near-duplicates share a few blocks, not one per shingle.
    """
    postings = sets.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    shared_postings = postings.join(
        materialize(doc_freqs.filter(col("holders") > 1)), "shingle"
    )
    shingle_counts = shared_postings.groupBy(
        "doc_id", "n_shingles", "holders", "first_holder"
    ).count()
    freq_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("first_holder")
    )
    ranked = shingle_counts.withColumn(
        "remaining", F.sum("count").over(freq_desc_window)
    )
    prefix_keys = ranked.filter(col("remaining") >= min_overlap).select(
        "doc_id", "n_shingles", "first_holder"
    )
    prefix_keys = materialize(prefix_keys.distinct())

    block = pmod(
        xxhash64("first_holder"),
        lit(1 + prefix_keys.count() * _BLOCKS_PER_CHUNK // settings.chunk_size),
    )
    shared_keys = prefix_keys.join(
        materialize(prefix_keys.groupBy("first_holder").count().filter("count > 1")),
        "first_holder",
        "semi",
    )
    doc_blocks = shared_keys.groupBy("doc_id", "n_shingles").agg(
        sort_array(collect_set(block)).alias("blocks")
    )
    exploded = doc_blocks.select("*", posexplode("blocks").alias("rank", "block"))
    return exploded.select(
        "doc_id",
        "n_shingles",
        "block",
        F.slice("blocks", 1, col("rank")).alias("earlier_blocks"),
    )


def _search_all(
    members: DataFrame, sets: DataFrame, settings: _JoinSettings
) -> DataFrame:
    chunks = _assign_chunks(members.withColumn("settled", lit(False)), settings)
    return _search_tiles(chunks, _unresolved_partner_chunks(), sets, settings)


def _search_until_connected(
    members: DataFrame, sets: DataFrame, settings: _JoinSettings
) -> DataFrame:
    """Compare each chunk with itself and adjacent chunks, then search only the tiles that could still merge components."""
    chunks = _assign_chunks(members.withColumn("settled", lit(False)), settings)
    chunk = col("chunk")
    adjacent_chunks = sequence(
        greatest(chunk - 1, lit(0)), least(chunk + 1, col("n_chunks") - 1)
    )
    tile_results = _search_tiles(chunks, adjacent_chunks, sets, settings)
    large_block_members = chunks.filter(col("n_chunks") > 2).select(*members.columns)
    if large_block_members.isEmpty():
        return tile_results
    chunks = _assign_chunks(
        with_largest_component_flag(
            large_block_members, _compute_components(tile_results), "block", "doc_id"
        ),
        settings,
    )
    return tile_results.unionByName(
        _search_tiles(chunks, _unresolved_partner_chunks(), sets, settings)
    )


def _assign_chunks(members: DataFrame, settings: _JoinSettings) -> DataFrame:
    """Hash-partition each block with pairs to compare into `n_chunks`. The first `n_open` hold the non-`settled` members."""
    chunk_fraction = (
        greatest(lit(1.0), col("n_shingles") / _SHINGLES_PER_MEMBER)
        / settings.chunk_size
    )
    weight = least(chunk_fraction, lit(1.0))
    is_settled = col("settled")
    doc_hash = xxhash64("doc_id")
    n_open, n_settled = (
        ceil(F.sum(when(condition, weight).otherwise(0)))
        for condition in (~is_settled, is_settled)
    )
    block_sizes = members.groupBy("block").agg(
        n_open.alias("n_open"),
        (n_open + n_settled).alias("n_chunks"),
        count("*").alias("size"),
    )
    block_sizes = materialize(
        block_sizes.filter((col("size") > 1) & (col("n_open") > 0)).drop("size")
    )
    settled_chunk = col("n_open") + pmod(doc_hash, col("n_chunks") - col("n_open"))
    chunk = when(is_settled, settled_chunk).otherwise(pmod(doc_hash, "n_open"))
    return members.join(block_sizes, "block").withColumn("chunk", chunk)


def _unresolved_partner_chunks() -> Column:
    return sequence(
        lit(0), when(col("settled"), col("n_open")).otherwise(col("n_chunks")) - 1
    )


def _search_tiles(
    chunks: DataFrame, partner_chunks: Column, sets: DataFrame, settings: _JoinSettings
) -> DataFrame:
    """Replicate each member to the tiles that pair its chunk with `partner_chunks`, then search each tile."""
    replicated = chunks.join(
        sets.select("doc_id", "point", "shingles"), "doc_id"
    ).withColumn("partner", explode(partner_chunks))
    tile_keys = least("chunk", "partner").alias("first"), greatest(
        "chunk", "partner"
    ).alias("second")
    tiles = replicated.select(
        "block",
        *tile_keys,
        "chunk",
        "doc_id",
        "copies",
        "earlier_blocks",
        "point",
        "shingles"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.combine_chunks().to_batches()[0], settings)

    by_tile = tiles.groupBy("block", "first", "second")
    return materialize(
        by_tile.applyInArrow(search, "doc_id long, root long, n_links long")
    )


def _search_tile(tile: pa.RecordBatch, settings: _JoinSettings) -> pa.Table:
    """Return the linked members with their tile-local component `root` and `n_links`, counting duplicate copies."""
    doc_id, copies, chunk = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "chunk")
    )
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    indexed_rows = np.flatnonzero(chunk == first)
    query_rows = np.flatnonzero(chunk == second)
    shingles = tile["shingles"]
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)

    pairs = _candidates(tile, indexed_rows, query_rows, settings)
    pairs = pairs[(pairs[:, 0] < pairs[:, 1]) | (first != second)]
    pairs = pairs[_intersection_sizes(tile["earlier_blocks"], pairs) == 0]
    overlap = _intersection_sizes(shingles, pairs)
    pairs = pairs[
        100 * overlap >= settings.min_percent * (sizes[pairs].sum(axis=1) - overlap)
    ]

    n_links = np.bincount(
        pairs.ravel(), copies[pairs[:, ::-1]].ravel(), len(tile)
    ).astype(np.int64)
    members = pa.table(
        {
            "doc_id": doc_id,
            "root": doc_id[_find_component_roots(pairs, len(tile))],
            "n_links": n_links,
        }
    )
    return members.filter(n_links > 0)


def _candidates(
    tile: pa.RecordBatch,
    indexed_rows: np.ndarray,
    query_rows: np.ndarray,
    settings: _JoinSettings,
) -> np.ndarray:
    """Return the (query row, indexed row) pairs whose count-vector similarity bound meets the threshold."""
    counts = tile["point"].flatten().to_numpy()
    points = counts.reshape(len(tile), -1).astype(np.min_scalar_type(counts.max()))
    pair_batches = (
        CountTree(points, indexed_rows).search(points, query_rows, settings.min_percent)
        if len(indexed_rows)
        else ()
    )
    return np.concatenate([np.empty((0, 2), np.int64), *pair_batches])


def _intersection_sizes(sets: pa.ListArray, pairs: np.ndarray) -> np.ndarray:
    """Compute each pair's exact intersection size, using bitsets over the values that occur in more than one set."""
    values = sets.flatten().to_numpy()
    set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())
    if not len(pairs) or not len(values):
        return np.zeros(len(pairs), np.int64)
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_ids] > 1
    bit_by_value = np.cumsum(counts > 1)
    bit_index = bit_by_value[value_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit_by_value[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (set_ids[is_shared], bit_index // 64),
        np.uint64(1) << (bit_index % 64).astype(np.uint64),
    )
    pair_batches = (
        pairs[rows].T
        for rows in slice_by_weight(np.full(len(pairs), bitsets.shape[1]), 2**17)
    )
    return np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in pair_batches
        ]
    )


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(roots, np.maximum(*edges.T), np.minimum(*edges.T))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def _compute_components(tile_results: DataFrame) -> DataFrame:
    return connected_components(
        tile_results.filter(col("doc_id") != col("root"))
        .select("doc_id", "root")
        .toDF("a", "b")
    )
