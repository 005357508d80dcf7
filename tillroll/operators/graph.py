"""Connected components and PageRank on an undirected graph given as an edge list with endpoints `a` and `b`."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillroll.functions.draws import ticket
from tillroll.sources.scratch import materialize, release, stored_result

# Approximate upper limit on the size of a PageRank edge partition. Each partition is processed by one task.
MAX_EDGES_PER_PARTITION = 4_000_000

_EDGES_PER_TASK = 50_000
_ITERATIONS_PER_CHECK = 4


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each edge into two (`node`, `neighbour`) rows, one per direction."""
    a, b = col("a"), col("b")
    endpoints = links.withColumn("node", explode(F.array(a, b)))
    return endpoints.withColumn(
        "neighbour", when(col("node") == a, b).otherwise(a)
    ).drop("a", "b")


@stored_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component` (the smallest node ID) and the component's `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a nearby node with a low
    random rank. This converges in a logarithmic number of iterations, even on a long path graph.
    """
    links = materialize(links.select("a", "b"))
    n_links, mappings = links.count(), []
    # Coalesce small graphs to avoid one task and one file per shuffle partition in each of the many steps.
    n_tasks = 1 + n_links // _EDGES_PER_TASK

    def checkpoint(rows: DataFrame) -> DataFrame:
        return materialize(rows.coalesce(n_tasks))

    while n_links or not mappings:
        rank = partial(ticket, seed=len(mappings), purpose="contraction")
        hops = checkpoint(
            symmetrize_edges(links)
            .groupBy("node")
            .agg(min_by("neighbour", rank("neighbour")).alias("near"))
        )
        # A two-hop lookup contracts a star graph in one iteration, whereas one hop would only halve it.
        leader = when(rank("near") < rank("far"), col("near")).otherwise(col("far"))
        mappings.append(
            checkpoint(
                hops.join(hops.toDF("near", "far"), "near").select(
                    "node", leader.alias("leader")
                )
            )
        )
        links, previous_links = checkpoint(_contract_edges(links, mappings[-1])), links
        release(previous_links, hops)
        n_links = links.count()

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(roots.toDF("leader", "root"), "leader", "left")
        roots = joined.select("node", coalesce("root", "leader").alias("leader"))
    roots = checkpoint(roots) if mappings else roots
    components = checkpoint(
        roots.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
    )
    return roots.join(components, "leader").drop("leader").coalesce(n_tasks)


def _contract_edges(links: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = links.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    without_self_loops = joined.filter(col("leader_a") != col("leader_b"))
    endpoints = least("leader_a", "leader_b"), greatest("leader_a", "leader_b")
    return without_self_loops.select(*endpoints).toDF("a", "b").distinct()


@stored_result
def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_links_per_piece: int = MAX_EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the degree (`n_links`) and weighted PageRank `score` of each `node` in the edge list.

    Each edge `weight` must be positive. A node's strength is its weighted degree. Iterates until the relative error
    of every score is guaranteed to be within `tolerance`.

    Nodes are hashed into blocks, and the edges between two blocks form one partition (`piece`). Each iteration
    shuffles two blocks' score arrays to each partition and back; no per-edge data is shuffled.
    """
    if not 0 <= damping < 1 or tolerance < 1e-9:
        raise ValueError(
            "damping must lie from 0 up to 1, and tolerance must be at least 1e-9"
        )
    links = materialize(links.select("a", "b", "weight"))
    degrees = count("weight").alias("n_links"), F.sum("weight").alias("strength")
    nodes = materialize(symmetrize_edges(links).groupBy("node").agg(*degrees))
    n_nodes, n_edges, total_strength = nodes.agg(
        count("*"), F.sum("n_links"), F.sum("strength")
    ).first()
    if n_nodes == 0:
        return nodes.select("node", "n_links", lit(0.0).alias("score"))

    # Without restarts the scores would be proportional to strength, so it gives a good initial estimate.
    restart = (1 - damping) / n_nodes
    initial_score = restart + damping * col("strength") / total_strength
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(math.sqrt(max(n_cores, n_edges / max_links_per_piece)))
    members = collect_list(struct(*nodes.columns, initial_score.alias("guess"))).alias(
        "members"
    )
    blocks = nodes.groupBy(_hash_to_block("node", n_blocks).alias("block")).agg(members)
    blocks = materialize(
        blocks.select(
            "block", *(f"members.{name}" for name in (*nodes.columns, "guess"))
        )
    )
    scores = blocks.withColumn("previous", col("guess"))

    pieces = _build_edge_partitions(links, blocks, n_blocks).persist()
    try:
        # Populate the cache so Spark knows the edge partitioning and does not reshuffle the edges in each iteration.
        pieces.count()
        error, momentum, stale_scores = math.inf, 0.0, []
        while error > tolerance / (1 + tolerance):
            for _ in range(_ITERATIONS_PER_CHECK):
                scores = materialize(
                    _step(pieces, scores, n_blocks, damping, restart, momentum)
                )
                release(*stale_scores)
                stale_scores = [scores]
            node_scores = scores.select(
                inline(arrays_zip("score", "previous", "strength"))
            )
            previous_error, error = error, _compute_error_bound(
                node_scores, damping, restart
            )
            momentum = momentum or _choose_momentum(error / previous_error, damping)
        return blocks.join(scores, "block").select(
            inline(arrays_zip("node", "n_links", "score"))
        )
    finally:
        pieces.unpersist()


def _hash_to_block(node_column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(node_column), lit(n_blocks)).cast("int")


def _partition_by_block_pair(
    rows: DataFrame, block_a: Column, block_b: Column, n_blocks: int
) -> DataFrame:
    """Repartition rows by unordered block pair, adding the partition ID as `piece`."""
    low = least(block_a, block_b)
    high = greatest(block_a, block_b)
    return _repartition_by_id(
        rows.withColumn("piece", shiftright(high * (high + 1), 1) + low), n_blocks
    )


def _repartition_by_id(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.repartitionById(math.comb(n_blocks + 1, 2), "piece")


def _replicate_node_blocks(blocks: DataFrame, n_blocks: int) -> DataFrame:
    replicas = blocks.withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
    return _partition_by_block_pair(replicas, col("block"), col("other"), n_blocks)


def _build_edge_partitions(
    links: DataFrame, blocks: DataFrame, n_blocks: int
) -> DataFrame:
    """Pack each edge partition into one row of arrays: `weight`, and `a` and `b` as indices into its blocks' nodes."""

    def pack_edges(edges, node_blocks):
        if not edges.num_rows:
            return pa.table({})
        nodes = node_blocks.sort_by("block")["node"].combine_chunks().flatten()
        arrays = {
            endpoint: pc.index_in(edges[endpoint], nodes) for endpoint in "ab"
        } | {"weight": edges["weight"]}
        lists = {
            name: pa.ListArray.from_arrays([0, len(edges)], arr.combine_chunks())
            for name, arr in arrays.items()
        }
        return pa.table({"piece": edges["piece"][:1], **lists})

    weighted = links.dropna().withColumn("weight", col("weight").cast("double"))
    pieces = _partition_by_block_pair(
        weighted, _hash_to_block("a", n_blocks), _hash_to_block("b", n_blocks), n_blocks
    ).groupBy("piece")
    cogrouped = pieces.cogroup(
        _replicate_node_blocks(blocks.select("block", "node"), n_blocks).groupBy(
            "piece"
        )
    )
    packed = cogrouped.applyInArrow(
        pack_edges, "piece int, a array<int>, b array<int>, weight array<double>"
    )
    return _repartition_by_id(packed, n_blocks)


def _step(
    pieces: DataFrame,
    scores: DataFrame,
    n_blocks: int,
    damping: float,
    restart: float,
    momentum: float,
) -> DataFrame:
    """Run one PageRank iteration, computing `score` and the next `guess`. The input `guess` becomes `previous`."""
    per_weight = zip_with(
        "guess", "strength", lambda estimate, strength: damping * estimate / strength
    )
    replicas = _replicate_node_blocks(
        scores.select("block", per_weight.alias("per_weight")), n_blocks
    )
    inputs = replicas.groupBy("piece").agg(
        sort_array(collect_list(struct("block", "per_weight"))).alias("sides")
    )
    contribs = pieces.join(inputs.hint("shuffle_hash"), "piece").mapInArrow(
        _make_score_propagator(), "block int, share array<double>"
    )
    joined = scores.join(
        contribs.groupBy("block").agg(collect_list("share").alias("shares")), "block"
    )

    restarts = array_repeat(lit(restart), size("guess"))
    score = aggregate(
        "shares",
        restarts,
        lambda acc, contrib: zip_with(acc, contrib, lambda x, y: x + y),
    )
    next_estimate = zip_with(
        "score", "previous", lambda new, previous: new + momentum * (new - previous)
    )
    scored = joined.withColumn("score", score)
    return scored.select(
        "block",
        "strength",
        "score",
        next_estimate.alias("guess"),
        col("guess").alias("previous"),
    )


def _make_score_propagator() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a `mapInArrow` function that sums an edge partition's score contributions (`share`) per node `block`.

    Spark serializes the closure by value, so executors do not need this package installed.
    """

    def propagate_scores(batches):
        for batch in batches:
            for *edge_arrays, block_scores in zip(
                *(batch[name] for name in ("a", "b", "weight", "sides"))
            ):
                a, b, weight = (array.values.to_numpy() for array in edge_arrays)
                blocks, per_weight = block_scores.values.flatten()
                ranks = per_weight.flatten().to_numpy()
                sums = np.bincount(a, weight * ranks[b], len(ranks)) + np.bincount(
                    b, weight * ranks[a], len(ranks)
                )
                offsets = per_weight.offsets.to_numpy()
                contribs = pa.ListArray.from_arrays(offsets - offsets[0], sums)
                yield pa.record_batch([blocks, contribs], names=["block", "share"])

    return propagate_scores


def _choose_momentum(error_ratio: float, damping: float) -> float:
    """Choose the momentum from the ratio of the current error to the error at the last convergence check.

    Plain power iteration is fastest on a well-connected graph, but one small disconnected cluster slows its
    convergence factor to `damping`. The optimal momentum (Golub and Varga, 1961) gives a factor of sqrt(momentum)
    on any undirected graph: 0.56 instead of 0.85.
    """
    root = math.sqrt(1 - damping**2)
    momentum = (1 - root) / (1 + root)
    return (
        momentum if error_ratio > math.sqrt(momentum) ** _ITERATIONS_PER_CHECK else 0.0
    )


def _compute_error_bound(scores: DataFrame, damping: float, restart: float) -> float:
    """Return the tighter of two upper bounds on the relative error of any score.

    Residuals propagate through the graph just as restarts do, so their ratio bounds the error. In addition, on an
    undirected graph each iteration shrinks the maximum error per unit of strength by the damping factor.
    """
    delta = F.abs(col("score") - col("previous"))
    strength = col("strength")
    restart_bound = F.max(delta) / restart
    strength_bound = (
        try_divide(F.max(delta / strength), F.min(F.abs("score") / strength))
        * damping
        / (1 - damping)
    )
    return scores.agg(least(restart_bound, strength_bound)).first()[0]
