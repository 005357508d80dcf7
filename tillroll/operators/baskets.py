"""Exact co-occurrence counts for market basket analysis.

Baskets are never exploded into one row per pair. They are stored in blocks of bounded size, each product receives the
higher product IDs in its baskets block by block, and its co-occurrences are counted within the task.

The cost is still quadratic in basket size, and one wholesale invoice can contain the entire catalog. However, a pair
with a support count of at least n must occur in a basket outside a product's n - 1 largest. When those largest baskets
dominate a product's cost, they are skipped during candidate generation and only probed for the resulting candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_position,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.sales import filter_purchases
from tillroll.sources.scratch import materialize

LINES_PER_BLOCK = 2048

# Skewed products are salted into buckets of about this many co-occurrences, and the partial counts are summed later.
# On very large datasets the bucket size grows so that at most _MAX_SPLIT_PRODUCTS products need salting.
PARTNERS_PER_PIECE = 200_000
_MAX_SPLIT_PRODUCTS = 200_000

# Approximate cost of probing a basket for one candidate, relative to counting one co-occurrence.
PROBE_COST = 32

_PAIR_KEYS = ["product_a", "product_b"]


@dataclass(frozen=True)
class Baskets:
    """Materialized tables of the distinct products purchased on each invoice.

    `blocks` holds a sorted `products` array for each `block` of an invoice, plus the invoice's `n_blocks` and
    `n_lines`. `products` holds each product's `n_baskets` and `load`, the total line count of those baskets.
    """

    blocks: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, fact: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> "Baskets":
        lines = filter_purchases(fact).select("invoice_no", "product_id")
        basket_sizes = lines.groupBy("invoice_no").agg(F.count("*").alias("size"))
        n_blocks = coalesce(ceil(col("size") / lines_per_block), lit(1))
        blocks = materialize(
            lines.join(
                materialize(basket_sizes.filter(n_blocks > 1)), "invoice_no", "left"
            )
            .withColumns(
                {"n_blocks": n_blocks, "block": pmod(xxhash64("product_id"), n_blocks)}
            )
            .groupBy("invoice_no", "size", "n_blocks", "block")
            .agg(
                sort_array(collect_set("product_id")).alias("products"),
                F.count("*").alias("n_lines"),
            )
            .withColumn("n_lines", coalesce("size", "n_lines"))
            .drop("size")
        )
        items = blocks.select(explode("products").alias("product_id"), "n_lines")
        products = items.groupBy("product_id").agg(
            F.count("*").alias("n_baskets"), F.sum("n_lines").alias("load")
        )
        return cls(blocks, materialize(products))

    def count(self) -> int:
        unsplit = col("n_blocks") == 1
        return self.blocks.agg(
            count_if(unsplit) + count_distinct(when(~unsplit, col("invoice_no")))
        ).first()[0]

    def with_counts(self, pairs: DataFrame) -> DataFrame:
        """Add `n_a` and `n_b`, the basket counts of the two products in each pair."""
        for side in "ab":
            counts = self.products.select("product_id", "n_baskets").toDF(
                f"product_{side}", f"n_{side}"
            )
            pairs = pairs.join(counts, f"product_{side}")
        return pairs


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs (`product_a` < `product_b`) whose support count `n_both` is at least `min_baskets`."""
    probe_blocks = materialize(_select_probe_blocks(baskets, min_baskets))
    # Each list is bounded at `min_baskets - 1` invoices.
    skipped_invoices = probe_blocks.groupBy("product_a").agg(
        collect_list("invoice_no").alias("unseen")
    )
    pairs = _count_candidate_pairs(baskets, probe_blocks, skipped_invoices, min_baskets)
    if not probe_blocks.isEmpty():
        can_be_frequent = (
            col("n_both") + zeroifnull(array_size("unseen")) >= min_baskets
        )
        pairs = materialize(
            pairs.join(skipped_invoices, "product_a", "left").filter(can_be_frequent)
        )
        skipped_baskets = baskets.blocks.join(probe_blocks, "invoice_no", "semi")
        items = skipped_baskets.select(
            "invoice_no", explode("products").alias("product_b")
        )
        matches = pairs.withColumn("invoice_no", explode("unseen")).join(
            items, items.columns, "semi"
        )
        partial_counts = pairs.select(*_PAIR_KEYS, "n_both").union(
            matches.select(*_PAIR_KEYS, lit(1))
        )
        pairs = partial_counts.groupBy(*_PAIR_KEYS).agg(F.sum("n_both").alias("n_both"))
    return pairs.filter(col("n_both") >= min_baskets)


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets of 2 to `max_size` products, as sorted `product_ids`, with `n_baskets` >= `min_baskets`.

    Itemsets are extended one product at a time, least frequent first. Within each basket, the `rest` column holds
    an itemset's only candidate extensions: the products that form a frequent pair with all of its members.
    """
    pairs = baskets.with_counts(find_frequent_pairs(baskets, min_baskets))
    pairs = materialize(
        pairs.select(*_order_pair_by_frequency(), col("n_both").alias("n_baskets"))
    )
    levels = [
        pairs.select(array("product_id", "successor").alias("members"), "n_baskets")
    ]
    # These lists stay short: a rare product is in few pairs, and few products are more frequent than a popular one.
    successors = materialize(
        pairs.groupBy("product_id").agg(collect_list("successor").alias("successors"))
    )

    def prune_extensions(df: DataFrame) -> DataFrame:
        return df.join(successors, "product_id").withColumn(
            "rest", array_intersect("successors", "rest")
        )

    prefixes = _build_block_pairs(baskets.blocks).withColumnRenamed("partners", "rest")
    prefixes = prune_extensions(
        prefixes.withColumn("product_id", explode("products"))
    ).filter(F.size("rest") > 0)
    multi_block = prefixes.filter(col("n_blocks") > 1).groupBy(
        "invoice_no", "product_id"
    )
    multi_block = multi_block.agg(flatten(collect_list("rest")).alias("rest"))
    itemsets = (
        prefixes.filter(col("n_blocks") == 1)
        .select(*multi_block.columns)
        .union(multi_block)
    )
    itemsets = itemsets.select(array("product_id").alias("members"), "rest")
    for size in range(3, max_size + 1):
        itemsets = prune_extensions(
            itemsets.filter(F.size("rest") > 1).withColumn(
                "product_id", explode("rest")
            )
        )
        extended_members = array_append("members", col("product_id")).alias("members")
        itemsets = itemsets.filter(F.size("rest") > 0).select(extended_members, "rest")
        if size > 3:
            itemsets = itemsets.join(levels[-1], "members", "left_semi")
        if size < max_size:
            itemsets = materialize(itemsets)
        counts = (
            itemsets.withColumn("last", explode("rest"))
            .groupBy("members", "last")
            .count()
        )
        candidates = counts.select(array_append("members", col("last")), "count").toDF(
            "members", "n_baskets"
        )
        levels.append(materialize(candidates.filter(col("n_baskets") >= min_baskets)))
    return reduce(DataFrame.union, levels).select(
        sort_array("members").alias("product_ids"), "n_baskets"
    )


def _select_probe_blocks(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return each `product_a` and its `block` in the baskets that are cheaper to probe than to count in full."""
    n_lines = col("n_lines")
    items = baskets.blocks.filter(n_lines > PROBE_COST).withColumn(
        "product_id", explode("products")
    )
    product_window = Window.partitionBy("product_id")
    largest_first = product_window.orderBy(n_lines.desc(), "invoice_no")
    remaining_load = col("load") - F.sum(n_lines).over(largest_first)
    return (
        items.select(
            "product_id",
            "invoice_no",
            "block",
            n_lines,
            row_number().over(largest_first).alias("nth"),
        )
        .filter(col("nth") < min_baskets)
        .join(baskets.products, "product_id")
        .withColumn("pays", n_lines > PROBE_COST * remaining_load)
        .withColumn("last", F.max(when(col("pays"), col("nth"))).over(product_window))
        .filter(col("nth") <= col("last"))
        .select("invoice_no", "block", col("product_id").alias("product_a"))
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with the products (`partners`) of every block in its basket. `itself` flags self-pairs."""
    multi_block = blocks.filter(col("n_blocks") > 1)
    right = multi_block.select(
        "invoice_no", col("block").alias("other"), col("products").alias("partners")
    )
    left = multi_block.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    cross_pairs = (
        left.filter(col("other") != col("block"))
        .join(right, ["invoice_no", "other"])
        .drop("other")
    )
    self_pairs = blocks.withColumns({"partners": col("products"), "itself": lit(True)})
    return self_pairs.unionByName(cross_pairs.withColumn("itself", lit(False)))


def _count_candidate_pairs(
    baskets: Baskets, probes: DataFrame, skipped: DataFrame, min_baskets: int
) -> DataFrame:
    """Count `n_both`, excluding skipped baskets, for a superset of the pairs that could reach `min_baskets`."""
    probes_by_block = probes.groupBy("invoice_no", "block").agg(
        collect_list("product_a").alias("passing")
    )
    to_count = coalesce(array_except("products", "passing"), "products")
    blocks = baskets.blocks.join(
        probes_by_block, ["invoice_no", "block"], "left"
    ).withColumn("owners", to_count)

    # A product's position in the sorted merge of `owners` and `partners` gives the number of partners before it.
    product = col("product_a")
    is_self_pair = col("itself")
    merged = when(is_self_pair, col("partners")).otherwise(
        sort_array(concat("owners", "partners"))
    )
    slice_start = array_position("together", product) - when(
        is_self_pair, -1
    ).otherwise(col("index"))
    partners = (
        _build_block_pairs(blocks)
        .withColumn("together", merged)
        .select("*", posexplode("owners").alias("index", "product_a"))
        .filter(product < element_at("partners", -1))
        .join(_pieces(baskets.products), "product_a", "left")
        .select(
            product,
            zeroifnull(
                pmod(xxhash64("invoice_no", col("partners")[0]), "pieces")
            ).alias("piece"),
            F.slice("partners", slice_start.cast("int"), F.size("partners")).alias(
                "partners"
            ),
            when(col("pieces") > 1, 1).otherwise(min_baskets).alias("needed"),
        )
    )
    # Each skipped basket lowers a product's support threshold by one. A row with empty `partners` carries that value.
    threshold_rows = skipped.select(
        product, lit(0), array(), min_baskets - F.size("unseen")
    )
    return (
        partners.union(threshold_rows)
        .repartition("product_a", "piece")
        .sortWithinPartitions("product_a")
        .mapInArrow(_make_pair_counter(), "product_a long, product_b long, n_both long")
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n_both").alias("n_both"))
    )


def _pieces(products: DataFrame) -> DataFrame:
    """Return the salt bucket count (`pieces`) of each skewed `product_a`. The result is small enough to broadcast."""
    bucket_size = max(
        PARTNERS_PER_PIECE,
        (products.agg(F.sum("load")).first()[0] or 0) / _MAX_SPLIT_PRODUCTS,
    )
    skewed = products.filter(col("load") > bucket_size).select(
        "product_id", ceil(col("load") / bucket_size)
    )
    return broadcast(skewed.toDF("product_a", "pieces"))


def _make_pair_counter() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a `mapInArrow` function that counts pairs and keeps those meeting the product's minimum `needed`.

    Input must be sorted by `product_a`. The first and last product of a batch may span batches, so all their
    partial counts are kept for later aggregation.
    Spark serializes the closure by value, so executors do not need this package installed.
    """

    def count_pairs(batches):
        for batch in filter(len, batches):
            products, offsets, inverse_idx = np.unique(
                batch["product_a"], return_index=True, return_inverse=True
            )
            thresholds = np.minimum.reduceat(batch["needed"].to_numpy(), offsets)
            thresholds[[0, -1]] = 1

            partners = batch["partners"].flatten().dictionary_encode()
            n_partners = len(partners.dictionary)
            product_idx = np.repeat(inverse_idx, batch["partners"].value_lengths())
            pair_codes, counts = np.unique(
                product_idx * n_partners + partners.indices.to_numpy(),
                return_counts=True,
            )

            a_idx, b_idx = np.divmod(pair_codes, n_partners)
            mask = counts >= thresholds[a_idx]
            columns = [
                products[a_idx[mask]],
                partners.dictionary.take(b_idx[mask]),
                counts[mask],
            ]
            yield pa.record_batch(columns, names=[*_PAIR_KEYS, "n_both"])

    return count_pairs


def _order_pair_by_frequency() -> list[Column]:
    """Return a pair's less frequent product as `product_id` and the other as `successor`."""
    a = col("product_a")
    b = col("product_b")
    in_order = col("n_a") <= col("n_b")
    return [
        when(in_order, a).otherwise(b).alias("product_id"),
        when(in_order, b).otherwise(a).alias("successor"),
    ]
