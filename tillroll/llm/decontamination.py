"""Detect documents that contain exact or fuzzy matches of benchmark test items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    length,
    sort_array,
    split,
    zeroifnull,
)

from tillroll.llm.batches import ddl_to_arrow_schema, to_record_batch, split_batches
from tillroll.llm.edit_search import Normaliser, PassageIndex
from tillroll.llm.tables import sanitise_utf8
from tillroll.operators.ordering import with_running_total
from tillroll.sources.scratch import materialize, stored_result

_LEAK_SCHEMA = "doc_id long, item_id long, distance long"
_BATCH_BYTES = 2**20


@stored_result
def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    min_item_chars: int = 20,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair where the document contains the item, with the minimum edit `distance`.

    The `text` columns are compared ignoring case and punctuation (see `Normaliser`). An item may match anywhere in a
    document, with up to `error_percent` insertions, deletions or substitutions per 100 item characters. There are no
    false negatives within that threshold.

    Items are broadcast in blocks of `block_chars` characters, plus at most one extra item. The corpus is scanned once
    per block and never shuffled.

    Items shorter than `min_item_chars`, including null and empty ones, are skipped because they would match by chance.
    Null document text matches nothing. Rows with the same ID, including null, are aggregated together. Other columns
    are ignored.
    """
    if not 0 <= error_percent < 100 or min(min_item_chars, block_chars) < 1:
        raise ValueError(
            "error_percent must lie from 0 up to 100, and sizes must be positive"
        )
    texts_df = docs.select(col("doc_id").cast("long"), sanitise_utf8())
    items = (
        items.select(col("item_id").cast("long"), sanitise_utf8())
        .distinct()
        .withColumn("size", length("text") + 1)
    )
    block_col = floor((col("running_total") - col("size")) / block_chars).alias("block")
    blocks_df = materialize(
        with_running_total(items, ["item_id", "text"], "size").select(
            "item_id", "text", block_col
        )
    )

    leak_dfs = [texts_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)]
    for block_id in range(blocks_df.agg(zeroifnull(F.max("block") + 1)).first()[0]):
        rows = blocks_df.filter(col("block") == block_id).collect()
        leak_dfs.append(
            _find_block_leaks(
                texts_df,
                [(row.item_id, row.text) for row in rows],
                error_percent,
                min_item_chars,
            )
        )
    return (
        reduce(DataFrame.unionByName, leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def add_line_items(items: DataFrame, min_chars: int = 50) -> DataFrame:
    """Append each item's lines of at least `min_chars` characters as additional items with the same ID.

    This allows partial items to be detected in a corpus after line-level deduplication.
    """
    lines_df = items.select("item_id", explode(split("text", "\n")).alias("text"))
    return items.select("item_id", "text").union(
        lines_df.filter(length("text") >= min_chars)
    )


def flag_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, sorted `item_ids` and `min_distance` for each row of `docs`."""
    doc_leaks_df = leaks_df.groupBy(col("doc_id").alias("leaking")).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return (
        docs.select("doc_id")
        .join(doc_leaks_df, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            col("min_distance").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            "min_distance",
        )
    )


def _find_block_leaks(
    texts_df: DataFrame,
    items: list[tuple[int, str]],
    error_percent: int,
    min_item_chars: int,
) -> DataFrame:
    """Find leaks for one block of items, materializing the result so that the broadcast can be destroyed."""
    normalized_items = zip(
        (item_id for item_id, _ in items),
        Normaliser().each([text for _, text in items]),
    )
    eligible_items = [
        (item_id, passage)
        for item_id, passage in normalized_items
        if len(passage) >= min_item_chars
    ]
    if not eligible_items:
        return texts_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(eligible_items)
    schema = ddl_to_arrow_schema(_LEAK_SCHEMA)

    def search_partition(batches):
        item_ids, passages = zip(*broadcast_items.value)
        normalizer = Normaliser()
        index = PassageIndex(passages, error_percent)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            doc_ids, matches = batch["doc_id"].to_pylist(), index.search(
                *normalizer.joined(batch["text"].to_pylist())
            )
            yield to_record_batch(
                [
                    (doc_ids[doc_idx], item_ids[item_idx], distance)
                    for doc_idx, item_idx, distance in matches
                ],
                schema,
            )

    try:
        return materialize(texts_df.mapInArrow(search_partition, _LEAK_SCHEMA))
    finally:
        broadcast_items.destroy()
