"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage except the last
preserves its input columns, whatever their names, and returns one row per retained document. Rows with a null id are
dropped, and duplicate ids are resolved by keeping the row with the greatest text. Null text is treated as empty, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tillroll.llm.decontamination import find_leaks, add_line_items
from tillroll.llm.jaccard_join import link_similar
from tillroll.llm.line_dedup import remove_similar_lines
from tillroll.llm.packing import pack_in_hilbert_order
from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.queries import VOCABULARY_FILE
from tillroll.llm.tables import deduplicate_by_key, read_corpus_table
from tillroll.llm.tokenizing import get_tokenizer_path
from tillroll.sources.scratch import materialize, release, stored_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    # The rejected set is too large to broadcast. A shuffle hash join builds on its ids and avoids sorting the texts.
    return _exclude_rejected(
        docs, judge_quality(docs).filter(~col("kept")).hint("shuffle_hash")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and recompute `n_chars`. Drop documents this leaves blank."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    metadata = docs.drop("text").select("doc_id", struct("*").alias("given"))
    cleaned = remove_similar_lines(docs).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("given")[name]).alias(name)
        for name in docs.columns
    )
    return cleaned.join(metadata, "doc_id").select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    groups = link_similar(docs, width=5, min_percent=80, count_links=False)
    return _exclude_rejected(
        docs,
        materialize(
            groups.filter(col("doc_id") != col("component_id")).select("doc_id")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return _exclude_rejected(
        docs,
        find_leaks(docs, add_line_items(read_corpus_table(spark, sf_dir, "benchmark"))),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each document piece with its token ids and checksum."""
    return pack_in_hilbert_order(docs, get_tokenizer_path(VOCABULARY_FILE)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, keeping each result as Parquet until the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = _run_materialized_stage(docs, stage, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


@stored_result
def _run_materialized_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    join_condition = col("docs.doc_id") == col("rejected.doc_id")
    return docs.alias("docs").join(
        rejected.select("doc_id").alias("rejected"), join_condition, "anti"
    )
