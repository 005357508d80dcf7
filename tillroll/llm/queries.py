"""Entry points that run each operator with production settings, as `query(spark, data_dir)` over corpus tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    substring_index,
)

from tillroll.llm.decontamination import find_leaks, flag_contaminated
from tillroll.llm.jaccard_join import link_similar
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.line_dedup import remove_similar_lines
from tillroll.llm.packing import pack_in_hilbert_order
from tillroll.llm.quality_classifier import score_quality, train_classifier
from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.substring_dedup import remove_duplicate_substrings
from tillroll.llm.tables import read_corpus_table
from tillroll.llm.tokenizing import get_tokenizer_path
from tillroll.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tillroll.llm.web_archive import read_archives, write_archives
from tillroll.sources.scratch import scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return judge_quality(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the terms in its URL."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level network, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    network = train_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte substrings, with a digest of the remaining text."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicate payloads, then read back the verified records."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_archives(archives).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_in_hilbert_order(
        _read_documents(spark, data_dir), get_tokenizer_path(VOCABULARY_FILE)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking documents that share 90% of their three-word shingles."""
    return link_similar(_read_documents(spark, data_dir), width=3, min_percent=90)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(_read_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs = _read_documents(spark, data_dir)
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions by name and those whose text it contains."""
    return scan_licences(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        _format_labels(col("mentions.label")).alias("base_labels"),
        _format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def equivalent_sql(name: str) -> str:
    """Read the named DuckDB statement from this package's `sql` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
