"""Read corpus tables and normalise them for use by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def sanitise_utf8(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, so Python can decode the column."""
    return make_valid_utf8(text_or_empty(col_name)).alias(col_name)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return one row per non-null `key`, keeping the row with the greatest `order_col`.

    Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    row = struct("*")
    return (
        df.groupBy(key)
        .agg(max_by(row, struct(order_col, to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for operators that compare documents and therefore need unique ids.

    Null texts become empty strings, and rows with a null id are dropped. Rows that share an id are deduplicated,
    keeping the lexicographically greatest text.
    """
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        "doc_id",
        "text",
    )
