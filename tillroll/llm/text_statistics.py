"""Per-document text statistics, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.tables import text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS_PATTERN = r"[#*$%&|<>]+"
CAPITALS_PATTERN = r"\p{Lu}+"
WINDOW_WORDS = 3


def text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and the following counts over each row's full `text`. All are 0 for null or empty text.

    - `n_words`: tokens delimited by ASCII whitespace; `word_chars`: their total length in code points
    - `n_symbols`: characters matching `SYMBOLS_PATTERN`; `n_capitals`: uppercase letters
    - `n_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words covered by a word trigram that occurs more than once in the text
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    token_columns = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    tokenized = docs.select(*keep_cols, text_or_empty().alias("text")).withColumns(
        token_columns
    )
    repeat_positions = flatten(
        transform("repeats", lambda start: sequence(start, start + WINDOW_WORDS - 1))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matching_chars(text, SYMBOLS_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(repeat_positions)),
        "n_capitals": _count_matching_chars(text, CAPITALS_PATTERN),
        "n_lines": size(lines),
    }
    return _with_repeats(tokenized).select(
        *keep_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _with_repeats(tokenized: DataFrame) -> DataFrame:
    """Add `repeats`, the start positions of the word n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Integers sort far faster than strings, so all n-grams are sorted by hash
    first, and only those that share a hash are then sorted by their text.
    """
    words = col("words")
    hash_keys = col("hashed")
    phrases = col("spelled")

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_hash_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32).bitwiseOR(start)

    def to_phrase(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    candidates = _adjacent_duplicates(hash_keys, lambda key: shiftright(key, 32))
    return (
        tokenized.withColumn(
            "hashed",
            sort_array(
                transform(_index_range(size(words) - WINDOW_WORDS + 1), to_hash_key)
            ),
        )
        .withColumn(
            "spelled", sort_array(transform(array_distinct(candidates), to_phrase))
        )
        .withColumn(
            "repeats",
            _adjacent_duplicates(phrases, lambda entry: entry["phrase"])["start"],
        )
    )


def _adjacent_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return both entries of every adjacent pair with the same `key`."""
    pair_starts = F.filter(
        _index_range(size(entries) - 1),
        lambda i: key(entries[i]) == key(entries[i + 1]),
    )
    return flatten(transform(pair_starts, lambda i: array(entries[i], entries[i + 1])))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
