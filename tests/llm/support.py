"""Helpers that build small synthetic corpora for the operator tests."""

import random

import duckdb
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
ITEMS_SCHEMA = "item_id long, text string"

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "anchor block bucket cohort component component_id content copies count digest distance given host ids kept key "
    "length line lines n_lines n_removed n_words own path payload point refers_to row rule score shingles size spans "
    "start surplus target verdict windows words"
).split()

_SYLLABLES = "ba ke ri mo lu sa te ni do fu ga pe wi zo hu al en is or ut é ñu".split()


def words(rng, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, n_words):
    """Generate random text with ten words per sentence and three sentences per line."""
    sentences = [
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(n_words // 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_random_words(rng, text, n_edits):
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame from an {id: text} dict or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in pairs],
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def edge_case_texts():
    rng = random.Random(11)
    duplicate = generate_text(rng, 90)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "\n\n",
        "one",
        "two words",
        "\0\0\0",
        "😀 " * 300,
        "a" * 3000,
        duplicate,
    ]
    texts += [
        duplicate,
        "no break here İ ẞ",
        "x\r\ny\r\nx\r\n",
        generate_text(rng, 30_000),
    ]
    return dict(zip([-(2**63), -1, 0, *range(5, 15), 2**63 - 1], texts, strict=True))


def edge_case_rows():
    """Return the edge-case texts plus a null id, a duplicate row, and a duplicate id whose text sorts lower."""
    texts = edge_case_texts()
    return [
        *texts.items(),
        (None, texts[11]),
        (2**63 - 1, texts[2**63 - 1]),
        (6, "lesser"),
    ]


def edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


def create_duckdb_with_tables(**tables):
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection
