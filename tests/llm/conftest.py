import pytest

from tillroll.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """Return a function that reads a sample table by name."""
    return lambda name: read_corpus_table(spark, data_dir, name)
