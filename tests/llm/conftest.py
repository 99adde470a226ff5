import os

import pytest

from tillworks.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a function that reads a corpus table by name and scale factor."""

    def read_table(name="documents", size="sf0.001"):
        return read_corpus_table(spark, f"{os.environ['TEST_DATA_DIR']}/{size}", name)

    return read_table
