import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from ``(doc_id, text)`` rows."""

    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make
