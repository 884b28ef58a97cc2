import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows."""

    def build(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns)

    return build
