"""Helpers for the tests of the training-data operators."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from ``(doc_id, text)`` pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], DOCUMENTS)

    return make
