"""Documents and vectors that the tests of this folder make up."""

from __future__ import annotations

import pytest
from conftest_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, and columns named like those that operators add."""
    rows = [(i, text, "src", i * 1.0, "mine") for i, text in enumerate([*ODD_TEXTS, "same text here", "same text here"])]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)],
                                 "doc_id long, text string, source string, score double, spans string")
