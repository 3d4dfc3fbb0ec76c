"""Small document tables with odd rows; all texts here are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, bits int, version string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text); the extra columns clash with names that operators use."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, None, "x", 1, None) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    prose = " ".join(f"the word{i} of story{i % 7}" for i in range(40))
    return [(1, prose), (1, prose), (2, None), (3, ""), (None, "no id"), (4, " \n\t "), (5, "é" * 30_000), (6, "x y " * 9_000)]
