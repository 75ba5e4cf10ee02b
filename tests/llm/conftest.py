"""Helpers of the corpus tests: small document tables, also with odd rows."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, score string, kept string"


@pytest.fixture
def documents(spark):
    """Builds a document table from texts or (id, text) pairs; two columns clash with results' names."""
    def build(*texts):
        rows = [text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)]
        return spark.createDataFrame([(i, text, "en", "x", None) for i, text in rows], DOCUMENTS)
    return build


ODD_TEXTS = [None, "", " ", "one", "a b\n\na b", "Ünï çödé 🙂 </s> <|endoftext|>", "x" * 3000, "word " * 3000, (7, "same row"), (7, "same row"), (None, "no id")]
