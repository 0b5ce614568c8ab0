"""Documents that every operator must take: nulls, empty and long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import pytest
from corpus_text import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept_id long, secrets string, row string, spans int"


@pytest.fixture(scope="session")
def docs_of(spark):
    def build(texts, langs=None):
        """Documents from texts, or from ``(doc_id, text)`` pairs."""
        rows = []
        for i, item in enumerate(texts):
            doc_id, text = item if isinstance(item, tuple) else (i, item)
            lang = langs[i] if langs else "en"
            rows.append((doc_id, text, lang, "web", len(text) if text is not None else None, 7, "x", "y", 1))
        return spark.createDataFrame(rows, DOCS)

    return build


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    long_text = prose(1, 30_000)
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, long_text), (5, prose(2)), (5, prose(2)), (6, prose(2)), (None, prose(3)), (None, None)]
    return docs_of(texts, ["en", None, "en", "en", None, None, "fr", "en", "en"])
