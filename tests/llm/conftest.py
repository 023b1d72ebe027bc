"""Helpers to build small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from 0 unless given."""
    def build(texts, ids=None):
        rows = [(i, t, "en", "src1", len(t or "")) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build


ODD_TEXTS = [None, "", " ", "\n\n", "é", "one", "a b\tc\r\nd", "x" * 5000, "ab " * 3000, "日本語 テキスト", "'s don't I'LL 're", "  two  spaces\n \n"]


@pytest.fixture(scope="session")
def odd_texts():
    return list(ODD_TEXTS)
