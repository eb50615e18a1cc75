"""Rows that every operator's test uses: missing values, odd texts, repeats and clashing column names."""

from __future__ import annotations

import pytest

#: Made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\t\r", "one", "one two three four five six", "one two  three\nfour five six ", "onetwothreefourfivesix",
    "é" * 700, "x" * 5000, "a b " * 3000, "a b " * 3000, "𝒳 \u2028 \u00a0 ß", "same same\nsame same\nsame same",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i, "extra") for i, t in enumerate(ODD_TEXTS)]
    rows += [(5, ODD_TEXTS[5], "en", "s1", 5, "extra"), (None, "no id", None, None, None, None), (None, "no id", None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, rank int, size string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
