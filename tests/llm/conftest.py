"""Rows that every text operator must take: nulls, empty and very long texts, repeats, odd characters."""

import pytest

LONG = "word and another " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [None, "", " \n\t ", "one", "Ünïcode ☃ \U0001F600 ▁ text", LONG, LONG, "same text twice", "same text twice"]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, "one", "x", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, score double")
