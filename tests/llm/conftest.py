"""Small made-up tables for the corpus operators, with odd rows."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark, scratch):
    """Writes tables below a fresh folder and returns it. Documents also get extra columns whose names operators use."""
    def write(texts: list, labels: list = (), **tables) -> str:
        rows = [(i, t, None, "a", None if t is None else len(t)) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'x' as id", "'x' as component", "'x' as word", "'x' as score")
        docs.write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch
    return write


#: Made up for the tests: null, empty, blank, repeated, very long and odd texts.
ODD = [None, "", " \n\t", "one", "one", "word " * 30_000, "x" * 70_000, "a\x1cb é 中文 😀 İ. ▁", "one two three four five six seven"]
