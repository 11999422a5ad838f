"""Repeated lines, whitening and codebooks, each against a plain version that looks at everything."""

import hashlib
import math
import random

import numpy as np
import pytest

from daybook.llm import codebooks, nearest, repeated_lines, whitening
from daybook.llm.store import file_store
from tests.llm.conftest import ODD

VECTORS = "vec_id long, embedding array<float>, label int, vector string, code string"


def lines_by_force(texts, least=3, shortest=20):
    split = [(t or "").split("\n") for t in texts]
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, lines in enumerate(split):
        for line in lines:
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, k: len(k) >= shortest and len(holders[k]) >= least and i != max(holders[k])
    kept = [[line for line in lines if not gone(i, key(line))] for i, lines in enumerate(split)]
    return [(i, len(a), len(a) - len(b), hashlib.sha256("\n".join(b).encode()).hexdigest()) for i, (a, b) in enumerate(zip(split, kept))]


def test_shared_lines_stay_in_the_last_document(spark, corpus):
    rnd = random.Random(3)
    shared = ["a line that many documents share", "\tA Line that MANY documents share \r", "é" * 19, "é" * 20, "É" * 20, "x" * 19, "", "\x85" + "y" * 19, "y" * 19, "z" * 20_000]
    texts = [*ODD, *("\n".join(rnd.choices([*shared, f"only in text number {i}"], k=rnd.randint(1, 9))) for i in range(80))]
    found = repeated_lines.document_lines(spark, corpus(texts))
    want = lines_by_force(texts)
    assert sorted(map(tuple, found.collect())) == want and sum(w[2] for w in want) > 50


def test_many_segments_and_full_filters_change_nothing(spark, corpus, monkeypatch):
    texts = [f"the line with number {i % 40} of them\nand the line with number {i} of them" for i in range(100)]
    monkeypatch.setattr(repeated_lines, "SEGMENT", 16)
    monkeypatch.setattr(repeated_lines, "LARGEST", 64)
    assert sorted(map(tuple, repeated_lines.document_lines(spark, corpus(texts)).collect())) == lines_by_force(texts)


def test_lines_of_rows_without_or_with_the_same_id(spark):
    line = "a line that all rows have in common"
    rows = [(None, line), (1, line), (2, line), (2, line), (None, None)]
    found = repeated_lines.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, found.select("doc_id", "n_dropped").collect())) == sorted(
        f"Row(doc_id={i}, n_dropped={n})" for i, n in ((None, 1), (1, 1), (2, 0), (2, 0), (None, 0)))


def test_filters_know_what_was_added():
    added = np.random.default_rng(1).integers(0, 2**32, 5000).astype("u4")
    some = repeated_lines.BloomFilter.for_count(5000)
    some.add(added)
    assert some.knows(added).all() and some.knows(added + np.uint32(1)).mean() < 0.05


def test_no_documents_no_lines(spark, corpus):
    assert repeated_lines.document_lines(spark, corpus([])).count() == 0


def embeddings(count, width=64, seed=1):
    rng = np.random.default_rng(seed)
    rows = (rng.normal(size=(count, 5)) @ rng.normal(size=(5, width)) / 9 + rng.normal(size=(count, width)) / 20).astype("f4")
    rows[1::7] = rows[0]  # repeated vectors
    odd = [None, [None] + [0.0] * (width - 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return [(i, v, [None, 3, 4][i % 3], "x", "x") for i, v in enumerate([*rows.tolist(), *odd])], rows.astype(float)


def test_whitened_embeddings(spark, corpus):
    data, rows = embeddings(300)
    found = whitening.embedding_whitening(spark, corpus([], embeddings=(data, VECTORS))).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * rows).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = found["whitened"].to_numpy().reshape(300, 8)
    np.testing.assert_allclose(got * np.sign((got * want).sum(0)), want, atol=1e-6)
    np.testing.assert_allclose(found["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert found["deviation"].iloc[::8].tolist() == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9 and (found["n"] == 300).all()


def test_cross_products_are_exact_for_large_and_negative_numbers():
    rows = np.random.default_rng(2).integers(-(2**40), 2**40, (70, 3))
    assert (whitening.cross_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


@pytest.mark.parametrize("data", [[], [(1, [0.5] * 4, None, "x", "x")], [(i, [0.5, i / 8, 0.25, -i / 8], None, "x", "x") for i in range(5)]])
def test_vectors_with_little_or_no_spread(spark, corpus, data):
    root = corpus([], embeddings=(data, VECTORS))
    rows = whitening.embedding_whitening(spark, root).collect()
    assert len(rows) == 4 * len(data)
    assert [r.component for r in rows if r.whitened is not None] == [1] * (5 if len(data) == 5 else 0)
    assert codebooks.embedding_codes(spark, root).count() == len(data)


def codes_by_force(x, parts=8, entries=16, rounds=6):
    cut = np.stack(np.split(x, parts, axis=1))
    books = cut[:, :entries].copy()
    distances = lambda: ((cut[:, :, None] - books[:, None]) ** 2).sum(-1)
    for _ in range(rounds):
        for part, chosen in enumerate(distances().argmin(-1)):
            for entry in set(chosen.tolist()):
                books[part, entry] = cut[part, chosen == entry].sum(0) // (chosen == entry).sum()
    return distances().argmin(-1).T, distances().min(-1).sum(0), books


def test_codes_equal_those_of_a_full_search(spark, corpus):
    data, rows = embeddings(500)
    found = codebooks.embedding_codes(spark, corpus([], embeddings=(data, VECTORS))).toPandas().sort_values("vec_id")
    codes, errors, books = codes_by_force(np.floor(4096 * rows).astype(int))
    assert found["code"].tolist() == ["".join(f"{c:02x}" for c in row) for row in codes]
    assert found["error"].tolist() == errors.tolist()
    assert found["label_error"].tolist() == [int(errors[i % 3 :: 3].sum()) for i in range(500)]
    assert {*found["codebooks_sha256"]} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def test_nearest_entry_with_ties():
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (30, 3))
    distances = ((parts[:, None] - entries) ** 2).sum(-1)
    chosen, best = codebooks.nearest(parts, entries)
    assert (chosen == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_bounds_spare_most_products_of_vectors_of_one_length():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(20, 64))[rng.integers(0, 20, 20_000)] + rng.normal(size=(20_000, 64)) / 2
    rows = np.floor(256 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(int)
    rotation = np.linalg.svd(rows.T @ rows.astype(float))[0]
    asked = nearest.Block(np.arange(200), rows[:200], rotation)
    best = nearest.Best(np.full(200, np.iinfo(np.int64).min), 5)
    count = sum(nearest.search(asked, nearest.Block(np.arange(i, i + 1000), rows[i : i + 1000], rotation), best) for i in range(0, 20_000, 1000))
    scores = rows[:200] @ rows.T
    scores[np.arange(200), np.arange(200)] = -(2**40)
    assert (best.scores == -np.sort(-scores)[:, :5]).all()
    assert count < 1.1 * 200 * 1000  # the first block, and next to nothing of the others


def test_addresses_as_spark_writes_them():
    assert file_store("/tmp/x")[1] == "/tmp/x" and file_store("file:///tmp/x")[1] == "/tmp/x"
    assert file_store("s3a://shared/x?region=eu-west-1")[1] == "shared/x"
