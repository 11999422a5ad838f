"""Packing, token files, nearest vectors, page verdicts and the whole pipeline."""

import os
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import nearest, packing, token_files, url_filter
from daybook.llm.tokens import encoder
from tests.llm.conftest import ODD


def test_no_packing_beats_the_bound():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lengths = rng.integers(1, 11, rng.integers(1, 7))
        bins, _ = packing.best_fit(lengths, 10)
        fewest = min(1 + sum(_cuts(p)) for p in permutations(lengths.tolist()))
        assert packing.fewest(lengths, 10) <= fewest <= len(set(bins))


def _cuts(lengths):
    """Where the next piece no longer fits behind the ones before it."""
    held = 0
    for n in lengths:
        held += n
        if held > 10:
            held = n
            yield 1


def test_documents_are_packed_whole(spark, corpus):
    rows = packing.document_packing(spark, corpus(ODD * 3)).toPandas()
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, part in rows.sort_values("piece").groupby("doc_id"):
        ids = encode(ODD[doc_id % len(ODD)] or "") + b"\1\0\0\0"
        cuts = [ids[i : i + 4 * 4096] for i in range(0, len(ids), 4 * 4096)]
        assert part.ids_crc32.tolist() == [zlib.crc32(c) for c in cuts] and part.length.tolist() == [len(c) // 4 for c in cuts]
    assert rows.doc_id.nunique() == 3 * len(ODD)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 4096


def test_many_groups_meet_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 300)
    lengths = np.random.default_rng(3).integers(1, 3000, 2000)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack(spark, pieces).toPandas()
    assert len(rows) == 2000 and rows.groupby("sequence_id").length.sum().max() <= 4096
    assert rows.sequence_id.nunique() <= packing.fewest(lengths) * 1.01 + 1


@pytest.mark.parametrize("count", [1, 255, 256, 257, 5000])
def test_blocks_are_read_back(count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 50_257, count).astype("u4")
    ids[rng.random(count) < 0.95] //= 900
    blocks, sizes = token_files.pack_blocks(ids)
    starts = np.cumsum(np.r_[0, sizes])[:-1]
    assert (token_files.unpack_blocks(memoryview(b"".join(blocks)), starts)[:count] == ids).all()


def test_token_files_hold_all_documents_in_order(spark, corpus):
    rows = sorted(token_files.document_token_files(spark, corpus(ODD)).collect())
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = encode(text or "") + b"\2\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_nothing_to_pack_or_write(spark, corpus):
    folder = corpus([])
    assert packing.document_packing(spark, folder).count() == 0
    assert token_files.document_token_files(spark, folder).count() == 0


def test_nearest_are_exact_with_ties(spark, corpus, monkeypatch):
    monkeypatch.setattr(nearest, "SEEDS", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 24)).round(1)
    vectors[100:120] = vectors[7]
    odd = [(1000, None), (1050, [None, 1.0]), (1100, [float("nan")] * 24), (1150, [float("inf")] * 24)]
    folder = corpus([], embeddings=([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>"))
    whole = np.floor(256 * vectors.astype("f4").astype(float)).astype(int)
    found = sorted(nearest.embedding_neighbours(spark, folder).collect())
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == want


def test_pages_follow_the_longest_rule_then_trust(spark, corpus):
    links = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    pages = [(1, "http://A.Example.org/es/1?q", None), (2, "https://x.org/a#b", links("good.net")), (3, "http://x.com/de/1", ""), (4, "http://fan.net/", links("x.com")),
             (5, "http://good.net", ""), (6, None, None), (7, "no url", ""), (8, "http://x.com/fr/", None), (9, "http://example.org/en/12", ""), (10, "http://lone.info/", "")]
    folder = corpus([], pages=(pages, "page_id long, url string, html string"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.page_verdicts(spark, folder).collect()}
    assert rows[1] == ("a.example.org", "/es/1", "example.org/es/", "block") and rows[2] == ("x.org", "/a", "org/", "allow")
    assert rows[3][2:] == ("com/de/", "block") and rows[8][2:] == ("com/fr/", "allow") and rows[9][2:] == ("example.org/en/1", "block")
    assert rows[4][2:] == (None, "block") and rows[5] == ("good.net", "", None, "allow")
    assert rows[6] == rows[7] == ("", "", None, "allow") and rows[10][3] == "allow"


def test_trust_reaches_the_end_of_a_long_chain(spark, corpus):
    hosts = [f"h{i}.net" for i in range(20)] + ["x.com"]
    pages = [(i, f"http://{h}/", f'<a href="https://{then}/">') for i, (h, then) in enumerate(zip(hosts, hosts[1:]))] + [(20, "http://x.com/de/", None)]
    rows = url_filter.page_verdicts(spark, corpus([], pages=(pages, "page_id long, url string, html string"))).collect()
    assert {r.verdict for r in rows} == {"block"}


def test_spread_trust_equals_repeated_multiplication(spark):
    rng = np.random.default_rng(7)
    weights = rng.integers(0, 3, (8, 8)) * (1 - np.eye(8, dtype=int)) + np.roll(np.eye(8, dtype=int), 1, axis=1)
    edges = spark.createDataFrame([(str(a), str(b), int(weights[a, b])) for a, b in zip(*np.nonzero(weights))], "a string, b string, weight long")
    seeds = spark.createDataFrame([("0", 0.5, 0.0), ("1", 0.5, 0.0), ("5", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in url_filter.spread(spark, edges, seeds, tolerance=1e-6).collect()}
    out, back = weights / weights.sum(1, keepdims=True), (weights / weights.sum(0)).T
    for kind, (share, start) in enumerate(((out, [.5, .5, 0, 0, 0, 0, 0, 0]), (back, [0, 0, 0, 0, 0, 1, 0, 0]))):
        want = 0.15 * np.linalg.solve(np.eye(8) - 0.85 * share.T, start)
        assert [found[str(i)][kind] for i in range(8)] == pytest.approx(want, rel=1e-4)


def test_no_pages(spark, corpus):
    assert url_filter.page_verdicts(spark, corpus([], pages=([], "page_id long, url string, html string"))).count() == 0


def test_toxic_documents_go_whatever_other_columns_hold(spark, corpus):
    import corpus_pipeline
    texts = ["a snarler and a grumbler" if i % 2 else f"text {i} about trees" for i in range(100)]  # made up for the test
    root = corpus(texts, [(i, None, i % 2) for i in range(100)])
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("predicted", F.lit("mine"))
    kept = corpus_pipeline.drop_toxic(spark, docs, root)
    assert kept.columns == docs.columns and {(r.doc_id % 2, r.score, r.predicted) for r in kept.collect()} == {(0, "x", "mine")}


def test_stages_with_repeated_rows_and_without_ids(spark, corpus):
    import corpus_pipeline
    root = corpus([])
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in ((None, "one two"), (None, None), (3, "one two"), (3, "one two"), (4, "one two"))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    counts = [stage(spark, docs, root).count() for _, stage in corpus_pipeline.STAGES]
    assert counts == [5, 4, 5, 5]


def test_pipeline_packs_what_it_keeps(spark, corpus):
    import corpus_pipeline
    rows = corpus_pipeline.run(spark, corpus(ODD)).toPandas()
    assert {3, 8} <= set(rows.doc_id) and 4 not in set(rows.doc_id)
