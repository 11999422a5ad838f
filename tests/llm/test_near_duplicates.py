import random

import numpy as np

from daybook.llm import near_duplicates as nd
from daybook.llm.components import components
from tests.llm.conftest import ODD


def by_force(codes, groups, radius=4):
    """Components by comparing every pair."""
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if groups[i] == groups[j] and (int(codes[i]) ^ int(codes[j])).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_index_links_like_comparing_every_pair():
    rng = np.random.default_rng(1)
    for size in (1, 2, 17, 200):
        groups, codes = rng.integers(0, 3, size), rng.integers(0, 2**63, 5).astype("u8")[rng.integers(0, 5, size)]
        for _ in range(5):
            codes = codes ^ (np.uint64(1) << rng.integers(0, 64, size).astype("u8"))
        found, want = nd.link_groups(groups, codes, 4), by_force(codes, groups)
        assert len({*zip(found, want)}) == len({*found}) == len({*want})


def test_documents_get_their_component(spark, corpus):
    base = [f"w{i}" for i in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 99, 250)]
    texts = [*ODD, " ".join(base), *near, " ".join(base).upper()]
    rows = sorted(nd.document_near_duplicates(spark, corpus(texts)).collect())
    want = by_force([int(r.fingerprint, 16) for r in rows], [0] * len(rows))
    assert [r.component_id for r in rows] == want
    assert rows[-1].component_id == rows[len(ODD)].component_id and rows[0].fingerprint == "0" * 16


def test_crowded_groups_are_cut_without_losing_links(spark):
    rnd = random.Random(5)
    codes = list({sum(1 << b for b in rnd.sample(range(64), 3)) for _ in range(150)})
    df = spark.createDataFrame([(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)], "id long, fingerprint long")
    found = {r.id: r.component for r in components(spark, nd.near_links(df, crowd=10)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == by_force(codes, [0] * len(codes))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.id: r.component for r in components(spark, links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_no_documents(spark, corpus):
    assert nd.document_near_duplicates(spark, corpus([])).count() == 0
