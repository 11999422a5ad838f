import hashlib
import math

import xxhash

from daybook.llm import fingerprints
from tests.llm.conftest import ODD


def by_force(text):
    """All neighbouring words, and the last word, vote with their hashes' bits, weighted by their bytes."""
    words = [w.encode() for w in (text or "").lower().strip(" ").split()] or [b""]
    votes, total = [0] * 128, 0
    for pair in [*zip(words, words[1:]), words[-1:]]:
        high = 42
        for word in pair:
            high = xxhash.xxh64_intdigest(word, high)
        low = xxhash.xxh64_intdigest(high.to_bytes(8, "little"), 42)
        weight = sum(map(len, pair))
        total += weight
        votes = [v + weight * ((high << 64 | low) >> i & 1) for i, v in enumerate(votes)]
    return sum(1 << i for i, v in enumerate(votes) if 2 * v > total)


def test_fingerprints_equal_a_plain_count(spark, corpus):
    texts = ["The quick brown fox", "a b", "one", "the quick brown dog jumps over the fence", "la la la la"]
    rows = sorted(fingerprints.document_fingerprints(spark, corpus(texts)).collect())
    codes = [by_force(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{c:032x}" for c in codes]
    near = lambda a, b: max(0.0, math.cos((a ^ b).bit_count() * math.pi / 128))
    assert all(abs(r.near_next - near(codes[i], codes[i - 1])) < 1e-9 for i, r in enumerate(rows))


def test_repeated_rows_are_documents_of_their_own(spark, scratch):
    rows = [(1, "one text"), (2, "another"), (2, "another"), (2, "a third one"), (3, "one text"), (3, "one text")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sorted(r.doc_id for r in fingerprints.document_fingerprints(spark, scratch).collect()) == [1, 2, 2, 2, 3, 3]


def test_fingerprints_follow_the_texts(spark, corpus):
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, corpus(ODD)).collect()}
    assert len(rows) == len(ODD)
    assert rows[3].fingerprint == rows[4].fingerprint and rows[0].fingerprint == rows[1].fingerprint == "0" * 32
    for i, row in rows.items():
        text, after = ODD[i] or "", ODD[(i - 1) % len(ODD)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_no_documents_give_no_fingerprints(spark, corpus):
    assert fingerprints.document_fingerprints(spark, corpus([])).count() == 0


def test_tables_find_every_fingerprint_within_the_radius(spark):
    import random
    rnd = random.Random(3)
    codes = [rnd.getrandbits(128) for _ in range(20)]
    codes += [c ^ sum(1 << b for b in rnd.sample(range(128), n)) for c in codes for n in (1, 5, 6, 7)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(c >> 64), signed(c & (1 << 64) - 1)) for c in codes], "hi long, lo long")
    near = sum((a ^ b).bit_count() <= 6 for a in codes for b in codes)
    assert fingerprints.within(df, df, 6).count() == near
