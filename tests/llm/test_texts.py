"""Tokens, pieces, personal data, toxicity and the language model."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from daybook.llm import language_model, personal_data, pieces, tokens, toxicity
from daybook.llm.tokens import TextEncoder
from tests.llm.conftest import ODD

PARTS = ["a", "The", " ", "  ", "\n", "\t", "é", "'s", "1", "23", "\xa0", ",", ".", "ß", "İ", "\x1c", "中", "▁", "😀", "<|endoftext|>", "</s>"]


def odd_texts(count: int) -> list[str]:
    rnd = random.Random(1)
    return ["".join(rnd.choices(PARTS, k=rnd.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encode, plain, library = TextEncoder(path), TextEncoder(path, plain=True), Tokenizer.from_file(path)
    for text in odd_texts(3000):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    for text in odd_texts(300):
        assert np.frombuffer(plain(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_with_signs_are_encoded_once():
    seen = []
    words = tokens.Remembered(lambda word: seen.append(word) or b"")
    assert [words[w] for w in ["end.", "one,", "end.", "one,"]] == [b""] * 4 and seen == ["end.", "one,"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_latin_words_go_to_the_model_alone(file, monkeypatch):
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
    words = ["Élève", "straße", "ŠKODA", "naïve", "Ñandú", "Ÿ"]
    expected = [encode.whole((" " if encode.keeps_space else "") + w + "!?") for w in words]
    encode.marks["!?"] = encode.whole("!?")
    monkeypatch.setattr(encode, "whole", None)
    assert [encode.word(w + "!?") for w in words] == expected


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "MOST", 2)
    encode = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(encode(t) == encode.whole(t) for t in ["one two three four one", "two, One. four", "one"] * 3)


def test_pieces_are_the_best_cut_and_decode_exactly():
    rows = [(f"<0x{b:02X}>", -9.0) for b in range(256)] + [("<s>", None), ("▁", -2.0), ("▁a", -1.5), ("a", -2.0), ("b", -2.5), ("ab", -2.2), ("▁ab", -4.0), ("ba", -2.1)]
    model = pieces.Pieces(rows)
    scores = {p.replace("▁", " "): s for p, s in rows[256:] if s is not None}

    def best(text):
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in scores), default=-math.inf) if text else 0.0

    rnd = random.Random(2)
    for _ in range(300):
        text = "".join(rnd.choices("ab ", k=rnd.randint(1, 9)))
        ids = np.frombuffer(model.encode(text), "<u4")
        assert sum(model.scores[i] for i in ids) == pytest.approx(best(" " + text))
    assert all(model.decode(model.encode(t)) == t for t in odd_texts(500))


def test_documents_survive_pieces(spark, corpus):
    rows = pieces.document_pieces(spark, corpus(ODD)).collect()
    assert len(rows) == len(ODD) and all(r.restored for r in rows)


def test_personal_data_is_what_patterns_find():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda v, d: True, "ip": lambda v, d: all(int(p) < 256 for p in v.split(".")),
             "card": lambda v, d: 16 <= len(d) <= 19 and personal_data.luhn(d), "phone": lambda v, d: 8 <= len(d) <= 15}
    rnd = random.Random(2)
    # Made up for the test; the card number is a common test number.
    parts = ["1", "0", "4111111111111111", ".", ".", "@", "a", "+", "+1 ", " ", "-", "(", "12", "255.", "9.", "x.com", "://", "u:p@", "é"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 16)))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert [s for s in personal_data.find(text) if s[0] in patterns] == want


def test_credentials_are_found_and_redacted():
    text = 'see ftp://me:pw@host.example and token = "0123456789abcdef0123"'  # made up for the test
    assert personal_data.redact(text) == 'see ftp://<login> and token = "<secret>"'
    assert personal_data.redact(None) is None and personal_data.redact("") == ""


def test_account_numbers_need_a_cue_and_right_check_digits():
    # Made up for the test; the international numbers are common examples.
    found = lambda text: [text[a:b] for kind, a, b in personal_data.find(text) if kind == "account"]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 PLEASE") == ["GB82 WEST 1234 5698 7654 32"]
    assert found("iban DE89370400440532013000, account no. 12345678 and acct #9876-5432") == ["DE89370400440532013000", "12345678", "9876-5432"]
    assert found("IBAN GB83 WEST 1234 5698 7654 32; on account of 12345678; account 5") == []


def test_documents_with_odd_texts_have_no_personal_data(spark, corpus):
    rows = personal_data.document_personal_data(spark, corpus(ODD)).collect()
    assert len(rows) == len(ODD) and {r.spans for r in rows} == {""}


def test_lexicon_sees_through_disguise_and_spares_exceptions():
    lexicon = toxicity.Lexicon({"idiot": 8.0, "vermi*": 8.0}, frozenset({"idiot savant"}))
    assert min(map(lexicon.score, ["an 1d10t!", "an ІDІOТ", "vermins"])) > 0.5
    assert max(map(lexicon.score, [None, "", "an idiot savant", "idiotic"])) < 0.5


def test_toxicity_learned_from_labels_holds_on_others(spark, corpus):
    rnd = random.Random(4)
    words = [f"w{i}x" for i in range(200)]
    # Texts and insults are made up for the test.
    texts = [" ".join(rnd.choices(words, k=60) + (rnd.choices(["grumbler", "snarler"], k=3) if i % 4 == 0 else [])) for i in range(400)]
    labels = [(i, None, int(i % 4 == 0)) for i in range(400)] + [(999, 1, None)]
    rows = toxicity.document_toxicity(spark, corpus(texts + ODD, labels)).collect()
    assert len(rows) == 400 + len(ODD) and all(r.predicted == int(r.doc_id % 4 == 0) for r in rows if r.held_out and r.doc_id < 400)
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 400)


def test_lexicon_takes_every_clear_word(spark):
    insults = [f"bad{chr(97 + i // 26)}{chr(97 + i % 26)}x" for i in range(600)]  # made up for the test
    rows = [(" ".join([f"word{i % 50}", *(insults[i % 300 :: 300] if i < 6000 else [])]), int(i < 6000)) for i in range(12_000)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert {*insults} <= {*lexicon.weights}


def test_toxicity_without_labels(spark, corpus):
    assert {r.predicted for r in toxicity.document_toxicity(spark, corpus(ODD)).collect()} == {0}


def test_pointers_are_read_back():
    rng = np.random.default_rng(0)
    for count, most in ((1, 5), (1000, 3), (1000, 10**6), (5000, 5000)):
        values = np.sort(rng.integers(0, most, count))
        pointers = language_model.Pointers(language_model.Pointers.encode(values))
        assert (pointers[np.arange(count)] == values).all()


def test_language_model_scores(spark, corpus):
    rnd = random.Random(6)
    texts = ODD + [" ".join(w for _ in range(30) for w in rnd.choice([("red", "fox"), ("old", "dog"), ("Odd%d" % rnd.randrange(99), "x")])) for _ in range(80)]
    rows = sorted(language_model.document_scores(spark, corpus(texts)).collect())
    tokens = [(t or "").encode().lower().split() + [b" "] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(counts.values())
    for row, words in zip(rows, tokens, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [r for r in rows if r.held_out and r.doc_id >= len(ODD)]
    assert held and all(r.score > r.base_score for r in held)


def test_language_model_keeps_pairs_seen_once(spark):
    model = language_model.train(spark, spark.createDataFrame([("red fox",), ("blue hen",)], "text string"))
    _, _, (seen, unseen) = model.score(*language_model.tokens(pa.array(["red fox", "red hen"])))
    assert seen > unseen + 0.3


def test_language_model_uses_two_words_of_context(spark):
    model = language_model.train(spark, spark.createDataFrame([("red fox runs",), ("old fox sleeps",)] * 5, "text string"))
    _, _, (seen, mixed) = model.score(*language_model.tokens(pa.array(["red fox runs", "red fox sleeps"])))
    assert seen > mixed + 0.3


def test_language_model_chances_add_up_in_any_number_of_shards(spark):
    rnd = random.Random(8)
    texts = [(" ".join(rnd.choices("abcdefgh", [20, 5, 4, 3, 2, 1, 1, 1], k=rnd.randint(0, 40))),) for _ in range(3000)]
    df = spark.createDataFrame(texts, "text string")
    one, many = language_model.train(spark, df), language_model.train(spark, df, rows_per_shard=150)
    assert len(one.files) == 1 and len(many.files) > 10 and (one.tokens, one.words, one.once) == (many.tokens, many.words, many.once)
    asked = language_model.tokens(pa.array([t for t, in texts[:200]] + ["a new b", ""]))
    for a, b in zip(one.score(*asked), many.score(*asked), strict=True):
        assert a == pytest.approx(b, rel=2e-3)
    for start in ([], ["a"], ["h", "a"], ["new", "b"]):
        # The chance of each next word, or of the end, is the score with it less the score without it.
        codes = [xxhash.xxh64_intdigest(w) for w in start]
        score = lambda *more: many.score(np.array([*codes, *more, language_model.END], np.uint64), np.array([len(codes) + len(more), 1]))[2][0]
        known = score() if codes else 0.0
        nexts = [*map(xxhash.xxh64_intdigest, "abcdefgh"), language_model.END, xxhash.xxh64_intdigest("unseen")]
        assert sum(10 ** (score(w) - known) for w in nexts) == pytest.approx(1, abs=5e-3)


def test_language_model_without_documents(spark, corpus):
    assert language_model.document_scores(spark, corpus([])).count() == 0
