"""Toxicity by a weighted lexicon, learned from labelled documents.

Texts are folded first: accents and look-alike letters of other scripts become plain
letters, and so do digits and signs that stand in for them. An Aho-Corasick automaton
then finds the lexicon's words and stems, except inside exception phrases, and their
weights are added up, normalised by the text's length.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table

#: Signs written for letters, then Cyrillic and Greek letters that look like Latin ones.
STAND_INS = dict(zip("013457@$", "oieastas"))
LOOK_ALIKES = dict(zip("аеорсухіѕјԁһкмтвнгαεοριτυνκ", "aeopcyxisjdhkmtbhraeopituvk"))


def _folding() -> dict[int, str]:
    table = {c: " " for c in range(0x250) if not chr(c).isalnum()}
    for c in map(chr, [*range(0xC0, 0x250), *range(0xFF21, 0xFF5B)]):
        plain = unicodedata.normalize("NFKD", c)[0].lower()
        if plain.isascii() and plain.isalpha():
            table[ord(c)] = plain
    table |= dict.fromkeys(range(0x300, 0x370), "")
    return table | {ord(a): b for a, b in (STAND_INS | LOOK_ALIKES).items()}


FOLDING = _folding()


def fold(text: str | None) -> list[str]:
    """The text's words in plain small letters; none for a null or blank text."""
    return (text or "").lower().translate(FOLDING).split()


@dataclass
class Lexicon:
    """Words and stems (``stem*``) with their weights, phrases in which they don't count, and the score's offset."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    offset: float = -4.0
    automaton: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase in {*self.weights, *self.exceptions}:
            self.automaton.add_word(f" {phrase.removesuffix('*')}" if phrase.endswith("*") else f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def hits(self, words: list[str]) -> Counter:
        """How often each word of the lexicon occurs outside exception phrases."""
        if not len(self.automaton):
            return Counter()
        found = [(end - len(p.removesuffix("*")), end, p) for end, p in self.automaton.iter(f" {' '.join(words)} ")]
        excepted = [(a, b) for a, b, p in found if p in self.exceptions]
        return Counter(p for a, b, p in found if p in self.weights and not any(x <= a and b <= y for x, y in excepted))

    def score(self, text: str | None) -> float:
        """From 0 (clean) to 1 (toxic)."""
        words = fold(text)
        total = sum(self.weights[w] * rate(n, len(words)) for w, n in self.hits(words).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total + self.offset))))


def rate(hits, words):
    """Hits over the root of the text's length in hundreds of words, 3 at most.

    One hit weighs less in a longer text, but many hits don't vanish in a very long one.
    """
    return np.minimum(3.0, hits / np.sqrt(np.maximum(words, 100) / 100))


def terms(words: list[str]) -> set[str]:
    """The text's different words and their stems of four to six letters."""
    different = set(words)
    return different | {f"{w[:n]}*" for w in different for n in (4, 5, 6) if len(w) >= n}


def learn(labelled: DataFrame, most: int = 20_000) -> Lexicon:
    """A lexicon from ``text, toxic`` rows, using about ``most`` of them, chosen by their texts' hashes, if there are more.

    All words and stems that are clearly more frequent in toxic texts are candidates. Logistic
    regression on their rates gives weights, and those that add to toxicity are kept. A
    candidate's neighbours make an exception phrase when nearly all texts with the phrase
    are clean. Rows without a label or text are left out; without both classes nothing is toxic.
    """
    labelled = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, labelled.count()))
    sample = keep(labelled.sparkSession, labelled.where(chosen("text", share)), "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    counts = sample.mapInPandas(_count_terms, "word string, t long, c long").groupBy("word").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c")).where("t >= 5")
    overall = f"((t + c) / {toxic + clean})"
    clear = counts.withColumn("clear", F.expr(f"(t / {toxic} - c / {clean}) / sqrt({overall} * (1 - {overall}) * {1 / toxic + 1 / clean} + 1e-12)"))
    found = [r["word"] for r in clear.where("clear > 4").orderBy(F.desc("clear"), "word").collect()]
    if not found:
        return Lexicon({})

    finder = Lexicon(dict.fromkeys(found, 1.0))
    index = {w: i for i, w in enumerate(found)}

    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = fold(text)
            hits = finder.hits(words)
            near = {f"{a} {b}" for a, b in pairwise(words) if terms([a, b]) & index.keys()} if hits else set()
            rows.append([len(words), [index[w] for w in hits], list(hits.values()), sorted(near)])
        return pd.DataFrame(rows, columns=["words", "at", "hits", "near"])

    shape = "words int, at array<int>, hits array<int>, near array<string>"
    seen = sample.select("toxic", F.pandas_udf(features, shape)("text").alias("f")).select("toxic", "f.*")
    near = seen.select("toxic", F.explode("near").alias("phrase")).groupBy("phrase").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    exceptions = frozenset(r["phrase"] for r in near.where("n >= 10 and t <= 0.02 * n").collect())
    rows = seen.select("toxic", "words", "at", "hits").collect()
    hits = [(i, at, rate(n, r["words"])) for i, r in enumerate(rows) for at, n in zip(r["at"], r["hits"])]
    row, column, x = (np.array(part) for part in zip(*hits))
    weights, offset = _fit(row, column, x, len(found), np.array([r["toxic"] for r in rows], float))
    return Lexicon({w: float(v) for w, v in zip(found, weights) if v > 0.05}, exceptions, offset)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean texts of each batch a word or stem occurs."""
    for batch in batches:
        counts = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(terms(fold(text)))
        yield pd.DataFrame([(w, counts[1][w], counts[0][w]) for w in counts[0] | counts[1]], columns=["word", "t", "c"])


def _fit(row: np.ndarray, column: np.ndarray, x: np.ndarray, columns: int, y: np.ndarray, steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Non-negative logistic regression by accelerated gradient steps, over the features that aren't zero."""
    weights, offset = np.zeros(columns), float(np.log(y.mean() / (1 - y.mean())))
    pace = 4.0 / (float((x**2).sum()) / len(y) + 1.0)
    ahead, ahead_offset = weights, offset
    for step in range(steps):
        error = 1 / (1 + np.exp(-(np.bincount(row, x * ahead[column], len(y)) + ahead_offset))) - y
        new = np.maximum(0, ahead - pace * (np.bincount(column, x * error[row], columns) / len(y) + ridge * ahead))
        new_offset = ahead_offset - pace * float(error.mean())
        push = step / (step + 3)
        ahead, ahead_offset = new + push * (new - weights), new_offset + push * (new_offset - offset)
        weights, offset = new, new_offset
    return weights, offset


def chosen(column: str, share: float) -> Column:
    """About this share of all rows, the same ones however the rows are spread over files."""
    return F.pmod(F.xxhash64(F.lit(1), column), F.lit(1_000_000)) < round(share * 1_000_000)


def scores(text: str, lexicon: Lexicon) -> Column:
    """The toxicity of the texts in a column, from 0 to 1; from 0.5 on they are likely toxic."""
    weights, exceptions, offset = lexicon.weights, lexicon.exceptions, lexicon.offset

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Lexicon(weights, exceptions, offset)
        for texts in batches:
            yield texts.map(own.score).astype(float)

    return F.pandas_udf(each, "double")(text)


def labelled_documents(spark: SparkSession, docs: DataFrame, root: str, most: int = 20_000) -> DataFrame:
    """Labelled documents to learn from: about ``most`` of all but the fifth held out for testing.

    The sample is drawn from the labels alone. So its size is bounded however many labels
    there are, and it goes to the documents, whose texts aren't shuffled.
    """
    labels = read_table(spark, root, "labels").where("toxic is not null").where(~held_out()).select("doc_id", "toxic")
    share = min(1.0, most / max(1, labels.count()))
    return docs.select("doc_id", "text").join(F.broadcast(labels.where(chosen("doc_id", share))), "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was kept from learning."""
    docs = read_table(spark, root, "documents")
    lexicon = learn(labelled_documents(spark, docs, root))
    scored = docs.select("doc_id", held_out().alias("held_out"), scores("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
