"""Scoring texts with an n-gram model kept in a compact trie.

The trie has three levels: words, the words that follow each of them, and the words that
follow each such pair. Shards are ranges of pairs, so a frequent word's followers can lie in
several. Where followers begin is a rising sequence of pointers in Elias-Fano form;
probabilities are quantised logarithms. The files are memory-mapped where texts are scored,
so a task needs little memory of its own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import file_buffer, file_writer, keep, read_table
from daybook.session import run_dir

STEP = 1 / 2048  # of a quantised logarithm to base 10
END = xxhash.xxh64_intdigest(b" ")  # no word has a space
TAIL = np.uint64(32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text's followed by the end mark, and the texts' numbers of tokens.

    Words end at ASCII white space, A-Z are lower-cased, and a null text has no words.
    """
    rows = [(t or "").encode().lower() for t in texts.to_pylist()]
    words = pc.ascii_split_whitespace(pa.array(rows, pa.binary()).cast(pa.large_string()))
    flat = pc.list_flatten(words)
    flat = flat.filter(pc.not_equal(flat, ""))
    sizes = np.array([len(r.split()) for r in rows], np.int64)
    coded = flat.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    out = np.full(len(flat) + len(rows), END, np.uint64)
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = hashes[coded.indices.to_numpy()]
    return out, sizes + 1


def before(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The word before each; a text's first word follows an end mark."""
    out = np.r_[np.uint64(END), words[:-1]]
    out[np.cumsum(sizes) - sizes] = END
    return out


def pair_keys(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word with the one before it, by the first 32 bits of both hashes."""
    return before(words, sizes) >> TAIL << TAIL | words >> TAIL


def word_ranges(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each shard's words begin and end in ``words`` (sorted). Shards that share a word's followers all list it."""
    heads, all_bits = words >> TAIL, np.uint64(0xFFFFFFFFFFFFFFFF)
    return np.searchsorted(heads, np.r_[np.uint64(0), bounds] >> TAIL), np.searchsorted(heads, np.r_[bounds - np.uint64(1), all_bits] >> TAIL, "right")


class Pointers:
    """A rising sequence of numbers in Elias-Fano form.

    The low bits stand in an array; the high parts are a row of bits with a one for each
    number, after as many zeros as the high part has reached.
    """

    def __init__(self, parts: tuple[int, np.ndarray, np.ndarray]):
        self.low_bits, self.low, self.high = parts
        self.ones = np.cumsum(np.bitwise_count(self.high).astype(np.int64))

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        low_bits = min(16, max(0, int(np.log2(max(1, int(values[-1]) / len(values))))))
        places = (values >> low_bits) + np.arange(len(values))
        bits = np.zeros((places[-1] // 64 + 1) * 64, np.uint8)
        bits[places] = 1
        return low_bits, (values & ((1 << low_bits) - 1)).astype("<u2"), np.packbits(bits, bitorder="little").view("<u8")

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, index, "right")
        bits = self.high[word]
        skip = index - self.ones[word] + np.bitwise_count(bits)  # ones to pass over in this word
        at = np.zeros(len(index), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((bits >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)
            go = count <= skip
            at, skip = at + width * go, skip - count * go
        return ((word * 64 + at - index) << self.low_bits) + self.low[index]


def quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-31)) / STEP), 0, 65535).astype("<u2")


def restore(q: np.ndarray) -> np.ndarray:
    return 10.0 ** (-STEP * q.astype(np.float64))


def search(pointers: Pointers, followers: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each word stands among the followers of its place in the level above, -1 if it isn't listed.

    Searches for all words at once, each between its own pointers.
    """
    if not len(followers):
        return np.full(len(place), -1)
    target = (hashes >> TAIL).astype(np.uint32)
    low, end = pointers[place], pointers[place + 1]
    high = end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = followers[middle] < target[open_]
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return np.where((low < end) & (followers[np.minimum(low, len(followers) - 1)] == target), low, -1)


@dataclass
class Shard:
    """The pairs of one range, with their first words and what follows them.

    A chance is the share of the occurrences above, less a discount; a rest is the share that discounts leave.
    """

    words: np.ndarray
    counts: np.ndarray
    rests: np.ndarray
    pointers: Pointers
    seconds: np.ndarray
    second_chances: np.ndarray
    second_rests: np.ndarray
    second_pointers: Pointers
    thirds: np.ndarray
    third_chances: np.ndarray

    @classmethod
    def open(cls, address: str) -> Shard:
        data = file_buffer(address)
        size = int(np.frombuffer(data, "<u8", 1, len(data) - 8)[0])
        bits, fields = json.loads(bytes(data[len(data) - 8 - size : len(data) - 8]))
        parts = [np.frombuffer(data, kind, n, at) for kind, n, at in fields]
        return cls(*parts[:3], Pointers((bits[0], *parts[3:5])), *parts[5:8], Pointers((bits[1], *parts[8:10])), *parts[10:])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of words in level one, -1 for unknown ones."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)


def write_shard(folder: str, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray,
                triples: np.ndarray, triple_counts: np.ndarray, discount: float) -> str:
    """Write one shard from sorted keys with their counts.

    ``pairs`` are pairs of 32-bit hashes, ``triples`` a pair's place and a 32-bit hash.
    ``discount`` is below 1, so what was seen once keeps a chance.
    """
    heads = words >> TAIL
    # Words that share 32 bits share their followers, and so the count that these are a part of.
    group = np.searchsorted(heads, heads)
    totals = np.maximum(np.bincount(group, counts, len(words)), 1)
    owner, above = np.searchsorted(heads, pairs >> TAIL), (triples >> TAIL).astype(np.int64)
    chances = quantise((pair_counts - discount) / totals[owner])
    rests = np.bincount(owner, pair_counts, len(words)) / totals - np.bincount(owner, restore(chances), len(words))
    third_chances = quantise((triple_counts - discount) / pair_counts[above])
    second_rests = 1 - np.bincount(above, restore(third_chances), len(pairs))
    bits, low, high = Pointers.encode(np.r_[np.searchsorted(pairs >> TAIL, heads), len(pairs)].astype(np.int64))
    second_bits, second_low, second_high = Pointers.encode(np.r_[0, np.cumsum(np.bincount(above, minlength=len(pairs)))].astype(np.int64))
    out, address = file_writer(folder, "trie")
    fields, at = [], 0
    tail = lambda keys: (keys & np.uint64(0xFFFFFFFF)).astype("<u4")
    for part in (words.astype("<u8"), counts.astype("<u8"), quantise(np.maximum(rests[group], 1e-9)), low, high,
                 tail(pairs), chances, quantise(np.maximum(second_rests, 1e-9)), second_low, second_high, tail(triples), third_chances):
        fields.append((part.dtype.str, len(part), at))
        out.write(part.tobytes() + bytes(-part.nbytes % 8))
        at += part.nbytes + -part.nbytes % 8
    index = json.dumps([[bits, second_bits], fields]).encode()
    out.write(index + np.array([len(index)], "<u8").tobytes())
    out.close()
    return address


def to_planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, which takes little room in compressed shuffle files."""
    return numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class Model:
    """The trie's files by shard, the first pair of each shard but the first, and totals of the training texts."""

    files: list[str]
    bounds: np.ndarray
    tokens: int
    words: int
    once: int

    def score(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: known tokens, the logarithm under add-one word counts, and under the model.

        Each word's chance is what the trie lists for it after the two words before it, plus
        its chance after one word times the share that the listed words leave; that chance
        goes back to the word's own in the same way. A text's first word has only the text's
        start before it. Words never seen have, together, the chance that counting leaves to them.
        """
        distinct, at = np.unique(words, return_inverse=True)
        counts, rests = np.zeros(len(distinct)), np.zeros(len(distinct))
        context = np.searchsorted(distinct, before(words, sizes))
        starts = np.cumsum(sizes) - sizes
        inner = np.ones(len(words) + 1, bool)
        inner[np.r_[starts, len(words)]] = False
        own = np.searchsorted(self.bounds, pair_keys(words, sizes), "right")
        by_shard = np.argsort(own, kind="stable")
        parts = np.searchsorted(own[by_shard], np.arange(len(self.files) + 1))
        after_one, after_two, left = np.zeros(len(words)), np.zeros(len(words)), np.ones(len(words))
        for i, (file, start, end) in enumerate(zip(self.files, *word_ranges(distinct, self.bounds))):
            if start == end:
                continue
            shard = Shard.open(file)
            place = shard.find(distinct[start:end])
            known = place >= 0
            counts[start:end][known] = shard.counts[place[known]]
            rests[start:end][known] += restore(shard.rests[place[known]])
            asked = by_shard[parts[i] : parts[i + 1]]
            asked = asked[known[context[asked] - start]]
            pair = search(shard.pointers, shard.seconds, place[context[asked] - start], words[asked])
            asked, pair = asked[pair >= 0], pair[pair >= 0]
            after_one[asked] = restore(shard.second_chances[pair])
            following, pair = asked[inner[asked + 1]] + 1, pair[inner[asked + 1]]
            left[following] = restore(shard.second_rests[pair])
            third = search(shard.second_pointers, shard.thirds, pair, words[following])
            after_two[following[third >= 0]] = restore(shard.third_chances[third[third >= 0]])
        rests[counts == 0] = 1
        unseen = max(self.once, 1) / (self.tokens + 1)
        alone = np.where(counts > 0, counts / max(self.tokens, 1) * (1 - unseen), unseen)[at]
        total = lambda x: np.add.reduceat(x, starts)
        base = np.log10((counts + 1) / (self.tokens + self.words + 1))[at]
        return total((counts > 0)[at].astype(np.int64)), total(base), total(np.log10(np.minimum(1.0, after_two + left * (after_one + rests[context] * alone))))


def shard_bounds(texts: DataFrame, shards: int) -> np.ndarray:
    """Pairs that cut all occurrences in ``texts`` into about equal ranges, estimated from a sample.

    They only decide which file holds a pair, not what is counted.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                keys = pair_keys(*tokens(batch.column("text").slice(start, 256)))
                yield pa.RecordBatch.from_pydict({"pair": keys[::8].view(np.int64)})

    if shards == 1:
        return np.empty(0, np.uint64)
    rows = texts.select("text").sample(1 / 128, seed=1).mapInArrow(sample, "pair long").toArrow()
    keys = np.sort(rows["pair"].to_numpy().view(np.uint64))
    bounds = np.unique(keys[np.arange(1, shards) * len(keys) // shards]) if len(keys) else keys
    return bounds[bounds > 0]


def train(spark: SparkSession, texts: DataFrame, discount: float = 0.75, rows_per_shard: int = 4096) -> Model:
    """Count all words, pairs and triples of neighbours in ``texts`` (``text``), and write the trie.

    Tasks add up their own counts first, and send each shard's in one piece. The number of
    shards follows the number of texts, so a shard doesn't grow with the input.
    """
    bounds = shard_bounds(texts, max(1, -(-texts.count() // rows_per_shard)))
    folder = run_dir(spark, "language-model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def flush():
            words, sizes = (np.concatenate(x) for x in zip(*held))
            singles, single_counts = np.unique(words, return_counts=True)
            pairs, at, pair_counts = np.unique(pair_keys(words, sizes), return_inverse=True, return_counts=True)
            inner = np.ones(len(words), bool)
            inner[np.cumsum(sizes) - sizes] = False
            inner = np.flatnonzero(inner)
            triples, triple_counts = np.unique(at[inner - 1].astype(np.uint64) << TAIL | words[inner] >> TAIL, return_counts=True)
            a, b = word_ranges(singles, bounds), np.r_[0, np.searchsorted(pairs, bounds), len(pairs)]
            c = np.searchsorted(triples, b.astype(np.uint64) << TAIL)
            pack = lambda x, kind, start, end: [to_planes(x[i:j].astype(kind)) for i, j in zip(start, end)]
            return pa.RecordBatch.from_pydict({
                "shard": pa.array(range(len(bounds) + 1), pa.int32()), "words": pack(singles, "<u8", *a), "counts": pack(single_counts, "<u4", *a),
                "firsts": pack(pairs >> TAIL, "<u4", b, b[1:]), "seconds": pack(pairs & np.uint64(0xFFFFFFFF), "<u4", b, b[1:]), "pair_counts": pack(pair_counts, "<u4", b, b[1:]),
                "followers": pack(np.bincount((triples >> TAIL).astype(np.int64), minlength=len(pairs)), "<u4", b, b[1:]),
                "thirds": pack(triples & np.uint64(0xFFFFFFFF), "<u4", c, c[1:]), "triple_counts": pack(triple_counts, "<u4", c, c[1:])})
        for batch in batches:
            for start in range(0, len(batch), 256):
                held.append(tokens(batch.column("text").slice(start, 256)))
                size += len(held[-1][0])
                if size > 2_000_000:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def build(group: pa.Table) -> pa.Table:
        read = lambda c, kind="<u4": np.concatenate([from_planes(x, kind) for x in group[c].to_pylist()])
        words, counts = _merge(read("words", "<u8"), read("counts").astype(np.int64))
        pairs, at = np.unique(read("firsts").astype(np.uint64) << TAIL | read("seconds"), return_inverse=True)
        pair_counts = np.bincount(at, read("pair_counts"), len(pairs)).astype(np.int64)
        triples, triple_counts = _merge(np.repeat(at.astype(np.uint64) << TAIL, read("followers")) | read("thirds"), read("triple_counts").astype(np.int64))
        address = write_shard(folder, words, counts, pairs, pair_counts, triples, triple_counts, discount)
        shard = group["shard"][0].as_py()
        own = counts[words >> TAIL << TAIL >= bounds[shard - 1]] if shard else counts  # the others are counted where their followers begin
        return pa.table({"shard": group["shard"][:1], "address": [address], "tokens": [int(own.sum())], "words": [len(own)], "once": [int((own == 1).sum())]})

    shape = "shard int, " + ", ".join(f"{c} binary" for c in ("words", "counts", "firsts", "seconds", "pair_counts", "followers", "thirds", "triple_counts"))
    counted = texts.select("text").mapInArrow(count, shape)
    built = keep(spark, counted.groupBy("shard").applyInArrow(build, "shard int, address string, tokens long, words long, once long"), "trie")
    rows = built.orderBy("shard").collect()
    if not rows:
        return Model([], bounds, 0, 0, 0)
    return Model([r["address"] for r in rows], bounds, *(sum(r[c] for r in rows) for c in ("tokens", "words", "once")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under add-one word counts and under the n-gram model.

    A seventh of the documents is held out from learning. Null texts are empty.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(spark, docs.where(~held_out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2048):
                batch = whole.slice(start, 2048)
                words, sizes = tokens(batch.column("text"))
                known, base, full = model.score(words, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(sizes), pa.array(known), pa.array(np.full(len(sizes), model.tokens)), pa.array(base), pa.array(full)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    shape = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(score, shape)
