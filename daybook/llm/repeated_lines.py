"""Dropping lines that repeat across documents.

Two Bloom filters find the few lines worth a closer look: one holds the hashes seen once,
the other those seen again. Only lines that the second filter knows are shuffled, as short
digests, to count exactly in how many documents they occur and to choose the one that
keeps them.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import file_buffer, file_writer, keep, read_table
from daybook.session import run_dir

#: Lines that share one pair of filters, texts worked on at once, and the size in bytes that
#: all filters of repeated lines together may take up in a Python worker.
SEGMENT, TEXTS, LARGEST = 1 << 22, 1024, 1 << 30


def keys(text: bytes | None, shortest: int) -> list[bytes | None]:
    """What each line is compared by: without white space at its ends, A-Z in lower case.

    Lines of under ``shortest`` characters have None, as they are never dropped.
    """
    lines = [line.strip().lower() for line in (text or b"").split(b"\n")]
    return [k if len(k) >= 4 * shortest or len(k) >= shortest and len(k.decode()) >= shortest else None for k in lines]


class BloomFilter:
    """A set of 32-bit hashes, two bits each; it may know more than was added, never less."""

    def __init__(self, data: np.ndarray):
        self.data = data

    @classmethod
    def for_count(cls, count: int, largest: int = 1 << 29) -> BloomFilter:
        """An empty filter of one or two bytes for each of ``count`` hashes, up to ``largest`` bytes, a power of two."""
        return cls(np.zeros(min(1 << max(6, int(count).bit_length()), largest), np.uint8))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last = np.uint32(8 * len(self.data) - 1)
        return hashes & last, (hashes * np.uint32(0x9E3779B1) ^ hashes >> np.uint32(15)) & last

    def add(self, hashes: np.ndarray) -> None:
        for at in self.places(hashes):
            np.bitwise_or.at(self.data, at >> np.uint32(3), np.uint8(1) << (at & np.uint32(7)).astype(np.uint8))

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        one, two = (self.data[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8) for at in self.places(hashes))
        return (one & two & np.uint8(1)).astype(bool)


def _segments(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) % segments


def repeated_hashes(spark: SparkSession, texts: DataFrame, shortest: int) -> list[str]:
    """Files with the filters of hashes seen again in ``texts`` (``text``), one for each segment of hashes.

    A task sends the 32-bit hashes of its different lines, twice if it saw them in two
    texts. The filter of hashes seen once grows with a segment, and segments are of equal
    size, so building needs the same memory for any number of lines.
    """
    lines = texts.agg(F.sum(F.expr("length(text) - length(replace(text, '\n')) + 1"))).first()[0] or 0
    segments, folder = -(-lines // SEGMENT) or 1, run_dir(spark, "repeated-lines")

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def flush() -> pa.RecordBatch:
            found, count = np.unique(np.concatenate(held), return_counts=True)
            found = np.repeat(found, np.minimum(count, 2))
            of = _segments(found, segments)
            found = found[np.argsort(of, kind="stable")].astype("<u4")
            ends = np.cumsum(np.bincount(of, minlength=segments))
            parts = [found[a:b].tobytes() for a, b in zip(np.r_[0, ends], ends)]
            return pa.RecordBatch.from_pydict({"segment": pa.array(range(segments), pa.int32()), "hashes": pa.array(parts, pa.binary())})
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                different = {k for k in keys(text.as_py(), shortest) if k is not None}
                held.append(np.fromiter(map(xxhash.xxh3_64_intdigest, different), np.uint64, len(different)))
                size += len(different)
                if size > SEGMENT:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, segment = BloomFilter.for_count(SEGMENT), [], None
        for batch in batches:
            segment = batch.column("segment")[:1]
            for part in batch.column("hashes"):
                found, count = np.unique(np.frombuffer(part.as_buffer(), "<u4"), return_counts=True)
                again.append(found[(count > 1) | once.knows(found)])
                once.add(found)
        again = np.unique(np.concatenate(again))
        twice = BloomFilter.for_count(len(again), max(64, 1 << (LARGEST // segments).bit_length() - 1))
        twice.add(again)
        out, address = file_writer(folder, "filter")
        out.write(twice.data.tobytes())
        out.close()
        yield pa.RecordBatch.from_pydict({"segment": segment, "address": [address]})

    found = texts.select("text").mapInArrow(hashes, "segment int, hashes binary")
    files = keep(spark, found.groupBy("segment").applyInArrow(merge, "segment int, address string"), "line-filters")
    return [r["address"] for r in files.orderBy("segment").collect()]


@functools.lru_cache(1)
def _filters(files: tuple[str, ...]) -> list[BloomFilter]:
    return [BloomFilter(np.frombuffer(file_buffer(f), np.uint8)) for f in files]


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, least: int = 3, shortest: int = 20) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``docs``, without lines that ``least`` or more rows share.

    Lines are compared without white space at their ends and with A-Z in lower case. The
    rows with the largest ``doc_id`` that holds a line keep it, wherever it stands in them;
    lines of under ``shortest`` characters always stay. Null ids are smaller than all
    others. A null text is an empty one, and an empty text has one line.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = tuple(repeated_hashes(spark, docs, shortest))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _filters(files)
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                different = [{*keys(t, shortest)} - {None} for t in batch.column("text").cast(pa.binary()).to_pylist()]
                lines = [k for ks in different for k in ks]
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
                of, known = _segments(hashes, len(filters)), np.zeros(len(lines), bool)
                for segment in np.unique(of):
                    known[of == segment] = filters[segment].knows(hashes[of == segment].astype(np.uint32))
                row = np.repeat(np.arange(len(batch)), [len(ks) for ks in different])[known]
                digests = [_digest(lines[i]) for i in np.flatnonzero(known)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(row)), "line": pa.array(digests, pa.binary())})

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                texts, sizes, dropped = [], [], []
                for text, drop in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lines").to_pylist()):
                    lines = kept = (text or b"").split(b"\n")
                    if drop:
                        drop = {*drop}
                        kept = [line for line, k in zip(lines, keys(text, shortest)) if k is None or _digest(k) not in drop]
                    texts.append(b"\n".join(kept))
                    sizes.append(len(lines))
                    dropped.append(len(lines) - len(kept))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                                  "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    found = keep(spark, docs.mapInArrow(suspects, "doc_id long, line binary"), "suspected-lines")
    repeated = found.groupBy("line").agg(F.count("*").alias("rows"), F.max("doc_id").alias("keeper")).where(F.col("rows") >= least)
    repeated = keep(spark, repeated, "repeated-lines")
    # Fewer than a thousand lines can each hold a thousandth of all rows, so these are always few enough to send around.
    common = F.broadcast(repeated.where(F.col("rows") * 1000 > found.count()))
    others = found.join(common, "line").union(found.join(common, "line", "left_anti").join(repeated, "line")).where("not doc_id <=> keeper")
    drops = keep(spark, others.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lines")), "dropped-lines")
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "lines")
    return joined.mapInArrow(rest, "doc_id long, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document its lines, those dropped as repeated, and a digest of the text that is left."""
    rest = drop_repeated_lines(spark, read_table(spark, root, "documents"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
