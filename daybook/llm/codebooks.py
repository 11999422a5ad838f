"""Compressing vectors to a few short codes.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in
a codebook learned for its position. The search goes by averages: entries are sorted by
the sum of their components, and sums that differ much mean a large distance. So it starts
at the part's own sum, moves outward, and stops where no nearer entry can follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table
from daybook.llm.vectors import matrix, whole_vectors, width

FAR = np.iinfo(np.int64).max


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the first, and its squared distance.

    For sums that differ by g and n components, the squared distance is at least g * g / n.
    """
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = np.r_[-FAR, sums[order], FAR]
    own, size = parts.sum(1), parts.shape[1]
    above = np.searchsorted(sums, own)
    below = above - 1
    best, chosen = np.full(len(parts), FAR), np.zeros(len(parts), np.int64)
    open_ = np.arange(len(parts))
    while True:
        low, high, middle = sums[below[open_]], sums[above[open_]], own[open_]
        left = (high == FAR) | (low != -FAR) & (middle - low <= high - middle)
        gap = np.where(left, middle - low, high - middle)
        go = np.where(left, low != -FAR, high != FAR)
        go[go] = -(-gap[go] ** 2 // size) <= best[open_[go]]
        open_, left = open_[go], left[go]
        if not len(open_):
            return chosen, best
        at = order[np.where(left, below[open_], above[open_]) - 1]
        distance = ((parts[open_] - entries[at]) ** 2).sum(1)
        better = (distance < best[open_]) | (distance == best[open_]) & (at < chosen[open_])
        best[open_[better]], chosen[open_[better]] = distance[better], at[better]
        below[open_[left]] -= 1
        above[open_[~left]] += 1


def learn(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks by part, entry and component, from all rows of ``vectors`` (``vec_id, vector``).

    They start as the parts of the rows with the smallest ids, fewer than ``entries`` if there
    are fewer rows. Each round replaces every entry by the rounded-down mean of the parts
    nearest to it; an entry without any stays.
    """
    size = -(-width(vectors) // parts) or 1
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = np.ascontiguousarray(matrix(first, parts * size).reshape(-1, parts, size).swapaxes(0, 1))
    if not books.size:
        return books

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * size).reshape(-1, parts, size)
            for part, book in enumerate(books):
                chosen, _ = nearest(rows[:, part], book)
                np.add.at(total[part], chosen, rows[:, part])
                count[part] += np.bincount(chosen, minlength=len(book))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "count": count[part, entry], "sums": list(total[part, entry])})

    for _ in range(rounds):
        found = vectors.select("vector").mapInArrow(sums, "part long, entry long, count long, sums array<long>")
        found = found.groupBy("part", "entry").agg(F.sum("count").alias("count"), *[F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(size)])
        books = books.copy()
        for part, entry, count, *total in found.collect():
            books[part, entry] = np.array(total) // count
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (``vec_id, label, vector``) with ``code``, two hex digits per part, and the squared ``error``, without the vector."""
    parts, _, size = books.shape

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), parts * size).reshape(-1, parts, size)
            chosen, errors = zip(*(nearest(rows[:, part], book) for part, book in enumerate(books)))
            code = [row.tobytes().hex() for row in np.stack(chosen, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code), pa.array(sum(errors))], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(codes, f"vec_id long, label {label}, code string, error long")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding, in whole 4096ths, as eight codes, with its error, its label's and a digest of the codebooks.

    Embeddings that are null or hold a null, infinite or undefined component are left out.
    """
    vectors = keep(spark, whole_vectors(read_table(spark, root, "embeddings"), 4096).select("vec_id", "label", "vector"), "vectors")
    books = learn(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = keep(spark, encode(vectors, books), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
