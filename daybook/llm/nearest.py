"""Exact search for the largest inner products.

Vectors are rotated so that their first components carry most of their length. A product
is then at most the partial sum over the first components plus, by the Cauchy-Schwarz
inequality, the product of the rests' lengths. Vectors are processed from the longest to
the shortest; a query's best results so far rule out most others by these bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.store import file_store, read_table
from daybook.llm.vectors import matrix, whole_vectors, width
from daybook.session import run_dir

STEP, ROWS, SEEDS = 16, 1024, 4096


class Best:
    """The ``k`` best results of each query, ties to the smaller id. Scores below ``least`` don't count."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least
        self.scores = np.full((len(least), k), -np.iinfo(np.int64).max)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def need(self) -> np.ndarray:
        """The score that a new result has to reach for each query."""
        return np.maximum(self.least, self.scores[:, -1])

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        asked = np.unique(query)
        query = np.r_[query, np.repeat(asked, self.k)]
        ids, scores = np.r_[ids, self.ids[asked].ravel()], np.r_[scores, self.scores[asked].ravel()]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        self.ids[query[top], rank[top]], self.scores[query[top], rank[top]] = ids[top], scores[top]


class Block:
    """Some vectors with their ids, rotated, and the lengths of what is left after every STEP components."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray):
        self.ids, self.rows, self.turned = ids, rows, rows @ rotation
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.rests = np.sqrt(np.c_[squares[:, ::STEP], np.zeros(len(rows))])


def search(asked: Block, block: Block, best: Best) -> int:
    """Add to ``best`` what it lacks from ``block``; a vector isn't its own result. Returns how many pairs were scored in full."""
    lengths = asked.rests[:, 0] * block.rests[:, 0].max(initial=0)
    need = best.need() - 1e-9 * (lengths.max(initial=0) + 1)  # leaves room for rounding
    open_ = np.flatnonzero(lengths >= need)
    sums = near = np.zeros((len(open_), len(block.ids)))
    for step in range(block.rests.shape[1] - 1):
        part = slice(step * STEP, step * STEP + STEP)
        sums = sums + asked.turned[open_, part] @ block.turned[:, part].T
        near = sums + np.outer(asked.rests[open_, step + 1], block.rests[:, step + 1]) >= need[open_, None]
        if np.count_nonzero(near) < near.size / 100:
            break
        some = near.any(1)
        open_, sums, near = open_[some], sums[some], near[some]
    a, b = np.nonzero(near)
    a = open_[a]
    other = asked.ids[a] != block.ids[b]
    a, b = a[other], b[other]
    best.add(a, block.ids[b], np.einsum("ij,ij->i", asked.rows[a], block.rows[b]))
    return len(a)


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The singular vectors of all ``vectors``, those with the largest values first."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = matrix(batch.column("vector"), size).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": range(size), "sums": list(total)})

    found = vectors.select("vector").mapInArrow(products, "row long, sums array<double>")
    gram = np.zeros((size, size))
    for row, *sums in found.groupBy("row").agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).collect():
        gram[row] = sums
    return np.linalg.svd(gram)[0]


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products with all other ``vectors``.

    Both inputs have ``vec_id`` and ``vector``, whole numbers whose products have to add up
    within 64 bits; shorter vectors are filled up with zeros. Rows that share an id aren't
    each other's results, but each counts as a result of others. Each query is first
    compared with SEEDS vectors spread over all; its k-th best score there is one that
    results have to reach. Queries are then read in blocks by every task, so neither side has to
    fit in memory.
    """
    size = width(vectors) or 1
    rotation = _rotation(vectors, size)
    folder = run_dir(spark, "queries")
    seeds = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).toArrow()
    seed_ids, seed_rows = seeds["vec_id"].to_numpy(), matrix(seeds["vector"].combine_chunks(), size)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block]]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                yield batch, Block(batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), size), rotation)

    def first_idea(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, asked in blocks(batches):
            best = Best(np.full(len(batch), -np.iinfo(np.int64).max), k)
            for start in range(0, len(seed_ids), ROWS):
                search(asked, Block(seed_ids[start : start + ROWS], seed_rows[start : start + ROWS], rotation), best)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.need())], ["vec_id", "vector", "least"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [block for _, block in blocks(batches)]
        if not own:
            return
        store, path = file_store(folder)
        for file in store.get_file_info(fs.FileSelector(path)):
            if not file.path.endswith(".parquet"):
                continue
            for batch, asked in blocks(pq.ParquetFile(store.open_input_file(file.path)).iter_batches(ROWS)):
                best = Best(batch.column("least").to_numpy(), k)
                for block in own:
                    search(asked, block, best)
                query, place = np.nonzero(best.ids != np.iinfo(np.int64).max)
                yield pa.RecordBatch.from_pydict({"query_id": asked.ids[query], "vec_id": best.ids[query, place], "score": best.scores[query, place]})

    asked = queries.select("vec_id", "vector").mapInArrow(first_idea, "vec_id long, vector array<long>, least long")
    asked.write.option("parquet.block.size", 1 << 20).parquet(folder)
    longest = [F.desc("length"), F.col("vec_id")]  # the id divides vectors of one length
    ranked = vectors.selectExpr("vec_id", "vector", "aggregate(vector, 0D, (s, x) -> s + x * x) as length")
    ranked = ranked.repartitionByRange(*longest).sortWithinPartitions(*longest).select("vec_id", "vector")
    found = ranked.mapInArrow(find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in whole 256ths.

    Vectors that are null or hold a null, infinite or undefined component take no part.
    """
    rows = whole_vectors(read_table(spark, root, "embeddings").where("vec_id is not null"), 256)
    return top_products(spark, rows, rows.where("vec_id % 50 = 0"))
