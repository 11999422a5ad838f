"""Whitening: embeddings turned and scaled so that their components are uncorrelated and equally spread.

The covariance comes from exact whole numbers. Each dimension's values are cut into bit
planes, packed over many rows into machine words; the bits that two planes share, weighted
by the planes' places, add up to the sum of products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table
from daybook.llm.vectors import matrix, whole_vectors, width

ROWS = 8192


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Sums of products of every two columns, as Python's unlimited whole numbers."""
    low = rows.min(0)
    shifted = (rows - low).T.astype(np.uint64)
    bits = max(1, int(shifted.max(initial=0)).bit_length())
    planes = np.zeros((bits, len(shifted), -(-len(rows) // 64) * 8), np.uint8)
    for plane, out in enumerate(planes):
        packed = np.packbits((shifted >> np.uint64(plane) & np.uint64(1)).astype(np.uint8), axis=1)
        out[:, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    shared = np.zeros((2 * bits - 1, len(shifted), len(shifted)), np.int64)
    for a in range(bits):
        for b in range(a + 1):
            count = np.bitwise_count(planes[a][:, None] & planes[b]).sum(-1, dtype=np.int64)
            shared[a + b] += count if a == b else count + count.T
    products = sum(s.astype(object) * (1 << weight) for weight, s in enumerate(shared))
    sums, low = shifted.sum(1).astype(object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


@dataclass
class Whitening:
    """Row count and column sums of the fitted rows, and their covariance's unit eigenvectors by falling eigenvalue.

    ``spread`` is zero where an eigenvalue can't be told from zero.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    total: float


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of all rows of ``vectors`` (``vector``, whole numbers); None if there are none."""
    size = width(vectors)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = matrix(batch.column("vector").slice(start, ROWS), size)
                total = total + cross_products(np.c_[np.ones(len(rows), np.int64), rows])  # the ones give count and sums
        if np.ndim(total):
            a, b = np.triu_indices(size + 1)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
                                              "products": pa.array([Decimal(x) for x in total[a, b]], pa.decimal128(38, 0))})

    found = vectors.select("vector").mapInArrow(sums, "a int, b int, products decimal(38,0)").groupBy("a", "b").agg(F.sum("products").alias("products")).collect()
    if not found:
        return None
    products = np.zeros((size + 1, size + 1), object)
    for r in found:
        products[r["a"], r["b"]] = products[r["b"], r["a"]] = int(r["products"])
    count, sums_ = products[0, 0], products[0, 1:]
    centred = count * products[1:, 1:] - np.outer(sums_, sums_)
    covariance = (centred / count**2).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    values = np.where(values > size * np.finfo(float).eps * values.max(initial=0), values, 0)
    return Whitening(count, sums_, axes, values, float(np.trace(covariance)))


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every row's place along the ``components`` axes of largest spread, each scaled to a variance of one.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers; shorter vectors are filled up
    with zeros, and repeated rows count again. One row is returned per vector and component:

    * ``deviation``: the vector's squared distance from the mean, times the squared row count, exact;
    * ``whitened``: null for a component in which the vectors don't differ;
    * ``explained``: the component's share of all variance, null if there is none;
    * ``identity_error``: how far the covariance of all results is from one variance each and none shared.
    """
    found = fit(vectors)
    shape = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], shape)
    size, count = len(found.sums), found.count
    components = min(components, size)
    spread = found.spread[:components]
    scaled = found.axes[:, :components] / np.sqrt(np.where(spread > 0, spread, np.nan))
    sums = found.sums.astype(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = count * matrix(batch.column("vector"), size) - sums
            exact = off if float(np.abs(off).max(initial=0)) ** 2 * size < 2**62 else off.astype(object)
            places = pa.array((off / count @ scaled).ravel(), from_pandas=True)  # undefined becomes null
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(map(Decimal, (exact**2).sum(1).tolist()), pa.decimal128(38, 0)),
                "places": pa.ListArray.from_arrays(pa.array(range(0, len(places) + 1, components), pa.int32()), places)})

    placed = keep(spark, vectors.select("vec_id", "vector").mapInArrow(place, "vec_id long, deviation decimal(38,0), places array<double>"), "whitened")
    real = np.flatnonzero(spread > 0).tolist()
    errors = [F.abs(F.covar_pop(F.col("places")[a], F.col("places")[b]) - int(a == b)) for a in real for b in real if a <= b]
    error = max(placed.agg(*errors).first()) if errors else None
    explained = F.array(*[F.lit(float(v / found.total) if found.total else None).cast("double") for v in spread])
    rows = placed.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The eight main components of all embeddings, in whole 1024ths. A deviation beyond 64 bits is null."""
    rows = whiten(spark, whole_vectors(read_table(spark, root, "embeddings"), 1024, 100_000))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))
