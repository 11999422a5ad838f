"""Embeddings as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, factor: int, shift: int = 0) -> DataFrame:
    """``df`` with ``vector``, floor(factor * x) + shift for every component x of ``embedding``.

    Rows whose embedding is null or holds a null, infinite or undefined component are left out.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return df.where(finite).withColumn("vector", F.expr(f"transform(embedding, x -> floor({factor} * double(x)) + {shift})"))


def width(vectors: DataFrame) -> int:
    """The number of components of the longest ``vector``."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out
