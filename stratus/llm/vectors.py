"""Embedding columns as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col


def is_whole(vector: str, limit: float) -> Column:
    """Whether a vector has entries and all of them are smaller than ``limit`` in magnitude: no
    nulls, no NaN, no infinities."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))),
                      F.lit(False))


def whole_vectors(df: DataFrame, vector: str, limit: float) -> tuple[DataFrame, int]:
    """The rows of ``df`` whose vector is whole and of the usual length, and that length (0: no
    rows). The usual length is the one most vectors have, the longer one if two are as common."""
    whole = df.where(is_whole(vector, limit))
    usual = whole.groupBy(F.size(vector).alias("length")).count().orderBy(c("count").desc(), c("length").desc()).first()
    length = usual["length"] if usual else 0
    return whole.where(F.size(vector) == length), length


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as rows of a double matrix."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
