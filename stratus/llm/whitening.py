"""Whitening of embeddings from exact integer moments.

Entries become integers. Less their dimension's smallest value, they are cut into bit planes: bit b
of dimension i over 64 rows is one machine word. The number of rows in which two bits are both set
is the population count of the AND of their planes, and these counts, weighted by the bits' place
values, add up to the exact cross-products of all dimensions, whatever the order in which tasks run.
The covariance is centred in integers, too, and becomes floating point only for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.vectors import as_matrix, whole_vectors
from stratus.session import stored

c = F.col

SCALE, OFFSET = 1024, 100_000

#: Larger entries have no 64-bit integer.
LIMIT = 2.0 ** 52

#: Rows whose bit planes are held at once.
ROWS = 1 << 14


def integers(matrix: np.ndarray) -> np.ndarray:
    return np.floor(matrix * SCALE).astype(np.int64) + OFFSET


def bit_planes(shifted: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Bits of all dimensions, lowest first, as rows of words that hold 64 rows of ``shifted`` each."""
    columns = np.repeat(shifted.T.astype(np.uint64), widths, axis=0)
    places = np.concatenate([np.arange(w) for w in widths]).astype(np.uint64)
    bits = ((columns >> places[:, None]) & np.uint64(1)).astype(np.uint8)
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)
    return packed.view(np.uint64)


def shared_bits(planes: np.ndarray) -> np.ndarray:
    """In how many rows each plane and each one from it on are both set."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    return counts


def weighted(counts: np.ndarray, widths: np.ndarray) -> list[tuple[int, int, int]]:
    """(i, j, cross-product) of dimensions i <= j from the shared bits of their planes."""
    counts = counts + np.triu(counts, 1).T
    ends = np.concatenate([[0], np.cumsum(widths)])
    places = [np.array([1 << b for b in range(w)], object) for w in widths]
    return [(i, j, int(places[i] @ counts[ends[i]:ends[i + 1], ends[j]:ends[j + 1]].astype(object) @ places[j]))
            for i in range(len(widths)) for j in range(i, len(widths))]


class Moments(NamedTuple):
    """Number of rows, sums by dimension and the covariance times n squared, all exact."""
    n: int
    sums: list[int]
    scatter: list[list[int]]


def _ranges(df: DataFrame, length: int) -> list:
    """Smallest and largest integer and the sum of every dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = integers(as_matrix(batch.column(0), length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(length)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0)),
                     pa.array(np.full(length, len(x)))], names=["dimension", "low", "high", "n"])

    return (df.mapInArrow(run, "dimension long, low long, high long, n long").groupBy("dimension")
            .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
            .orderBy("dimension").collect())


def moments(df: DataFrame, vector: str, length: int) -> Moments:
    """Exact moments of the integers of whole vectors of one length."""
    vectors = df.select(vector)
    ranges = _ranges(vectors, length)
    low = np.array([r["low"] for r in ranges])
    # One plane more than the values need, always set: its shared bits are the dimensions' sums.
    widths = np.array([(r["high"] - r["low"]).bit_length() for r in ranges] + [1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((widths.sum(), widths.sum()), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                x = integers(as_matrix(batch.column(0).slice(start, ROWS), length)) - low
                counts += shared_bits(bit_planes(np.column_stack([x, np.ones(len(x), np.int64)]), widths))
        i, j, product = zip(*weighted(counts, widths), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(product, pa.decimal128(38, 0))],
                                         names=["i", "j", "product"])

    rows = (vectors.mapInArrow(run, "i long, j long, product decimal(38,0)").groupBy("i", "j")
            .agg(F.sum("product").alias("product")).collect())
    product = {(r["i"], r["j"]): int(r["product"]) for r in rows}
    n, sums = product[length, length], [product[i, length] for i in range(length)]
    scatter = [[n * product[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(length)] for i in range(length)]
    return Moments(n, [s + n * int(m) for s, m in zip(sums, low, strict=True)], scatter)


def principal(found: Moments, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``most`` largest eigenvalues of the covariance, falling, their unit vectors as columns,
    and the covariance's trace."""
    covariance = np.array([[value / found.n ** 2 for value in row] for row in found.scatter])
    values, axes = np.linalg.eigh(covariance)
    return values[::-1][:most], axes[:, ::-1][:, :most], float(np.trace(covariance))


def deviations(x: np.ndarray, found: Moments) -> np.ndarray:
    """Per row the exact sum of squares of n * x - sums."""
    sums = np.array(found.sums, object)
    bound = max((abs(found.n * int(end) - s) for row in (x.min(axis=0), x.max(axis=0))
                 for end, s in zip(row, found.sums, strict=True)), default=0)
    if bound ** 2 * len(sums) < 2 ** 63 and max(abs(s) for s in found.sums) < 2 ** 62:
        return ((found.n * x - sums.astype(np.int64)) ** 2).sum(axis=1)
    return ((found.n * x.astype(object) - sums) ** 2).sum(axis=1)


def whitened(df: DataFrame, id: str = "vec_id", vector: str = "embedding", most: int = 8) -> DataFrame:
    """Every vector's coordinates along the ``most`` principal components, scaled to variance one.

    Entries c count as floor(1024 * c) + 100000. Returns one row per vector and component: the id,
    component (1 has the largest variance), n, deviation (exact: the sum over dimensions of the
    square of n * x - sum), whitened, explained (the component's share of the whole variance) and
    identity_error (how far the covariance of all whitened values is from the identity).

    Left out are vectors that are null, empty, hold a null, NaN, infinity or an entry of 2^52 or
    more, or differ in length from most others. A component without variance has no whitened
    values (null). Repeated rows and null ids count like any other row. No vectors, no rows.
    """
    usable, length = whole_vectors(df.select(c(id).alias("id"), c(vector).alias("vector")), "vector", LIMIT)
    kind = df.schema[id].dataType.simpleString()
    columns = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    if not length:
        found, variances, trace = Moments(0, [], []), np.zeros(0), 0.0
        rows = df.sparkSession.createDataFrame([], columns)
    else:
        found = moments(usable, "vector", length)
        variances, axes, trace = principal(found, most)
        flat = variances <= trace * 1e-12
        scaled = axes / np.sqrt(np.where(flat, 1, variances))
        middle = np.array([s // found.n for s in found.sums])
        rest = np.array([s % found.n / found.n for s in found.sums])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = integers(as_matrix(batch.column("vector"), length))
                    along = (x - middle - rest) @ scaled
                    values = pa.array(along.ravel(), mask=np.tile(flat, len(x)))
                    ends = np.arange(len(x) + 1, dtype=np.int32) * len(variances)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), pa.array(deviations(x, found).tolist(), pa.decimal128(38, 0)),
                         pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "deviation", "whitened"])

        rows = stored(usable.mapInArrow(run, columns))

    shares = F.array(*[F.lit(float(v / trace) if trace else None).cast("double") for v in variances])
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(c("id").alias(id), (c("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, c("at")).alias("explained"),
                    F.lit(identity_error(rows, len(variances))).cast("double").alias("identity_error")))


def identity_error(rows: DataFrame, components: int) -> float | None:
    """Largest entry, in magnitude, of the whitened values' covariance less the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    errors = [F.abs(F.covar_pop(c("whitened")[i], c("whitened")[j]) - float(i == j)) for i, j in pairs]
    return max((e for e in rows.agg(*errors).first() if e is not None), default=None)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight main components of all embeddings. A deviation too large for 64 bits, as some are
    from many millions of vectors on, is null here."""
    rows = whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
