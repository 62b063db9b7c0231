"""Compression of embeddings to short codes: the nearest codebook entry of every part of a vector.

Parts are integers, so training gives the same codebooks however the rows are dealt out. They are
laid out once for all training rounds: parts of a position are sorted along a Hilbert curve, which
puts similar ones side by side, and cut into blocks that carry the box around their members and
their sum. In a round, the distances from a block's box tell which entries can be the nearest of any
member. Where only one can, the stored sum goes to it; otherwise members are compared with those few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.vectors import as_matrix, whole_vectors
from stratus.session import joined, stored

c = F.col

SCALE = 4096

#: Squared distances of larger entries would leave 64 bits.
LIMIT = 2.0 ** 15

#: Parts in a block, and vectors that are sorted together.
BLOCK, SORTED = 64, 1 << 14


def integers(matrix: np.ndarray) -> np.ndarray:
    return np.floor(matrix * SCALE).astype(np.int64)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of integer points along a Hilbert curve through their bounding box. The curve has as
    many bits a dimension as fit into 64, and bends only in the first 64 dimensions."""
    points = points[:, :64]
    dims = points.shape[1]
    bits = max(1, min(16, 64 // dims))
    low = points.min(axis=0)
    span = max(int((points.max(axis=0) - low).max()), 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of each level, from the coarsest on
        bit, below = 1 << level, (1 << level) - 1
        for i in range(dims):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dims):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << np.uint64(1)) | ((x[i] >> level) & 1).astype(np.uint64)
    return np.argsort(key, kind="stable")


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For every box (row) and entry (column), whether it can be the nearest entry of a point in the
    box: no other entry is nearer to the whole box than this one is to the box's nearest point."""
    under, over = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(-under, -over) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def assign(members: np.ndarray, possible: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of the members of blocks (block, member, dimension)
    among each block's possible entries; the first of equally near ones."""
    entry = np.zeros(members.shape[:2], np.int64)
    distance = np.full(members.shape[:2], np.iinfo(np.int64).max)
    for e in range(len(book)):
        at = np.flatnonzero(possible[:, e])
        if len(at):
            found = ((members[at] - book[e]) ** 2).sum(axis=2)
            nearer = found < distance[at]
            entry[at] = np.where(nearer, e, entry[at])
            distance[at] = np.where(nearer, found, distance[at])
    return entry, distance


def _blocks(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of all parts: part, members (flat), low and high (the box) and total."""
    width = length // parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SORTED):
                x = integers(as_matrix(batch.column(0).slice(start, SORTED), length))
                begins = np.arange(0, len(x), BLOCK)
                ends = np.append(begins, len(x)).astype(np.int32) * width
                for part in range(parts):
                    own = x[:, part * width:(part + 1) * width]
                    own = own[hilbert_order(own)]
                    boxes = [pa.FixedSizeListArray.from_arrays(pa.array(f.reduceat(own, begins).ravel()), width)
                             for f in (np.minimum, np.maximum, np.add)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(begins), part)),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(own.ravel().astype(np.int32))),
                         *[b.cast(pa.list_(pa.int64())) for b in boxes]],
                        names=["part", "members", "low", "high", "total"])

    return vectors.mapInArrow(run, "part long, members array<int>, low array<long>, high array<long>, total array<long>")


def _totals(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(part, entry, count, total) over the parts that are nearest to each entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            of = batch.column("part").to_numpy()
            low, high, total = (as_integers(batch.column(name), width) for name in ("low", "high", "total"))
            members = batch.column("members")
            sizes = members.value_lengths().to_numpy() // width
            for part, size in {*zip(of.tolist(), sizes.tolist(), strict=True)}:  # all blocks but the last are full
                at = np.flatnonzero((of == part) & (sizes == size))
                possible = shortlists(low[at], high[at], books[part])
                single = possible.sum(axis=1) == 1
                entry = possible[single].argmax(axis=1)
                np.add.at(counts[part], entry, size)
                np.add.at(totals[part], entry, total[at[single]])
                if not single.all():
                    x = as_integers(members.take(pa.array(at[~single])), width).reshape(-1, size, width)
                    entry = assign(x, possible[~single], books[part])[0].ravel()
                    order = np.argsort(entry, kind="stable")
                    found, first = np.unique(entry[order], return_index=True)
                    counts[part, found] += np.diff(np.append(first, len(entry)))
                    totals[part, found] += np.add.reduceat(x.reshape(-1, width)[order], first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(parts), entries * width)),
             pa.array(np.tile(np.repeat(np.arange(entries), width), parts)),
             pa.array(np.tile(np.arange(width), parts * entries)),
             pa.array(np.repeat(counts.ravel(), width)), pa.array(totals.ravel())],
            names=["part", "entry", "place", "count", "total"])

    return (blocks.mapInArrow(run, "part long, entry long, place long, count long, total long")
            .groupBy("part", "entry", "place").agg(F.sum("count").alias("count"), F.sum("total").alias("total")))


def as_integers(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def codebooks(df: DataFrame, length: int, id: str = "vec_id", vector: str = "embedding", parts: int = 8,
              entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (part, entry, integer component) of whole vectors of one length.

    They start as the parts of the vectors with the smallest ids (nulls last, vectors that share an
    id in order of their entries). In every round each entry becomes the componentwise mean, rounded
    down, of the parts that are nearest to it; an entry without parts stays as it is."""
    rows = df.select(c(id).alias("id"), c(vector).alias("vector"))
    first = rows.select("id").orderBy(c("id").asc_nulls_last()).limit(entries).collect()
    known = [r["id"] for r in first if r["id"] is not None]
    chosen = rows.where(c("id").isin(known) | (c("id").isNull() if len(known) < len(first) else F.lit(False)))
    start = chosen.orderBy(c("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = integers(np.array([r["vector"] for r in start], np.float64))
    books = books.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    blocks = stored(_blocks(rows.select("vector"), length, parts))
    for _ in range(rounds):
        for r in _totals(blocks, books).where("count > 0").collect():
            books[r["part"], r["entry"], r["place"]] = r["total"] // r["count"]
    return books


def encoded(df: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Whole vectors of the codebooks' length with ``code`` (two hex digits a part) and ``error``
    (squared distance from the entries) in place of the vector. Other columns stay."""
    parts, _, width = books.shape
    others = [name for name in df.columns if name != vector]
    if {"code", "error"} & {name.lower() for name in others}:
        raise ValueError("the table already has a column named code or error")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = integers(as_matrix(batch.column(vector), parts * width)).reshape(-1, parts, width)
            codes, errors = np.zeros((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
            for part in range(parts):
                own = x[:, part]
                entry, distance = assign(own[None], np.ones((1, len(books[part])), bool), books[part])
                codes[:, part] = entry[0]
                errors += distance[0]
            text = codes.tobytes().hex()
            step = 2 * parts
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in others]
                + [pa.array([text[i:i + step] for i in range(0, len(text), step)]), pa.array(errors)],
                names=[*others, "code", "error"])

    schema = df.select(*others).schema.add("code", "string").add("error", "long")
    return df.select(*others, vector).mapInArrow(run, schema)


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed(df: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 8,
               entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors of ``df`` and encode them: (rows as by ``encoded``, codebooks).

    Left out are vectors that are null, empty, hold a null, NaN, infinity or an entry of 32768 or
    more, or differ in length from most others. Repeated rows and null ids count like any other row.
    With fewer vectors than ``entries`` the codebooks are smaller; without any they are empty."""
    if entries > 256:
        raise ValueError("a code has two hex digits a part, so a codebook has at most 256 entries")
    usable, length = whole_vectors(df, vector, LIMIT)
    if length % parts:
        raise ValueError(f"vectors of {length} entries have no {parts} equal parts")
    books = codebooks(usable, length, id, vector, parts, entries, rounds) if length else np.zeros((parts, 0, 1), np.int64)
    return encoded(usable, books, vector), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight bytes for all embeddings, with each vector's error and its label's whole error."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = compressed(vectors)
    rows = stored(coded.select("vec_id", "code", "error", F.struct("label").alias("group")))  # structs of null are equal
    labels = stored(rows.groupBy("group").agg(F.sum("error").alias("label_error")))
    return (joined(rows, labels, "group")
            .select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")))
