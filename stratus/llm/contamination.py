"""Finding benchmark items inside the documents of a training corpus.

Items are short and documents may be long, so similarity of whole texts says nothing; what counts
is the share of an item's word shingles that a document contains. An item's sketch is its k
smallest shingle hashes (bottom-k MinHash). k depends on the item's size: an item contained to
the asked share can miss fewer than k shingles, so the document holds one of the sketch. Items
are looked up by their sketches in every document, and each hit is verified on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm import hashing
from stratus.session import ROW_KEY, content_key, matching, stored

#: Items are held in memory in blocks of about this many bytes of text; each block is one pass.
BLOCK_BYTES = 8 << 20


class ItemIndex:
    """The sketches and shingle sets of one block of items."""

    def __init__(self, texts: pa.Array, width: int, percent: int):
        data, at = hashing.flat_bytes(texts)
        self.hashes, self.bounds = hashing.distinct(
            hashing.shingles_of(hashing.words_of(data, at), width), len(texts))
        sizes = np.diff(self.bounds)
        self.asked = (sizes * percent + 99) // 100
        sketch = np.where(sizes > 0, sizes - self.asked + 1, 0)
        ends = np.cumsum(sketch)
        at = np.repeat(self.bounds[:-1] - (ends - sketch), sketch) + np.arange(ends[-1] if len(ends) else 0)
        order = np.argsort(self.hashes[at], kind="stable")
        self.keys = self.hashes[at][order]
        self.items = np.repeat(np.arange(len(sizes)), sketch)[order]

    def search(self, shingles: hashing.Shingles) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of every item that a text contains."""
        if not len(self.keys):
            return
        low = np.searchsorted(self.keys, shingles.hashes, side="left")
        hit = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == shingles.hashes)
        low, high = low[hit], np.searchsorted(self.keys, shingles.hashes[hit], side="right")
        times = high - low
        items = self.items[np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())]
        pairs = np.unique(np.stack([np.repeat(shingles.texts[hit], times), items], 1), axis=0)
        text, own = -1, np.zeros(0, np.uint64)
        for t, item in pairs.tolist():
            if t != text:
                a, b = np.searchsorted(shingles.texts, [t, t + 1])
                text, own = t, np.unique(shingles.hashes[a:b])
            mine = self.hashes[self.bounds[item]:self.bounds[item + 1]]
            shared = int((own[np.minimum(np.searchsorted(own, mine), len(own) - 1)] == mine).sum())
            if shared >= self.asked[item]:
                yield t, item, shared


def contained_items(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Every (document, item) where the document contains ``percent`` % of the item's shingles.

    Shingles are runs of ``width`` words, A-Z as a-z; an item or document with fewer words is one
    shingle. Returns the two ids as ``doc`` and ``item``, ``n_shared`` and ``n_shingles`` of the
    item. Null texts and texts without words match nothing; repeated rows match each by itself.
    """
    table = items.select(F.col(item_id).alias("item"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = table.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    source = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["doc"], table.schema["item"], T.StructField("n_shared", T.LongType()),
                           T.StructField("n_shingles", T.LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = table.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(part)
        found = found.unionByName(_search(source, shared, schema, width, percent))
    return found


def _search(source: DataFrame, shared, schema: T.StructType, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value.combine_chunks()
        index = ItemIndex(_one(items.column("text")), width, percent)
        sizes = np.diff(index.bounds)
        for batch in hashing.slices(batches, limit=hashing.SHINGLED_BYTES):
            data, at = hashing.flat_bytes(batch.column("text"))
            hits = list(index.search(hashing.shingles_of(hashing.words_of(data, at), width)))
            texts, which, counts = (np.array(x, np.int64) for x in (zip(*hits, strict=True) if hits else ([], [], [])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(texts)), _one(items.column("item")).take(pa.array(which)),
                 pa.array(counts), pa.array(sizes[which])], names=schema.names)

    return source.mapInArrow(run, schema)


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks \
        else pa.array([], column.type)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with all their columns."""
    rows = docs.withColumn(ROW_KEY, content_key("text"))
    leaks = stored(contained_items(rows, items, ROW_KEY).select(F.col("doc").alias(ROW_KEY)).distinct())
    return matching(rows, leaks, ROW_KEY, "left_anti").drop(ROW_KEY)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain to four fifths or more, in shingles of five words."""
    found = contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "n_shared", "n_shingles")
