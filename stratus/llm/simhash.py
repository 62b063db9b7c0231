"""Near-duplicate texts by SimHash: fingerprints of 64 bits that differ in at most two.

Fingerprints are cut into three segments. If two differ in at most two bits, then one segment is
equal and the next one (the first follows the last) differs in one bit at most. The Golay code finds
such segments: every word of 23 bits has a code word within three bits, and two words that differ in
one bit always have a common code word within four. So a key is a whole segment with a code word near
the next, and a fingerprint has 3 to 18 keys. Fingerprints that share a key are compared.

Many fingerprints with one key are copies with small changes. There, comparing all pairs would take
too long. Instead each fingerprint lists the 65 numbers that differ from it in one bit at most: two
fingerprints differ in two bits at most exactly if they have a number in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.operators.graph import link_components
from stratus.session import joined, stored, tidied

c = F.col
U = np.uint64

SEED = 42

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101

#: First bit and length of the three segments.
SEGMENTS = [(0, 21), (21, 21), (42, 22)]

#: Keys that more fingerprints share are not searched pair by pair.
CROWD = 16


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The remainder (0 to 2047) of every 23-bit word, and for every remainder the up to six
    patterns of at most four bits that turn such a word into a code word (-1: no further one)."""
    remainders = np.zeros(1, np.uint16)
    single, power = [], 1
    for _ in range(23):
        single.append(power)
        remainders = np.concatenate([remainders, remainders ^ np.uint16(power)])
        power <<= 1
        if power >> 11:
            power ^= GOLAY
    patterns, used = np.full((2048, 6), -1), np.zeros(2048, int)
    for size in range(5):
        for bits in combinations(range(23), size):
            pattern = sum(1 << b for b in bits)
            at = remainders[pattern]
            patterns[at, used[at]] = pattern
            used[at] += 1
    return remainders, patterns


def near_code_words(words: np.ndarray) -> np.ndarray:
    """Numbers (0 to 4095) of all code words within four bits of each 23-bit word; -1 where a word
    has fewer than six."""
    remainders, patterns = _golay()
    turned = patterns[remainders[words]]
    return np.where(turned < 0, -1, (words[:, None] ^ turned) >> 11)


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fingerprints, and for each key the index of its fingerprint."""
    parts = [((fingerprints >> U(at)) & U((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys, owners = [], []
    for i, part in enumerate(parts):
        words = near_code_words(parts[(i + 1) % 3])
        owner, place = np.nonzero(words >= 0)
        keys.append((i << 34) | (part[owner] << 12) | words[owner, place])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def fingerprints(texts: pa.Array, width: int = 3) -> np.ndarray:
    """SimHash of each text over its runs of ``width`` words, every repeat counted. A bit is one if
    more than half of the runs' XXH64 values have it."""
    data, bounds = hashing.flat_bytes(texts)
    words = hashing.words_of(data, bounds)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1  # in the words joined by single spaces
    joined_words = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    word = np.repeat(np.arange(len(lengths)), lengths)
    source = np.arange(len(word)) + np.repeat(words.starts - (np.cumsum(lengths) - lengths), lengths)
    letters = data[source]
    joined_words[np.arange(len(word)) + word] = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)

    counts = np.diff(words.bounds)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(text)) + (words.bounds[:-1] - (np.cumsum(runs) - runs))[text]
    last = np.minimum(first + width, words.bounds[1:][text]) - 1
    flat, digest = joined_words.tobytes(), xxhash.xxh64_intdigest
    spans = zip((ends - lengths)[first].tolist(), ends[last].tolist(), strict=True)
    hashes = np.fromiter((digest(flat[a:b], SEED) for a, b in spans), U, len(text))

    votes = np.zeros((len(counts), 64), np.int64)
    some = np.flatnonzero(runs)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes[some] = np.add.reduceat(bits, (np.cumsum(runs) - runs)[some], axis=0, dtype=np.int64)
    majority = (2 * votes > runs[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel().astype(U)


def _prints(df: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fingerprints(batch.column("text")).view(np.int64))],
                names=["id", "print"])

    return df.mapInArrow(run, f"id {df.schema['id'].dataType.simpleString()}, print long")


def _keys(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            keys, owners = search_keys(values.view(U))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], names=["key", "print"])

    return prints.select("print").mapInArrow(run, "key long, print long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the stored, distinct fingerprints: all that differ in at most two bits
    are linked, directly or through others that do."""
    keys = _keys(prints)
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    met = stored(joined(keys, shared, "key"))
    few = met.where(c("n") <= CROWD)
    x, y = few.alias("x"), few.alias("y")
    close = F.bit_count(c("x.print").bitwiseXOR(c("y.print"))) <= 2
    pairs = (x.join(y, (c("x.key") == c("y.key")) & (c("x.print") > c("y.print")) & close)
             .select(c("x.print").alias("a"), c("y.print").alias("b")))

    flips = F.array(F.lit(0), *[F.lit(1 << k if k < 63 else -1 << 63) for k in range(64)])
    around = (met.where(c("n") > CROWD).select("print").distinct()
              .select("print", F.explode(flips).alias("flip"))
              .groupBy(c("print").bitwiseXOR(c("flip")).alias("number"))
              .agg(F.array_sort(F.collect_list("print")).alias("prints"))  # 65 at most
              .where(F.size("prints") > 1))
    stars = around.select(F.explode(F.slice("prints", 2, 64)).alias("a"), c("prints")[0].alias("b"))
    return pairs.unionByName(stars).distinct()


@tidied
def fingerprint_groups(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """Groups of texts whose fingerprints differ in at most two bits, directly or through others.

    Returns (id, fingerprint, component_id) for every row of ``df``: 16 hex digits, and the smallest
    id of the row's group. A text with fewer than ``width`` words is one run. Texts that are null or
    have no words have the fingerprint zero and are linked like any other. Rows with a null id join
    groups but never name one; a group of such rows alone has a null component_id."""
    rows = stored(_prints(df.select(c(id).alias("id"), c(text).alias("text"))))
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("n")))
    groups = stored(link_components(near_links(prints)))
    placed = stored(prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
                    .where(c("component").isNotNull() | (c("n") > 1))
                    .select("print", "least", F.coalesce("component", "print").alias("component")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(placed.join(least, "component").select("print", "component_id"))
    return (joined(rows, named, "print", "left")
            .select(c("id").alias(id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.coalesce("component_id", "id").alias("component_id")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and their groups."""
    return fingerprint_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
