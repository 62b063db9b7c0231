"""Passages that repeat across documents, found by banded MinHash values and extended to their full length.

Copied passages seldom begin or end at a line break, so texts are cut into paragraphs by content: the
smallest hash (the MinHash) of every 16 runs of eight words in a row anchors one. Its two bands are the anchor
with the eight words after it and with the eight before it. Documents that share 23 words in a row therefore
share a band, and a shared band proves 16 common words. Colliding documents are then compared
word by word, once, and each passage that they have in common is reported whole, with the words changed
inside it as long as the two copies keep the asked Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.operators.graph import link_components
from stratus.session import joined, matching, stored, tidied

c = F.col

ANCHOR_WORDS = 8
ANCHOR_WINDOW = 16
#: A band is an anchor with as many words on one side. Common runs of so many words are passages.
BAND_WORDS = 2 * ANCHOR_WORDS
#: Any run of so many words holds an anchor and one of its bands.
CERTAIN_WORDS = ANCHOR_WORDS + ANCHOR_WINDOW - 1
#: Short texts are looked up in all others in blocks of about so many; each block is one pass.
BLOCK_TEXTS = 2_000_000
#: A text that is compared with many others is sent out in copies, each for about so many.
PARTNERS = 256
#: A key with more than this part of all bands is joined apart, so there are at most so many of them.
HOT_KEYS = 1000


def anchor_places(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest of every ANCHOR_WINDOW hashes in a row."""
    if len(hashes) <= ANCHOR_WINDOW:
        return np.unique(hashes.argmin(keepdims=True)) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, ANCHOR_WINDOW)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def band_places(words: hashing.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, first word) of the bands of all anchors, as far as they lie within their text."""
    runs = hashing.shingles_of(words, ANCHOR_WORDS)
    chosen = anchor_places(runs.hashes)
    texts, first = runs.texts[chosen], runs.first_words[chosen]
    texts, first = np.concatenate([texts, texts]), np.concatenate([first, first - ANCHOR_WORDS])
    inside = (first >= words.bounds[texts]) & (first + BAND_WORDS <= words.bounds[texts + 1])
    return texts[inside], first[inside]


def trimmed_places(words: hashing.Words, width: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, length) of short texts with and without a few words at their ends. Two texts whose
    longest common run is too short to be certain of a band are similar only if they differ by such words."""
    lengths = np.diff(words.bounds)
    spare = np.maximum(lengths - width + 1, 0) * (100 - percent) // 100
    short = np.flatnonzero((lengths > 0) & (lengths - spare < CERTAIN_WORDS))
    most = int(spare[short].max(initial=0))
    parts = [(t := short[spare[short] >= a + b], words.bounds[t] + a, lengths[t] - a - b)
             for a in range(most + 1) for b in range(most + 1 - a)]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted, non-empty ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _batch(ids: pa.Array, texts: np.ndarray, keys: np.ndarray, opening: pa.Array | None = None) -> pa.RecordBatch:
    columns = {"id": ids.take(pa.array(texts)), "key": pa.array(keys.view(np.int64))}
    return pa.RecordBatch.from_pydict(columns | ({} if opening is None else {"opening": opening}))


def _bands(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, key, opening): hashes of every text's bands and, of short texts, of the trimmed ones. The whole of a
    text that is too short to share a band with every text that holds it comes with its first words' hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            words = hashing.words_of(*hashing.flat_bytes(batch.column("text")))
            texts, first = band_places(words)
            keys = hashing.run_hashes(words, first, np.full(len(first), BAND_WORDS))
            order = np.lexsort((keys, texts))
            texts, keys = texts[order], keys[order]
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
            texts, keys = texts[fresh], keys[fresh]
            yield _batch(batch.column("id"), texts, keys, pa.nulls(len(keys), pa.int64()))
            texts, first, lengths = trimmed_places(words, width, percent)
            whole = lengths == np.diff(words.bounds)[texts]
            held = whole & (lengths >= ANCHOR_WORDS) & (lengths < CERTAIN_WORDS)
            opening = hashing.run_hashes(words, first, np.minimum(lengths, ANCHOR_WORDS))
            yield _batch(batch.column("id"), texts, hashing.run_hashes(words, first, lengths),
                         pa.array(opening.view(np.int64), mask=~held))

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key long, opening long")


def _holders(docs: DataFrame, short: Broadcast) -> DataFrame:
    """(id, key) of texts that hold a whole short one. ``short`` has the sorted hashes of their first words and
    of all their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings, wholes = short.value
        for batch in hashing.slices(batches):
            words = hashing.words_of(*hashing.flat_bytes(batch.column("text")))
            runs = hashing.shingles_of(words, ANCHOR_WORDS)
            begun = _among(runs.hashes, openings)
            texts, first = runs.texts[begun], runs.first_words[begun]
            for length in range(ANCHOR_WORDS, CERTAIN_WORDS):
                inside = first + length <= words.bounds[texts + 1]
                texts, first = texts[inside], first[inside]
                keys = hashing.run_hashes(words, first, np.full(len(first), length))
                found = _among(keys, wholes)
                if found.any():
                    yield _batch(batch.column("id"), texts[found], keys[found])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key long")


def all_bands(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, key) of all texts, with the keys of the short texts that they hold."""
    bands = stored(_bands(docs, width, percent))
    short = stored(bands.where("opening IS NOT NULL").select("key", "opening").distinct())
    found, blocks = bands.select("id", "key"), -(-short.count() // BLOCK_TEXTS)
    for block in range(blocks):
        part = short.where(F.pmod("key", F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            sides = tuple(np.unique(part.column(x).to_numpy().view(np.uint64)) for x in ("opening", "key"))
            found = found.unionByName(stored(_holders(docs, docs.sparkSession.sparkContext.broadcast(sides))))
    return found


def colliding(bands: DataFrame) -> DataFrame:
    """Distinct (id, first): documents with the smallest id that holds one of their bands. Very frequent keys
    are few and sent to every task; the rest meet in a shuffle, at every size of the input."""
    firsts = stored(bands.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                             F.count("*").alias("rows")).where("first < last").drop("last"))
    frequent = c("rows") > bands.count() / HOT_KEYS
    hot = F.broadcast(firsts.where(frequent).drop("rows"))
    rest = bands.join(hot, "key", "left_anti").join(firsts.where(~frequent).drop("rows").hint("merge"), "key")
    return bands.join(hot, "key").unionByName(rest).where("id != first").select("id", "first").distinct()


def common_runs(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """(place in x, place in y, length) of the runs of ``x`` that ``y`` holds, from left to right,
    each as long as possible. Of equally long ones in ``y``, the next after the run before it."""
    order = np.argsort(y, kind="stable")
    low, high = (np.searchsorted(y[order], x, side=side) for side in ("left", "right"))
    held = np.flatnonzero(high > low)
    runs, i, after = [], 0, 0
    while (k := np.searchsorted(held, i)) < len(held):
        i = int(held[k])
        at, n = order[low[i]:high[i]], 1
        while len(at) > 1 and i + n < len(x):
            longer = at[at + n < len(y)]
            longer = longer[y[longer + n] == x[i + n]]
            if not len(longer):
                break
            at, n = longer, n + 1
        j = int(at[min(np.searchsorted(at, after), len(at) - 1)])
        most = min(len(x) - i, len(y) - j)
        differ = x[i:i + most] != y[j:j + most]
        n = int(differ.argmax()) if differ.any() else most
        runs.append((i, j, n))
        i, after = i + n, j + n
    return runs


def linked_runs(runs: list[tuple[int, int, int]], percent: int) -> list[tuple[int, int, int, int, int]]:
    """(start, end) in both texts, and shared shingles, of runs put together wherever the stretch from
    one to the other is similar. If any row of runs is similar as a whole, so are two neighbours in
    it; hence it is enough to try each run with those before it. Runs that stand elsewhere in the
    other text may lie between."""
    linked, aside, most = [], [], 0
    for i, j, n in runs:
        new, back = (i, i + n, j, j + n, n), 1
        while back <= len(linked):
            old = linked[-back]
            shared = old[4] + new[4]
            if percent * (new[0] - old[1]) > (100 - percent) * (most + new[4]):
                break  # too far for the largest one
            if old[3] <= new[2] and (100 + percent) * shared >= percent * (new[1] - old[0] + new[3] - old[2]):
                aside += linked[len(linked) - back + 1:]
                del linked[-back:]
                new, back = (old[0], new[1], old[2], new[3], shared), 1
            else:
                back += 1
        linked.append(new)
        most = max(most, new[4])
    return linked + aside


def common_passages(x: np.ndarray, y: np.ndarray, width: int, percent: int) -> list[tuple[int, int, int, int]]:
    """(start, end) in ``x`` and in ``y``, counted in shingles, of the passages that both texts hold.
    A passage has BAND_WORDS words, or ANCHOR_WORDS if it is all of one text. Between texts that are similar
    as wholes, shorter ones count too."""
    passages = [p[:4] for p in linked_runs(common_runs(x, y), percent)]

    def counts(a: int, b: int, p: int, q: int) -> bool:
        whole = b - a == len(x) or q - p == len(y)
        return b - a + width > (ANCHOR_WORDS if whole else BAND_WORDS)

    if all(counts(*p) for p in passages):
        return passages
    common = len(np.intersect1d(x, y))
    similar = 100 * common >= percent * (len(np.unique(x)) + len(np.unique(y)) - common)
    return passages if similar else [p for p in passages if counts(*p)]


def _compared(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The common passages of every pair of texts, in code points of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(hashing.slices(batches), "other"):
            sides = []
            for column in ("text", "other"):
                data, at = hashing.flat_bytes(batch.column(column))
                words = hashing.words_of(data, at)
                runs = hashing.shingles_of(words, width)
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before a byte
                sides.append((runs.hashes, np.searchsorted(runs.texts, np.arange(batch.num_rows + 1)), runs.first_words,
                              before[words.starts], before[words.ends], before[at], words.bounds))
            rows, places = [], []
            for row in range(batch.num_rows):
                x, y = (hashes[bounds[row]:bounds[row + 1]] for hashes, bounds, *_ in sides)
                for passage in common_passages(x, y, width, percent):
                    rows.append(row)
                    for (_, bounds, first, starts, ends, base, words), a, b in zip(sides, passage[::2], passage[1::2],
                                                                                   strict=True):
                        last = min(first[bounds[row] + b - 1] + width, words[row + 1]) - 1
                        places += [starts[first[bounds[row] + a]] - base[row], ends[last] - base[row]]
            places = np.array(places, np.int64).reshape(-1, 4)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("first").take(rows), *(pa.array(x) for x in places.T.copy())],
                names=["id", "first", "start", "end", "first_start", "first_end"])

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.mapInArrow(run, f"id {kind}, first {kind}, start long, end long, first_start long, first_end long")


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The stored ``pairs`` (id, first) with the texts of both."""
    copies = stored(pairs.groupBy("first").agg(F.floor(F.count("*") / PARTNERS).alias("copies")))
    dealt = joined(pairs, copies, "first").select("id", "first", F.pmod(F.xxhash64("id"), c("copies") + 1).alias("copy"))
    sent = (joined(docs.select(c("id").alias("first"), c("text").alias("other")), copies, "first")
            .select("first", "other", F.explode(F.sequence(F.lit(0).cast("long"), "copies")).alias("copy")))
    return (matching(docs, stored(pairs.select("id").distinct()), "id")
            .join(sent.join(dealt, ["first", "copy"]).drop("copy"), "id"))


def numbered_runs(places: DataFrame, *keys: str) -> DataFrame:
    """Add ``run``, equal for places (start, end) of the same ``keys`` that overlap."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    fresh = F.coalesce(c("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return places.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order)).drop("fresh")


@tidied
def repeated_passages(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Passages that stand in two or more documents, exactly or with a Jaccard similarity of at least
    ``percent`` / 100 in shingles of ``width`` words.

    Returns (id, start, end, cluster, removed): the passage's place in code points, a number that
    linked passages share, and whether it is a further copy to be removed. Every document is
    compared with the smallest id that holds each of its bands, and the passage stays there. Up to seven
    words at the end of a passage may be left if only later copies share them. Overlapping passages are one. Null ids and texts and texts without words have none. Rows that
    share an id count as one document.
    """
    docs = df.where(c(id).isNotNull()).select(c(id).alias("id"), c(text).alias("text"))
    bands = all_bands(docs, width, percent)
    pairs = stored(colliding(bands))
    found = stored(_compared(with_texts(pairs, docs), width, percent))

    def node(owner: str, start: str):
        return F.xxhash64(owner, start)

    copies = found.select("id", "start", "end", F.lit(True).alias("removed"))
    kept = found.select(c("first").alias("id"), c("first_start").alias("start"), c("first_end").alias("end"),
                        F.lit(False).alias("removed"))
    places = stored(copies.unionByName(kept).groupBy("id", "start", "removed").agg(F.max("end").alias("end")))
    overlaps = (numbered_runs(places, "id").groupBy("id", "run")
                .agg(F.min("start").alias("least"), F.collect_set("start").alias("starts"))
                .select("id", "least", F.explode("starts").alias("start")))
    links = (found.select(node("id", "start").alias("a"), node("first", "first_start").alias("b"))
             .unionByName(overlaps.select(node("id", "start").alias("a"), node("id", "least").alias("b"))))
    groups = link_components(stored(links.distinct()))
    return (numbered_runs(places, "id", "removed").withColumn("node", node("id", "start")).join(groups, "node")
            .groupBy("id", "removed", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("component").alias("cluster"))
            .select(c("id").alias(id), "start", "end", "cluster", "removed"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents: shingles of five words, similarity of 0.8 or more."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
