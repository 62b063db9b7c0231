"""Graded toxicity of whole texts by cumulative-link ordinal regression on hashed words.

One score, a weighted sum of a text's words, is compared with ordered thresholds: the chance of
reaching grade k is the logistic function of score minus threshold k. All thresholds share the
word weights, so rare severe texts also learn from mild ones. The expected severity is the sum
of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm import hashing

#: Labelled texts that the model is fitted on at most; the choice is a hash of their ids.
FIT_ROWS = 5_000
#: A text counts as toxic from this chance of any severity on, if it is also twice the chance of
#: a text without cues.
TOXIC_FROM = 0.1


class Model(NamedTuple):
    cues: np.ndarray  #: hashes of the telling words and word beginnings, ascending
    weights: np.ndarray  #: of each cue
    thresholds: np.ndarray  #: ascending, one per grade above 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word and of every word's first five bytes. Beginnings stand for inflected and compound forms."""
    data, at = hashing.flat_bytes(texts)
    words = hashing.words_of(data, at)
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(texts)), counts)
    begins = hashing.span_hashes(data, words.starts, np.minimum(words.ends, words.starts + 5)) ^ np.uint64(1)
    return np.concatenate([owner, owner]), np.concatenate([words.hashes, begins])


def apart(texts: pa.Array) -> np.ndarray:
    """Numbers of the texts that are no near copies of an earlier one (no common value among four
    MinHash values), so that a text copied many times does not turn all its words into cues."""
    data, at = hashing.flat_bytes(texts)
    shingles = hashing.shingles_of(hashing.words_of(data, at), 5)
    present, first = np.unique(shingles.texts, return_index=True)
    seen, keep = set(), []
    least = [np.minimum.reduceat(hashing.mix(shingles.hashes + np.uint64(k)), first) for k in range(4)] if len(first) else []
    for text, *values in zip(present.tolist(), *(x.tolist() for x in least), strict=True):
        if seen.isdisjoint(values):
            keep.append(text)
        seen.update(values)
    return np.array(keep, np.int64)


def known(cues: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are cues, and the numbers of those cues."""
    if not len(cues):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(cues, hashes), len(cues) - 1)
    hit = np.flatnonzero(cues[at] == hashes)
    return hit, at[hit]


def telling(owner: np.ndarray, hashes: np.ndarray, marked: np.ndarray, least: float = 20.0) -> np.ndarray:
    """The cues, ascending: hashes in marked texts at three times the rate of the others or more,
    and not by chance (twice the log-likelihood ratio is ``least`` or more)."""
    names, column = np.unique(hashes, return_inverse=True)
    pairs = np.unique(owner * len(names) + column)
    has = np.bincount(pairs % len(names), minlength=len(names)).astype(float)
    hit = np.bincount(pairs % len(names), marked[pairs // len(names)], len(names))
    n, m = float(len(marked)), float(marked.sum())
    ratio = np.zeros(len(names))
    for seen, row, side in ((hit, has, m), (has - hit, has, n - m), (m - hit, n - has, m),
                            (n - m - has + hit, n - has, n - m)):
        ratio += 2 * seen * np.log(np.maximum(seen, 1e-300) * n / np.maximum(row * side, 1e-300))
    return names[(ratio >= least) & (hit * (n - m) > 3 * (has - hit) * m)]


def grades_of(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Severity grades where people only marked texts as toxic or not: 0 for the others, and 1 or
    2 by whether a toxic text has at most as many cues as their median, or more."""
    owner, hashes = features(texts)
    hit, _ = known(telling(owner, hashes, toxic > 0), hashes)
    cues = np.bincount(owner[hit], minlength=len(toxic))
    middle = np.median(cues[toxic > 0]) if (toxic > 0).any() else 0.0
    return np.where(toxic > 0, 1 + (cues > middle), 0)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: pa.Array, grades: np.ndarray, rounds: int = 2000, decay: float = 1e-4) -> Model:
    """Weights and thresholds for whole-number ``grades`` from 0, by gradient steps with a step
    size of its own for every weight. A sample of one grade only gives a model that finds none."""
    levels = int(grades.max(initial=0))
    if not levels or grades.min() > 0:
        return Model(np.zeros(0, np.uint64), np.zeros(0), np.full(max(levels, 1), 30.0))
    owner, hashes = features(texts)
    used = telling(owner, hashes, grades > 0)
    hit, column = known(used, hashes)
    owner = owner[hit]
    above = grades[:, None] >= np.arange(1, levels + 1)  # whether a text reaches each grade
    thresholds = np.arange(1.0, levels + 1)
    weights, moved, moved_t = np.zeros(len(used)), np.full(len(used), 1e-12), np.full(levels, 1e-12)
    balance = np.where(grades > 0, (grades == 0).sum() / (grades > 0).sum(), 1.0)[:, None]
    for _ in range(rounds):
        score = np.bincount(owner, weights[column], len(grades))
        error = balance * (_chance(score[:, None] - thresholds) - above) / balance.sum()
        slope = np.bincount(column, error.sum(1)[owner], len(used)) + decay * weights / len(grades)
        moved += slope ** 2
        weights = np.maximum(weights - 0.3 * slope / np.sqrt(moved), 0)
        slope_t = -error.sum(0)
        moved_t += slope_t ** 2
        thresholds = np.sort(thresholds - 0.3 * slope_t / np.sqrt(moved_t))
    return Model(used, weights, thresholds)


def reached(model: Model, texts: pa.Array) -> np.ndarray:
    """Per text, the chance of reaching each grade above 0."""
    owner, hashes = features(texts)
    hit, cue = known(model.cues, hashes)
    score = np.bincount(owner[hit], model.weights[cue], len(texts))
    return _chance(score[:, None] - model.thresholds)


def fit_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
              label: str = "toxic", rows: int = FIT_ROWS) -> Model:
    """Fit on at most ``rows`` labelled texts, chosen by a hash of their ids."""
    marked = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("y"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = (docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "id").select("text", "y").toArrow().combine_chunks())
    if not sample.num_rows:
        return fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    texts, toxic = sample.column("text").chunk(0), sample.column("y").to_numpy()
    single = apart(texts)
    texts, toxic = texts.take(pa.array(single)), toxic[single]
    return fit(texts, grades_of(texts, toxic))


def graded(df: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, severity, grade, toxic) of every row's whole text: the expected severity, the most
    severe grade that is more likely reached than not, and whether the text counts as toxic. Null and
    empty texts score as texts without telling words."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    source = df.select(F.col(id).alias("id"), F.col(text).alias("text"))

    least = max(TOXIC_FROM, 2 * float(_chance(-model.thresholds[:1])[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            chance = reached(shared.value, batch.column("text"))
            grade = (chance > 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(chance.sum(1)), pa.array(grade.astype(np.int32)), pa.array(chance[:, 0] > least)],
                names=[id, "severity", "grade", "toxic"])

    return source.mapInArrow(run, T.StructType([
        T.StructField(id, source.schema["id"].dataType), T.StructField("severity", T.DoubleType()),
        T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return graded(docs, fit_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
