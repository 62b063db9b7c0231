"""Language of web pages by Bayesian fusion of several kinds of evidence.

A page's text gives a likelihood per language from byte trigrams. The language its markup
declares, the suffix of its address and its host each give more, learned from the pages
themselves: grouped counts of what the text alone says, smoothed from all pages to the site to
the host, so that a host with few pages leans on its site. The fused odds decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.session import smallest, stored, tidied

c = F.col

#: Texts per language that the trigram model is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 500
#: Trigrams of one text depend on each other, so together they count as at most this many.
EVIDENCE = 40.0
_BINS = 1 << 16
_HIDDEN = regex.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*+>?")


class TrigramModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray  #: log probability per language and hashed trigram


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed trigram) of all bytes, with A-Z as a-z."""
    data, bounds = hashing.flat_bytes(texts)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(16)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = owner[:-2] == owner[2:]
    return owner[:-2][inside], key[inside].astype(np.int64)


def fit_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id",
                 rows: int = FIT_ROWS) -> TrigramModel:
    """Learn from at most ``rows`` texts per language; rows without text or language are left out."""
    known = docs.where(c(text).isNotNull() & c(lang).isNotNull()).select(c(text).alias("text"), c(lang).alias("lang"),
                                                                        F.xxhash64(id).alias("order"))
    names = [r[0] for r in known.select("lang").distinct().orderBy("lang").collect()]
    scores = np.zeros((len(names), _BINS))
    for k, name in enumerate(names):
        sample = smallest(known.where(c("lang") == name), rows).select("text").toArrow().combine_chunks()
        counts = np.bincount(_trigrams(sample.column("text").chunk(0))[1], minlength=_BINS) + 0.5
        scores[k] = np.log(counts / counts.sum())
    return TrigramModel(names, scores)


def text_odds(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace the column ``html`` by ``text_odds``: the log likelihood of the visible text per
    language, against the best one. A page without text says nothing (all zero)."""
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in pages.schema.fields if f.name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, scores = len(shared.value.languages), shared.value.scores
        for batch in hashing.slices(batches, "html"):
            visible = pa.array([_HIDDEN.sub(" ", x or "") for x in batch.column("html").to_pylist()], pa.string())
            owner, key = _trigrams(visible)
            size = np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)
            odds = np.stack([np.bincount(owner, scores[k][key], batch.num_rows) for k in range(n)], 1)
            odds *= (np.minimum(size, EVIDENCE) / size)[:, None]
            odds -= odds.max(1, keepdims=True)
            values = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * n),
                                              pa.array(odds.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), values],
                                             names=[*(f.name for f in rest), "text_odds"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return pages.mapInArrow(run, f"{fields}, text_odds array<double>")


def _belief(odds: Column) -> Column:
    """Probabilities from log odds."""
    raw = F.transform(odds, F.exp)
    return F.transform(raw, lambda x: x / F.aggregate(raw, F.lit(0.0), lambda a, b: a + b))


def _shares(rows: DataFrame, keys: list[str], n: int, parent: DataFrame | None, weight: float, name: str) -> DataFrame:
    """Per key the share of each language in the beliefs, with ``weight`` pages of its parent."""
    sums = rows.groupBy(*keys).agg(F.count("*").alias("_n"), *(F.sum(c("belief")[k]).alias(f"_s{k}") for k in range(n)))
    prior = F.array(*(F.lit(1.0 / n) for _ in range(n)))
    if parent is not None:
        sums, prior = sums.join(parent, keys[:-1]), c(parent.columns[-1])
    return sums.select(*keys, F.array(*((c(f"_s{k}") + weight * prior[k]) / (c("_n") + weight)
                                        for k in range(n))).alias(name))


@tidied
def page_languages(pages: DataFrame, model: TrigramModel, id: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """(id, lang, confidence, text_lang, declared) of every page.

    ``lang`` has the best fused odds and ``confidence`` their probability; ``text_lang`` is what
    the text alone says and ``declared`` the markup's language, if any. Null and empty pages are
    judged by their address and host; with no evidence at all the most common language wins. Ties
    go to the first language in alphabetical order. A model without languages names none (null).
    """
    n, names = len(model.languages), F.array(*map(F.lit, model.languages))
    nothing = F.lit(None).cast("string")
    address = F.lower(F.coalesce(c(url), F.lit("")))
    host = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    declared = F.lower(F.regexp_extract(F.coalesce(c(html), F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    if not n:
        return pages.select(c(id).alias(id), nothing.alias("lang"), nothing.cast("double").alias("confidence"),
                            nothing.alias("text_lang"), F.nullif(declared, F.lit("")).alias("declared"))
    source = pages.select(c(id).alias("id"), host.alias("host"), declared.alias("declared"), c(html).alias("html"))
    rows = stored(text_odds(source, model).withColumns({
        "belief": _belief(c("text_odds")), "every": F.lit(0),
        "suffix": F.element_at(F.split("host", r"\."), -1),
        "site": F.array_join(F.slice(F.reverse(F.split("host", r"\.")), 1, 2), ".")}))

    overall = stored(_shares(rows, ["every"], n, None, 1.0, "p_every"))
    site = _shares(rows, ["every", "site"], n, overall, 20.0, "p_site")
    hosts = _shares(rows, ["every", "site", "host"], n, site, 10.0, "p_host")
    marks = _shares(rows, ["every", "declared"], n, overall, 5.0, "p_declared")
    ends = _shares(rows, ["every", "suffix"], n, overall, 50.0, "p_suffix")
    joined = (rows.join(overall, "every").join(hosts, ["every", "site", "host"])
              .join(marks, ["every", "declared"]).join(ends, ["every", "suffix"]))
    # Each share is prior times likelihood, so the overall prior is divided out of all but one.
    fused = F.array(*(c("text_odds")[k] + F.log(c("p_host")[k]) + F.log(c("p_declared")[k] / c("p_every")[k])
                      + F.log(c("p_suffix")[k] / c("p_every")[k]) for k in range(n)))
    best = F.array_max("fused")
    chance = 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    return joined.withColumn("fused", fused).select(
        c("id").alias(id), names[F.array_position("fused", best).cast("int") - 1].alias("lang"),
        chance.alias("confidence"),
        names[F.array_position("text_odds", F.array_max("text_odds")).cast("int") - 1].alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared"))


def web_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page; the trigram model learns from the documents' languages."""
    model = fit_trigrams(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), model)
