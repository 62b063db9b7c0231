"""Personal data in whole texts: patterns, made consistent by a skip-chain random field.

Patterns find addresses, numbers and cards. But a text may repeat part of one (a phone number
without its country code, the name before the @) where no pattern fits. All tokens with a digit or
an @ are nodes of a conditional random field: neighbours are linked, and so are distant tokens
that are equal or alike. What a pattern found is certain; loopy message passing carries it to the
others. The field's weights are learned from the patterns' own findings by pseudo-likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm import hashing
from stratus.session import smallest

KINDS = ["email", "ip", "card", "phone"]
#: The kind of spans that the random field adds.
LINKED = "linked"
#: Texts that the field's weights are learned from at most, chosen by a hash of their ids.
FIT_ROWS = 4_000
#: Tokens at most this many characters apart are neighbours.
NEAR = 24

SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGES = ".,;:!?\"'()[]{}<>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Bounds of e-mail addresses, from left to right. Looking at what stands around each @ keeps
    the time in proportion to the text, however long its runs of letters are."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        end = _DOMAIN.match(text, at + 1) if start < at else None
        free = end.end() if end else at + 1
        if end:
            yield start, free
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and place."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append(("phone", *m.span()))
    return found


class Field(NamedTuple):
    shape: np.ndarray  #: weights of a token's own features
    near: float  #: of a neighbour's label
    alike: float  #: of the label of an equal or similar token


class Graph(NamedTuple):
    places: np.ndarray  #: start and end of every token
    shapes: np.ndarray  #: features of every token
    certain: np.ndarray  #: whether a pattern found it
    kin: np.ndarray  #: whether it is equal or similar to one that a pattern found
    near: np.ndarray  #: pairs of neighbours
    alike: np.ndarray  #: pairs of equal or similar tokens, each with the next one only


def _likeness(token: str) -> str:
    """What similar tokens share: the last seven digits of a number, else the letters before an @."""
    digits = re.sub(r"\D", "", token)
    if len(digits) >= 7 and len(digits) * 2 > len(token):
        return digits[-7:]
    return token.split("@")[0].lower()


def _tokens(text: str, spans: list[tuple[str, int, int]]) -> list[re.Match]:
    """Tokens with a digit or an @, and those that spell the name in an address found in the text, such
    as anna.schmidt. A name of letters alone could be any word."""
    tokens = list(_TOKEN.finditer(text))
    names = {text[a:b].split("@")[0] for kind, a, b in spans if kind == "email"}
    names = [re.escape(name) for name in sorted(names) if re.search("[A-Za-z][._+-][A-Za-z]", name)]
    if names:
        edges = re.escape(_EDGES)
        again = re.compile(rf"(?i)(?<!\S)[{edges}]*+(?:{'|'.join(names)})[{edges}]*+(?!\S)")
        known = {m.start() for m in tokens}
        tokens = sorted(tokens + [m for m in again.finditer(text) if m.start() not in known], key=re.Match.start)
    return tokens


def graph_of(text: str, spans: list[tuple[str, int, int]]) -> Graph:
    places, keys, shapes = [], [], []
    for m in _tokens(text, spans):
        token = m[0].strip(_EDGES)
        if token:
            start = m.start() + m[0].index(token)
            places.append((start, start + len(token)))
            keys.append(_likeness(token))
            n = sum(map(token.count, "0123456789"))
            shapes.append((1.0, n >= 7, "@" in token, token[0] == "+", n < len(token) / 2, token.count(".") == 3,
                           len(token) > 24))
    at = np.array(places, np.int64).reshape(-1, 2)
    cover = np.array(sorted((a, b) for _, a, b in spans), np.int64).reshape(-1, 2)
    certain = np.zeros(len(at), bool)
    if len(cover) and len(at):
        ends = np.maximum.accumulate(cover[:, 1])
        last = np.searchsorted(cover[:, 0], at[:, 1], side="left") - 1  # the last span that begins before the end
        certain = (last >= 0) & (ends[last] > at[:, 0])
    order = np.arange(len(at))
    near = order[:-1][at[1:, 0] - at[:-1, 1] <= NEAR] if len(at) > 1 else order[:0]
    latest: dict[str, int] = {}
    alike = []
    for i, key in enumerate(keys):
        if len(key) >= 5 and key in latest:
            alike.append((latest[key], i))
        latest[key] = i
    found = {k for k, sure in zip(keys, certain, strict=True) if sure and len(k) >= 5}
    kin = np.array([k in found for k in keys], bool)
    return Graph(at, np.array(shapes, float).reshape(-1, 7), certain, kin, np.stack([near, near + 1], 1),
                 np.array(alike, np.int64).reshape(-1, 2))


def fit_field(texts: list[str], rounds: int = 300) -> Field:
    """Weights by pseudo-likelihood: each token's label given its features and linked labels."""
    rows, labels = [np.zeros((0, 9))], [np.zeros(0)]
    for text in texts:
        graph = graph_of(text, base_spans(text))
        sign = np.where(graph.certain, 1.0, -1.0)
        linked = np.zeros((len(sign), 2))
        for k, pairs in enumerate((graph.near, graph.alike)):
            np.add.at(linked[:, k], pairs[:, 0], sign[pairs[:, 1]])
            np.add.at(linked[:, k], pairs[:, 1], sign[pairs[:, 0]])
        rows.append(np.hstack([graph.shapes, linked]))
        labels.append(graph.certain.astype(float))
    x, y = np.concatenate(rows), np.concatenate(labels)
    # What people usually repeat is the weak prior the few repeated tokens of a sample refine.
    start = np.array([-2.0, 0, 0, 0, 0, 0, 0, 0, 2.0])
    w, moved = start.copy(), np.full(9, 1e-9)
    for _ in range(rounds if len(y) else 0):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) / len(y) + 0.01 * (w - start)
        moved += slope ** 2
        w -= 0.3 * slope / np.sqrt(moved)
    return Field(w[:7], float(w[7]), max(float(w[8]), 0.0))


def marginals(field: Field, graph: Graph, tolerance: float = 1e-3) -> np.ndarray:
    """Chance of every token to be personal, by damped loopy message passing."""
    own = np.where(graph.certain, 30.0, np.clip(graph.shapes @ field.shape, -30, 30))
    pairs = np.concatenate([graph.near, graph.near[:, ::-1], graph.alike, graph.alike[:, ::-1]])
    strength = np.repeat([field.near, field.near, field.alike, field.alike],
                         [len(graph.near)] * 2 + [len(graph.alike)] * 2)
    n, m = len(graph.near), len(graph.alike)
    back = np.concatenate([np.arange(n) + n, np.arange(n), 2 * n + m + np.arange(m), 2 * n + np.arange(m)])
    message, damping = np.zeros(len(pairs)), 1.0
    total = own
    while len(pairs) and damping > 0.01:
        field_in = (own + np.bincount(pairs[:, 1], message, len(own)))[pairs[:, 0]] - message[back]
        new = np.logaddexp(field_in + strength, -strength) - np.logaddexp(field_in - strength, strength)
        change = np.abs(new - message).max()
        message = message + damping * (new - message)
        total = own + np.bincount(pairs[:, 1], message, len(own))
        if change < tolerance:
            break
        damping *= 0.97  # ever smaller steps end oscillations
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def private_spans(field: Field, text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, then what the field adds: tokens equal or similar to a found one
    that are more likely personal than not. Added spans overlap no other."""
    spans = base_spans(text)
    if not spans:  # nothing certain that could be repeated
        return spans
    graph = graph_of(text, spans)
    if len(graph.alike):
        added = (marginals(field, graph) > 0.5) & ~graph.certain & graph.kin
        spans = spans + [(LINKED, a, b) for a, b in graph.places[added].tolist()]
    return spans


def with_spans(df: DataFrame, field: Field, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the personal data of every whole text as an array of (kind, start, end) in code points,
    end exclusive, by kind and place. Null and empty texts have none. An existing column of that
    name is an error."""
    if spans.lower() in {x.lower() for x in df.columns}:
        raise ValueError(f"the table already has a column {spans}; choose another output name")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, text):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in private_spans(field, x)] if x else []
                     for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _SPAN_TYPE)],
                                             names=[*batch.schema.names, spans])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *T._parse_datatype_string(f"`{spans}` {SPANS}").fields]))


def learned(df: DataFrame, id: str = "doc_id", text: str = "text", rows: int = FIT_ROWS) -> Field:
    """Fit the field on at most ``rows`` texts that hold a digit."""
    known = df.where(c_text(text).rlike("[0-9]")).select(F.col(text).alias("text"), F.xxhash64(id).alias("order"))
    return fit_field(smallest(known, rows).toArrow().column("text").to_pylist())


def c_text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def _redact(text: str, spans: list) -> str:
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["end"] <= done:
            continue
        if s["start"] >= done:
            parts += [text[done:s["start"]], f"[{s['kind'].upper()}]"]
        done = s["end"]
    return "".join(parts) + text[done:]


def redacted(df: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """The same rows with personal data replaced by its kind in brackets. Null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, text):
            clean = [x and _redact(x, [{"kind": k, "start": a, "end": b} for k, a, b in private_spans(field, x)])
                     for x in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(clean, batch.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_spans(docs, learned(docs)).drop("text")
    counts = [_count(k).alias(f"n_{k}") for k in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != LINKED)
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
