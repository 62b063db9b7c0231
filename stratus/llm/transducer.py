"""Token counts of whole texts from a finite-state transducer compiled from a BPE vocabulary.

Reading one more byte changes the number of tokens of what was read so far by a small amount
that depends on a bounded context, so the merge rules compile into a deterministic transducer:
its transitions carry the change of the count, and no token is ever built. A state holds, for
every place where a longer token may still begin, the vocabulary prefix read since, the token
before it, and the count there. States and transitions are compiled when text first needs them.

The bytes are cut into chunks of equal length that run side by side. A chunk's map from entry
state to exit state is constant from the first piece boundary on, so composing the maps from
left to right only needs the bytes before it, in rounds that are as many as the chunks without
any boundary in a row.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm import hashing
from stratus.llm.vocabulary import Vocabulary, pieces_of, share

#: Bytes per chunk.
CHUNK = 64
#: A machine that has grown beyond this many states is compiled anew, which bounds its memory.
MAX_STATES = 400_000

_SLOTS = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    def __init__(self, vocabulary: Vocabulary):
        self.size = len(vocabulary.tokens)
        self.byte_ids = vocabulary.byte_ids.tolist()
        self.tokens = vocabulary.tokens
        self.merges = dict(zip(vocabulary.pair_keys.tolist(),
                               zip(vocabulary.pair_ranks.tolist(), vocabulary.pair_ids.tolist(), strict=True),
                               strict=True))
        # The tree of vocabulary strings: child by node * 256 + byte, token and whether it goes on.
        self.child: dict[int, int] = {}
        self.token, self.open = [-1], [True]
        special = set(vocabulary.special.values())
        for i, text in enumerate(self.tokens):
            node = 0
            for b in text if i not in special else b"":
                self.open[node] = True
                step = self.child.get(node << 8 | b)
                if step is None:
                    step = self.child[node << 8 | b] = len(self.token)
                    self.token.append(-1)
                    self.open.append(False)
                node = step
            if node:
                self.token[node] = i
        self.fits: dict[int, bool] = {}
        self.clear()

    def clear(self) -> None:
        start = struct.pack("qqq", 0, -1, 0)
        self.states, self.ids = [start], {start: 0}
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.targets = np.zeros(_SLOTS, np.int32)
        self.changes = np.zeros(_SLOTS, np.int16)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules turn the two tokens' bytes into just these two tokens."""
        key = left * self.size + right
        known = self.fits.get(key)
        if known is None:
            ids = [self.byte_ids[b] for b in self.tokens[left] + self.tokens[right]]
            while len(ids) > 1:
                found = [(*m, i) for i, pair in enumerate(zip(ids, ids[1:], strict=False))
                         if (m := self.merges.get(pair[0] * self.size + pair[1]))]
                if not found:
                    break
                _, made, i = min(found)
                ids[i:i + 2] = [made]
            known = self.fits[key] = ids == [left, right]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Target state of a transition and the change of the token count on it."""
        cuts = list(struct.iter_unpack("qqq", self.states[state]))
        ahead, change, last = [], None, -1
        for node, before, count in cuts:  # earliest cut first: the longest token that fits wins
            step = self.child.get(node << 8 | byte)
            if step is None:
                continue
            token = self.token[step]
            if change is None and token >= 0 and (before < 0 or self._stay_apart(before, token)):
                change, last = count + 1, token
            if self.open[step]:
                ahead.append((step, before, count))
        packed = b"".join([struct.pack("qqq", n, b, c - change) for n, b, c in ahead] + [struct.pack("qqq", 0, last, 0)])
        target = self.ids.setdefault(packed, len(self.states))
        if target == len(self.states):
            self.states.append(packed)
        return target, change

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one transition from every state; missing ones are compiled."""
        keys = states.astype(np.int64) << 8 | data
        slots = ((keys.astype(np.uint64) * _FACTOR) >> np.uint64(42)).astype(np.int64)
        open_ = np.flatnonzero(self.keys[slots] != keys)
        while len(open_):
            found = self.keys[slots[open_]]
            for i in open_[found == -1].tolist():
                slot, key = int(slots[i]), int(keys[i])
                while self.keys[slot] not in (-1, key):
                    slot = (slot + 1) % _SLOTS
                if self.keys[slot] == -1:
                    self.targets[slot], self.changes[slot] = self._compile(key >> 8, key & 255)
                    self.keys[slot] = key
                slots[i] = slot
            open_ = open_[(found != -1) & (found != keys[open_])]
            slots[open_] = (slots[open_] + 1) % _SLOTS
            open_ = open_[self.keys[slots[open_]] != keys[open_]]
        return self.targets[slots], self.changes[slots]

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of every piece ``data[bounds[i]:bounds[i + 1]]`` (none is empty)."""
        if len(data) == 0:
            return np.zeros(len(bounds) - 1, np.int64)
        if len(self.states) > MAX_STATES:
            self.clear()
        chunks = -(-len(data) // CHUNK)
        begins = np.zeros(chunks * CHUNK, bool)
        begins[bounds[:-1]] = True
        begins[len(data):] = True  # padding: each byte its own piece
        symbols = np.zeros(chunks * CHUNK, np.uint8)
        symbols[:len(data)] = data
        begins, symbols = begins.reshape(chunks, CHUNK), symbols.reshape(chunks, CHUNK)
        change = np.zeros((chunks, CHUNK), np.int64)
        first = np.where(begins.any(1), begins.argmax(1), CHUNK)
        exits = np.zeros(chunks, np.int64)

        def run(rows: np.ndarray, since: np.ndarray, until: np.ndarray) -> None:
            for j in range(int(since.min()), int(until.max())):
                now = rows[(since <= j) & (j < until)]
                exits[now], change[now, j] = self.step(np.where(begins[now, j], 0, exits[now]), symbols[now, j])

        known = first < CHUNK
        rows = np.flatnonzero(known)
        run(rows, first[rows], np.full(len(rows), CHUNK))
        left = np.flatnonzero(first > 0)
        after = exits.copy()
        while len(left):
            ready = left[known[left - 1]]
            exits[ready] = after[ready - 1]
            run(ready, np.zeros(len(ready), np.int64), first[ready])
            whole = ready[first[ready] == CHUNK]
            after[whole] = exits[whole]
            left = left[~known[left - 1]]
            known[whole] = True
        return np.add.reduceat(change.reshape(-1)[:len(data)], bounds[:-1])


_compiled: dict[str, Transducer] = {}


def count_slice(machine: Transducer, texts: pa.Array, special: dict[str, int]) -> np.ndarray:
    """Number of tokens of every text."""
    pieces = pieces_of(texts, special)
    counts = machine.count(pieces.data, pieces.bounds)[pieces.which]
    ends = np.concatenate([[0], np.cumsum(counts)])[pieces.segments]
    marks = np.array(pieces.specials, np.int64) >= 0
    return np.bincount(pieces.texts, np.diff(ends) + marks, len(texts)).astype(np.int64)


def count_tokens(df: DataFrame, text: str = "text", tokens: str = "n_tokens",
                 vocabulary: str | None = None) -> DataFrame:
    """Add the number of tokens of every whole text, as the vocabulary's own encoder gives it.

    No special tokens are added; their strings inside a text count as one token each. A null or
    empty text has none. An existing column named like the new one is an error.
    """
    if tokens.lower() in {x.lower() for x in df.columns}:
        raise ValueError(f"the table already has a column {tokens}; choose another output name")
    shared = share(df.sparkSession, vocabulary)
    name = vocabulary or ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _compiled:  # a worker process keeps what it has compiled
            _compiled.clear()
            _compiled[name] = Transducer(shared.value)
        for batch in hashing.slices(batches, text):
            counts = count_slice(_compiled[name], batch.column(text), shared.value.special)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], names=[*batch.schema.names, tokens])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(tokens, T.LongType())]))


def document_lengths(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
