"""Byte-level BPE vocabularies read from their published JSON files, as plain arrays.

The driver reads the file once; tasks get the arrays by broadcast, so executors need no file.
"""

from __future__ import annotations

import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from stratus.llm import hashing, pretokens


class Vocabulary(NamedTuple):
    tokens: list[bytes]  #: bytes of every id
    byte_ids: np.ndarray  #: id of every single byte
    pair_keys: np.ndarray  #: left id * size + right id of every merge, ascending
    pair_ranks: np.ndarray  #: order of that merge, 0 first
    pair_ids: np.ndarray  #: id it produces
    special: dict[str, int]  #: strings that are one token wherever they stand in a text


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in such files: printable Latin-1 characters
    stand for themselves, the other bytes for the letters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    ids, letters = file["model"]["vocab"], byte_letters()
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    tokens = [b""] * size
    for text, i in ids.items():
        if text not in special:
            tokens[i] = bytes(letters[ch] for ch in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    made = np.array([ids[a + b] for a, b in merges], np.int64)
    by_byte = {b: ids[ch] for ch, b in letters.items()}
    return Vocabulary(tokens, np.array([by_byte[b] for b in range(256)], np.int64), keys[order],
                      order.astype(np.int64), made[order], special)


def share(spark: SparkSession, path: str | None) -> Broadcast:
    """The vocabulary for use in tasks; its size is that of the file (a few MB)."""
    return spark.sparkContext.broadcast(read_vocabulary(path or default_path()))


class Pieces(NamedTuple):
    """The distinct pieces of a slice of texts, and where they stand."""
    data: np.ndarray  #: bytes of the distinct pieces, one after the other
    bounds: np.ndarray  #: each distinct piece's bounds in data
    which: np.ndarray  #: for every piece in text order, its distinct piece
    segments: np.ndarray  #: for every segment, its first piece, then the number of pieces
    texts: np.ndarray  #: the text of every segment; special tokens stand between a text's segments
    specials: list[int]  #: the special token after each segment, or -1 at a text's end


_EXACT = hashing.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x8EBC6AF09C88C6E3)) | np.uint64(1)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """data[start:start + length] of every span, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def pieces_of(texts: pa.Array, special: dict[str, int]) -> Pieces:
    """Cut texts at special tokens and into BPE pieces, and find the distinct pieces."""
    n = len(texts)
    owner, marks = np.arange(n), [-1] * n
    data, bounds = hashing.flat_bytes(texts)
    whole = data.tobytes()
    if any(s.encode() in whole for s in special):
        pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        parts, owner_list, marks = [], [], []
        for i, text in enumerate(texts.to_pylist()):
            cut = pattern.split(text or "")
            parts += cut[::2]
            marks += [special[s] for s in cut[1::2]] + [-1]
            owner_list += [i] * len(cut[::2])
        owner = np.array(owner_list)
        data, bounds = hashing.flat_bytes(pa.array(parts, pa.large_string()))
    starts = pretokens.piece_starts(data, bounds)
    ends = np.append(starts[1:], len(data))
    hashes = hashing.span_hashes(data, starts, ends, _EXACT)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    return Pieces(gather(data, starts[first], lengths), np.concatenate([[0], np.cumsum(lengths)]), which,
                  np.searchsorted(starts, bounds), owner, marks)
