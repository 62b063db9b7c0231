"""Words and word shingles of whole texts as 64-bit hashes, computed over flat Arrow buffers.

A word is a run of bytes other than space and the control characters tab to carriage return;
A-Z count as a-z. Hashing works on the concatenated UTF-8 bytes of many texts at once, so its
cost is a few array passes per byte and there is no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are processed in slices of at most this many bytes (one longer text is its own slice).
SLICE_BYTES = 2 << 20

#: The same where all shingles of a slice are hashed, which takes some fifty times its size in memory.
SHINGLED_BYTES = 256 << 10

#: Spans of so many bytes have a hash of another kind: sums of powers modulo 2^64 cannot tell apart
#: some pairs of texts with 1,024 letters or more.
LONG = 512

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> U(32))
    x = x * U(0xD6E8FEB86659FD93)
    x = x ^ (x >> U(29))
    x = x * U(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> U(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U) * U(0xA0761D6478BD642F)) | U(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_powers: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions 0 to n-1, grown on demand."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers[0], _powers[1]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's bounds in it. Null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = _VALUES) -> np.ndarray:
    """Hash of data[start:end] for every span; equal contents hash equally anywhere."""
    if not len(starts):
        return np.zeros(0, U)
    powers, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(values[data] * powers[:len(data)], out=total[1:])
    raw = (total[ends] - total[starts]) * inverse[starts]
    hashes = mix(raw + (ends - starts).astype(U))
    for i in np.flatnonzero(ends - starts >= LONG).tolist():
        hashes[i] = xxhash.xxh64_intdigest(values[data[starts[i]:ends[i]]].tobytes())
    return hashes


class Words(NamedTuple):
    """Words of a slice of texts. bounds[i]:bounds[i+1] are the words of text i."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cut = bounds[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]
    first[cut] = True
    last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


class Shingles(NamedTuple):
    """Shingles in text order: hash, number of the text, and index of the first word."""
    hashes: np.ndarray
    texts: np.ndarray
    first_words: np.ndarray


def shingles_of(words: Words, width: int) -> Shingles:
    """Every run of ``width`` words within one text. A text with fewer words (but one at
    least) has one shingle, its whole word sequence."""
    n = len(words.hashes)
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    left = words.bounds[1:][text] - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, U)
    for k in range(width):
        factor = U(int(mix(np.array([k + 1], U))[0]) | 1)
        part = words.hashes[k:] * factor
        if k:
            part = np.where(left[:n - k] > k, part, U(0)) if k < n else part
        total[:max(0, n - k)] += part
    begins = np.zeros(n, bool)
    begins[words.bounds[:-1][counts > 0]] = True
    keep = (left >= width) | (begins & (counts[text] < width))
    length = np.minimum(left, width).astype(U)
    return Shingles(mix(total + length * U(_BASE))[keep], text[keep], np.flatnonzero(keep))


def run_hashes(words: Words, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of chosen runs of words, each ``lengths`` long; equal to those of shingles of the same words."""
    total = lengths.astype(U) * U(_BASE)
    for k in range(int(lengths.max(initial=0))):
        factor = U(int(mix(np.array([k + 1], U))[0]) | 1)
        longer = np.flatnonzero(lengths > k)
        total[longer] += words.hashes[first[longer] + k] * factor
    return mix(total)


def distinct(shingles: Shingles, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and each text's bounds."""
    order = np.lexsort((shingles.hashes, shingles.texts))
    h, t = shingles.hashes[order], shingles.texts[order]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    h, t = h[fresh], t[fresh]
    return h, np.searchsorted(t, np.arange(n_texts + 1))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold at most ``limit`` bytes together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = flat_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end
