"""Splitting whole texts into the pieces that byte-level BPE merges within, as array passes.

The split rule is the public one of the byte-level vocabularies: contractions after an
apostrophe, runs of letters, of digits and of other characters, each with one leading space,
and white space, whose last character is left to what follows it.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3

#: Characters with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
               0x202F, 0x205F, 0x3000]
#: What may follow an apostrophe to form one piece with it.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


@cache
def _classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    kinds[WHITE_SPACE] = SPACE
    return kinds


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and first byte of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        lead, where = points[wide], at[wide]
        value = np.where(lead >= 0xF0, lead & 7, np.where(lead >= 0xE0, lead & 15, lead & 31))
        for k in (1, 2, 3):
            more = lead >= (0, 0xC0, 0xE0, 0xF0)[k]
            value[more] = (value[more] << 6) | (data[where[more] + k] & 0x3F)
        points[wide] = value
    return points, at


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every piece, ascending. ``bounds`` are the texts' byte offsets in
    ``data``; a piece never crosses them."""
    if not len(data):
        return np.zeros(0, np.int64)
    points, at = code_points(data)
    n = len(points)
    kind = _classes()[points]
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[np.searchsorted(at, bounds[:-1])] = True
    edge[n] = True
    edge_or = lambda x: x | edge[:n]
    change = np.ones(n, bool)
    change[1:] = kind[1:] != kind[:-1]
    start = edge_or(change)
    white = kind == SPACE
    # The last white-space character before something else in the same text stands apart ...
    last = np.zeros(n, bool)
    last[:-1] = white[:-1] & ~white[1:] & ~edge[1:n]
    start |= last
    # ... and a plain space there belongs to what follows.
    joined = np.zeros(n, bool)
    joined[1:] = last[:-1] & (points[:-1] == 32)
    start &= ~joined
    # A lone apostrophe that begins a piece takes a contraction's letters with it.
    mark = np.flatnonzero((points == 39) & start)
    mark = mark[mark + 1 < n]
    mark = mark[(kind[mark + 1] == LETTER) & ~edge[mark + 1]]
    if len(mark):
        padded = np.concatenate([points, [0, 0, 0]])
        stop = np.concatenate([edge, [True, True, True]])
        for tail in CONTRACTIONS:
            hit = np.ones(len(mark), bool)
            for k, ch in enumerate(tail, 1):
                hit &= (padded[mark + k] == ord(ch)) & ~stop[mark + k]
            found = mark[hit]
            start[found + 1] = False
            after = found + len(tail) + 1
            after = after[after < n]
            # what follows begins a new piece unless the rules above already joined it to a space
            start[after[~white[after]]] = True
            mark = mark[~hit]
    return at[start]
