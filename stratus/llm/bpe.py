"""Byte-level BPE encoding and decoding of whole texts by batched merge rounds.

The distinct pieces of many texts lie in one flat symbol array. Each round finds, for every
piece at once, its lowest-ranked adjacent pair (binary search over the sorted pair keys) and
merges all its occurrences from left to right; pieces without a mergeable pair leave the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm import hashing
from stratus.llm.vocabulary import Vocabulary, gather, pieces_of, share
from stratus.session import small_batches

#: Texts are encoded in slices of at most this many bytes (one longer text is its own slice), which take some
#: fifty times their size in memory.
ENCODED_BYTES = 512 << 10

_NONE = np.iinfo(np.int64).max


def _ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Index of the pair's merge in the sorted keys, ordered by rank through ``pair_ranks``."""
    keys = left * len(vocabulary.tokens) + right
    at = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
    return np.where(vocabulary.pair_keys[at] == keys, vocabulary.pair_ranks[at], _NONE)


def merge_pieces(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every piece ``data[bounds[i]:bounds[i + 1]]`` and each piece's bounds in them."""
    made = np.empty(len(vocabulary.pair_ids), np.int64)
    made[vocabulary.pair_ranks] = vocabulary.pair_ids
    symbols, n = vocabulary.byte_ids[data], len(bounds) - 1
    piece = np.repeat(np.arange(n), np.diff(bounds))
    rank = np.full(len(symbols), _NONE)
    inner = np.flatnonzero(piece[1:] == piece[:-1])
    rank[inner] = _ranks(vocabulary, symbols[inner], symbols[inner + 1])
    done_ids, done_pieces = [], []
    while len(symbols):
        begins = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(piece))))
        over = lowest == _NONE
        if over.any():
            done_ids.append(symbols[over])
            done_pieces.append(piece[over])
            symbols, piece, rank, lowest = symbols[~over], piece[~over], rank[~over], lowest[~over]
            if not len(symbols):
                break
        hit = rank == lowest
        at = np.flatnonzero(hit)
        # in a run of overlapping pairs (the same letter over and over) every other one merges
        run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
        symbols[at] = made[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        touched = np.zeros(len(symbols), bool)
        touched[at] = True
        before = at[at > 0] - 1
        touched[before] = True
        touched[before[~keep[before]] - 1] = True  # the left neighbour is itself a merged pair
        symbols, piece, rank, touched = symbols[keep], piece[keep], rank[keep], touched[keep]
        change = np.flatnonzero(touched)
        rank[change] = _NONE
        change = change[change + 1 < len(piece)]
        change = change[piece[change] == piece[change + 1]]
        rank[change] = _ranks(vocabulary, symbols[change], symbols[change + 1])
    if not done_ids:
        return np.zeros(0, np.int64), np.zeros(n + 1, np.int64)
    ids, owners = np.concatenate(done_ids), np.concatenate(done_pieces)
    order = np.argsort(owners, kind="stable")
    return ids[order], np.searchsorted(owners[order], np.arange(n + 1))


def encode_slice(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Token ids of every text, as a list array."""
    pieces = pieces_of(texts, vocabulary.special)
    ids, bounds = merge_pieces(vocabulary, pieces.data, pieces.bounds)
    lengths = np.diff(bounds)[pieces.which]
    flat = gather(ids, bounds[:-1][pieces.which], lengths)
    ends = np.concatenate([[0], np.cumsum(lengths)])[pieces.segments]  # segment bounds in flat
    special = np.array(pieces.specials)
    between = np.flatnonzero(special >= 0)
    flat = np.insert(flat, ends[between + 1], special[between])
    sizes = np.bincount(pieces.texts, np.diff(ends) + (special >= 0), len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))


def _with_column(batch: pa.RecordBatch, values: pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values.cast(schema.types[-1])], schema=schema)


def _free_name(df: DataFrame, name: str) -> None:
    if name.lower() in {x.lower() for x in df.columns}:
        raise ValueError(f"the table already has a column {name}; choose another output name")


def encode_texts(df: DataFrame, text: str = "text", ids: str = "ids", vocabulary: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as an array column.

    No special tokens are added; their strings inside a text count as those tokens. A null or
    empty text gives an empty array. ``vocabulary`` is the path of a byte-level BPE file, by
    default the 50k one in the folder TOKENIZER_DIR. Other columns stay as they are; an
    existing column named like the new one is an error.
    """
    _free_name(df, ids)
    small_batches(df.sparkSession)
    shared = share(df.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, text, ENCODED_BYTES):
            values = encode_slice(shared.value, batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, ids])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, ids: str = "ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the text that an array of token ids stands for, special tokens included.

    A null array gives an empty text, ids outside the vocabulary and null ids give nothing, and
    bytes that are not UTF-8 come out as U+FFFD.
    """
    _free_name(df, text)
    shared = share(df.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = dict(enumerate(shared.value.tokens))
        for batch in batches:
            texts = [b"".join([tokens.get(i, b"") for i in row or ()]).decode("utf-8", "replace")
                     for row in (x.as_py() for x in batch.column(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(text, T.StringType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the text decoded from
    them, to compare an encoded corpus with another encoder's without moving it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs).drop("text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
