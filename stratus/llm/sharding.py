"""Dealing documents into shards of nearly equal size by a k-d tree over their metadata.

A node of the tree is cut at the weighted median of its widest dimension until every leaf is one
shard. Documents that are alike in length, language and source so end up together. Medians are
found by narrowing histograms: Spark sums the bytes per bin, the driver sees only the bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import stored

c = F.col

#: Bins of all nodes together in one round of histograms; what the driver receives per round.
ROUND_BINS = 1 << 16
#: Documents per group in which slots are numbered one after the other.
SLOT_ROWS = 10_000
_CELLS = (1 << 30) - 1


def _place(value: Column, kind: str) -> Column:
    """A number that orders values: numbers by logarithm, texts by their first six bytes."""
    if kind in ("string", "char", "varchar"):
        return F.coalesce(F.conv(F.rpad(F.hex(F.substring(F.encode(value, "UTF-8"), 1, 6)), 12, "0"), 16, 10)
                          .cast("double"), F.lit(-1.0))
    return F.coalesce(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1), F.lit(-1.0))


def kd_shards(df: DataFrame, shards: int, size: str, dimensions: list[str], id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to every row so that the sums of ``size`` are nearly equal.

    Rows with equal coordinates are told apart by a hash of their id, so a group of equal rows
    of any size can be cut. Repeated ids with equal metadata stay together. Null sizes count as
    zero, null dimensions as the lowest value. An existing column ``shard`` is an error.
    """
    if "shard" in {x.lower() for x in df.columns}:
        raise ValueError("the table already has a column shard")
    kinds = dict(df.dtypes)
    places = [_place(c(d), kinds[d]) for d in dimensions]
    ends = df.agg(*(f(p) for p in places for f in (F.min, F.max))).first()
    tie = F.coalesce(F.xxhash64(id), F.lit(0)).bitwiseAND(0xFFFFFFFF)
    keys = [(F.floor((p - (ends[2 * k] or 0)) / max((ends[2 * k + 1] or 0) - (ends[2 * k] or 0), 1e-9) * _CELLS)
             .cast("long") * (1 << 32) + tie).alias(f"_key{k}") for k, p in enumerate(places)]
    rows = df.select("*", F.coalesce(c(size), F.lit(0)).cast("long").alias("_weight"), *keys)

    leaves, node = {0: (0, shards)}, F.lit(0)  # node: its first shard and number of shards
    while any(n > 1 for _, n in leaves.values()):
        splits = _medians(rows.withColumn("_node", node), {k: v for k, v in leaves.items() if v[1] > 1}, len(keys))
        grown, step = {}, None
        for k, (first, n) in leaves.items():
            if k not in splits:
                grown[2 * k] = (first, n)
                continue
            dimension, cut = splits[k]
            grown[2 * k], grown[2 * k + 1] = (first, n // 2), (first + n // 2, n - n // 2)
            test = node == k
            value = F.when(c(f"_key{dimension}") < cut, 2 * k).otherwise(2 * k + 1)
            step = F.when(test, value) if step is None else step.when(test, value)
        rows = stored(rows.withColumn("_next", step.otherwise(2 * node)).drop("_node").withColumnRenamed("_next", "_node"))
        leaves, node = grown, c("_node")
    names = F.create_map(*(F.lit(x) for k, (first, _) in leaves.items() for x in (k, first)))
    return rows.select(*df.columns, names[node].cast("int").alias("shard"))


def _medians(rows: DataFrame, leaves: dict[int, tuple[int, int]], dimensions: int) -> dict[int, tuple[int, int]]:
    """For each node the number of its widest dimension and the first key above the cut."""
    spans = {r["_node"]: r for r in rows.where(c("_node").isin(list(leaves))).groupBy("_node").agg(
        F.sum("_weight").alias("total"), *(f(f"_key{k}").alias(f"{n}{k}") for k in range(dimensions)
                                           for n, f in (("low", F.min), ("high", F.max)))).collect()}
    state = {}  # node: dimension, low, bin width, weight still to come left of the cut
    bins = max(64, ROUND_BINS // len(leaves))
    for k, r in spans.items():
        widest = max(range(dimensions), key=lambda d: (r[f"high{d}"] >> 32) - (r[f"low{d}"] >> 32))
        low, high = r[f"low{widest}"], r[f"high{widest}"] + 1
        share = (leaves[k][1] // 2) / leaves[k][1]
        state[k] = [widest, low, high, r["total"] * share, r["total"]]
    cuts = {k: (0, 0) for k in leaves if k not in spans}
    while state:
        bin_ = inside = None
        for k, (dimension, low, high, _, _) in state.items():
            width, key = -(-(high - low) // bins), c(f"_key{dimension}")
            test = (c("_node") == k) & (key >= low) & (key < high)
            value = F.expr(f"(_key{dimension} - {low}L) div {width}L")
            bin_ = F.when(test, value) if bin_ is None else bin_.when(test, value)
            inside = test if inside is None else inside | test
        found: dict[int, list] = {k: [] for k in state}
        for r in rows.where(inside).groupBy("_node", bin_.alias("bin")).agg(F.sum("_weight").alias("w")).collect():
            found[r["_node"]].append((r["bin"], r["w"]))
        for k in list(state):
            dimension, low, high, left, total = state[k]
            width = -(-(high - low) // bins)
            for b, w in sorted(found[k]):
                if w < left:
                    left -= w
                    continue
                start = low + b * width
                if width == 1 or w <= total / 10_000:
                    cuts[k] = (dimension, start + width if 2 * left >= w else start)
                    del state[k]
                else:
                    state[k] = [dimension, start, min(high, start + width), left, total]
                break
            else:
                cuts[k] = (dimension, high)
                del state[k]
    return cuts


def with_slots(df: DataFrame, id: str = "doc_id") -> DataFrame:
    """Add ``slot``, a number from 0 without gaps in every shard. Rows are numbered in groups by
    a hash of their id, each group after the ones before it, so no task holds a whole shard."""
    groups = -(-df.count() // SLOT_ROWS) or 1
    rows = df.withColumn("_group", F.pmod(F.coalesce(F.xxhash64(id), F.lit(0)), F.lit(groups)))
    sizes = rows.groupBy("shard", "_group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    own = Window.partitionBy("shard", "_group").orderBy(id)
    return (rows.withColumn("_row", F.row_number().over(own)).join(offsets, ["shard", "_group"])
            .select(*df.columns, (c("_offset") + c("_row") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document; the shards' bytes are nearly equal."""
    body = F.coalesce(c("text"), F.lit(""))
    docs = stored(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        "lang", "source"))
    dealt = with_slots(stored(kd_shards(docs, shards, "size", ["size", "lang", "source"])))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
