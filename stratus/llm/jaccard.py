"""Exact similarity join of whole texts on their word shingles, and its connected groups.

Shingles are hashed and put in one global order, that of their hashes. A text's prefix is its
first few shingles, chosen so that two similar texts share one; it is extended by a quarter, so
that they share many. Shingles that few prefixes hold are indexed singly, and a pair is a
candidate if it shares as many as the extension asks for. Shingles that many prefixes hold (a
passage copied all over, a large group of near copies) would bring together too many texts. Texts
whose prefix has many of these deal all their shingles into classes by hash and index one
combination per class: more classes than two similar texts can differ in, so that one agrees.

In the combination index every text is first compared with one text per entry. Where texts of one
entry are still in different groups after that, those are compared with each other whose frequent
and shared rare shingles are enough for the similarity. So large groups of copies cost a few
comparisons per text while no link between groups is lost.

Every set also has a sketch of PARITY_BITS bits. Two sets differ in at least as many shingles as
their sketches do in bits, so most candidates are ruled out without moving a whole set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm import hashing
from stratus.operators.graph import link_components
from stratus.session import joined, matching, packed, stored, tidied

c = F.col

#: Shingles that more texts hold than this count as frequent; these are indexed in combinations.
RARE = 16

#: One text in so many is looked at first for shingles that are frequent among these alone.
FIRST_LOOK = 64

#: Length of a set's sketch; a multiple of 64.
PARITY_BITS = 1024


def text_mark(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number per set of shingle hashes; equal sets have equal numbers."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashing.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    sizes = np.diff(bounds).astype(np.uint64)
    return hashing.mix(total[bounds[1:]] - total[bounds[:-1]] + sizes).view(np.int64)


def set_column(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One array of shingles per text."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))


def parity_column(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One sketch per text: every shingle flips one of PARITY_BITS bits, chosen by its hash."""
    numbers = PARITY_BITS // 64
    place = hashes >> np.uint64(32)  # rises within a text, so that shingles of one number are neighbours
    bit = place * np.uint64(PARITY_BITS) >> np.uint64(32)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    number = text * numbers + (bit >> np.uint64(6)).astype(np.int64)
    sketches = np.zeros((len(bounds) - 1) * numbers, np.uint64)
    if len(hashes):
        first = np.flatnonzero(np.diff(number, prepend=-1))
        sketches[number[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (bit & np.uint64(63)), first)
    ends = np.arange(len(bounds), dtype=np.int32) * np.int32(numbers)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(sketches.view(np.int64)))


def size_levels(percent: int, largest: int) -> list[int]:
    """Upper bounds of size ranges such that similar sets lie in the same range or in neighbours."""
    levels = [1]
    while levels[-1] < largest:
        levels.append(max(levels[-1] + 1, levels[-1] * 100 // percent))
    return levels


def combinations(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: for its own size range and the next, a hash of its members in
    every class. An empty class counts only if the set has more of them than there are to spare."""
    entries = []
    levels = size_levels(percent, len(hashes))
    own = len(levels) - 1
    levels.append(max(levels[-1] + 1, levels[-1] * 100 // percent))
    for level in (own, own + 1):
        differ = 2 * levels[level] * (100 - percent) // (100 + percent)
        spare = 1 + differ // 16
        classes = np.uint64(differ + 1 + spare)
        which = (hashes % classes).astype(np.int64)
        order = np.argsort(which, kind="stable")
        present, first = np.unique(which[order], return_index=True)
        value = np.zeros(int(classes), np.uint64)
        value[present] = np.add.reduceat(hashing.mix(hashes[order]), first)
        chosen = present if int(classes) - len(present) <= spare else np.arange(int(classes))
        entries.append(hashing.mix(value[chosen] + hashing.mix(chosen.astype(np.uint64) + np.uint64(level << 32))))
    return np.concatenate(entries).view(np.int64)


def prefix_sizes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of these sizes, the length of the prefix and of its extension."""
    prefix = sizes - (sizes * percent + 99) // 100 + (sizes > 0)
    return prefix, np.minimum(sizes, prefix + prefix // 4 + 1) - prefix


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text its number of distinct shingles, its mark, the shingles of its extended prefix,
    how many of these a similar text shares at least, how many frequent ones among them mean
    that a similar text may share no other, and its sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=hashing.SHINGLED_BYTES):
            data, at = hashing.flat_bytes(batch.column("text"))
            hashes, bounds = hashing.distinct(hashing.shingles_of(hashing.words_of(data, at), width), batch.num_rows)
            sizes = np.diff(bounds)
            prefix, extension = prefix_sizes(sizes, percent)
            keep = prefix + extension
            ends = np.concatenate([[0], np.cumsum(keep)])
            heads = hashes[np.repeat(bounds[:-1] - ends[:-1], keep) + np.arange(ends[-1])].view(np.int64)
            least = prefix_sizes((sizes * percent + 99) // 100, percent)[1] + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(text_mark(hashes, bounds)),
                 pa.array(extension + 1), pa.array(least),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(heads)),
                 parity_column(hashes, bounds)],
                names=["id", "size", "node", "shared", "crowded", "prefix", "parity"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, size long, node long, shared long, crowded long, prefix array<long>, "
                                "parity array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(node, size, shingles) of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=hashing.SHINGLED_BYTES):
            data, at = hashing.flat_bytes(batch.column("text"))
            hashes, bounds = hashing.distinct(hashing.shingles_of(hashing.words_of(data, at), width), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_mark(hashes, bounds)), pa.array(np.diff(bounds)), set_column(hashes, bounds)],
                names=["node", "size", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, size long, shingles array<long>")


def _combined(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(entry, node, size) of the combination index of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches, limit=hashing.SHINGLED_BYTES):
            data, at = hashing.flat_bytes(batch.column("text"))
            hashes, bounds = hashing.distinct(hashing.shingles_of(hashing.words_of(data, at), width), batch.num_rows)
            entries = [combinations(hashes[a:b], percent) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            times = [len(x) for x in entries]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(entries)), pa.array(np.repeat(text_mark(hashes, bounds), times)),
                 pa.array(np.repeat(np.diff(bounds), times))], names=["entry", "node", "size"])

    return docs.select("text").mapInArrow(run, "entry long, node long, size long")


def can_reach(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets whose sizes add up to ``sizes`` are similar if they share ``shared``."""
    return (100 + percent) * shared >= percent * sizes


def can_be_similar(m: Column, n: Column, x: Column, y: Column, percent: int) -> Column:
    """Whether sets of the sizes ``m`` and ``n`` with the sketches ``x`` and ``y`` may be similar. What
    two sets do not share makes up at least the bits in which the sketches differ."""
    differ = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return ((100 * F.least(m, n) >= percent * F.greatest(m, n))
            & can_reach(m + n - differ, 2 * (m + n), percent))


def possible_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The (a, b) among ``pairs`` that may be similar by their ``sketches`` (node, size, parity)."""
    return (pairs.join(sketches.toDF("a", "m", "x"), "a").join(sketches.toDF("b", "n", "y"), "b")
            .where(can_be_similar(c("m"), c("n"), c("x"), c("y"), percent)).select("a", "b"))


def ends(pairs: DataFrame) -> DataFrame:
    """The nodes of ``pairs``, once for each pair."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) among the stored ``pairs`` whose sets reach the similarity, computed exactly. One
    set is moved to where the other is, once per pair."""
    shared = F.size(F.array_intersect("left", "right"))
    left = joined(sets.select(c("node").alias("a"), c("size").alias("m"), c("shingles").alias("left")), pairs, "a")
    right = matching(sets.select(c("node").alias("b"), c("size").alias("n"), c("shingles").alias("right")),
                     stored(pairs.select("b").distinct()), "b")
    return left.join(right, "b").where(can_reach(shared, c("m") + c("n"), percent)).select("a", "b")


def of_several(members: DataFrame) -> DataFrame:
    """The ``members`` of index entries whose members are in several groups."""
    several = (members.groupBy("entry").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("entry"))
    return members.join(several, "entry")


def placed(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Index members with their group, of entries with several groups."""
    return of_several(index.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
                      .drop("component"))


def rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """(shingle, node) of the stored ``nodes``, for shingles that at most RARE of them have."""
    postings = matching(sets, nodes, "node").select(F.explode("shingles").alias("shingle"), "node")
    frequent = stored(postings.groupBy("shingle").agg(F.count("*").alias("n")).where(c("n") > RARE).select("shingle"))
    return packed(stored(matching(postings, frequent, "shingle", "left_anti").distinct()))


def with_central(members: DataFrame) -> DataFrame:
    """(a, b): every member of an entry with the one that has the largest share of frequent
    shingles, unless both are in one group already."""
    central = members.groupBy("entry").agg(F.max(F.struct(c("common") / c("size"), "node", "group")).alias("top"))
    return (members.join(central, "entry").where(c("group") != c("top.group"))
            .select(F.greatest("node", "top.node").alias("a"), F.least("node", "top.node").alias("b")).distinct())


def remaining_pairs(members: DataFrame, rare: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(a, b) in different groups that may be similar, given how many frequent shingles each has.

    Two sets share at most the smaller number of frequent shingles and the rare ones that they
    have in common. Pairs with rare ones in common are found by these; for all others, the
    frequent ones must suffice. Copies that were each edited elsewhere seldom pass, and their
    sketches tell most of the others apart.
    """
    x, y = c("x.size"), c("y.size")
    common = F.least("x.common", "y.common")
    apart = (c("x.node") > c("y.node")) & (c("x.group") != c("y.group"))

    nodes = packed(stored(members.select("node", "size", "common", "group").distinct()))
    held = rare.join(nodes, "node")
    met = (held.alias("x").join(held.alias("y"), (c("x.shingle") == c("y.shingle")) & apart)
           .groupBy(c("x.node").alias("a"), c("y.node").alias("b"))
           .agg(F.count("*").alias("met"), F.first(common).alias("common"), F.first(x + y).alias("sizes"))
           .where(can_reach(c("met") + c("common"), c("sizes"), percent)).select("a", "b"))

    # The most similar partner possible is the smallest one of the entry.
    smallest = members.groupBy("entry").agg(F.min("size").alias("smallest"))
    able = of_several(members.join(smallest, "entry")
                      .where(can_reach(c("common"), c("size") + c("smallest"), percent)).drop("smallest"))
    able = packed(stored(able.join(sketches.select("node", "parity"), "node")))
    alike = (able.alias("x").join(able.alias("y"), (c("x.entry") == c("y.entry")) & apart
                                  & can_reach(common, x + y, percent)
                                  & can_be_similar(x, y, c("x.parity"), c("y.parity"), percent))
             .select(c("x.node").alias("a"), c("y.node").alias("b")))
    return alike.unionByName(possible_pairs(met, sketches, percent)).distinct()


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose two nodes are in different groups."""
    x, y = groups.toDF("a", "x"), groups.toDF("b", "y")
    return (pairs.join(x, "a", "left").join(y, "b", "left")
            .where(F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b"))


def grouped(index: DataFrame, pairs: DataFrame, sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the stored sets that similar pairs link.

    Of the stored ``pairs`` one per node is compared first, then those that are still apart. Where
    members of one entry of the stored ``index`` (entry, node, size) are apart after that, they are
    compared with the entry's most central one, and then with each other as far as they can be
    similar at all. So every similar pair of an entry ends in one component.
    """
    def linked(more: DataFrame) -> DataFrame:
        links = stored(similar_pairs(more, sets, percent))
        if links.isEmpty():
            return groups
        known = groups.select(c("node").alias("a"), c("component").alias("b"))
        return packed(stored(link_components(packed(links.unionByName(known)))))

    index, pairs = packed(index), packed(pairs)
    leading = packed(stored(pairs.groupBy("a").agg(F.min("b").alias("b"))))
    groups = packed(stored(link_components(packed(stored(similar_pairs(leading, sets, percent))))))
    groups = linked(packed(stored(apart(pairs.subtract(leading), groups))))
    mixed = packed(stored(placed(index, groups)))
    if mixed.isEmpty():
        return groups
    rare = rare_shingles(packed(stored(mixed.select("node").distinct())), sets)
    counts = packed(stored(rare.groupBy("node").agg(F.count("*").alias("own"))))
    mixed = packed(stored(joined(mixed, counts, "node", "left")
                          .withColumn("common", c("size") - F.coalesce("own", F.lit(0))).drop("own")))
    central = packed(stored(possible_pairs(with_central(mixed).subtract(pairs), sketches, percent)))
    groups = linked(central)
    mixed = packed(stored(placed(mixed.drop("group"), groups)))
    return linked(packed(stored(remaining_pairs(mixed, rare, sketches, percent).subtract(pairs).subtract(central))))


def with_first(index: DataFrame) -> DataFrame:
    """(a, b): every node of an index entry with the entry's smallest one."""
    first = index.groupBy("entry").agg(F.min("node").alias("b"), F.max("node").alias("last")).where(c("b") < c("last"))
    return (index.join(first.select("entry", "b"), "entry").where(c("node") != c("b"))
            .select(c("node").alias("a"), "b"))


@tidied
def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", width: int = 4,
                   percent: int = 85) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    A text's set is its distinct runs of ``width`` words, or its whole word sequence if it has
    fewer; A-Z count as a-z. Returns one row (id, n_shingles, component_id) per row of ``df``.
    component_id is the smallest id that links reach, its own if there is none. Texts that are
    null or without words have no shingles and no links. Rows with equal sets are linked, so
    repeated rows share a component. A row with a null id links nothing, but gets the component
    of the rows with an equal set, if any. Sets are told apart by 64-bit numbers: among a billion different texts, the
    chance that any two are confused is about three in a hundred.
    """
    docs = df.select(c(id).alias("id"), c(text).alias("text"))
    heads = stored(_prefixes(docs, width, percent).withColumn("row", F.monotonically_increasing_id()))
    nodes = stored(heads.where((c("size") > 0) & c("id").isNotNull()).groupBy("node").agg(F.min("id").alias("id")))
    postings = (matching(heads.where(c("size") > 0), nodes.select("id"), "id")
                .select(F.explode("prefix").alias("entry"), "row", "shared", "crowded"))
    # Postings name a text by its row, since rising numbers take much less room in a shuffle than marks do. Each posting moves once, to where its shingle is counted. Shingles that are frequent in a small part of
    # the texts are so in all; they stay where they are, so that no task gets one that half of the texts hold.
    hot = stored(postings.where(F.pmod(F.xxhash64("row"), F.lit(FIRST_LOOK)) == 0).groupBy("entry").agg(F.count("*").alias("n"))
                 .where(c("n") > RARE).select("entry"))
    others = (matching(postings, hot, "entry", "left_anti")
              .withColumn("n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1")
              .withColumn("frequent", c("n") > RARE).drop("n"))
    met = stored(others.unionByName(matching(postings, hot, "entry").withColumn("frequent", F.lit(True))))
    crowd = packed(stored(met.where("frequent").groupBy("row", "crowded").agg(F.count("*").alias("common"))))

    # Candidates from single shingles: at most RARE texts meet in an entry.
    single = (met.where(~c("frequent")).join(crowd.select("row", "common"), "row", "left")
              .select("entry", "row", "shared", F.coalesce("common", F.lit(0)).alias("common")))
    x, y = single.alias("x"), single.alias("y")
    pairs = (x.join(y, (c("x.entry") == c("y.entry")) & (c("x.row") > c("y.row")))
             .groupBy(c("x.row").alias("a"), c("y.row").alias("b"))
             .agg((F.count("*") + F.min(F.least("x.common", "y.common"))).alias("most"),
                  F.min(F.least("x.shared", "y.shared")).alias("asked"))
             .where(c("most") >= c("asked")).select("a", "b"))
    marks = packed(heads.select("row", "node"))
    pairs = (packed(stored(pairs)).join(marks.toDF("a", "m"), "a").join(marks.toDF("b", "n"), "b").where("m != n")
             .select(F.greatest("m", "n").alias("a"), F.least("m", "n").alias("b")))

    # Candidates from combinations: every text with one text per entry.
    crowded = stored(marks.join(crowd.where(c("common") >= c("crowded")), "row").select("node").distinct())
    ids = stored(matching(nodes, crowded, "node").select("id"))
    index = packed(stored(_combined(matching(docs, ids, "id"), width, percent).distinct()))
    pairs = stored(pairs.unionByName(with_first(index)).distinct())

    # Only texts with a candidate that their sketches allow, and those of the combination index, are read
    # again for their whole sets.
    paired = stored(ends(packed(pairs)).distinct())
    sketches = packed(stored(matching(heads.select("node", "size", "parity"), paired, "node").dropDuplicates(["node"])))
    pairs = stored(possible_pairs(packed(pairs), sketches, percent))
    chosen = stored(ends(packed(pairs)).unionByName(matching(paired, crowded, "node")).distinct())
    ids = stored(matching(nodes, chosen, "node").select("id"))
    sets = stored(_sets(matching(docs, ids, "id"), width))
    groups = grouped(index, pairs, sets, sketches, percent)

    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return (heads.join(named, "node", "left")
            .select(c("id").alias(id), c("size").alias("n_shingles"),
                    F.when(c("size") > 0, c("component_id")).otherwise(c("id")).alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, similarity of 0.85 or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
