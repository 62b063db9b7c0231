"""Graph analytics over per-snapshot service graphs, as iterative DataFrame jobs.

Reachability is computed breadth-first and semi-naively: each round joins only the pairs
found in the previous round with the edge list, and keeps pairs not seen before, so a pair's
round number is its shortest hop count. Connected components use alternating star rounds.
Every round's result is stored in the shared checkpoint folder, which cuts lineage and lets a
lost executor recompute only the current round. It is read back as a table of known size: a
checkpointed frame would keep the size that was estimated for its joins, the product of their
inputs, and over the rounds that number grows until it fills the driver's memory. The driver
loops over rounds, never over data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import PACKED_ROWS, checkpoint_dir, stored

c = F.col


def edge_list(deps: DataFrame) -> DataFrame:
    """Distinct directed (snapshot_id, src, dst) edges between named services."""
    return (deps.where(c("source_service").isNotNull() & c("target_service").isNotNull())
            .select("snapshot_id", c("source_service").alias("src"), c("target_service").alias("dst"))
            .distinct())


def vertices(deps: DataFrame) -> DataFrame:
    ends = deps.select("snapshot_id", c("source_service").alias("service")).unionByName(
        deps.select("snapshot_id", c("target_service").alias("service")))
    return ends.where(c("service").isNotNull()).distinct()


def reachable_from(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(snapshot_id, src, dst, hops) from the given (snapshot_id, src) only: the source itself with no
    hops, and everything it reaches with the fewest edges."""
    checkpoint_dir(edges.sparkSession)
    keys = ["snapshot_id", "src", "dst"]
    steps = stored(edges.select("snapshot_id", c("src").alias("via"), "dst").distinct())
    frontier = stored(seeds.select("snapshot_id", "src", c("src").alias("dst")).distinct().withColumn("hops", F.lit(0)))
    found = frontier
    while not frontier.isEmpty():
        further = frontier.select("snapshot_id", "src", c("dst").alias("via"), "hops").join(steps, ["snapshot_id", "via"])
        frontier = stored(further.select(*keys, (c("hops") + 1).alias("hops")).distinct()
                          .join(found.select(*keys), keys, "left_anti"))
        found = found.unionByName(frontier)
    return found


def reachability(edges: DataFrame) -> DataFrame:
    """(snapshot_id, src, dst, hops): every pair connected by a path of one or more edges,
    with the shortest hop count (src may equal dst when it lies on a cycle)."""
    checkpoint_dir(edges.sparkSession)
    e = stored(edges.select("snapshot_id", "src", "dst"))
    reach = stored(e.withColumn("hops", F.lit(1)))
    frontier = reach
    rounds = 1
    while True:
        f = frontier.select("snapshot_id", "src", c("dst").alias("mid"))
        nxt = e.select("snapshot_id", c("src").alias("mid"), c("dst").alias("dst"))
        step = f.join(nxt, ["snapshot_id", "mid"]).select("snapshot_id", "src", "dst").distinct()
        new = stored(step.join(reach.select("snapshot_id", "src", "dst"), ["snapshot_id", "src", "dst"],
                               "left_anti").withColumn("hops", F.lit(rounds + 1)))
        if new.isEmpty():
            break
        reach = reach.unionByName(new)
        frontier = new
        rounds += 1
    return reach


def strong_components(edges: DataFrame) -> DataFrame:
    """(snapshot_id, node, component) of all nodes that lie on a cycle of two or more nodes. The
    component, all nodes that reach each other, is named by its smallest node.

    Nodes without a way in or out are trimmed. Then each node learns the smallest node that reaches it.
    The smallest node itself and what reaches it among those that it reaches are a component. It leaves
    the graph, with all edges between nodes that learned different names, and the search goes on with
    the rest. Only edges and one name per node are stored, never pairs of connected nodes.
    """
    checkpoint_dir(edges.sparkSession)
    node = ["snapshot_id", "node"]
    rest, found, size = stored(edges.where(c("src") != c("dst")).select("snapshot_id", "src", "dst").distinct()), None, -1
    while True:
        while (now := rest.count()) != size:  # trim
            size = now
            ends = {end: rest.select("snapshot_id", c(end).alias("node")).distinct() for end in ("src", "dst")}
            rest = stored(rest.join(ends["dst"].withColumnRenamed("node", "src"), ["snapshot_id", "src"], "left_semi")
                          .join(ends["src"].withColumnRenamed("node", "dst"), ["snapshot_id", "dst"], "left_semi"))
        if not size:
            return found if found is not None else ends["src"].limit(0).withColumn("component", c("node"))
        names = stored(rest.select("snapshot_id", c("src").alias("node")).distinct().withColumn("name", c("node")))
        changed = names
        while not changed.isEmpty():
            told = (changed.withColumnRenamed("node", "src").join(rest, ["snapshot_id", "src"])
                    .groupBy("snapshot_id", c("dst").alias("node")).agg(F.min("name").alias("told")))
            changed = stored(names.join(told, node).where(c("told") < c("name")).select(*node, c("told").alias("name")))
            names = stored(names.join(changed.withColumnRenamed("name", "new"), node, "left")
                           .select(*node, F.coalesce("new", "name").alias("name")))
        rest = stored(rest.join(names.toDF("snapshot_id", "src", "name"), ["snapshot_id", "src"])
                      .join(names.toDF("snapshot_id", "dst", "other"), ["snapshot_id", "dst"])
                      .where(c("name") == c("other")).select("snapshot_id", "src", "dst", "name"))
        frontier = stored(names.where(c("node") == c("name")).select(*node, c("name").alias("component")))
        group = frontier
        while not frontier.isEmpty():  # backwards from each smallest node
            frontier = stored(frontier.withColumnRenamed("node", "dst").join(rest, ["snapshot_id", "dst"])
                              .select("snapshot_id", c("src").alias("node"), "component").distinct()
                              .join(group, node, "left_anti"))
            group = group.unionByName(frontier)
        # a smallest node that nothing leads back to is no component
        many = group.groupBy("snapshot_id", "component").count().where("count > 1").drop("count")
        cycles = stored(group.join(many, ["snapshot_id", "component"]).select(*node, "component"))
        found = cycles if found is None else found.unionByName(cycles)
        for end in ("src", "dst"):
            rest = rest.join(group.select("snapshot_id", c("node").alias(end)), ["snapshot_id", end], "left_anti")
        rest, size = stored(rest.select("snapshot_id", "src", "dst")), -1


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the undirected ``links`` (a, b): the smallest node
    that links reach. Nodes may be of any type with an order; nulls and self-links are ignored.

    Alternating star rounds: each node's neighbours are attached to its smallest neighbour,
    first the larger ones, then the smaller ones, until nothing changes. The number of rounds
    grows with the logarithm of a component's size, and no round gathers a node's neighbours.
    """
    def mark(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = (links.where(c("a") != c("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = stored(edges)
    before, now = None, mark(edges)
    while now != before:
        # partitions in proportion to the links: a small graph needs no shuffles
        parts = 1 + now[0] // PACKED_ROWS
        both = edges.unionByName(edges.select(c("b").alias("a"), c("a").alias("b"))).coalesce(parts)
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where(c("b") > c("a"))
                 .select(c("b").alias("a"), c("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(c("b").alias("a"), c("m").alias("b")).where(c("a") != c("b"))
                 .unionByName(least.select("a", c("m").alias("b"))))
        edges = stored((small.coalesce(1) if parts == 1 else small).distinct())
        before, now = now, mark(edges)
    edges = edges.coalesce(1 + now[0] // PACKED_ROWS)
    roots = edges.select(c("b").alias("node"), c("b").alias("component")).distinct()
    return edges.select(c("a").alias("node"), c("b").alias("component")).unionByName(roots)


def components(edges: DataFrame, verts: DataFrame) -> DataFrame:
    """(snapshot_id, service, component_id): the smallest service name connected to each
    vertex with edge direction ignored."""
    ends = edges.select(F.struct("snapshot_id", c("src").alias("service")).alias("a"),
                        F.struct("snapshot_id", c("dst").alias("service")).alias("b"))
    found = link_components(ends).select("node.*", c("component.service").alias("component_id"))
    return (verts.select("snapshot_id", "service").join(found, ["snapshot_id", "service"], "left")
            .withColumn("component_id", F.coalesce("component_id", "service")))
