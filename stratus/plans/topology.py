"""Service-graph jobs over the landed ``topology_snapshots`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import graph as G
from stratus.operators import topology as TP
from stratus.session import table_path, tidied
from stratus.sources import topology as S
from stratus.sources.landed import read_landed

c = F.col


def decoded(spark: SparkSession, data_dir: str, keep_quarantine: bool = True) -> DataFrame:
    snaps = read_landed(spark, data_dir, "topology_snapshots")
    parallelism = spark.sparkContext.defaultParallelism
    if snaps.rdd.getNumPartitions() < parallelism:
        snaps = snaps.repartition(parallelism, "snapshot_id")
    out = S.decode(snaps)
    if keep_quarantine:
        out = out.checkpoint()
        S.quarantine(out).write.mode("overwrite").parquet(table_path(spark, "topology_quarantine"))
    return out


def topology_nodes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.nodes(decoded(spark, data_dir))


def topology_edges_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.edges(decoded(spark, data_dir))


def topology_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.node_table(S.nodes(decoded(spark, data_dir)))


def resolved(spark: SparkSession, data_dir: str, keep_quarantine: bool = True) -> DataFrame:
    d = decoded(spark, data_dir, keep_quarantine)
    return TP.resolve_edges(S.edges(d), TP.node_table(S.nodes(d)))


def resolve_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved(spark, data_dir).select(
        "snapshot_id", "pos", "source_service", "target_service", "source_type", "target_type",
        "environment", "source_known", "target_known")


def dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dependency table with its snapshot_id and edge position kept."""
    return TP.dependency_table(resolved(spark, data_dir))


def read_service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies(spark, data_dir).select(*TP.DEPENDENCY_COLUMNS)


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    r = resolved(spark, data_dir).where(~c("source_known") | ~c("target_known"))
    missing = (F.when(~c("source_known") & ~c("target_known"), F.lit("both"))
               .when(~c("source_known"), F.lit("source")).otherwise(F.lit("target")))
    return r.select("snapshot_id", "pos", missing.alias("missing_end"), "source_service", "target_service")


def changes(calls: DataFrame) -> DataFrame:
    """Calls that appeared or vanished between a service's appearances.

    ``calls`` are (snapshot_id, taken_at, environment, source_service, target_service, edge_type). Each
    snapshot that shows a service at either end of a call is compared with the one before it that does,
    in the same environment, over the calls whose source the service is. Every call is compared only
    with its own neighbours in time, so the work grows with the number of calls."""
    call = ["environment", "source_service", "target_service", "edge_type"]
    calls = calls.select("snapshot_id", "taken_at", *call).distinct().checkpoint()
    at = F.struct("taken_at", "snapshot_id")
    shown = calls.select(at.alias("at"), "environment", F.explode(F.array("source_service", "target_service")).alias("source_service"))
    services = Window.partitionBy("environment", "source_service").orderBy("at")
    shown = (shown.distinct().select("at", F.struct("environment", "source_service").alias("who"),
                                     F.lag("at").over(services).alias("before"), F.lead("at").over(services).alias("after")))
    same = Window.partitionBy(*call).orderBy("at")
    rows = (calls.select(at.alias("at"), *call).withColumn("last", F.lag("at").over(same)).withColumn("next", F.lead("at").over(same))
            .withColumn("who", F.struct("environment", "source_service")).join(shown, ["who", "at"]))
    added = rows.where(c("before").isNotNull() & ~c("last").eqNullSafe(c("before"))).select(
        c("at").alias("when"), *call, F.lit("added").alias("change"))
    removed = rows.where(c("after").isNotNull() & ~c("next").eqNullSafe(c("after"))).select(
        c("after").alias("when"), *call, F.lit("removed").alias("change"))
    return added.unionByName(removed).select("when.snapshot_id", "when.taken_at", *call, "change")


def dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the service map over all snapshots."""
    taken = read_landed(spark, data_dir, "topology_snapshots").select("snapshot_id", "taken_at")
    known = dependencies(spark, data_dir).where(c("source_service").isNotNull() & c("target_service").isNotNull())
    return changes(known.join(taken, "snapshot_id"))


def service_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    deps = dependencies(spark, data_dir).checkpoint()
    out_deg = deps.where(c("source_service").isNotNull()).groupBy(c("source_service").alias("service")).agg(
        F.count_distinct("target_service").alias("callees"), F.count(F.lit(1)).alias("edges_out"))
    in_deg = deps.where(c("target_service").isNotNull()).groupBy(c("target_service").alias("service")).agg(
        F.count_distinct("source_service").alias("callers"), F.count(F.lit(1)).alias("edges_in"))
    j = out_deg.join(in_deg, "service", "full")
    return j.select("service", *[F.coalesce(c(n), F.lit(0)).cast("long").alias(n)
                                 for n in ("callees", "callers", "edges_out", "edges_in")])


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    deps = dependencies(spark, data_dir).checkpoint()
    return G.edge_list(deps), G.vertices(deps)


@tidied
def downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, verts = _graph(spark, data_dir)
    reach = G.reachability(edges).where(c("src") != c("dst"))
    agg = reach.groupBy("snapshot_id", c("src").alias("service")).agg(
        F.count(F.lit(1)).alias("reachable"), F.max("hops").alias("depth"))
    return verts.join(agg, ["snapshot_id", "service"], "left").select(
        "snapshot_id", "service", F.coalesce(c("reachable"), F.lit(0)).cast("long").alias("reachable"),
        F.coalesce(c("depth"), F.lit(0)).cast("int").alias("depth"))


@tidied
def blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, verts = _graph(spark, data_dir)
    reach = G.reachability(edges).where(c("src") != c("dst"))
    agg = reach.groupBy("snapshot_id", c("dst").alias("service")).agg(
        F.count(F.lit(1)).alias("dependents"),
        F.count(F.when(c("hops") == 1, F.lit(1))).alias("direct_dependents"))
    return verts.join(agg, ["snapshot_id", "service"], "left").select(
        "snapshot_id", "service",
        F.coalesce(c("dependents"), F.lit(0)).cast("long").alias("dependents"),
        F.coalesce(c("direct_dependents"), F.lit(0)).cast("long").alias("direct_dependents"))


@tidied
def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services in call cycles: groups that all reach each other, and services that call themselves."""
    edges, _ = _graph(spark, data_dir)
    return cycles(edges)


def cycles(edges: DataFrame) -> DataFrame:
    groups = G.strong_components(edges)
    sizes = groups.groupBy("snapshot_id", "component").agg(F.count("*").alias("group_size"))
    rows = groups.join(sizes, ["snapshot_id", "component"]).select(
        "snapshot_id", c("node").alias("service"), c("component").alias("group_id"), "group_size")
    alone = (edges.where(c("src") == c("dst")).select("snapshot_id", c("src").alias("service")).distinct()
             .join(rows, ["snapshot_id", "service"], "left_anti"))
    return rows.unionByName(alone.select("snapshot_id", "service", c("service").alias("group_id"),
                                         F.lit(1).cast("long").alias("group_size")))


def service_components(spark: SparkSession, data_dir: str) -> DataFrame:
    edges, verts = _graph(spark, data_dir)
    labels = G.components(edges, verts)
    sizes = labels.groupBy("snapshot_id", "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["snapshot_id", "component_id"]).select(
        "snapshot_id", "service", "component_id", "component_size")
