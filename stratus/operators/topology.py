"""Service-graph nodes and edges to the service dependency table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import json as J

c = F.col

# Labels that only say what a node is in general, not which concrete type it is.
GENERIC_NODE_LABELS = ["Base/Resource", "Base/DiscoveredService"]
# Edge types shown under a friendlier name.
EDGE_TYPE_NAMES = {"Observability/SENDS_TRAFFIC": "sends traffic to"}

DEPENDENCY_COLUMNS = [
    "provider", "source_service", "target_service", "source_type", "target_type", "edge_type",
    "environment", "window_start", "window_end", "request_count", "error_count", "fault_count",
    "throttle_count", "total_response_time_seconds", "source_attributes", "target_attributes",
    "edge_attributes",
]


def id_tail(node_id: Column) -> Column:
    """Text after the last '/' or ':'; the whole id when nothing follows."""
    tail = F.regexp_extract(node_id, r"([^/:]*)$", 1)
    return F.when(tail == "", node_id).otherwise(tail)


def node_table(nodes: DataFrame) -> DataFrame:
    """One row per (snapshot_id, node_id) for non-empty ids, the largest pos winning, with
    service name, concrete type, environment and the attribute JSON."""
    latest = (nodes.where(c("id").isNotNull() & (c("id") != ""))
              .groupBy("snapshot_id", c("id").alias("node_id"))
              .agg(F.max_by(F.struct("labels", "properties"), c("pos")).alias("w"))
              .select("snapshot_id", "node_id", c("w.labels").alias("labels"),
                      F.try_parse_json(c("w.properties")).alias("props")))
    props = c("props")
    name = F.coalesce(J.get_str(props, "Base/displayName"), J.get_str(props, "displayName"),
                      J.get_str(props, "name"))
    name = F.when(F.coalesce(name, F.lit("")) == "", id_tail(c("node_id"))).otherwise(name)
    concrete = F.filter(c("labels"), lambda x: ~x.isin(*GENERIC_NODE_LABELS))
    last = F.try_element_at(concrete, F.lit(-1))
    ntype = F.coalesce(F.regexp_replace(last, "^Base/", ""),
                       J.get_str(props, "Base/resourceType"), J.get_str(props, "resourceType"))
    env = F.coalesce(J.get_str(props, "Base/environment"), J.get_str(props, "environment"))
    head = J.entries(("_app_topology_id", c("node_id")))
    labels = F.when(F.size(c("labels")) > 0, F.create_map(
        F.lit("_app_topology_labels"), F.to_variant_object(c("labels"))))
    attrs = F.to_json(J.merge_first_wins(head, labels, J.string_map(props)))
    return latest.select(
        "snapshot_id", "node_id",
        F.nullif(name, F.lit("")).alias("service_name"),
        F.nullif(ntype, F.lit("")).alias("type"),
        F.nullif(env, F.lit("")).alias("environment"),
        attrs.alias("attributes"))


def resolve_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Left join each edge to the nodes at both ends within its snapshot.

    The node table holds one row per node and is joined twice on (snapshot_id, node_id);
    the optimizer broadcasts it when its measured size is under the broadcast threshold
    and falls back to a shuffled join otherwise.
    """
    src = nodes.select(c("snapshot_id").alias("s_snap"), c("node_id").alias("s_id"),
                       c("service_name").alias("s_name"), c("type").alias("s_type"),
                       c("environment").alias("s_env"), c("attributes").alias("s_attrs"))
    tgt = nodes.select(c("snapshot_id").alias("t_snap"), c("node_id").alias("t_id"),
                       c("service_name").alias("t_name"), c("type").alias("t_type"),
                       c("environment").alias("t_env"), c("attributes").alias("t_attrs"))
    j = edges.join(src, (edges["snapshot_id"] == src["s_snap"]) & (edges["source_id"] == src["s_id"]), "left")
    j = j.join(tgt, (j["snapshot_id"] == tgt["t_snap"]) & (j["target_id"] == tgt["t_id"]), "left")
    return j.select(
        "snapshot_id", "pos", "source_id", "target_id", "type", "labels", "properties",
        F.when(c("s_id").isNotNull(), c("s_name")).otherwise(id_tail(c("source_id"))).alias("source_service"),
        F.when(c("t_id").isNotNull(), c("t_name")).otherwise(id_tail(c("target_id"))).alias("target_service"),
        c("s_type").alias("source_type"), c("t_type").alias("target_type"),
        F.coalesce(c("s_env"), c("t_env")).alias("environment"),
        c("s_id").isNotNull().alias("source_known"), c("t_id").isNotNull().alias("target_known"),
        c("s_attrs").alias("source_attributes"), c("t_attrs").alias("target_attributes"))


def dependency_table(resolved: DataFrame) -> DataFrame:
    etype = c("type")
    for raw, shown in EDGE_TYPE_NAMES.items():
        etype = F.when(c("type") == raw, F.lit(shown)).otherwise(etype)
    labels = F.when(F.size(c("labels")) > 0, F.create_map(
        F.lit("_app_topology_labels"), F.to_variant_object(c("labels"))))
    edge_attrs = F.to_json(J.merge_first_wins(labels, J.string_map(F.try_parse_json(c("properties")))))
    null_l = F.lit(None).cast("long")

    def blank(x: Column) -> Column:
        return F.nullif(x, F.lit(""))

    return resolved.select(
        F.lit("gcloud").alias("provider"),
        blank(c("source_service")).alias("source_service"),
        blank(c("target_service")).alias("target_service"),
        blank(c("source_type")).alias("source_type"),
        blank(c("target_type")).alias("target_type"),
        blank(etype).alias("edge_type"),
        blank(c("environment")).alias("environment"),
        null_l.alias("window_start"), null_l.alias("window_end"), null_l.alias("request_count"),
        null_l.alias("error_count"), null_l.alias("fault_count"), null_l.alias("throttle_count"),
        F.lit(None).cast("double").alias("total_response_time_seconds"),
        "source_attributes", "target_attributes",
        F.nullif(edge_attrs, F.lit("{}")).alias("edge_attributes"),
        "snapshot_id", "pos",
    )
