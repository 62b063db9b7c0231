"""Application rows to log write requests: conform, validate, route, identify, encode, batch.

Every step is a projection except two: copies of a row are numbered by one aggregation so
generated insert ids are stable whatever the partitioning, and packing entries into
requests shuffles by shard and packs greedily inside each shard.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import format_rfc3339_ns, instant_ns
from stratus.operators import conform as B

# Ship this module's code with the task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

c = F.col

ALIASES = {
    "body": ["body", "message"],
    "service_name": ["service_name", "service"],
    "severity_text": ["severity_text", "severity", "status"],
    "time": ["time_unix_nano", "timestamp"],
    "service_namespace": ["service_namespace"],
    "service_instance_id": ["service_instance_id"],
    "severity_number": ["severity_number"],
    "observed_time_unix_nano": ["observed_time_unix_nano"],
    "trace_id": ["trace_id"],
    "span_id": ["span_id"],
    "flags": ["flags"],
    "trace_sampled": ["trace_sampled"],
    "insert_id": ["insert_id"],
    "log_name": ["log_name"],
    "log_id": ["log_id"],
    "resource_type": ["resource_type"],
    "resource_attributes": ["resource_attributes"],
    "log_attributes": ["log_attributes"],
}

# Free-form level words that map onto a log service severity.
SEVERITY_SYNONYMS = {"TRACE": "DEBUG", "WARN": "WARNING", "FATAL": "CRITICAL", "PANIC": "EMERGENCY"}
SEVERITY_NAMES = ["DEFAULT", "DEBUG", "INFO", "NOTICE", "WARNING", "ERROR", "CRITICAL", "ALERT",
                  "EMERGENCY"]
# OTLP severity number ranges, as (low, high, name).
SEVERITY_RANGES = [(1, 8, "DEBUG"), (9, 12, "INFO"), (13, 16, "WARNING"), (17, 20, "ERROR"),
                   (21, 21, "CRITICAL"), (22, 22, "ALERT"), (23, 24, "EMERGENCY")]

LOG_ID_OK = r"^([A-Za-z0-9_./-]|%[0-9A-Fa-f]{2})*$"
MAX_ENTRIES = 1000
MAX_BYTES = 8 * 1024 * 1024
DEFAULT_LOG_ID = "spark"


def number_copies(df: DataFrame, chunk: int = 4096) -> DataFrame:
    """Adds ``copy_no`` (1..n) to the n whole copies of each row, deterministically.

    Copies are folded by a partial aggregation into (row, n); the numbers are regenerated in
    two steps, first chunks of ``chunk`` numbers, then the numbers inside each chunk after a
    shuffle by chunk, so even one row copied a third of the table spreads over all tasks.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.select(*cols, "_n", F.explode(F.sequence(F.lit(0), F.floor((c("_n") - 1) / chunk)))
                            .alias("_chunk"))
    chunks = chunks.repartition(F.xxhash64(*[c(x) for x in cols], c("_chunk")))
    lo = c("_chunk") * chunk + 1
    hi = F.least(c("_n"), (c("_chunk") + 1) * chunk)
    return chunks.select(*cols, F.explode(F.sequence(lo, hi)).alias("copy_no")).withColumn(
        "copy_no", c("copy_no").cast("long"))


def conform(df: DataFrame, now: str) -> DataFrame:
    """Adds the bound export fields as ``x_*`` columns, keeping the input columns."""
    now_ns = instant_ns(now)
    a = ALIASES
    flags = B.integer(df, a["flags"])
    sampled = F.coalesce(B.boolean(df, a["trace_sampled"]),
                         F.when(flags.isNotNull(), F.pmod(flags, F.lit(2)) == 1), F.lit(False))
    return df.select(
        "*",
        F.coalesce(B.time_ns(df, a["time"]), B.integer(df, a["observed_time_unix_nano"]),
                   F.lit(now_ns)).alias("x_time"),
        B.text(df, a["body"]).alias("x_body"),
        B.text(df, a["service_name"]).alias("x_service_name"),
        B.text(df, a["service_namespace"]).alias("x_service_namespace"),
        B.text(df, a["service_instance_id"]).alias("x_service_instance_id"),
        B.text(df, a["trace_id"]).alias("x_trace_id"),
        B.text(df, a["span_id"]).alias("x_span_id"),
        sampled.alias("x_sampled"),
        B.text(df, a["severity_text"]).alias("x_severity_text"),
        B.integer(df, a["severity_number"]).alias("x_severity_number"),
        B.text(df, a["insert_id"]).alias("x_insert_id"),
        B.text(df, a["log_name"]).alias("x_log_name"),
        B.text(df, a["log_id"]).alias("x_log_id"),
        B.text(df, a["resource_type"]).alias("x_resource_type"),
        B.text(df, a["resource_attributes"]).alias("x_resource_attributes"),
        B.text(df, a["log_attributes"]).alias("x_log_attributes"),
    )


def export_severity(text: Column, number: Column) -> Column:
    t = F.upper(F.regexp_replace(text, r"^ +| +$", ""))
    out = F.when(t.isin(*SEVERITY_NAMES), t)
    for word, name in SEVERITY_SYNONYMS.items():
        out = out.when(t == word, F.lit(name))
    for lo, hi, name in SEVERITY_RANGES:
        out = out.when(number.between(lo, hi), F.lit(name))
    return out.otherwise(F.lit("DEFAULT"))


def _attrs(col: str) -> Column:
    """A bag's variant when its text is a JSON object, else NULL."""
    return J.parse_object(c(col))


def effective_log_id(default_log_id: str) -> Column:
    return F.coalesce(c("x_log_id"), F.nullif(J.get_str(c("_ra"), "cloud.resource_id"), F.lit("")),
                      F.lit(default_log_id))


def validation_error(project: str, default_log_id: str) -> Column:
    """The first failing check of a conformed row, NULL for a valid row."""
    ra_bad = c("x_resource_attributes").isNotNull() & ~B.json_object_text(c("x_resource_attributes"))
    la_bad = c("x_log_attributes").isNotNull() & ~B.json_object_text(c("x_log_attributes"))
    lid = effective_log_id(default_log_id)
    lid_bad = c("x_log_name").isNull() & ((F.octet_length(lid) >= 512) | ~lid.rlike(LOG_ID_OK))
    prefix = f"projects/{project}/logs/"
    name_bad = c("x_log_name").isNotNull() & ~c("x_log_name").startswith(prefix)
    return (F.when(ra_bad, F.lit("resource_attributes"))
            .when(la_bad, F.lit("log_attributes"))
            .when(lid_bad, F.lit("log_id"))
            .when(name_bad, F.lit("log_name")))


def with_bags(df: DataFrame) -> DataFrame:
    return df.withColumn("_ra", _attrs("x_resource_attributes")).withColumn("_la", _attrs("x_log_attributes"))


def _prefixed_strings(bag: Column, prefix: str) -> Column:
    """String entries of a bag whose keys start with ``prefix``, the prefix removed."""
    m = F.coalesce(J.string_map(bag), F.create_map().cast("map<string,variant>"))
    kept = F.filter(F.map_entries(m), lambda e: e["key"].startswith(prefix)
                    & (F.schema_of_variant(e["value"]) == "STRING"))
    return F.transform(kept, lambda e: F.struct(
        e["key"].substr(F.lit(len(prefix) + 1), F.length(e["key"])).alias("key"), e["value"].alias("value")))


def route(project: str, default_log_id: str) -> list[Column]:
    """log_name, resource_type, resource_labels (map) and entry_labels (map)."""
    encoded = F.replace(effective_log_id(default_log_id), F.lit("/"), F.lit("%2F"))
    log_name = F.coalesce(c("x_log_name"), F.concat(F.lit(f"projects/{project}/logs/"), encoded))
    rtype = F.coalesce(c("x_resource_type"), F.nullif(J.get_str(c("_ra"), "gcp.resource_type"), F.lit("")),
                       F.lit("global"))
    project_entry = F.array(F.struct(F.lit("project_id").alias("key"), F.lit(project).cast("variant").alias("value")))
    resource_labels = J.clean(J.unique_keys(F.concat(project_entry, _prefixed_strings(c("_ra"), "gcp.label."))))
    service_entries = F.array(*[
        F.struct(F.lit(k).alias("key"), c(f"x_{k}").cast("variant").alias("value"))
        for k in ("service_name", "service_namespace", "service_instance_id")])
    entry_labels = J.clean(J.unique_keys(F.concat(service_entries, _prefixed_strings(c("_la"), "gcp.label."))))
    return [log_name.alias("r_log_name"), rtype.alias("r_resource_type"),
            resource_labels.alias("r_resource_labels"), entry_labels.alias("r_entry_labels")]


def insert_id() -> tuple[Column, Column]:
    """(insert id, generated flag). Generated ids hash the whole input row and its copy
    number, so they are stable across reruns and partitionings and distinct per copy."""
    uid = F.nullif(J.get_str(c("_la"), "log.record.uid"), F.lit(""))
    given = F.coalesce(c("x_insert_id"), uid)
    generated = F.concat(F.lit("g-"), F.substring(F.sha2(F.concat_ws("#", c("_row_json"), c("copy_no").cast("string")), 256), 1, 32))
    return F.coalesce(given, generated).alias("insert_id"), given.isNull().alias("generated")


def payload_attributes() -> Column:
    """Log attributes other than ``gcp.label.*`` and ``log.record.uid``, as landed."""
    m = J.string_map(c("_la"))
    return F.map_filter(F.coalesce(m, F.create_map().cast("map<string,variant>")),
                        lambda k, _v: ~k.startswith("gcp.label.") & (k != "log.record.uid"))


def entry_json() -> Column:
    """The LogEntry document of a routed row."""
    extra = payload_attributes()
    has_payload = F.size(extra) > 0
    json_payload = F.to_json(J.merge_first_wins(
        J.clean(J.entries(("message", c("x_body")), ("service", c("x_service_name")))), extra))
    resource = F.to_json(F.create_map(
        F.lit("type"), c("r_resource_type").cast("variant"),
        F.lit("labels"), F.to_variant_object(c("r_resource_labels"))))
    head = J.clean(J.entries(
        ("logName", c("r_log_name")),
        ("timestamp", format_rfc3339_ns(c("x_time"))),
        ("severity", c("severity")),
        ("insertId", c("insert_id")),
        ("trace", c("x_trace_id")),
        ("spanId", c("x_span_id")),
        ("traceSampled", F.when(c("x_trace_id").isNotNull(), c("x_sampled"))),
        ("textPayload", F.when(~has_payload, c("x_body"))),
    ))
    parts = F.map_concat(
        head,
        F.create_map(F.lit("resource"), F.parse_json(resource),
                     F.lit("labels"), F.to_variant_object(c("r_entry_labels"))),
        F.when(has_payload, F.create_map(F.lit("jsonPayload"), F.parse_json(json_payload)))
        .otherwise(F.create_map().cast("map<string,variant>")),
    )
    return F.to_json(parts)


ESTIMATE_FIELDS = ["x_log_name", "x_log_id", "x_body", "x_service_name", "x_service_namespace",
                   "x_service_instance_id", "severity", "x_trace_id", "x_span_id", "insert_id",
                   "x_resource_type", "x_resource_attributes", "x_log_attributes"]


def estimated_bytes(project: str) -> Column:
    total = F.lit(len(project.encode("utf-8")))
    for f in ESTIMATE_FIELDS:
        total = total + F.coalesce(F.octet_length(c(f)), F.lit(0))
    return (F.lit(1024) + F.lit(6) * total).cast("long")


def prepare(df: DataFrame, project: str, now: str, default_log_id: str = DEFAULT_LOG_ID,
            id_col: str = "record_id", prior: DataFrame | None = None) -> DataFrame:
    """Every input row (copies numbered by ``copy_no``) with its id column, conformed fields
    (``x_*``), severity, validation error, route, insert id, encoded entry and size estimate.
    Other input columns are dropped once bound, so their names never clash.

    ``prior`` (``_row_hash``, ``copies``) counts copies of each row already exported earlier,
    for example in earlier micro-batches; numbering continues after them."""
    numbered = number_copies(df)
    base = numbered.withColumn("_row_json", F.to_json(F.struct(*[c(f"`{x}`") for x in df.columns])))
    base = base.withColumn("_row_hash", F.sha2(c("_row_json"), 256))
    if prior is not None:
        base = base.join(prior, "_row_hash", "left").withColumn(
            "copy_no", c("copy_no") + F.coalesce(c("copies"), F.lit(0))).drop("copies")
    conf = conform(base, now)
    keep = [id_col, "copy_no", "_row_json", "_row_hash"] + [x for x in conf.columns if x.startswith("x_")]
    conf = with_bags(conf.select(*keep))
    conf = conf.withColumn("severity", export_severity(c("x_severity_text"), c("x_severity_number")))
    conf = conf.withColumn("error", validation_error(project, default_log_id))
    iid, gen = insert_id()
    conf = conf.select("*", *route(project, default_log_id), iid, gen)
    conf = conf.withColumn("entry", F.when(c("error").isNull(), entry_json()))
    return conf.withColumn("estimated_bytes", estimated_bytes(project))


# ---------------------------------------------------------------------------------------
# Greedy packing inside shards.

PACKED_SCHEMA = "shard int, seq long, key string, estimated_bytes long, request_no int"


def _pack(max_entries: int, max_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        request = 0
        count = 0
        size = 0
        for batch in batches:
            shards = batch.column("shard").to_pylist()
            sizes = batch.column("estimated_bytes").to_pylist()
            out = []
            for s, b in zip(shards, sizes):
                if s != shard:
                    shard, request, count, size = s, 0, 0, 0
                if count > 0 and (count + 1 > max_entries or size + b > max_bytes):
                    request += 1
                    count, size = 0, 0
                count += 1
                size += b
                out.append(request)
            yield batch.append_column("request_no", pa.array(out, pa.int32()))
    return run


def pack_requests(rows: DataFrame, shards: int, key: list[str], max_entries: int = MAX_ENTRIES,
                  max_bytes: int = MAX_BYTES, size_col: str = "estimated_bytes") -> DataFrame:
    """Adds ``shard`` and ``request_id``. Rows hash into ``shards`` shards by the key
    columns, so that rows sharing an insert id spread; inside a shard, in key order, a request closes only when the next row would
    break the count or size limit, and an oversized row travels alone. Only the packing
    walk runs in Python (Arrow batches); the rows pass through it unchanged."""
    keyed = rows.withColumn("shard", F.pmod(F.xxhash64(*[c(k) for k in key]), F.lit(shards)).cast("int"))
    ordered = keyed.repartition(shards, "shard").sortWithinPartitions("shard", *key)
    schema = keyed.schema.add("request_no", T.IntegerType())
    packed = ordered.withColumnRenamed(size_col, "estimated_bytes") if size_col != "estimated_bytes" else ordered
    out = packed.mapInArrow(_pack(max_entries, max_bytes), schema)
    return out.withColumn("request_id", F.concat_ws("-", c("shard").cast("string"),
                                                    c("request_no").cast("string"))).drop("request_no")


def request_bodies(packed: DataFrame, key: list[str], payload: str = "entry") -> DataFrame:
    """One write request body per request: entries in packing order, partialSuccess false.
    A request holds a bounded number of entries, so collecting one is safe."""
    ordered = F.array_sort(F.collect_list(F.struct(*[c(k) for k in key], c(payload).alias("_p"))))
    body = F.concat(F.lit('{"entries":['), F.array_join(F.transform(ordered, lambda x: x["_p"]), ","),
                    F.lit('],"partialSuccess":false}'))
    return packed.groupBy("request_id").agg(body.alias("body"), F.count(F.lit(1)).alias("entries"))
