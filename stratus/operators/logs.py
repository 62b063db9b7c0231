"""Log entries to the flat 18-column OTLP log table.

Every mapping is a Column expression over the entry parsed once as a variant, so the whole
normalisation is a single projection inside whole-stage code generation; only de-duplication
shuffles, and it aggregates map-side first so a hot group of copies collapses before the
exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import parse_rfc3339_ns

LOG_SCHEMA = T.StructType([
    T.StructField("time_unix_nano", T.LongType()),
    T.StructField("observed_time_unix_nano", T.LongType()),
    T.StructField("trace_id", T.StringType()),
    T.StructField("span_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("service_namespace", T.StringType()),
    T.StructField("service_instance_id", T.StringType()),
    T.StructField("severity_number", T.IntegerType()),
    T.StructField("severity_text", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("resource_attributes", T.StringType()),
    T.StructField("scope_name", T.StringType()),
    T.StructField("scope_version", T.StringType()),
    T.StructField("scope_attributes", T.StringType()),
    T.StructField("log_attributes", T.StringType()),
    T.StructField("dropped_attributes_count", T.IntegerType()),
    T.StructField("flags", T.IntegerType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Log service severity names and their OTLP severity numbers; anything else maps to 0.
SEVERITY_NUMBERS = {
    "DEBUG": 5,
    "INFO": 9,
    "NOTICE": 10,
    "WARNING": 13,
    "ERROR": 17,
    "CRITICAL": 21,
    "ALERT": 22,
    "EMERGENCY": 24,
}
# All names the log service accepts, in rank order.
SEVERITY_NAMES = ["DEFAULT", "DEBUG", "INFO", "NOTICE", "WARNING", "ERROR", "CRITICAL", "ALERT",
                  "EMERGENCY"]

# Parents a logName can sit under, with the resource attribute each one fills.
PARENT_ATTRIBUTES = {
    "projects": "gcp.project",
    "organizations": "gcp.organization",
    "billingAccounts": "gcp.billing_account",
    "folders": "gcp.folder",
}

# httpRequest fields: (source field, attribute key, reader).
HTTP_STRING_FIELDS = [
    ("requestMethod", "http.request.method", "method"),
    ("requestUrl", "url.full", "url_full"),
    ("userAgent", "user_agent.original", "user_agent"),
    ("remoteIp", "network.peer.address", "peer_address"),
    ("serverIp", "server.address", "server_address"),
    ("referer", "http.request.header.referer", "referer"),
]
HTTP_INTEGER_FIELDS = [
    ("status", "http.response.status_code", "status_code"),
    ("requestSize", "http.request.body.size", "request_body_size"),
    ("responseSize", "http.response.body.size", "response_body_size"),
    ("cacheFillBytes", "gcp.cache.fill_bytes", "cache_fill_bytes"),
]
HTTP_BOOLEAN_FIELDS = [
    ("cacheLookup", "gcp.cache.lookup", "cache_lookup"),
    ("cacheHit", "gcp.cache.hit", "cache_hit"),
    ("cacheValidatedWithOriginServer", "gcp.cache.validated_with_origin_server", "cache_validated"),
]

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def snake_case(key: Column) -> Column:
    """Lower each ASCII capital, putting '_' before it unless it is first or follows '.' or '_'."""
    return F.translate(F.regexp_replace(key, r"(?<=[^._])([A-Z])", "_$1"), ASCII_UPPER, ASCII_LOWER)


def parse_entries(raw: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``doc``, the entry as a variant, NULL when the text is not a JSON object."""
    return raw.withColumn("doc", J.parse_object(F.col(value)))


# ---------------------------------------------------------------------------------------
# Stage one: pull each top-level field out of the parsed entry once, type-checked. Later
# mappings read these columns, so no sub-document is located or type-checked twice, and the
# optimizer keeps the two projections apart because the fields are shared.

def extract_fields(df: DataFrame, doc: str = "doc") -> DataFrame:
    d = F.col(doc)
    return df.select(
        "*",
        (F.col("value") if "value" in df.columns else F.to_json(d)).alias("_source"),
        J.get_str(d, "timestamp").alias("_ts"),
        J.get_str(d, "receiveTimestamp").alias("_rts"),
        J.get_str(d, "severity").alias("_sev"),
        J.get_str(d, "trace").alias("_trace"),
        J.get_str(d, "spanId").alias("_span"),
        J.get_bool(d, "traceSampled").alias("_sampled"),
        J.get_str(d, "logName").alias("_log_name"),
        J.get_str(d, "insertId").alias("_insert_id"),
        J.get_str(d, "textPayload").alias("_text"),
        J.get_str(d, "resource", "type").alias("_res_type"),
        J.get_object(d, "resource", "labels").alias("_res_labels"),
        J.get_object(d, "labels").alias("_labels"),
        J.get_object(d, "jsonPayload").alias("_json"),
        J.get_object(d, "protoPayload").alias("_proto"),
        J.get_object(d, "httpRequest").alias("_http"),
        J.get_object(d, "sourceLocation").alias("_loc"),
        J.get_object(d, "operation").alias("_op"),
    )


EXTRACTED = ["_ts", "_rts", "_sev", "_trace", "_span", "_sampled", "_log_name", "_insert_id",
             "_text", "_res_type", "_res_labels", "_labels", "_json", "_proto", "_http", "_loc", "_op"]

c = F.col


def event_time() -> Column:
    return parse_rfc3339_ns(c("_ts"))


def observed_time() -> Column:
    return F.coalesce(parse_rfc3339_ns(c("_rts")), event_time())


def severity_text() -> Column:
    return c("_sev")


def severity_number_of(text: Column) -> Column:
    """OTLP number of a severity text, compared upper-cased and untrimmed; NULL stays NULL."""
    upper = F.upper(text)
    expr = F.when(text.isNull(), F.lit(None).cast("int"))
    for name, number in SEVERITY_NUMBERS.items():
        expr = expr.when(upper == name, F.lit(number))
    return expr.otherwise(F.lit(0))


def trace_id() -> Column:
    tr = c("_trace")
    pos = F.instr(tr, "/traces/")
    picked = F.when(pos > 0, tr.substr(pos + 8, F.length(tr) + 1)).when(~tr.contains("/"), tr)
    return F.nullif(picked, F.lit(""))


def span_id() -> Column:
    return c("_span")


def trace_flags() -> Column:
    return c("_sampled").cast("int")


def service_name() -> Column:
    rl, jp, lb = c("_res_labels"), c("_json"), c("_labels")
    return J.first_str(
        J.get_str(rl, "service_name"),
        J.get_str(jp, "service"),
        J.get_str(jp, "service_name"),
        J.get_str(jp, "serviceName"),
        J.get_str(jp, "service.name"),
        J.get_str(lb, "service_name"),
        J.get_str(lb, "service"),
        J.get_str(rl, "function_name"),
        J.get_str(rl, "container_name"),
        J.get_str(rl, "job"),
    )


def service_namespace() -> Column:
    rl, lb = c("_res_labels"), c("_labels")
    return J.first_str(
        J.get_str(rl, "namespace_name"),
        J.get_str(rl, "namespace_id"),
        J.get_str(lb, "service_namespace"),
    )


def service_instance_id() -> Column:
    rl, lb = c("_res_labels"), c("_labels")
    return J.first_str(
        J.get_str(rl, "instance_id"),
        J.get_str(rl, "pod_name"),
        J.get_str(rl, "revision_name"),
        J.get_str(rl, "task_id"),
        J.get_str(lb, "service_instance_id"),
    )


def body() -> Column:
    """textPayload, else the JSON payload's message or msg or the whole payload, else the
    whole protoPayload; an empty winner is NULL and does not fall through."""
    jp = c("_json")
    from_json_payload = F.when(
        jp.isNotNull(),
        F.coalesce(J.get_str(jp, "message"), J.get_str(jp, "msg"), F.to_json(jp)),
    )
    from_proto = F.to_json(c("_proto"))
    return F.nullif(F.coalesce(c("_text"), from_json_payload, from_proto), F.lit(""))


def label_entries(labels: Column, place: str) -> Column:
    """String labels of an object as ``gcp.label.<snake key>`` entries; of keys that become equal,
    the one written first wins. ``place`` is the object's JSON path in the entry."""
    found = J.once(J.string_map(labels), lambda m: J.as_written(m, F.get_json_object("_source", place), "[A-Z]"))
    typed = F.filter(found, lambda e: F.schema_of_variant(e["value"]) == "STRING")
    renamed = F.transform(
        typed,
        lambda e: F.struct(
            F.concat(F.lit("gcp.label."), snake_case(e["key"])).alias("key"),
            e["value"].alias("value"),
        ),
    )
    return F.when(labels.isNotNull(), J.clean(J.unique_keys(renamed)))


def log_name_parts(log_name: Column) -> tuple[Column, Column, Column]:
    """(parent kind, parent id, log id) of a well-formed logName, else NULLs."""
    kind = F.substring_index(log_name, "/", 1)
    rest = log_name.substr(F.length(kind) + 2, F.length(log_name))
    end = F.instr(rest, "/logs/")
    log = rest.substr(end + 6, F.length(rest))
    good = kind.isin(*PARENT_ATTRIBUTES) & (end > 1) & (log != "")
    return F.when(good, kind), F.when(good, rest.substr(F.lit(1), end - 1)), F.when(good, log)


def resource_attributes() -> Column:
    kind, pid, log = log_name_parts(c("_log_name"))
    parent_key = F.element_at(
        F.create_map(*[x for k, a in PARENT_ATTRIBUTES.items() for x in (F.lit(k), F.lit(a))]), kind
    )
    head = F.when(
        kind.isNotNull(),
        F.create_map(parent_key, pid.cast("variant"), F.lit("cloud.resource_id"), log.cast("variant")),
    )
    rtype = J.entries(("gcp.resource_type", c("_res_type")))
    labels = label_entries(c("_res_labels"), "$.resource.labels")
    return J.bag(J.clean(head), J.clean(rtype), labels)


def latency_seconds(req_latency: Column) -> Column:
    rest = F.regexp_replace(req_latency, "s$", "")
    return F.when(req_latency.endswith("s") & rest.rlike(J.DECIMAL_NUMBER), F.trim(rest).try_cast("double"))


def http_fields() -> dict[str, Column]:
    """The sixteen typed httpRequest attributes, keyed by their short column names."""
    req = c("_http")
    out: dict[str, Column] = {}
    for src, _attr, name in HTTP_STRING_FIELDS:
        out[name] = F.nullif(J.get_str(req, src), F.lit(""))
    for src, _attr, name in HTTP_INTEGER_FIELDS:
        out[name] = J.flex_long(req, src)
    out["duration_seconds"] = latency_seconds(J.get_str(req, "latency"))
    proto = J.get_str(req, "protocol")
    slash = F.instr(proto, "/")
    split = (slash > 0) & (slash < F.length(proto))
    out["protocol_name"] = F.nullif(
        F.lower(F.when(split, proto.substr(F.lit(1), slash - 1)).otherwise(proto)), F.lit(""))
    out["protocol_version"] = F.nullif(F.when(split, proto.substr(slash + 1, F.length(proto))), F.lit(""))
    for src, _attr, name in HTTP_BOOLEAN_FIELDS:
        out[name] = J.get_bool(req, src)
    return out


HTTP_ATTRIBUTE_ORDER = (
    [(a, n) for _s, a, n in HTTP_STRING_FIELDS]
    + [(a, n) for _s, a, n in HTTP_INTEGER_FIELDS]
    + [("http.request.server.duration", "duration_seconds"),
       ("network.protocol.name", "protocol_name"),
       ("network.protocol.version", "protocol_version")]
    + [(a, n) for _s, a, n in HTTP_BOOLEAN_FIELDS]
)


def log_attributes() -> Column:
    """uid, labels, HTTP, source location, operation, then top-level payload fields; the first
    writer of a key wins."""
    http = http_fields()
    uid = J.entries(("log.record.uid", c("_insert_id")))
    labels = label_entries(c("_labels"), "$.labels")
    http_map = J.entries(*[(attr, http[name]) for attr, name in HTTP_ATTRIBUTE_ORDER])
    loc = c("_loc")
    code = J.entries(
        ("code.file.path", J.get_str(loc, "file")),
        ("code.function.name", J.get_str(loc, "function")),
        ("code.line.number", J.flex_long(loc, "line")),
    )
    op = c("_op")
    operation = J.entries(
        ("gcp.operation.id", J.get_str(op, "id")),
        ("gcp.operation.producer", J.get_str(op, "producer")),
        ("gcp.operation.first", J.get_bool(op, "first")),
        ("gcp.operation.last", J.get_bool(op, "last")),
    )
    payload = J.string_map(c("_json"))
    # most entries lack these objects; their fields are then not looked up one by one
    http_map, code, operation = [F.when(source.isNotNull(), J.clean(fields)) for source, fields in (
        (c("_http"), http_map), (loc, code), (op, operation))]
    return J.bag(J.clean(uid), labels, http_map, code, operation, payload)


def log_columns() -> list[Column]:
    """The 18 log columns over :func:`extract_fields` output, in table order."""
    sev = severity_text()
    null_s = F.lit(None).cast("string")
    return [
        event_time().alias("time_unix_nano"),
        observed_time().alias("observed_time_unix_nano"),
        trace_id().alias("trace_id"),
        span_id().alias("span_id"),
        service_name().alias("service_name"),
        service_namespace().alias("service_namespace"),
        service_instance_id().alias("service_instance_id"),
        severity_number_of(sev).alias("severity_number"),
        sev.alias("severity_text"),
        null_s.alias("event_name"),
        body().alias("body"),
        resource_attributes().alias("resource_attributes"),
        null_s.alias("scope_name"),
        null_s.alias("scope_version"),
        null_s.alias("scope_attributes"),
        log_attributes().alias("log_attributes"),
        F.lit(None).cast("int").alias("dropped_attributes_count"),
        trace_flags().alias("flags"),
    ]


# ---------------------------------------------------------------------------------------
# Row-level jobs.

def spread(raw: DataFrame, key: str) -> DataFrame:
    """Give a scan at least one partition per core.

    Landed inputs at scale span many files and splits, so this changes nothing there; a
    small input stored as one row group would otherwise be parsed by a single task.
    """
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < parallelism:
        return raw.repartition(parallelism, key)
    return raw


def split_objects(raw: DataFrame, key: str = "ingest_id") -> tuple[DataFrame, DataFrame]:
    """(every row parsed as ``doc`` with an ``_object`` flag, quarantine of rows whose value is
    not a JSON object).

    The first frame is not filtered: callers drop non-objects only after their aggregation,
    where the optimizer cannot push the parse below the exchange that spreads the input."""
    parsed = parse_entries(raw).withColumn("_object", F.col("doc").isNotNull())
    # a row number that the filter reads keeps the optimizer from parsing below the exchange
    numbered = parsed.withColumn("_row", F.monotonically_increasing_id())
    bad = numbered.where(~F.col("_object") & (F.col("_row") >= 0)).select(
        F.col(key), F.lit("value is not a JSON object").alias("reason"))
    return parsed, bad


def dedupe_key_columns() -> list[Column]:
    return [
        c("_log_name").alias("log_name"),
        event_time().alias("time_unix_nano"),
        c("_insert_id").alias("insert_id"),
    ]


def dedupe(entries: DataFrame, carry: list[str], key: str = "ingest_id",
           with_copies: bool = False) -> DataFrame:
    """Collapse repeats in one aggregation.

    Equal log name, equal non-NULL event time and equal non-NULL insert id are one entry,
    kept from the smallest landing id; entries missing a time or an insert id group by their
    landing id alone, which also folds whole copies of a landing. ``copies`` (when asked for)
    is the number of distinct landing ids in the group.

    The aggregation is partial (map-side) first, so even a group holding a large share of
    all rows is reduced within each task before the exchange, and the input is scanned once.
    """
    keyed = F.col("time_unix_nano").isNotNull() & F.col("insert_id").isNotNull()
    others = [n for n in carry if n not in ("log_name", "time_unix_nano", "insert_id", key)]
    grouped = entries.withColumn("_loose", F.when(~keyed, F.col(key))).groupBy(
        F.when(keyed, F.col("log_name")).alias("_g_name"),
        F.when(keyed, F.col("time_unix_nano")).alias("_g_time"),
        F.when(keyed, F.col("insert_id")).alias("_g_uid"),
        "_loose",
    )
    aggs = [F.min_by(F.struct(F.col(key), F.col("log_name"), F.col("time_unix_nano"),
                              F.col("insert_id"), *[F.col(n) for n in others]),
                     F.col(key)).alias("kept")]
    if with_copies:
        aggs.append(F.count_distinct(F.col(key)).alias("copies"))
    out = grouped.agg(*aggs).select(
        *[F.col("kept")[n].alias(n) for n in [key, "log_name", "time_unix_nano", "insert_id"] + others],
        *(["copies"] if with_copies else []),
    )
    return out


def normalize(raw: DataFrame, columns: list[str] | None = None,
              within: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Landed rows ``(ingest_id, value)`` to (log rows with ``ingest_id``, ``log_name`` and
    ``insert_id``, quarantine). Whole copies count once and repeats are dropped.

    ``columns`` limits the log columns computed (the event time is always kept, as it is
    part of the repeat key); a report that needs only a severity never builds attribute
    bags for every entry. ``within`` selects rows by log name and event time before repeats
    are dropped: repeats share both, so only selected rows are shuffled."""
    parsed, bad = split_objects(spread(raw.select("ingest_id", "value"), "ingest_id"))
    bad = bad.distinct()
    wanted = set(columns or LOG_COLUMNS) | {"time_unix_nano"}
    if within is not None:
        # a row number that the filter reads keeps the optimizer from parsing once more below the exchange
        parsed = parsed.withColumn("_row", F.monotonically_increasing_id())
    mapped = [col for name, col in zip(LOG_COLUMNS, log_columns()) if name in wanted]
    wide = extract_fields(parsed).select(
        "ingest_id",
        "_object",
        c("_log_name").alias("log_name"),
        c("_insert_id").alias("insert_id"),
        *(["_row"] if within is not None else []),
        *mapped,
    )
    if within is not None:
        wide = within(wide).where(c("_row") >= 0).drop("_row")
    kept = dedupe(wide, carry=wide.columns)
    return kept.where(c("_object")).drop("_object"), bad
