"""Log jobs over the landed ``log_entries`` table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import ns_to_date
from stratus.operators import filters
from stratus.operators import logs as L
from stratus.operators import text_filters
from stratus.plans import NOW, PROJECT
from stratus.session import table_path
from stratus.sources.landed import read_landed


def landed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "log_entries").select("ingest_id", "value")


def parsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings with their top-level fields extracted and an ``_object`` flag (False when the
    value is not a JSON object); see :func:`per_landing` for one row per landing."""
    raw = L.spread(landed_entries(spark, data_dir), "ingest_id")
    parsed, _ = L.split_objects(raw)
    return L.extract_fields(parsed)


def per_landing(parsed: DataFrame, *cols, keep=None) -> DataFrame:
    """One row per landing id whose value is a JSON object (and, with ``keep``, passes that
    condition). Copies of a landing are identical, so any copy serves; the conditions sit
    inside the aggregated value so they are applied after the exchange."""
    cond = F.col("_object") if keep is None else F.col("_object") & F.coalesce(keep, F.lit(False))
    packed = parsed.select("ingest_id", F.struct(cond.alias("_keep"), *cols).alias("v"))
    one = packed.groupBy("ingest_id").agg(F.min_by("v", F.lit(0)).alias("v"))
    return one.where(F.col("v._keep")).select("ingest_id", "v.*").drop("_keep")


def log_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
             within: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The land_logs rows (before writing) with ``ingest_id``, ``log_name``, ``insert_id``;
    ``columns`` limits the log columns computed, ``within`` the log names and event times."""
    rows, _ = L.normalize(landed_entries(spark, data_dir), columns, within)
    return rows


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing as a log row, repeats included, with ``is_entry`` false for values that are not
    JSON objects. ``row_number`` keeps filters that read it, too, from mapping a row twice."""
    entries = parsed_entries(spark, data_dir)
    return entries.select(F.monotonically_increasing_id().alias("row_number"), "ingest_id", F.col("_object").alias("is_entry"), F.col("_log_name").alias("log_name"),
                          F.col("_insert_id").alias("insert_id"), *L.log_columns())


def uid_col() -> "F.Column":
    return F.get_json_object(F.col("log_attributes"), "$['log.record.uid']")


def write_log_table(rows: DataFrame, path: str, quarantine: DataFrame | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Write the log table partitioned by event date, replacing any earlier run. Rows are dealt by
    date first, large dates over several tasks, so that each task writes few files."""
    out = rows.withColumn("event_date", ns_to_date(F.col("time_unix_nano")))
    (out.select(*L.LOG_COLUMNS, "event_date").hint("rebalance", "event_date")
        .write.mode("overwrite").partitionBy("event_date").parquet(path))
    if quarantine is not None and quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    return rows.sparkSession.read.schema(
        T.StructType([*L.LOG_SCHEMA.fields, T.StructField("event_date", T.DateType())])).parquet(path).select(*L.LOG_COLUMNS)


def land_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every landed entry into the 18-column log table, drop repeats, quarantine
    non-object values and write the table partitioned by event date."""
    rows, bad = L.normalize(landed_entries(spark, data_dir))
    return write_log_table(rows, table_path(spark, "logs"), bad, table_path(spark, "logs_quarantine"))


def read_logs(spark: SparkSession, data_dir: str, project: str = PROJECT, start_time: str = "-7d",
              end_time: str = "now", now: str = NOW, order_by: str = "timestamp desc",
              max_rows: int = 1000, resource_names: list[str] | None = None, filter: str = "") -> DataFrame:
    """The reader's listing: newest (or oldest) ``max_rows`` entries of one project (or of the
    given parents) inside a time window that pass a filter such as ``severity >= WARNING``, in the
    18-column log schema."""
    condition = text_filters.where(filter, text_filters.LOG_CLAUSE)
    filters.check_cap(order_by, max_rows)
    filters.window_bounds(start_time, end_time, now)
    names = resource_names or [f"projects/{project}"]
    rows = log_rows(spark, data_dir, within=lambda entries: filters.time_window(
        filters.resource_scope(entries, names), start_time, end_time, now))
    return filters.top_rows(rows.where(condition), order_by, max_rows).select(*L.LOG_COLUMNS)


def _per_entry(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    """One row per landing id whose value is a JSON object, with the mapped columns."""
    return per_landing(parsed_entries(spark, data_dir), *cols)


def log_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.event_time().alias("time_unix_nano"),
                      L.observed_time().alias("observed_time_unix_nano"))


def log_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    sev = L.severity_text()
    return _per_entry(spark, data_dir, sev.alias("severity_text"),
                      L.severity_number_of(sev).alias("severity_number"))


def log_trace_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.trace_id().alias("trace_id"),
                      L.span_id().alias("span_id"), L.trace_flags().alias("flags"))


def log_service_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.service_name().alias("service_name"),
                      L.service_namespace().alias("service_namespace"),
                      L.service_instance_id().alias("service_instance_id"))


def log_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.body().alias("body"))


def log_resource_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.resource_attributes().alias("resource_attributes"))


def log_http_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = L.http_fields()
    order = ["method", "url_full", "user_agent", "peer_address", "server_address", "referer",
             "status_code", "request_body_size", "response_body_size", "cache_fill_bytes",
             "duration_seconds", "protocol_name", "protocol_version", "cache_lookup", "cache_hit",
             "cache_validated"]
    return per_landing(parsed_entries(spark, data_dir), *[fields[n].alias(n) for n in order],
                       keep=F.col("_http").isNotNull())


def log_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_entry(spark, data_dir, L.log_attributes().alias("log_attributes"))


def dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of repeats (kept from the smallest landing id) with its copy count;
    entries without an insert id or a parsable time pass through with one copy."""
    keys = parsed_entries(spark, data_dir).select("ingest_id", "_object", *L.dedupe_key_columns())
    kept = L.dedupe(keys, carry=keys.columns, with_copies=True)
    return kept.where(F.col("_object")).select("ingest_id", "log_name", "time_unix_nano", "insert_id", "copies")


def newest_logs(spark: SparkSession, data_dir: str, max_rows: int = 500,
                order_by: str = "timestamp desc") -> DataFrame:
    """The ``max_rows`` newest log rows in a total order (time, uid, body, landing id)."""
    rows = log_rows(spark, data_dir, ["severity_text", "service_name", "body", "log_attributes"]).where(
        F.col("time_unix_nano").isNotNull())
    tiebreak = [uid_col().asc_nulls_last(), F.col("body").asc_nulls_last(), F.col("ingest_id").asc()]
    top = filters.top_rows(rows, order_by, max_rows, tiebreak)
    ascending = filters.check_cap(order_by, max_rows)
    t = F.col("time_unix_nano")
    w = Window.orderBy(t.asc() if ascending else t.desc(), *tiebreak)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "time_unix_nano",
                      "severity_text", "service_name", "body")


def time_window(spark: SparkSession, data_dir: str, start_time: str = "-36h",
                end_time: str = "now", now: str = NOW) -> DataFrame:
    filters.window_bounds(start_time, end_time, now)
    rows = log_rows(spark, data_dir, ["severity_text", "service_name", "body"],
                    lambda entries: filters.time_window(entries, start_time, end_time, now))
    return rows.select("time_unix_nano", "severity_text", "service_name", "body")


def resource_scope(spark: SparkSession, data_dir: str,
                   resource_names: list[str] | None = None, project: str = PROJECT) -> DataFrame:
    names = resource_names if resource_names is not None else [
        "folders/772014553610", "organizations/5531908842"]
    if not names:
        names = [f"projects/{project}"]
    rows = log_rows(spark, data_dir, ["body"], lambda entries: filters.resource_scope(entries, names))
    return rows.select("parent", "log_id", "time_unix_nano", "body")


def filter_by_severity(spark: SparkSession, data_dir: str, min_severity: str = "WARNING",
                       severities: list[str] | None = None) -> DataFrame:
    severities = ["NOTICE"] if severities is None else severities
    cond = filters.severity_filter(min_severity, severities)
    cols = ["severity_text", "severity_number", "service_name", "body"]
    return log_rows(spark, data_dir, cols).where(cond).select("time_unix_nano", *cols)


def warning_logs_newest(spark: SparkSession, data_dir: str, project: str = PROJECT,
                        start_time: str = "-7d", now: str = NOW, max_rows: int = 20) -> DataFrame:
    """The opening query: the newest entries of one project at WARNING or above."""
    filters.window_bounds(start_time, "now", now)
    cols = ["severity_text", "severity_number", "service_name", "body", "log_attributes"]
    rows = log_rows(spark, data_dir, cols, lambda entries: filters.time_window(
        filters.resource_scope(entries, [f"projects/{project}"]), start_time, "now", now))
    rows = rows.where(filters.severity_filter("WARNING"))
    tiebreak = [uid_col().asc_nulls_last(), F.col("body").asc_nulls_last()]
    return filters.top_rows(rows, "timestamp desc", max_rows, tiebreak).select(
        "time_unix_nano", "severity_text", "service_name", "body")


# ---------------------------------------------------------------------------------------
# Incremental merge of landed days into a stored log table.

MERGE_META = ["_log_name", "_insert_id", "_ingest_id"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _with_meta(rows: DataFrame) -> DataFrame:
    return rows.select(*L.LOG_COLUMNS, F.col("log_name").alias("_log_name"),
                       F.col("insert_id").alias("_insert_id"), F.col("ingest_id").alias("_ingest_id"),
                       ns_to_date(F.col("time_unix_nano")).alias("event_date"))


def _append_by_date(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows dealt by date first, so that a task does not write a file for every date."""
    rows.hint("rebalance", "event_date").write.mode(mode).partitionBy("event_date").parquet(path)


def merge_day(spark: SparkSession, raw_day: DataFrame, path: str) -> None:
    """Merge one or more landing days into the stored table: an entry whose (log name, time, insert
    id) is already stored is skipped, and so is an entry without an insert id or time whose
    landing number is stored, so merging a day twice changes nothing.
    The anti-join also matches on event date, so only the touched date partitions of the
    stored table are scanned."""
    rows = _with_meta(L.normalize(raw_day.select("ingest_id", "value"))[0]).checkpoint()
    keyed = F.col("time_unix_nano").isNotNull() & F.col("_insert_id").isNotNull()
    stored = spark.read.parquet(path)
    new, old = rows.where(keyed).alias("new"), stored.where(keyed).alias("old")
    same = F.lit(True)
    for key in ("event_date", "_log_name", "time_unix_nano", "_insert_id"):
        match = F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) if key == "_log_name" \
            else F.col(f"new.{key}") == F.col(f"old.{key}")
        same = same & match
    keyless = rows.where(~keyed).join(stored.where(~keyed).select("_ingest_id"), "_ingest_id", "left_anti")
    _append_by_date(new.join(old, same, "left_anti").unionByName(keyless), path)


def upsert_logs_table(spark: SparkSession, data_dir: str, cutover: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Build the log table from the landings before ``cutover``, then merge the later
    landing days in one pass. A ledger records the merged days with their number of landed rows,
    so a day is merged again only when more rows have landed for it."""
    import hashlib
    from stratus.functions.times import instant_ns
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    path = table_path(spark, f"merged_logs-{tag}/table")
    ledger_path = table_path(spark, f"merged_logs-{tag}/ledger")
    raw = read_landed(spark, data_dir, "log_entries")
    cut = F.timestamp_micros(F.lit(instant_ns(cutover) // 1000))
    if not _exists(spark, ledger_path):
        first = _with_meta(L.normalize(raw.where(F.col("ingested_at") < cut).select("ingest_id", "value"))[0])
        _append_by_date(first, path, "overwrite")
        spark.createDataFrame([("initial", 0)], "day string, landed long").write.mode("overwrite").parquet(ledger_path)
    done = {r["day"]: r["landed"] for r in spark.read.parquet(ledger_path).groupBy("day")
            .agg(F.max("landed").alias("landed")).collect()}
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("ingested_at")) / F.lit(86_400_000_000)).cast("int"))
    later = raw.where(F.col("ingested_at") >= cut).withColumn("_day", utc_day.cast("string"))
    days = sorted((r["_day"], r["count"]) for r in later.groupBy("_day").count().collect())
    due = [(d, landed) for d, landed in days if done.get(d) != landed]
    if due:
        merge_day(spark, later.where(F.col("_day").isin([d for d, _ in due])), path)
        spark.createDataFrame(due, "day string, landed long").write.mode("append").parquet(ledger_path)
    return spark.read.parquet(path).select(*L.LOG_COLUMNS)


# Reference SQL (DuckDB, landed tables as views under their names) stating what two of the
# jobs above return, used to test them against an independent JSON reader.
LOG_SEVERITY_SQL = """
WITH e AS (
  SELECT DISTINCT ingest_id, value FROM log_entries
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), s AS (
  SELECT ingest_id,
         CASE WHEN json_type(value, '$.severity') = 'VARCHAR'
              THEN json_extract_string(value, '$.severity') END AS severity_text
  FROM e
)
SELECT ingest_id, severity_text,
       CASE WHEN severity_text IS NULL THEN NULL
            ELSE CASE upper(severity_text)
                   WHEN 'DEBUG' THEN 5 WHEN 'INFO' THEN 9 WHEN 'NOTICE' THEN 10
                   WHEN 'WARNING' THEN 13 WHEN 'ERROR' THEN 17 WHEN 'CRITICAL' THEN 21
                   WHEN 'ALERT' THEN 22 WHEN 'EMERGENCY' THEN 24 ELSE 0 END
       END AS severity_number
FROM s
"""

LOG_TRACE_CONTEXT_SQL = """
WITH e AS (
  SELECT DISTINCT ingest_id, value FROM log_entries
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), s AS (
  SELECT ingest_id,
         CASE WHEN json_type(value, '$.trace') = 'VARCHAR' THEN json_extract_string(value, '$.trace') END AS tr,
         CASE WHEN json_type(value, '$.spanId') = 'VARCHAR' THEN json_extract_string(value, '$.spanId') END AS span_id,
         CASE WHEN json_type(value, '$.traceSampled') = 'BOOLEAN'
              THEN CASE WHEN CAST(json_extract(value, '$.traceSampled') AS VARCHAR) = 'true' THEN 1 ELSE 0 END
         END AS flags
  FROM e
)
SELECT ingest_id,
       NULLIF(CASE WHEN strpos(tr, '/traces/') > 0 THEN substr(tr, strpos(tr, '/traces/') + 8)
                   WHEN strpos(tr, '/') = 0 THEN tr END, '') AS trace_id,
       span_id, flags
FROM s
"""


# Reference SQL (DuckDB) for log_service_identity: the first JSON string of each fallback list.
LOG_SERVICE_IDENTITY_SQL = """
WITH e AS (
  SELECT DISTINCT ingest_id, value FROM log_entries
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT ingest_id,
       coalesce(
                CASE WHEN json_type(value, '$.resource.labels.service_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.service_name') END,
                CASE WHEN json_type(value, '$.jsonPayload.service') = 'VARCHAR' THEN json_extract_string(value, '$.jsonPayload.service') END,
                CASE WHEN json_type(value, '$.jsonPayload.service_name') = 'VARCHAR' THEN json_extract_string(value, '$.jsonPayload.service_name') END,
                CASE WHEN json_type(value, '$.jsonPayload.serviceName') = 'VARCHAR' THEN json_extract_string(value, '$.jsonPayload.serviceName') END,
                CASE WHEN json_type(value, '$.jsonPayload."service.name"') = 'VARCHAR' THEN json_extract_string(value, '$.jsonPayload."service.name"') END,
                CASE WHEN json_type(value, '$.labels.service_name') = 'VARCHAR' THEN json_extract_string(value, '$.labels.service_name') END,
                CASE WHEN json_type(value, '$.labels.service') = 'VARCHAR' THEN json_extract_string(value, '$.labels.service') END,
                CASE WHEN json_type(value, '$.resource.labels.function_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.function_name') END,
                CASE WHEN json_type(value, '$.resource.labels.container_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.container_name') END,
                CASE WHEN json_type(value, '$.resource.labels.job') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.job') END) AS service_name,
       coalesce(
                CASE WHEN json_type(value, '$.resource.labels.namespace_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.namespace_name') END,
                CASE WHEN json_type(value, '$.resource.labels.namespace_id') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.namespace_id') END,
                CASE WHEN json_type(value, '$.labels.service_namespace') = 'VARCHAR' THEN json_extract_string(value, '$.labels.service_namespace') END) AS service_namespace,
       coalesce(
                CASE WHEN json_type(value, '$.resource.labels.instance_id') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.instance_id') END,
                CASE WHEN json_type(value, '$.resource.labels.pod_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.pod_name') END,
                CASE WHEN json_type(value, '$.resource.labels.revision_name') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.revision_name') END,
                CASE WHEN json_type(value, '$.resource.labels.task_id') = 'VARCHAR' THEN json_extract_string(value, '$.resource.labels.task_id') END,
                CASE WHEN json_type(value, '$.labels.service_instance_id') = 'VARCHAR' THEN json_extract_string(value, '$.labels.service_instance_id') END) AS service_instance_id
FROM e
"""
