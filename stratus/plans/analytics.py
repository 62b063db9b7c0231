"""Reports over the normalised log, metric and alert tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.times import ns_to_date
from stratus.operators import logs as L
from stratus.operators import metrics as M
from stratus.operators.combine import as_log_rows, stacked, without_repeats
from stratus.plans import pages
from stratus.plans.logs import log_rows
from stratus.plans.metrics import land_points
from stratus.sources.landed import read_landed

c = F.col


def attr_text(bag: str, key: str) -> Column:
    """A literal (possibly dotted) key of a JSON bag as text; numbers in shortest form."""
    return F.get_json_object(c(bag), f"$['{key}']")


def attr_number(bag: str, key: str) -> Column:
    """The key's value when it is a JSON number, else NULL."""
    v = F.try_variant_get(F.try_parse_json(c(bag)), f"$['{key}']", "variant")
    k = F.schema_of_variant(v)
    is_num = k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, "$", "double"))


def attr_string(bag: str, key: str) -> Column:
    v = F.try_variant_get(F.try_parse_json(c(bag)), f"$['{key}']", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def day() -> Column:
    return ns_to_date(c("time_unix_nano")).alias("day")


def count_logs_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["service_name", "resource_attributes", "log_attributes"])
    return rows.groupBy(
        "service_name",
        attr_text("resource_attributes", "gcp.resource_type").alias("resource_type"),
        attr_text("log_attributes", "http.response.status_code").alias("status_code"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (log_rows(spark, data_dir, ["severity_text"]).groupBy("severity_text")
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy(c("row_count").desc()))


def http_errors_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["log_attributes"])
    status = attr_number("log_attributes", "http.response.status_code")
    return (rows.where(status >= 500)
            .groupBy(attr_text("log_attributes", "http.request.method").alias("method"))
            .agg(F.count(F.lit(1)).alias("error_count")))


def log_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["resource_attributes", "body"]).where(c("time_unix_nano").isNotNull())
    return rows.groupBy(day(), attr_string("resource_attributes", "cloud.resource_id").alias("log_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.octet_length(c("body"))), F.lit(0)).cast("long").alias("body_bytes"))


def union_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud log rows and application rows stacked in one shape (no row dropped or merged)."""
    cloud = log_rows(spark, data_dir, ["service_name", "severity_number", "body"]).select(
        F.lit("cloud").alias("source"), "time_unix_nano", "service_name", "severity_number", "body")
    app = read_landed(spark, data_dir, "app_logs").select(
        F.lit("app").alias("source"),
        F.try_multiply(c("timestamp"), F.lit(1_000_000)).alias("time_unix_nano"),
        F.nullif(c("service"), F.lit("")).alias("service_name"),
        "severity_number", c("message").alias("body"))
    return cloud.unionByName(app, allowMissingColumns=True)


def combine_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed entries, entries that stored API scans would have read, and application rows in the log
    schema. A scanned entry that has also landed, or was scanned before, is left out."""
    landed = log_rows(spark, data_dir)
    items = pages.api_scan_replay(spark, data_dir).join(
        read_landed(spark, data_dir, "response_pages").where(c("kind") == "entries").select("scan_id").distinct(), "scan_id")
    entries = L.extract_fields(L.parse_entries(items.withColumnRenamed("item", "value")))
    place = ["scan_id", "page_no", "pos"]
    scanned = entries.select(*place, c("_log_name").alias("log_name"), c("_insert_id").alias("insert_id"), *L.log_columns())
    app = as_log_rows(read_landed(spark, data_dir, "app_logs"), {
        "time_unix_nano": F.try_multiply(c("timestamp"), F.lit(1_000_000)), "severity_text": c("severity"),
        "body": c("message"), "service_name": c("service")})
    return stacked({"landed": landed, "scanned": without_repeats(scanned, place, landed), "app": app})


def slo_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    status = attr_number("log_attributes", "http.response.status_code")
    rows = log_rows(spark, data_dir, ["service_name", "log_attributes"]).withColumn("_s", status).where(
        c("_s").isNotNull() & c("time_unix_nano").isNotNull())
    return rows.groupBy(day(), "service_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(c("_s") < 500, F.lit(1))).alias("good")).withColumn(
        "availability", c("good").cast("double") / c("total"))


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["trace_id", "span_id", "service_name", "severity_number"]).where(
        c("trace_id").isNotNull())
    return rows.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("service_name").alias("services"),
        F.count_distinct("span_id").alias("spans"),
        F.min("time_unix_nano").alias("first_time_unix_nano"),
        F.max("time_unix_nano").alias("last_time_unix_nano"),
        F.max("severity_number").alias("max_severity_number"),
    ).withColumn("has_error", F.coalesce(c("max_severity_number") >= 17, F.lit(False)))


def error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_rows(spark, data_dir, ["severity_number", "service_name", "body"]).where(
        (c("severity_number") >= 17) & c("time_unix_nano").isNotNull() & c("service_name").isNotNull())


def asof_logs_to_metrics(spark: SparkSession, data_dir: str, prefix: str = "custom.googleapis.com/",
                         chunk_ns: int = 86_400 * 10**9) -> DataFrame:
    """For each error log, per metric name of its service, the latest point at or before it.

    An as-of join without a cross product or a whole-series task. Logs are paired with the
    metric names their service has (a small distinct set). Logs and points then form one
    time-ordered stream per (service, metric name, day), where a running ``last`` carries the
    latest point forward. A log with no point earlier on its own day takes the last point of
    the nearest earlier day, found on a small table with one row per (service, metric, day).
    """
    logs = error_logs(spark, data_dir).select(
        c("time_unix_nano").alias("t"), "service_name", c("body").alias("log_body"))
    pts = (land_points(spark, data_dir)
           .where(c("name").startswith(prefix) & c("service_name").isNotNull())
           .select(c("time_unix_nano").alias("t"), "service_name", c("name").alias("metric_name"),
                   M.point_value().alias("value")))
    names = pts.select("service_name", "metric_name").distinct()
    log_side = logs.join(names, "service_name").select(
        "t", "service_name", "metric_name", "log_body", F.lit(1).alias("_kind"),
        F.lit(None).cast("double").alias("value"))
    point_side = pts.select("t", "service_name", "metric_name", F.lit(None).cast("string").alias("log_body"),
                            F.lit(0).alias("_kind"), "value")
    day = F.floor(c("t") / F.lit(chunk_ns)).cast("long")
    both = log_side.unionByName(point_side).withColumn("_day", day)
    keys = ["service_name", "metric_name"]
    w = (Window.partitionBy(*keys, "_day").orderBy(c("t"), c("_kind"), c("value").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    point = F.when(c("_kind") == 0, F.struct(c("t").alias("pt"), c("value").alias("pv")))
    windowed = both.withColumn("_last", F.last(point, ignorenulls=True).over(w))
    carried = windowed.where(c("_kind") == 1)
    days = windowed.groupBy(*keys, "_day").agg(
        F.max_by(point, F.when(c("_kind") == 0, F.struct(c("t"), c("value")))).alias("_tail"))
    wd = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*keys, "_day", F.last("_tail", ignorenulls=True).over(wd).alias("_before"))
    filled = carried.join(earlier, keys + ["_day"], "left").withColumn(
        "_hit", F.coalesce(c("_last"), c("_before")))
    return filled.where(c("_hit").isNotNull()).select(
        c("t").alias("log_time_unix_nano"), "service_name", "log_body", "metric_name",
        c("_hit.pt").alias("point_time_unix_nano"), c("_hit.pv").alias("point_value"))


def top_error_services(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    counts = error_logs(spark, data_dir).groupBy(day(), "service_name").agg(
        F.count(F.lit(1)).alias("errors"))
    w = Window.partitionBy("day").orderBy(c("errors").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int")).where(c("rank") <= top)


def approx_distinct_clients(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per (day, service): a fixed-size sketch per group, merged map-side."""
    addr = attr_string("log_attributes", "network.peer.address")
    rows = log_rows(spark, data_dir, ["service_name", "log_attributes"]).withColumn("_a", addr).where(
        c("_a").isNotNull() & c("time_unix_nano").isNotNull())
    return rows.groupBy(day(), "service_name").agg(
        F.approx_count_distinct("_a", rsd).cast("double").alias("approx_clients"))


def http_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greenwald-Khanna sketches per service (bounded memory, merged map-side)."""
    dur = attr_number("log_attributes", "http.request.server.duration")
    rows = log_rows(spark, data_dir, ["service_name", "log_attributes"]).withColumn("_d", dur).where(c("_d").isNotNull())
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("service_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "service_name", "n", c("_q")[0].alias("p50"), c("_q")[1].alias("p90"), c("_q")[2].alias("p99"))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = log_rows(spark, data_dir, ["observed_time_unix_nano"]).where(
        c("time_unix_nano").isNotNull() & c("observed_time_unix_nano").isNotNull())
    lag = ((c("observed_time_unix_nano") - c("time_unix_nano")) / F.lit(1e9))
    rows = rows.withColumn("_lag", lag)
    q = F.percentile_approx("_lag", [0.5, 0.99], 10000)
    return rows.groupBy(day()).agg(F.count(F.lit(1)).alias("n"), F.max("_lag").alias("max_lag_seconds"),
                                   q.alias("_q")).select(
        "day", "n", "max_lag_seconds", c("_q")[0].alias("p50"), c("_q")[1].alias("p99"))


def frequent_messages(spark: SparkSession, data_dir: str, support: float = 0.0045, tracked: int = 8192) -> DataFrame:
    """Bodies above about ``support`` of all non-NULL bodies, with their approximate counts."""
    return frequent(log_rows(spark, data_dir, ["body"]), "body", support, tracked)


def frequent(rows: DataFrame, column: str, support: float, tracked: int = 8192) -> DataFrame:
    """(column, approx_count) of the values that make up more than ``support`` of all non-null ones.

    Every task keeps a sketch of ``tracked`` hashes, and only sketches are merged. Counts are off by at
    most 3.5 / ``tracked`` of all values. A second look at the rows finds the text behind the hashes."""
    hashed = rows.where(c(column).isNotNull()).select(column, F.xxhash64(column).alias("hash"))
    most = int(1 / support) + 1
    top = hashed.agg(F.count("hash").alias("n"), F.expr(f"approx_top_k(hash, {most}, {tracked})").alias("top")).first()
    counts = {x["item"]: float(x["count"]) for x in top["top"] or [] if x["count"] > support * top["n"]}
    found = hashed.where(c("hash").isin(list(counts))).groupBy("hash").agg(F.any_value(column).alias(column))
    known = rows.sparkSession.createDataFrame(list(counts.items()), "hash long, approx_count double")
    return found.join(F.broadcast(known), "hash").select(column, "approx_count")


def log_template_clustering(spark: SparkSession, data_dir: str, max_distinct: int = 5, mask: str = "<*>") -> DataFrame:
    """Message templates learned from the bodies.

    Bodies split on whitespace; tokens holding a digit are variables from the start. Then,
    per family of bodies with the same token count and first token, each position whose
    tokens take more than ``max_distinct`` distinct values is learned to vary and is masked. Entries are counted per
    resulting template. Distinct counts per position are HyperLogLog sketches, so the work
    is a few partial aggregations over (family, position).
    """
    rows = log_rows(spark, data_dir, ["body"]).where(c("body").isNotNull()).select("body")
    toks = rows.select("body", F.split(F.trim(c("body")), r"\s+").alias("tokens"))
    toks = toks.select("body", F.transform("tokens", lambda t: F.when(t.rlike("[0-9]"), F.lit(mask))
                                                   .otherwise(t)).alias("tokens"))
    toks = toks.withColumn("_len", F.size("tokens")).withColumn("_first", c("tokens")[0]).checkpoint()
    pos = (toks.select("_len", "_first", F.posexplode("tokens").alias("_pos", "_tok"))
           .groupBy("_len", "_first", "_pos").agg(F.approx_count_distinct("_tok").alias("_d")))
    varying = (pos.where(c("_d") > max_distinct)
               .groupBy("_len", "_first").agg(F.collect_set("_pos").alias("_vary")))
    masked = toks.join(varying, ["_len", "_first"], "left").select(
        "body", F.array_join(F.transform("tokens", lambda t, i: F.when(
            F.coalesce(F.array_contains(c("_vary"), i), F.lit(False)), F.lit(mask)).otherwise(t)), " ")
        .alias("template"))
    return masked.groupBy("template").agg(F.count(F.lit(1)).alias("entries"),
                                          F.min("body").alias("example"))
