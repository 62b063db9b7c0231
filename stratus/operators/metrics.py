"""Time-series documents to the flat 17-column metric table, and metric alignment.

A document is checked whole before its points are exploded (a higher-order ``forall`` over
the points array), so quarantine needs no shuffle. Points repeated across overlapping
documents are folded by one partial aggregation keyed by series and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import parse_rfc3339_ns
from stratus.operators.windows import previous_in_series

METRIC_SCHEMA = T.StructType([
    T.StructField("time_unix_nano", T.LongType()),
    T.StructField("start_time_unix_nano", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("service_namespace", T.StringType()),
    T.StructField("service_instance_id", T.StringType()),
    T.StructField("resource_attributes", T.StringType()),
    T.StructField("scope_name", T.StringType()),
    T.StructField("scope_version", T.StringType()),
    T.StructField("scope_attributes", T.StringType()),
    T.StructField("metric_attributes", T.StringType()),
    T.StructField("flags", T.IntegerType()),
    T.StructField("exemplars_json", T.StringType()),
])
METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]
SERIES = ["name", "resource_type", "metric_labels", "resource_labels"]

c = F.col

INT64_TEXT = r"^\s*[+-]?[0-9]+$"


def _point_checks(p: Column) -> tuple[Column, Column, Column]:
    """(end time, start time, error) of one point variant."""
    end = parse_rfc3339_ns(J.get_str(p, "interval", "endTime"))
    start_text = J.get_str(p, "interval", "startTime")
    start = parse_rfc3339_ns(start_text)
    iv_kind = J.kind(p, "value", "int64Value")
    iv_text = F.try_variant_get(p, "$.value.int64Value", "string")
    dbl = J.flex_double(J.sub(p, "value"), "doubleValue")
    err = (
        F.when(end.isNull(), F.lit("point endTime is absent or unparseable"))
        .when(start_text.isNotNull() & start.isNull(), F.lit("point startTime is unparseable"))
        .when((iv_kind == "STRING") & ~iv_text.rlike(INT64_TEXT), F.lit("malformed int64Value"))
        .when((iv_kind.isNull() | (iv_kind != "STRING")) & dbl.isNull(),
              F.lit("unsupported or missing value type"))
    )
    return end, start, err


def parse_documents(raw: DataFrame) -> DataFrame:
    """Adds ``doc``, ``points`` (array of variants) and ``error`` (NULL for a good document)."""
    doc = J.parse_object(F.col("value"))
    df = raw.withColumn("doc", doc)
    mtype = J.get_str(F.col("doc"), "metric", "type")
    points = F.when(J.is_array(F.col("doc"), "points"),
                    F.try_variant_get(F.col("doc"), "$.points", "array<variant>"))
    df = df.withColumn("_type", mtype).withColumn("points", points)
    first_bad = F.filter(
        F.transform(F.col("points"), lambda p: _point_checks(p)[2]), lambda e: e.isNotNull())
    err = (
        F.when(F.col("doc").isNull(), F.lit("value is not a JSON object"))
        .when(F.coalesce(F.col("_type"), F.lit("")) == "", F.lit("metric.type is absent or empty"))
        .when(F.col("points").isNull(), F.lit("points array is absent"))
        .otherwise(F.try_element_at(first_bad, F.lit(1)))
    )
    return df.withColumn("error", err).drop("_type")


def explode_points(docs: DataFrame) -> DataFrame:
    """One row per point of each good document with its interval and typed value, plus the
    series fields carried from the document."""
    d = F.col("doc")
    good = docs.where(F.col("error").isNull())
    exploded = good.select(
        "*", F.posexplode("points").alias("point_index", "p"))
    p = F.col("p")
    end, start, _ = _point_checks(p)
    iv_is_str = F.coalesce(J.kind(p, "value", "int64Value") == "STRING", F.lit(False))
    int_value = F.when(iv_is_str, F.trim(F.try_variant_get(p, "$.value.int64Value", "string")).try_cast("long"))
    dbl = F.when(~iv_is_str, J.flex_double(J.sub(p, "value"), "doubleValue"))
    return exploded.select(
        *[c for c in docs.columns if c not in ("doc", "points", "error", "value")],
        F.col("point_index").cast("int").alias("point_index"),
        J.get_str(d, "metric", "type").alias("name"),
        F.nullif(J.get_str(d, "unit"), F.lit("")).alias("unit"),
        end.alias("time_unix_nano"),
        start.alias("start_time_unix_nano"),
        int_value.alias("int_value"),
        dbl.alias("double_value"),
        J.get_str(d, "resource", "type").alias("resource_type"),
        F.to_json(J.sub(d, "metric", "labels")).alias("metric_labels"),
        F.to_json(J.sub(d, "resource", "labels")).alias("resource_labels"),
        F.coalesce(J.get_str(d, "metricKind"), F.lit("")).alias("metric_kind"),
        F.coalesce(J.get_str(d, "valueType"), F.lit("")).alias("value_type"),
        _service(d, "service.name").alias("service_name"),
        _service(d, "service.namespace").alias("service_namespace"),
        _service(d, "service.instance.id").alias("service_instance_id"),
    )


def _service(d: Column, key: str) -> Column:
    return F.coalesce(
        F.nullif(J.get_str(d, "resource", "labels", key), F.lit("")),
        F.nullif(J.get_str(d, "metric", "labels", key), F.lit("")),
    )


def attribute_columns(project: str, alignment_period: str | None = None,
                      per_series_aligner: str | None = None,
                      cross_series_reducer: str | None = None) -> list[Column]:
    """resource_attributes and metric_attributes envelopes over exploded points."""
    rtype = F.col("resource_type")
    resource = F.to_json(J.clean(F.create_map(
        F.lit("cloud.provider"), F.lit("gcp").cast("variant"),
        F.lit("gcp.project"), F.lit(project).cast("variant"),
        F.lit("gcp.resource_type"), F.nullif(rtype, F.lit("")).cast("variant"),
        F.lit("resource.labels"), F.try_parse_json(F.col("resource_labels")),
    )))
    pairs = [
        F.lit("metric.labels"), F.coalesce(F.try_parse_json(F.col("metric_labels")), F.parse_json(F.lit("{}"))),
        F.lit("metricKind"), F.col("metric_kind").cast("variant"),
        F.lit("valueType"), F.col("value_type").cast("variant"),
    ]
    for key, val in (("alignmentPeriod", alignment_period), ("perSeriesAligner", per_series_aligner),
                     ("crossSeriesReducer", cross_series_reducer)):
        if val:
            pairs += [F.lit(key), F.lit(val).cast("variant")]
    metric = F.to_json(F.create_map(*pairs))
    return [resource.alias("resource_attributes"), metric.alias("metric_attributes")]


def latest_per_point(points: DataFrame) -> DataFrame:
    """A point repeated across documents (same series and end time) once, from the document
    with the latest ``ingested_at``, then the largest ``ingest_id``. Partial aggregation
    folds repeats within each task before the exchange."""
    rest = [c for c in points.columns if c not in SERIES + ["time_unix_nano"]]
    order = F.struct(F.col("ingested_at"), F.col("ingest_id"))
    agg = points.groupBy(*SERIES, "time_unix_nano").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("w"))
    return agg.select(*SERIES, "time_unix_nano", *[F.col("w")[c].alias(c) for c in rest])


def to_metric_table(points: DataFrame, project: str, keep: list[str] | None = None, **alignment) -> DataFrame:
    null_s = F.lit(None).cast("string")
    return points.select(
        "time_unix_nano", "start_time_unix_nano", "name", null_s.alias("description"), "unit",
        "int_value", "double_value", "service_name", "service_namespace", "service_instance_id",
        *attribute_columns(project, **alignment)[:1],
        null_s.alias("scope_name"), null_s.alias("scope_version"), null_s.alias("scope_attributes"),
        *attribute_columns(project, **alignment)[1:],
        F.lit(None).cast("int").alias("flags"), null_s.alias("exemplars_json"), *(keep or []),
    )


def point_value() -> Column:
    return F.coalesce(F.col("double_value"), F.col("int_value").cast("double"))


def bucket_end(t: Column, period_s: int) -> Column:
    """Right-closed, epoch-aligned bucket stamped with its end: ``t + pmod(-t, period)``."""
    period = period_s * 1_000_000_000
    return t + F.pmod(-t, F.lit(period))


def align_series(points: DataFrame, period_s: int = 300) -> DataFrame:
    """One row per series and non-empty bucket: count, mean, min, max, sum, sample stddev and
    the last value. Hash aggregation with map-side partial aggregates."""
    v = point_value()
    return (points.withColumn("bucket_end_unix_nano", bucket_end(F.col("time_unix_nano"), period_s))
            .withColumn("_v", v)
            .groupBy(*SERIES, "bucket_end_unix_nano")
            .agg(F.count("_v").alias("point_count"),
                 F.avg("_v").alias("mean_value"),
                 F.min("_v").alias("min_value"),
                 F.max("_v").alias("max_value"),
                 F.sum("_v").alias("sum_value"),
                 F.stddev_samp("_v").alias("stddev_value"),
                 F.max_by("_v", "time_unix_nano").alias("last_value")))


def _percentile(share: float):
    return lambda value: F.percentile(value, F.lit(share))


STATISTICS = {"MEAN": F.avg, "MIN": F.min, "MAX": F.max, "SUM": F.sum, "COUNT": F.count, "STDDEV": F.stddev_samp,
              **{f"PERCENTILE_{n:02}": _percentile(n / 100) for n in (5, 50, 95, 99)}}


def group_field(field: str) -> Column:
    """The value of ``resource.type``, ``metric.labels.<key>`` or ``resource.labels.<key>`` of a series;
    NULL where it is absent, empty or not a string."""
    if field == "resource.type":
        return F.nullif("resource_type", F.lit(""))
    place, key = field.split(".labels.", 1)
    return F.nullif(J.get_str(F.try_parse_json(f"{place}_labels"), key), F.lit(""))


def aggregate(points: DataFrame, period_s: int, aligner: str, reducer: str | None = None,
              group_by: list[str] | None = None) -> DataFrame:
    """Points aligned per series and bucket and, with a reducer, combined across the series that agree
    in the metric name and the ``group_by`` fields, as points that end with their bucket.

    Aligners are ALIGN_ and reducers REDUCE_ with MEAN, MIN, MAX, SUM, COUNT, STDDEV, PERCENTILE_05,
    _50, _95 or _99; ALIGN_DELTA and ALIGN_RATE give the increase of counters, in all and a second."""
    kind = aligner.removeprefix("ALIGN_")
    if kind in ("DELTA", "RATE"):
        value = c("delta_value") / F.lit(1.0 if kind == "DELTA" else float(period_s))
        aligned = align_counters(points, period_s).select(*SERIES, "bucket_end_unix_nano", value.alias("v"))
    else:
        aligned = (points.withColumn("bucket_end_unix_nano", bucket_end(c("time_unix_nano"), period_s))
                   .groupBy(*SERIES, "bucket_end_unix_nano").agg(STATISTICS[kind](point_value()).alias("v")))
    if reducer:
        fields = {f"g{i}": field for i, field in enumerate(group_by or [])}
        aligned = (aligned.select("name", "bucket_end_unix_nano", "v", *[group_field(f).alias(g) for g, f in fields.items()])
                   .groupBy("name", "bucket_end_unix_nano", *fields)
                   .agg(STATISTICS[reducer.removeprefix("REDUCE_")]("v").alias("v")))

        def labels(place: str) -> Column:
            pairs = [x for g, f in fields.items() if f.startswith(f"{place}.labels.")
                     for x in (F.lit(f.split(".labels.", 1)[1]), c(g))]
            known = F.map_filter(F.create_map(*pairs), lambda _, v: v.isNotNull()) if pairs else F.create_map()
            return F.to_json(known.cast("map<string,string>"))

        of_type = [g for g, f in fields.items() if f == "resource.type"]
        aligned = aligned.select(
            "name", "bucket_end_unix_nano", "v", (c(of_type[0]) if of_type else F.lit(None).cast("string")).alias("resource_type"),
            labels("metric").alias("metric_labels"), labels("resource").alias("resource_labels"))
    absent = [F.lit(None).cast("string").alias(n)
              for n in ("unit", "service_name", "service_namespace", "service_instance_id")]
    return aligned.select(
        *SERIES, c("bucket_end_unix_nano").alias("time_unix_nano"),
        (c("bucket_end_unix_nano") - period_s * 1_000_000_000).alias("start_time_unix_nano"),
        F.lit(None).cast("long").alias("int_value"), c("v").cast("double").alias("double_value"), *absent,
        F.lit("GAUGE").alias("metric_kind"), F.lit("DOUBLE").alias("value_type"))


def align_percentile(points: DataFrame, period_s: int = 3600, q: float = 0.95,
                     kind: str | None = "GAUGE") -> DataFrame:
    """Exact percentile with linear interpolation per series and bucket."""
    if kind:
        points = points.where(F.col("metric_kind") == kind)
    return (points.withColumn("bucket_end_unix_nano", bucket_end(F.col("time_unix_nano"), period_s))
            .groupBy(*SERIES, "bucket_end_unix_nano")
            .agg(F.percentile(point_value(), F.lit(q)).alias("p95")))


def counter_increases(points: DataFrame) -> DataFrame:
    """Per point of CUMULATIVE and DELTA series: its increase. A cumulative point increases
    by its difference to the previous point, or by its own value after a reset (new start
    time or lower value); a series' first point has none. Delta points increase by their
    value. Adds ``prev_value``, ``prev_start`` and ``reason`` for cumulative points."""
    cum = points.where(F.col("metric_kind") == "CUMULATIVE").withColumn("value", point_value())
    cum = previous_in_series(cum, SERIES, ["time_unix_nano"],
                             ["value", "start_time_unix_nano", "time_unix_nano"])
    reset_start = ~F.col("start_time_unix_nano").eqNullSafe(F.col("prev_start_time_unix_nano"))
    has_prev = F.col("_has_prev")
    cum = cum.withColumn("_has_prev", F.col("prev_time_unix_nano").isNotNull())
    reason = (F.when(~has_prev, F.lit(None).cast("string"))
              .when(reset_start, F.lit("start_time"))
              .when(F.col("value") < F.col("prev_value"), F.lit("decrease")))
    cum = cum.withColumn("reason", reason).withColumn(
        "increase",
        F.when(~has_prev, F.lit(None).cast("double"))
        .when(F.col("reason").isNotNull(), F.col("value"))
        .otherwise(F.col("value") - F.col("prev_value")))
    delta = (points.where(F.col("metric_kind") == "DELTA").withColumn("value", point_value())
             .withColumn("increase", F.col("value")))
    return cum, delta


def align_counters(points: DataFrame, period_s: int = 300) -> DataFrame:
    """Sum of increases per series and bucket (rows only where a bucket holds an increase)."""
    cum, delta = counter_increases(points)
    cols = SERIES + ["time_unix_nano", "increase"]
    inc = cum.select(*cols).unionByName(delta.select(*cols)).where(F.col("increase").isNotNull())
    return (inc.withColumn("bucket_end_unix_nano", bucket_end(F.col("time_unix_nano"), period_s))
            .groupBy(*SERIES, "bucket_end_unix_nano")
            .agg(F.sum("increase").alias("delta_value")))


def reduce_series(aligned: DataFrame, group_by: list[tuple[str, Column]], value: str = "value",
                  reducer: str = "sum") -> DataFrame:
    """Cross-series reduction of aligned rows by label fields, counting contributing series."""
    fns = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count,
           "stddev": F.stddev_samp}
    keyed = aligned.select("*", *[c.alias(n) for n, c in group_by])
    return keyed.groupBy("name", *[n for n, _ in group_by], "bucket_end_unix_nano").agg(
        fns[reducer](value).alias("value"), F.count(F.lit(1)).alias("series_count"))
