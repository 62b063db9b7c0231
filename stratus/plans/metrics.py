"""Metric jobs over the landed ``time_series`` table."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import json as J
from stratus.functions.times import ns_to_date
from stratus.operators import filters
from stratus.operators import metrics as M
from stratus.operators import text_filters
from stratus.operators.logs import spread
from stratus.operators.windows import _null_safe_join, previous_in_series
from stratus.plans import NOW, PROJECT
from stratus.session import table_path
from stratus.sources.landed import read_landed


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landed(spark, data_dir, "time_series")
    return M.parse_documents(spread(raw, "ingest_id"))


def quarantine(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("error").isNotNull()).select("ingest_id", F.col("error").alias("reason")).distinct()


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of every good document (copies and overlaps not yet folded)."""
    return M.explode_points(documents(spark, data_dir))


def land_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the metric table: one per series and end time, latest landed value winning.
    Keeps the series fields and the metric kind for alignment jobs."""
    return M.latest_per_point(points(spark, data_dir))


def write_metric_table(table: DataFrame, path: str) -> DataFrame:
    out = table.withColumn("point_date", ns_to_date(F.col("time_unix_nano")))
    out.hint("rebalance", "point_date").write.mode("overwrite").partitionBy("point_date").parquet(path)
    schema = T.StructType([*M.METRIC_SCHEMA.fields, T.StructField("point_date", T.DateType())])
    return table.sparkSession.read.schema(schema).parquet(path).select(*M.METRIC_COLUMNS)


def land_metrics(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Every landed document to one row per point in the 17-column metric table, written by
    point date; documents the reader cannot parse are quarantined with the reason."""
    docs = documents(spark, data_dir)
    quarantine(docs).write.mode("overwrite").parquet(table_path(spark, "metrics_quarantine"))
    table = M.to_metric_table(M.latest_per_point(M.explode_points(docs)), project)
    return write_metric_table(table, table_path(spark, "metrics"))


def metric_rows(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """The land_metrics rows without writing them."""
    return M.to_metric_table(land_points(spark, data_dir), project)


def check_aggregation(alignment_period: str | None, per_series_aligner: str | None,
                      cross_series_reducer: str | None, group_by_fields: list[str] | None) -> int | None:
    """The alignment period in seconds, None without one; raises ValueError on arguments that don't fit."""
    if alignment_period is None:
        if per_series_aligner or cross_series_reducer or group_by_fields:
            raise ValueError("aligners, reducers and group fields need an alignment_period")
        return None
    if not re.fullmatch(r"[1-9][0-9]*s", alignment_period):
        raise ValueError(f"alignment_period must be whole seconds such as '300s', not {alignment_period!r}")
    known = {f"ALIGN_{name}" for name in (*M.STATISTICS, "DELTA", "RATE")}
    if per_series_aligner not in known:
        raise ValueError(f"per_series_aligner must be one of {sorted(known)}")
    if cross_series_reducer and cross_series_reducer not in {f"REDUCE_{name}" for name in M.STATISTICS}:
        raise ValueError(f"unknown cross_series_reducer {cross_series_reducer!r}")
    if group_by_fields and not cross_series_reducer:
        raise ValueError("group_by_fields need a cross_series_reducer")
    bad = [f for f in group_by_fields or [] if f != "resource.type" and not re.match(r"(metric|resource)\.labels\..", f)]
    if bad:
        raise ValueError(f"unknown group_by_fields {bad}")
    return int(alignment_period[:-1])


def read_metrics(spark: SparkSession, data_dir: str, project: str = PROJECT,
                 filter: str | Column = "metric.type = 'run.googleapis.com/request_count'",
                 start_time: str = "2026-03-09T00:00:00Z", end_time: str = "2026-03-16T00:00:00Z",
                 now: str = NOW, max_rows: int = 0, alignment_period: str | None = None,
                 per_series_aligner: str | None = None, cross_series_reducer: str | None = None,
                 group_by_fields: list[str] | None = None) -> DataFrame:
    """The metric reader: points inside a window (both ends inclusive) that pass a filter, raw or
    aligned per series and combined across series (see :func:`stratus.operators.metrics.aggregate`).

    The filter is text such as ``metric.type = "a/b" AND resource.labels.zone != "x"``, or any Column
    over name, resource_type, metric_labels and resource_labels. All arguments are checked before
    anything is read."""
    if isinstance(filter, str):
        if not filter.strip():
            raise ValueError("read_metrics needs a filter")
        filter = text_filters.where(filter, text_filters.METRIC_CLAUSE)
    lo, hi = filters.window_bounds(start_time, end_time, now)
    if lo is not None and hi is not None and lo > hi:
        raise ValueError("start_time is after end_time")
    if max_rows < 0:
        raise ValueError("max_rows must be at least 0")
    period_s = check_aggregation(alignment_period, per_series_aligner, cross_series_reducer, group_by_fields)
    pts = filters.time_window(land_points(spark, data_dir).where(filter), start_time, end_time, now)
    if period_s:
        pts = M.aggregate(pts, period_s, per_series_aligner, cross_series_reducer, group_by_fields)
    table = M.to_metric_table(pts, project, alignment_period=alignment_period, per_series_aligner=per_series_aligner,
                              cross_series_reducer=cross_series_reducer)
    if max_rows:
        table = table.orderBy(F.col("time_unix_nano").desc()).limit(max_rows)
    return table


def read_metrics_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly 95th percentile of request latency across series, by resource type and location."""
    latencies = ["run.googleapis.com/request_latencies_p50", "loadbalancing.googleapis.com/https/backend_latencies_mean"]
    return read_metrics(spark, data_dir, filter=F.col("name").isin(latencies), start_time="2026-03-02T00:00:00Z",
                        end_time="2026-03-09T00:00:00Z", alignment_period="3600s", per_series_aligner="ALIGN_MEAN",
                        cross_series_reducer="REDUCE_PERCENTILE_95",
                        group_by_fields=["resource.type", "resource.labels.location"])


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(spark, data_dir).select(
        "ingest_id", "point_index", "name", "unit", "time_unix_nano", "start_time_unix_nano",
        "int_value", "double_value").distinct()


def metric_attributes(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return points(spark, data_dir).select(
        "ingest_id", "point_index", "service_name", "service_namespace", "service_instance_id",
        *M.attribute_columns(project)).distinct()


def align_series(spark: SparkSession, data_dir: str, period_s: int = 300) -> DataFrame:
    return M.align_series(land_points(spark, data_dir), period_s)


def align_percentile(spark: SparkSession, data_dir: str, period_s: int = 3600) -> DataFrame:
    return M.align_percentile(land_points(spark, data_dir), period_s)


def align_counters_delta(spark: SparkSession, data_dir: str, period_s: int = 300) -> DataFrame:
    return M.align_counters(land_points(spark, data_dir), period_s)


def align_counters_rate(spark: SparkSession, data_dir: str, period_s: int = 300) -> DataFrame:
    d = M.align_counters(land_points(spark, data_dir), period_s)
    return d.select(*M.SERIES, "bucket_end_unix_nano",
                    (F.col("delta_value") / F.lit(float(period_s))).alias("rate_value"))


def reduce_series(spark: SparkSession, data_dir: str,
                  metric_type: str = "run.googleapis.com/request_count", period_s: int = 3600,
                  label: str = "response_code_class") -> DataFrame:
    """Sum per series and hour, then sum across series grouped by one metric label."""
    pts = land_points(spark, data_dir).where(F.col("name") == metric_type)
    aligned = (pts.withColumn("bucket_end_unix_nano", M.bucket_end(F.col("time_unix_nano"), period_s))
               .groupBy(*M.SERIES, "bucket_end_unix_nano").agg(F.sum(M.point_value()).alias("value")))
    lab = J.get_str(F.try_parse_json(F.col("metric_labels")), label)
    return M.reduce_series(aligned, [(label, lab)]).select(
        "name", label, "bucket_end_unix_nano", "value", "series_count")


def filter_metrics_predicate(
        spark: SparkSession, data_dir: str,
        predicate: str = "name LIKE 'custom.googleapis.com/%' AND coalesce(double_value, int_value) > 400",
) -> DataFrame:
    rows = metric_rows(spark, data_dir)
    return filters.filter_predicate(rows, predicate).select(
        "name", "time_unix_nano", "int_value", "double_value", "service_name")


def metric_zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Gauge points more than ``threshold`` sample standard deviations from their series mean.
    Series statistics come from one partial aggregation and join back on the series key."""
    pts = (land_points(spark, data_dir).where(F.col("metric_kind") == "GAUGE")
           .withColumn("value", M.point_value()).checkpoint())
    stats = pts.groupBy(*M.SERIES).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
                                       F.count("value").alias("n"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0))
    joined = _null_safe_join(pts.select(*M.SERIES, "time_unix_nano", "value"), stats, M.SERIES)
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    return joined.where(F.col("sd").isNotNull() & (F.abs(z) > threshold)).select(
        *M.SERIES, "time_unix_nano", "value", z.alias("zscore"))


def metric_gaps(spark: SparkSession, data_dir: str, max_gap_s: int = 900) -> DataFrame:
    pts = land_points(spark, data_dir).select(*M.SERIES, "time_unix_nano")
    prev = previous_in_series(pts, M.SERIES, ["time_unix_nano"], ["time_unix_nano"])
    gap = F.col("time_unix_nano") - F.col("prev_time_unix_nano")
    return prev.where(gap > F.lit(max_gap_s * 1_000_000_000)).select(
        *M.SERIES, F.col("prev_time_unix_nano").alias("gap_start_unix_nano"),
        F.col("time_unix_nano").alias("gap_end_unix_nano"), (gap / F.lit(1e9)).alias("gap_seconds"))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    cum, _ = M.counter_increases(land_points(spark, data_dir))
    return cum.where(F.col("reason").isNotNull()).select(
        *M.SERIES, "time_unix_nano", "reason", F.col("prev_value").alias("previous_value"), "value")


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series and points per metric type, and the largest number of distinct values
    any one metric label key takes across the type's series."""
    pts = land_points(spark, data_dir)
    per_name = pts.groupBy("name").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.coalesce(F.col("resource_type"), F.lit("\u0000")),
                         F.coalesce(F.col("metric_labels"), F.lit("\u0000")),
                         F.coalesce(F.col("resource_labels"), F.lit("\u0000"))).alias("series"))
    labels = (pts.select("name", "metric_labels").distinct()
              .select("name", F.explode(J.string_map(F.try_parse_json(F.col("metric_labels"))))
                      .alias("key", "val"))
              .select("name", "key", F.to_json(F.col("val")).alias("val")).distinct()
              .groupBy("name", "key").count()
              .groupBy("name").agg(F.max("count").alias("max_label_values")))
    return (per_name.join(labels, "name", "left")
            .select("name", "series", "points",
                    F.coalesce(F.col("max_label_values"), F.lit(0)).cast("long").alias("max_label_values")))


def metric_forecast_baseline(spark: SparkSession, data_dir: str, slot_s: int = 3600,
                             threshold: float = 3.0) -> DataFrame:
    """A daily-seasonal baseline of every gauge series (see :func:`seasonal_baseline`)."""
    points = land_points(spark, data_dir).where(F.col("metric_kind") == "GAUGE")
    return seasonal_baseline(points.select(*M.SERIES, "time_unix_nano", M.point_value().alias("value")), slot_s, threshold)


def seasonal_baseline(points: DataFrame, slot_s: int = 3600, threshold: float = 3.0) -> DataFrame:
    """For each slot of the day, the mean and sample deviation of a series' values in that slot on the
    other days (so a point never predicts itself). Points further than ``threshold`` deviations from
    their baseline are flagged; without a deviation there is no score. Means and squared deviations
    are aggregated per (series, slot, day), and a day is taken out of its slot's by the rule for
    merging them, so large values lose no precision and no series is ever held in one task."""
    c = F.col
    day = F.floor(c("time_unix_nano") / F.lit(86_400 * 10**9)).cast("long")
    slot = F.floor(F.pmod(c("time_unix_nano"), F.lit(86_400 * 10**9)) / F.lit(slot_s * 10**9)).cast("int")
    pts = points.withColumn("_day", day).withColumn("slot", slot).checkpoint()
    keys = M.SERIES + ["slot"]

    def moments(of: list[str], name: str) -> DataFrame:
        return pts.groupBy(*of).agg(F.count("value").alias(f"n_{name}"), F.avg("value").alias(f"mean_{name}"),
                                    (F.var_pop("value") * F.count("value")).alias(f"squares_{name}"))

    stats = _null_safe_join(moments([*keys, "_day"], "day"), moments(keys, "all"), keys)
    n = c("n_all") - c("n_day")
    mean = F.try_divide(c("n_all") * c("mean_all") - c("n_day") * c("mean_day"), n)
    squares = c("squares_all") - c("squares_day") - n * c("n_day") / c("n_all") * (c("mean_day") - mean) ** 2
    deviation = F.sqrt(F.greatest(F.when(n > 1, squares / (n - 1)), F.lit(0.0)))
    stats = stats.select(*keys, "_day", mean.alias("baseline"), F.when(n > 1, deviation).alias("deviation"))
    joined = _null_safe_join(pts.select(*keys, "_day", "time_unix_nano", "value"), stats, keys + ["_day"])
    z = F.when(c("deviation") > 0, (c("value") - c("baseline")) / c("deviation"))
    return joined.select(*M.SERIES, "time_unix_nano", "slot", "value", "baseline", "deviation", z.alias("zscore"),
                         F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"))
