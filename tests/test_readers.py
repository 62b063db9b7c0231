"""Readers with arguments, called from programs and from SQL."""

import json
import statistics
import time

import pytest
from pyspark.sql import functions as F

from stratus import views
from stratus.plans import logs, metrics

NOW = "2026-03-30T00:00:00Z"
LATENCY = 'metric.type = "custom.googleapis.com/payments/auth_latency_ms" AND resource.type != "none"'


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_aggregated_reader_equals_plain_arithmetic(spark, small_dir):
    name = "custom.googleapis.com/payments/auth_latency_ms"
    table = metrics.read_metrics(spark, small_dir, filter=F.col("name") == name, start_time="", end_time="",
                                 alignment_period="3600s", per_series_aligner="ALIGN_MEAN",
                                 cross_series_reducer="REDUCE_MEAN", group_by_fields=["resource.labels.location"])
    buckets = {}
    for p in metrics.land_points(spark, small_dir).where(F.col("name") == name).collect():
        end = -(-p["time_unix_nano"] // (3600 * 10**9)) * 3600 * 10**9
        place = json.loads(p["resource_labels"] or "{}").get("location") or None
        value = p["double_value"] if p["double_value"] is not None else p["int_value"]
        series = (p["resource_type"], p["metric_labels"], p["resource_labels"])
        buckets.setdefault((end, place), {}).setdefault(series, []).append(value)
    got = {(r["time_unix_nano"], json.loads(r["resource_attributes"])["resource.labels"].get("location")): r["double_value"]
           for r in table.collect()}
    assert got.keys() == buckets.keys() and got
    for key, series in buckets.items():
        assert got[key] == pytest.approx(statistics.fmean(statistics.fmean(v) for v in series.values()))


@pytest.mark.parametrize("arguments", [{"per_series_aligner": "ALIGN_MEAN"}, {"alignment_period": "5m"}, {"filter": " "},
                                       {"alignment_period": "60s", "per_series_aligner": "ALIGN_MODE"},
                                       {"alignment_period": "60s", "per_series_aligner": "ALIGN_MEAN", "group_by_fields": ["a"]}])
def test_bad_aggregations_are_refused(spark, arguments):
    with pytest.raises(ValueError):
        metrics.read_metrics(spark, "/nowhere", **arguments)


def test_attached_views(spark, small_dir):
    views.attach(spark, "old", small_dir, start_time="-9d", now=NOW, filter="severity_number >= 17")
    program = logs.read_logs(spark, small_dir, start_time="-9d", max_rows=0, filter="severity >= ERROR")
    assert _rows(spark.table("old_logs_entries")) == _rows(program) != []
    views.attach(spark, "live", small_dir, start_time="-1h")
    assert spark.table("live_logs_entries").isEmpty()
    views.detach(spark, "live")
    with pytest.raises(ValueError):
        views.attach(spark, "bad", small_dir, start_time="yesterday")
