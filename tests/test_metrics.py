"""Metric points, alignment and the chunked per-series window helpers."""

import json
from pyspark.sql import functions as F

from stratus.operators import metrics as M
from stratus.plans import metrics as P


def docs(spark, items):
    rows = [(i, i, json.dumps(d) if not isinstance(d, str) else d) for i, d in enumerate(items)]
    raw = spark.createDataFrame(rows, "ingest_id long, ingested_at_s long, value string").withColumn(
        "ingested_at", F.timestamp_seconds("ingested_at_s")).drop("ingested_at_s")
    return M.parse_documents(raw)


def point(end, value, start=None):
    p = {"interval": {"endTime": end}, "value": value}
    if start:
        p["interval"]["startTime"] = start
    return p


def test_values_and_quarantine(spark):
    good = {"metric": {"type": "custom.googleapis.com/x"}, "metricKind": "GAUGE",
            "points": [point("2026-03-02T00:00:10Z", {"doubleValue": 2}),
                       point("2026-03-02T00:00:20Z", {"doubleValue": "3.5"}),
                       point("2026-03-02T00:00:30Z", {"int64Value": "7"})]}
    bad_value = {"metric": {"type": "t"}, "points": [point("2026-03-02T00:00:10Z", {"boolValue": True})]}
    bad_int = {"metric": {"type": "t"}, "points": [point("2026-03-02T00:00:10Z", {"int64Value": "x"})]}
    bad_end = {"metric": {"type": "t"}, "points": [point("never", {"doubleValue": 1})]}
    no_type = {"points": []}
    parsed = docs(spark, [good, bad_value, bad_int, bad_end, no_type, "[]"])
    errors = {r["ingest_id"]: r["error"] for r in parsed.collect()}
    assert errors[0] is None
    assert all(errors[i] is not None for i in range(1, 6))
    pts = M.explode_points(parsed).orderBy("point_index").collect()
    assert [(p["double_value"], p["int_value"]) for p in pts] == [(2.0, None), (3.5, None), (None, 7)]


def test_buckets_are_right_closed(spark):
    period = 300 * 10**9
    df = spark.createDataFrame([(0,), (1,), (period,), (period + 1,)], "t long")
    got = [r[0] for r in df.select(M.bucket_end(F.col("t"), 300)).collect()]
    assert got == [0, period, period, 2 * period]


def test_counter_resets(spark):
    base = {"metric": {"type": "c"}, "metricKind": "CUMULATIVE"}
    doc = dict(base, points=[
        point("2026-03-02T00:01:00Z", {"int64Value": "10"}, "2026-03-02T00:00:00Z"),
        point("2026-03-02T00:02:00Z", {"int64Value": "15"}, "2026-03-02T00:00:00Z"),
        point("2026-03-02T00:03:00Z", {"int64Value": "4"}, "2026-03-02T00:00:00Z"),
        point("2026-03-02T00:04:00Z", {"int64Value": "6"}, "2026-03-02T00:03:30Z"),
    ])
    pts = M.latest_per_point(M.explode_points(docs(spark, [doc])))
    cum, _ = M.counter_increases(pts)
    got = sorted((r["value"], r["increase"], r["reason"]) for r in cum.collect())
    assert got == [(4.0, 4.0, "decrease"), (6.0, 6.0, "start_time"), (10.0, None, None), (15.0, 5.0, None)]


def test_latest_landed_point_wins(spark):
    a = {"metric": {"type": "g", "labels": {"b": "1", "a": "2"}}, "points": [point("2026-03-02T00:00:10Z", {"doubleValue": 1})]}
    b = {"metric": {"type": "g", "labels": {"a": "2", "b": "1"}}, "points": [point("2026-03-02T00:00:10Z", {"doubleValue": 9})]}
    pts = M.latest_per_point(M.explode_points(docs(spark, [a, b]))).collect()
    assert [p["double_value"] for p in pts] == [9.0]


def test_jobs_on_small_tables(spark, small_dir):
    table = P.land_metrics(spark, small_dir)
    assert table.columns == M.METRIC_COLUMNS
    assert table.count() == P.metric_rows(spark, small_dir).count()
    aligned = P.align_series(spark, small_dir)
    total = aligned.agg(F.sum("point_count")).first()[0]
    assert total == P.land_points(spark, small_dir).count()
