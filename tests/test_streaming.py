"""Streaming jobs end in the same tables as their batch forms, wherever they stop and start.

Log entries and time series written by these tests are made up."""

import json
import os

from pyspark.sql import functions as F

from stratus.operators import logs as L
from stratus.operators import metrics as M
from stratus.plans import logs as PL
from stratus.plans import metrics as PM
from stratus.sources.landed import SCHEMAS
from stratus.streaming import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _land(spark, folder, table, documents, first_id):
    """One more landed file."""
    names = SCHEMAS[table].fieldNames()
    rows = [{"ingest_id": first_id + i, "value": d if isinstance(d, str) else json.dumps(d), "source_file": "f"}
            for i, d in enumerate(documents)]
    df = spark.createDataFrame([(r["ingest_id"], r["value"], r["source_file"]) for r in rows],
                               "ingest_id long, value string, source_file string")
    df = df.withColumn("ingested_at", F.timestamp_seconds(F.col("ingest_id") + 1_772_000_000)).select(*names)
    df.coalesce(1).write.mode("append").parquet(folder)


def _entry(minute, insert_id="a", severity="ERROR", service="cart", log="projects/p/logs/app"):
    entry = {"timestamp": f"2026-03-02T10:{minute:02}:30Z", "severity": severity, "insertId": insert_id,
             "resource": {"type": "x", "labels": {"service_name": service}}, "textPayload": "made up"}
    return entry if log is None else {"logName": log, **entry}


FILES = [["[]", "{"],  # no valid entry at all
         [_entry(1), _entry(1, "b"), _entry(2, log=None), _entry(3, severity="INFO")],
         [_entry(2, log=None), _entry(1), "null", _entry(5, service="pay")],  # delivered again, one without a log name
         [_entry(1, "late"), {**_entry(7), "insertId": None}]]


def test_stream_logs_equals_batch_and_restart_adds_nothing(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "log_entries.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = _rows(jobs.stream_logs(spark, source, out, ckpt))
    again = _rows(jobs.stream_logs(spark, source, out, ckpt))
    batch = _rows(PL.land_logs(spark, small_dir))
    assert first == batch
    assert again == batch


def test_log_and_error_streams_over_several_files_and_a_restart(spark, tmp_path):
    source, logs, counts = (str(tmp_path / name) for name in ("landed", "logs", "counts"))
    for i, documents in enumerate(FILES[:3]):
        _land(spark, source, "log_entries", documents, 10 * i)
    jobs.stream_logs(spark, source, logs, logs + "_ckpt", max_batches=2)  # stops with a file unread
    assert {r[0] for r in spark.read.parquet(logs + "_quarantine").select("batch_id").collect()} == {0}
    assert spark.read.parquet(logs).count() == 4
    open_windows = jobs.stream_error_counts(spark, logs, counts, counts + "_ckpt", complete=False)
    assert open_windows.collect() == []
    _land(spark, source, "log_entries", FILES[3], 30)
    streamed = jobs.stream_logs(spark, source, logs, logs + "_ckpt")
    landed = spark.read.schema(SCHEMAS["log_entries"]).parquet(source)
    expected, bad = L.normalize(landed)
    assert _rows(streamed) == _rows(expected.select(*L.LOG_COLUMNS))
    assert {tuple(r)[1:] for r in jobs.reconciled(streamed, expected).collect()} == {(7, 7, 0, 0)}
    assert {tuple(r)[1:] for r in jobs.reconciled(streamed.where("body IS NULL"), expected).collect()} == {(7, 0, 7, 0)}
    assert spark.read.parquet(logs + "_quarantine").count() == bad.count() == 3
    for _ in range(2):  # the second run finds nothing to do
        found = jobs.stream_error_counts(spark, logs, counts, counts + "_ckpt")
        assert _rows(found) == _rows(jobs.error_windows(expected))
    assert {r["error_count"] for r in found.collect()} == {1, 3}


def _series(value, second, kind="doubleValue"):
    return {"metric": {"type": "custom.googleapis.com/depth", "labels": {"q": "x"}}, "metricKind": "GAUGE",
            "resource": {"type": "global", "labels": {}}, "valueType": "DOUBLE",
            "points": [{"interval": {"endTime": f"2026-03-02T10:{s // 60:02}:{s % 60:02}Z"}, "value": {kind: value + s}}
                       for s in (second + 10, second)]}


def test_aligned_buckets_follow_points_landed_again(spark, tmp_path):
    source, points, out = (str(tmp_path / name) for name in ("landed", "points", "aligned"))
    landings = [[_series(1.0, 20), _series(1.0, 400)], [_series(500.0, 20), "{}"], [_series(7.0, 290), _series(2.0, 900)]]
    for i, documents in enumerate(landings):
        _land(spark, source, "time_series", documents, 10 * i)
        stored = jobs.stream_metric_points(spark, source, points, points + "_ckpt")
        aligned = jobs.stream_metric_alignment(spark, points, out, out + "_ckpt")
        expected = M.align_series(M.latest_per_point(stored), 300)
        assert _rows(aligned) == _rows(expected.select(*aligned.columns))
    last = spark.read.parquet(out).where("batch_id > 0").agg(F.max("batch_id")).first()[0]
    assert spark.read.parquet(out).where(F.col("batch_id") == last).count() == 3  # not the one of second 400


def test_stream_metric_alignment_equals_batch(spark, small_dir, tmp_path):
    source, points = os.path.join(small_dir, "time_series.parquet"), str(tmp_path / "points")
    jobs.stream_metric_points(spark, source, points, str(tmp_path / "ck1"))
    got = jobs.stream_metric_alignment(spark, points, str(tmp_path / "aligned"), str(tmp_path / "ck2"))
    expected = PM.align_series(spark, small_dir)
    keys = [*M.SERIES, "bucket_end_unix_nano", "point_count", "min_value", "max_value", "last_value"]
    assert _rows(got.select(*keys)) == _rows(expected.select(*keys))
    sums = [df.agg(F.sum("mean_value"), F.sum("stddev_value")).first() for df in (got, expected)]
    assert all(abs(a - b) <= 1e-9 * abs(b) for a, b in zip(*sums, strict=True))
