"""Log and metric export rules, on rows made up for the test and on the small tables."""

import json
import os
import resource

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.operators import conform as B
from stratus.operators import export_logs as X
from stratus.sources.requests import write_requests


def test_json_object_check(spark):
    cases = [('{"a":1,"a":2}', True), ("not-json", False), ("[]", False), ('{"a":1,}', False),
             ("{'a':1}", False), ('{"a":1}] junk', False), ('{"a":1}]', False), ('{"a":1}{}', False), ('{"a":{"b":1}}', True), ("{}", True)]
    df = spark.createDataFrame(cases, "t string, ok boolean")
    got = [r[0] for r in df.select(B.json_object_text(F.col("t"))).collect()]
    assert got == [ok for _, ok in cases]


def test_export_severity(spark):
    cases = [(" warn ", None, "WARNING"), ("trace", 17, "DEBUG"), ("notice", None, "NOTICE"),
             ("VERBOSE", 10, "INFO"), (None, 21, "CRITICAL"), ("", 23, "EMERGENCY"), (None, 99, "DEFAULT"),
             (None, None, "DEFAULT"), ("fatal", None, "CRITICAL")]
    df = spark.createDataFrame(cases, "t string, n int, want string")
    assert [r[0] for r in df.select(X.export_severity(F.col("t"), F.col("n"))).collect()] == [c[2] for c in cases]


def test_number_copies_is_deterministic(spark):
    rows = [(1, "a")] * 5 + [(2, "b")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = sorted((r["id"], r["copy_no"]) for r in X.number_copies(df, chunk=2).collect())
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, 1)]


def test_failed_sends_leave_no_requests(spark, tmp_path):
    rows = spark.range(0, 40, 1, 4).select(
        F.lit(1).alias("shard"), "id", F.col("id").cast("string").alias("request_id"),
        F.when(F.col("id") == 33, F.raise_error(F.lit("lost"))).otherwise(F.lit("{}")).alias("body"))
    with pytest.raises(Exception, match="lost"):
        write_requests(rows, str(tmp_path / "out"), F.col("id") % 3, F.col("id"))
    assert not [n for _, _, files in os.walk(tmp_path) for n in files if not n.endswith(".crc")]


def test_large_requests_are_written_a_few_at_a_time(spark, tmp_path):
    def of_worker(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"kb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss]})

    def peak():
        return spark.range(0, 64, 1, 16).mapInArrow(of_worker, "kb long").agg(F.max("kb")).first()[0]

    bodies = spark.range(0, 400, 1, 8).select(F.col("id").cast("string").alias("request_id"), F.lit(0).alias("shard"), "id",
                                     F.repeat(F.lit("made up "), 1 << 17).alias("body"))  # 1 MB each
    before = peak()
    write_requests(bodies, str(tmp_path / "large"), F.col("shard"), F.col("id"))
    assert len(list((tmp_path / "large").glob("*.json"))) == 400
    assert peak() - before < 200_000


def test_a_worker_holds_one_very_large_request(spark, tmp_path):
    def of_worker(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"kb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss]})

    def peak():
        return spark.range(0, 64, 1, 16).mapInArrow(of_worker, "kb long").agg(F.max("kb")).first()[0]

    bodies = spark.range(0, 32, 1, 8).select(F.col("id").cast("string").alias("request_id"), F.lit(0).alias("shard"), "id",
                                    F.repeat(F.lit("made up "), 1 << 20).alias("body"))  # 8 MB each
    before = peak()
    write_requests(bodies, str(tmp_path / "large"), F.col("shard"), F.col("id"))
    assert {f.stat().st_size for f in (tmp_path / "large").glob("*.json")} == {8 << 20}
    assert peak() - before < 100_000
