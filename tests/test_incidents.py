"""Alert backtests, incident suspects and the change log of the service map against plain loops, on
rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from stratus.plans import topology

HOUR = 3600 * 10**9


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_equal_a_comparison_of_snapshots(spark, seed):
    r, rows = random.Random(seed), []
    for s in range(12):
        for _ in range(r.randrange(6)):
            rows.append((f"s{s:02}", r.choice([None, "prod"]), r.choice("abc"), r.choice("abc"), r.choice([None, "http"])))
    expected, last = set(), {}
    for s in range(12):
        now = {row[1:] for row in rows if row[0] == f"s{s:02}"}
        for env, service in {(e, x) for e, a, b, _ in now for x in (a, b)}:
            calls = {x for x in now if x[:2] == (env, service)}
            before = last.get((env, service), calls)
            expected |= {(f"s{s:02}", *x, "added") for x in calls - before} | {(f"s{s:02}", *x, "removed") for x in before - calls}
            last[env, service] = calls
    df = spark.createDataFrame(rows, "snapshot_id string, environment string, source_service string, target_service string, "
                                     "edge_type string").withColumn("taken_at", F.timestamp_seconds(F.substring("snapshot_id", 2, 2).cast("int")))
    got = topology.changes(df).drop("taken_at").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected)) != []
