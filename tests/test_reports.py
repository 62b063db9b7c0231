"""Reports against plain arithmetic, on rows made up for the test."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.operators.combine import as_log_rows, stacked, without_repeats
from stratus.operators.logs import LOG_COLUMNS
from stratus.plans import analytics, metrics

HOUR = 3600 * 10**9


def test_frequent_values_keep_their_bounds(spark):
    r = random.Random(3)
    values = [f"common {i}" for i in range(20) for _ in range(40 * (i + 1))] + [f"rare {r.random()}" for _ in range(60_000)]
    r.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "body string").repartition(6)
    got = {row["body"]: row["approx_count"] for row in analytics.frequent(df, "body", 0.0045).collect()}
    true, n = Counter(values), len(values)
    assert {v for v, k in true.items() if k > 0.005 * n} <= got.keys() <= {v for v, k in true.items() if k >= 0.004 * n}
    assert all(abs(got[v] - true[v]) <= 0.001 * n for v in got) and len(got) > 5
    assert analytics.frequent(df.where("body IS NULL"), "body", 0.0045).collect() == []


def test_baseline_leaves_the_own_day_out(spark):
    r, rows = random.Random(5), []
    for series in (None, "a"):
        for day in range(4):
            rows += [("m", "vm", series, "{}", (24 * day + 7) * HOUR + k, 1e12 + r.random()) for k in range(r.randrange(1, 5))]
    rows.append(("m", "vm", "a", "{}", 3 * HOUR, 5.0))  # alone in its slot
    df = spark.createDataFrame(rows, "name string, resource_type string, metric_labels string, resource_labels string, "
                                     "time_unix_nano long, value double")
    for got in metrics.seasonal_baseline(df).collect():
        day = got["time_unix_nano"] // (24 * HOUR)
        others = [x[5] for x in rows if x[2] == got["metric_labels"] and x[4] // HOUR % 24 == got["slot"] and x[4] // (24 * HOUR) != day]
        if got["slot"] == 3:
            assert got["baseline"] is got["deviation"] is got["zscore"] is None and not got["anomaly"]
            continue
        assert got["baseline"] == pytest.approx(statistics.fmean(others), rel=1e-15)
        assert got["deviation"] == pytest.approx(statistics.stdev(others), rel=1e-2)
        assert got["anomaly"] == (abs(got["zscore"]) > 3)


def test_any_tables_in_the_log_schema(spark):
    """Three made-up sources: the first wins over repeats in the second."""
    schema = "log_name string, time_unix_nano long, insert_id string, Body string, place int"
    landed = spark.createDataFrame([("l", 1, "a", "landed", 0), (None, 1, "b", "no log", 0)], schema)
    scanned = spark.createDataFrame([("l", 1, "a", "again", 1), ("l", 2, "a", "second", 3), ("l", 2, "a", "first", 2),
                                     (None, 1, "b", "kept", 4), (None, 1, "b", "kept", 5)], schema)
    app = spark.createDataFrame([("", 7, "12")], "body string, level long, Severity_Number string")
    rows = stacked({"landed": as_log_rows(landed), "scanned": as_log_rows(without_repeats(scanned, ["place"], landed)),
                    "app": as_log_rows(app, {"flags": F.col("level")})})
    assert rows.columns == ["source", *LOG_COLUMNS]
    got = sorted((r["source"], r["time_unix_nano"], r["body"], r["severity_number"], r["flags"]) for r in rows.collect()
                 if r["source"] != "app")
    assert got == [("landed", 1, "landed", None, None), ("landed", 1, "no log", None, None), ("scanned", 1, "kept", None, None),
                   ("scanned", 1, "kept", None, None), ("scanned", 2, "first", None, None)]
    (row,) = rows.where("source = 'app'").collect()
    assert (row["body"], row["severity_number"], row["flags"]) == (None, 12, 7)
