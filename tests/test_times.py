import pytest
from pyspark.sql import functions as F

from stratus.functions.times import format_rfc3339_ns, instant_ns, parse_rfc3339_ns, resolve_bound

NOW = "2026-03-30T00:00:00Z"


def test_parse_rfc3339(spark):
    cases = [
        ("1970-01-01T00:00:00Z", 0),
        ("2026-03-02T02:38:53.298781095Z", 1772419133298781095),
        ("2026-03-02T06:29:38.148628+02:00", 1772425778148628000),
        ("2026-03-02T04:15:18.011", 1772424918011000000),
        ("yesterday", None),
        ("03/07/2026 10:00", None),
        ("1772409600", None),
        ("", None),
        ("2026-02-30T00:00:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_rfc3339_ns(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_nine_digits_kept(spark):
    v = spark.range(1).select(parse_rfc3339_ns(F.lit("2026-03-02T00:00:00.123456789Z"))).first()[0]
    assert v % 1000 == 789


def test_format_round_trip(spark):
    values = [0, 1, 999_999_999, 1_000_000_000, 1772419133298781095, -1, -1_500_000_000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    rows = df.select("v", format_rfc3339_ns(F.col("v")).alias("s")).collect()
    for r in rows:
        back = spark.range(1).select(parse_rfc3339_ns(F.lit(r["s"]))).first()[0]
        assert back == r["v"], r
    by_v = {r["v"]: r["s"] for r in rows}
    assert by_v[0] == "1970-01-01T00:00:00Z"
    assert by_v[1] == "1970-01-01T00:00:00.000000001Z"
    assert by_v[-1] == "1969-12-31T23:59:59.999999999Z"


def test_bounds():
    now = instant_ns(NOW)
    assert resolve_bound("now", NOW) == now
    assert resolve_bound("NOW", NOW) == now
    assert resolve_bound("-15m", NOW) == now - 15 * 60 * 10**9
    assert resolve_bound("-7d", NOW) == instant_ns("2026-03-23T00:00:00Z")
    assert resolve_bound("2026-03-01T00:00:00Z", NOW) == instant_ns("2026-03-01T00:00:00Z")
    assert resolve_bound("", NOW) is None
    for bad in ("-15x", "yesterday", "-m", "15m"):
        with pytest.raises(ValueError):
            resolve_bound(bad, NOW)
