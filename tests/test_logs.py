"""Log normalisation rules, on entries made up for the test and against a plain-Python
re-implementation over the odd tables."""

import json
import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from stratus.operators import logs as L
from stratus.plans import logs as P


def normalise(spark, docs):
    rows = [(i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    raw = spark.createDataFrame(rows, "ingest_id long, value string")
    parsed, _ = L.split_objects(raw)
    rows = L.extract_fields(parsed).where("_object").select("ingest_id", *L.log_columns())
    return {r["ingest_id"]: r for r in rows.collect()}


def test_severity_trace_and_flags(spark):
    out = normalise(spark, [
        {"severity": "warning", "trace": "projects/p/traces/abc", "traceSampled": True},
        {"severity": "Warn", "trace": "abc123", "traceSampled": False},
        {"severity": "INFO ", "trace": "a/b"},
        {"severity": 7, "trace": "projects/p/traces/"},
        {},
    ])
    assert (out[0]["severity_text"], out[0]["severity_number"], out[0]["trace_id"], out[0]["flags"]) == \
        ("warning", 13, "abc", 1)
    assert (out[1]["severity_number"], out[1]["trace_id"], out[1]["flags"]) == (0, "abc123", 0)
    assert (out[2]["severity_number"], out[2]["trace_id"]) == (0, None)
    assert (out[3]["severity_text"], out[3]["severity_number"], out[3]["trace_id"]) == (None, None, None)
    assert out[4]["flags"] is None


def test_service_fallbacks_and_body(spark):
    out = normalise(spark, [
        {"resource": {"labels": {"service_name": 7, "job": "j"}}, "jsonPayload": {"service": "", "message": "m"}},
        {"jsonPayload": {"service.name": "dotted", "msg": "x"}, "labels": {"service": "lab"}},
        {"textPayload": "", "jsonPayload": {"message": "ignored"}},
        {"jsonPayload": {"a": 1}},
        {"protoPayload": {"b": [1, 2]}},
    ])
    assert out[0]["service_name"] == "" and out[0]["body"] == "m"
    assert out[1]["service_name"] == "dotted" and out[1]["body"] == "x"
    assert out[2]["body"] is None
    assert json.loads(out[3]["body"]) == {"a": 1}
    assert json.loads(out[4]["body"]) == {"b": [1, 2]}


def test_resource_and_log_attributes(spark):
    out = normalise(spark, [{
        "logName": "organizations/55/logs/run.googleapis.com%2Fstderr",
        "resource": {"type": "k8s_container", "labels": {"clusterUID": "u1", "empty": "", "n": 5}},
        "insertId": "id-1",
        "labels": {"instanceID": "i", "instance_i_d": "second"},
        "httpRequest": {"requestMethod": "GET", "status": "503", "latency": "0.25s",
                        "protocol": "HTTP/1.1", "responseSize": 12.9, "cacheHit": True, "requestSize": "x"},
        "sourceLocation": {"file": "a.py", "line": "42"},
        "operation": {"id": "op", "first": True},
        "jsonPayload": {"http.request.method": "POST", "extra": None, "blank": ""},
    }, {"logName": "projects//logs/x"}])
    ra = json.loads(out[0]["resource_attributes"])
    assert ra == {"gcp.organization": "55", "cloud.resource_id": "run.googleapis.com%2Fstderr",
                  "gcp.resource_type": "k8s_container", "gcp.label.cluster_u_i_d": "u1"}
    la = json.loads(out[0]["log_attributes"])
    assert la["log.record.uid"] == "id-1"
    assert la["gcp.label.instance_i_d"] == "i"
    assert la["http.request.method"] == "GET"
    assert la["http.response.status_code"] == 503
    assert la["http.response.body.size"] == 12
    assert "http.request.body.size" not in la
    assert la["http.request.server.duration"] == 0.25
    assert (la["network.protocol.name"], la["network.protocol.version"]) == ("http", "1.1")
    assert la["gcp.cache.hit"] is True
    assert (la["code.file.path"], la["code.line.number"]) == ("a.py", 42)
    assert (la["gcp.operation.id"], la["gcp.operation.first"]) == ("op", True)
    assert la["extra"] is None and la["blank"] == ""
    assert out[1]["resource_attributes"] is None


def test_non_objects_are_quarantined(spark):
    raw = spark.createDataFrame([(1, "[]"), (2, "null"), (3, '{"insertId": "trunc'), (4, ""), (5, "{}")],
                                "ingest_id long, value string")
    parsed, bad = L.split_objects(raw)
    assert sorted(r[0] for r in bad.collect()) == [1, 2, 3, 4]
    assert [r["ingest_id"] for r in parsed.where("_object").collect()] == [5]


def test_dedupe_keeps_smallest_landing(spark):
    e = {"logName": "projects/p/logs/a", "timestamp": "2026-03-02T00:00:00Z", "insertId": "x"}
    no_id = {"logName": "projects/p/logs/a", "timestamp": "2026-03-02T00:00:00Z"}
    rows = [(5, json.dumps(e)), (3, json.dumps(e)), (3, json.dumps(e)), (9, json.dumps(no_id)),
            (9, json.dumps(no_id)), (10, json.dumps(no_id))]
    raw = spark.createDataFrame(rows, "ingest_id long, value string")
    kept, _ = L.normalize(raw)
    assert sorted(r["ingest_id"] for r in kept.collect()) == [3, 9, 10]


# ---------------------------------------------------------------------------------------
# Plain-Python re-implementation of a few mappings, compared on the odd tables.

TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[Tt ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?([Zz]|[+-]\d{2}:?\d{2})?$")
NUM = {"DEBUG": 5, "INFO": 9, "NOTICE": 10, "WARNING": 13, "ERROR": 17, "CRITICAL": 21, "ALERT": 22,
       "EMERGENCY": 24}


def py_time(s):
    if not isinstance(s, str):
        return None
    m = TS.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    try:
        days = (date(y, mo, d) - date(1970, 1, 1)).days
    except ValueError:
        return None
    if h > 23 or mi > 59 or se > 59:
        return None
    frac = int(m.group(7)[1:].ljust(9, "0")) if m.group(7) else 0
    off = 0
    if m.group(8) and m.group(8) not in "Zz":
        o = m.group(8).replace(":", "")
        off = (int(o[1:3]) * 3600 + int(o[3:5]) * 60) * (-1 if o[0] == "-" else 1)
    return (days * 86400 + h * 3600 + mi * 60 + se - off) * 10**9 + frac


def py_str(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj if isinstance(obj, str) else None


def py_row(doc):
    sev = py_str(doc, "severity")
    tr = py_str(doc, "trace")
    trace = None
    if tr is not None:
        if "/traces/" in tr:
            trace = tr.split("/traces/", 1)[1]
        elif "/" not in tr:
            trace = tr
        trace = trace or None
    rl = ("resource", "labels")
    svc = None
    for path in [rl + ("service_name",), ("jsonPayload", "service"), ("jsonPayload", "service_name"),
                 ("jsonPayload", "serviceName"), ("jsonPayload", "service.name"), ("labels", "service_name"),
                 ("labels", "service"), rl + ("function_name",), rl + ("container_name",), rl + ("job",)]:
        svc = py_str(doc, *path)
        if svc is not None:
            break
    t = py_time(doc.get("timestamp"))
    o = py_time(doc.get("receiveTimestamp"))
    return (t, o if o is not None else t, sev, None if sev is None else NUM.get(sev.upper(), 0), trace, svc)


def test_matches_plain_python_on_odd_tables(spark, data_root):
    path = os.path.join(data_root, "odd", "log_entries.parquet")
    table = pq.read_table(path, columns=["ingest_id", "value"]).to_pylist()
    expected = {}
    for r in table:
        try:
            doc = json.loads(r["value"])
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            expected[r["ingest_id"]] = py_row(doc)
    got = {}
    for r in P.per_landing(
            P.parsed_entries(spark, os.path.join(data_root, "odd")),
            L.event_time().alias("t"), L.observed_time().alias("o"), L.severity_text().alias("s"),
            L.severity_number_of(L.severity_text()).alias("n"), L.trace_id().alias("tr"),
            L.service_name().alias("svc")).collect():
        got[r["ingest_id"]] = (r["t"], r["o"], r["s"], r["n"], r["tr"], r["svc"])
    assert set(got) == set(expected)
    mismatches = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not mismatches[:5]


@pytest.mark.parametrize("job", ["land_logs", "dedupe_logs", "warning_logs_newest"])
def test_jobs_run_on_small_tables(spark, small_dir, job):
    df = getattr(P, job)(spark, small_dir)
    assert df.count() >= 0


def test_newest_logs_total_order(spark, small_dir):
    rows = P.newest_logs(spark, small_dir, max_rows=50).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    times = [r["time_unix_nano"] for r in rows]
    assert times == sorted(times, reverse=True)


def test_reader_rejects_bad_parameters(spark, small_dir):
    with pytest.raises(ValueError):
        P.read_logs(spark, small_dir, max_rows=-1)
    with pytest.raises(ValueError):
        P.read_logs(spark, small_dir, order_by="severity desc")
    with pytest.raises(ValueError):
        P.read_logs(spark, small_dir, start_time="-15x")
    with pytest.raises(ValueError):
        P.filter_by_severity(spark, small_dir, severities=["LOUD"])


def test_land_logs_written_by_date(spark, small_dir):
    df = P.land_logs(spark, small_dir)
    assert df.columns == L.LOG_COLUMNS
    assert df.count() == P.log_rows(spark, small_dir).count()


def test_merged_entries_of_a_date_are_written_together(spark, tmp_path):
    # made-up entries; the second of each pair has no insert id
    def day(first_id):
        entries = [{"timestamp": "2026-03-02T10:00:00Z", "logName": "projects/p/logs/a", "textPayload": "x", **more}
                   for more in ({"insertId": f"i{first_id}"}, {})]
        return spark.createDataFrame([(first_id + i, json.dumps(e)) for i, e in enumerate(entries)], "ingest_id long, value string")

    table = tmp_path / "table"
    P._with_meta(L.normalize(day(0))[0]).coalesce(1).write.partitionBy("event_date").parquet(str(table))
    for _ in range(2):  # the second merge adds nothing
        P.merge_day(spark, day(10), str(table))
        assert spark.read.parquet(str(table)).count() == 4
        assert len(list(table.glob("event_date=2026-03-02/*.parquet"))) == 2
