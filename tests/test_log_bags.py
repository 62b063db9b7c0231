"""Attribute bags of log entries written by hand for the test, with the JSON they must give."""

import json

import pytest
from pyspark.sql import functions as F

from stratus.operators import logs as L

CASES = {
    "names and labels": (
        {"logName": "projects/shop/logs/web", "insertId": "a1", "labels": {"podName": "p-7", "empty": "", "n": 3},
         "resource": {"type": "gce_instance", "labels": {"instanceId": "42"}}},
        {"gcp.project": "shop", "cloud.resource_id": "web", "gcp.resource_type": "gce_instance",
         "gcp.label.instance_id": "42"},
        {"log.record.uid": "a1", "gcp.label.pod_name": "p-7"}),
    "request": (
        {"httpRequest": {"requestMethod": "GET", "status": "503", "latency": "0.25s", "protocol": "HTTP/1.1",
                         "cacheHit": False, "userAgent": ""}},
        None,
        {"http.request.method": "GET", "http.response.status_code": 503, "http.request.server.duration": 0.25,
         "network.protocol.name": "http", "network.protocol.version": "1.1", "gcp.cache.hit": False}),
    "payload never overwrites": (
        {"insertId": "x", "jsonPayload": {"log.record.uid": "other", "detail": {"k": [1, None]}, "blank": ""},
         "sourceLocation": {"file": "a.py", "line": "12"}, "operation": {"id": "op", "first": True}},
        None,
        {"log.record.uid": "x", "detail": {"k": [1, None]}, "blank": "", "code.file.path": "a.py",
         "code.line.number": 12, "gcp.operation.id": "op", "gcp.operation.first": True}),
    "first written label wins": (
        {"labels": {"pod_name": "first", "podName": "second"},
         "resource": {"labels": {"instance_i_d": "first", "instanceID": "second"}}},
        {"gcp.label.instance_i_d": "first"}, {"gcp.label.pod_name": "first"}),
    "nothing": ({"severity": "INFO"}, None, None),
}


@pytest.fixture(scope="module")
def bags(spark):
    rows = [(i, json.dumps(doc)) for i, (doc, _, _) in enumerate(CASES.values())]
    table, _ = L.normalize(spark.createDataFrame(rows, "ingest_id long, value string"))
    return {r["ingest_id"]: r for r in table.select("ingest_id", "resource_attributes", "log_attributes").collect()}


@pytest.mark.parametrize("name", CASES)
def test_bags(bags, name):
    row = bags[list(CASES).index(name)]
    for column, want in zip(("resource_attributes", "log_attributes"), CASES[name][1:], strict=True):
        assert (row[column] and json.loads(row[column])) == want


def test_one_object_and_nothing_else(spark):
    texts = ['{"a": 1}', ' {"a": 1, "a": 2} ', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "[]", "null", '{"a": 1}<html>', ""]
    from stratus.functions import json as J
    from stratus.session import checkpoint_dir
    checkpoint_dir(spark)
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in table.select(J.parse_object(table["t"]).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_a_bag_computes_its_parts_once(spark):
    from stratus.functions import json as J
    table = spark.createDataFrame([("x",), ("",)], "t string")
    made = table.select(J.bag(J.clean(J.entries(("a", F.reverse("t"))))).alias("bag"))
    assert made._jdf.queryExecution().optimizedPlan().toString().count("reverse(") == 1
    assert [r["bag"] for r in made.collect()] == ['{"a":"x"}', None]


def test_log_name_parts(spark):
    names = {"projects/a/logs/b/logs/c": ("projects", "a", "b/logs/c"), "folders/1\n2/logs/x\n": ("folders", "1\n2", "x\n"),
             "projects//logs/x": None, "projects/logs/x": None, "projects/a/logs/": None, "teams/a/logs/b": None,
             "projects": None, "": None, None: None}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    got = [tuple(r) for r in table.select(*L.log_name_parts(F.col("name"))).collect()]
    assert got == [want or (None, None, None) for want in names.values()]
