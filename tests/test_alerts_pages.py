"""Alerts, policies and stored pages, on documents made up for the test."""

import json
from stratus.sources import pages as P


def test_chain_replay_stops_at_repeated_cursor(spark):
    pages = [
        (1, "s", "entries", None, json.dumps({"entries": [{"i": 1}, 5], "nextPageToken": "A"})),
        (2, "s", "entries", "A", json.dumps({"entries": [], "nextPageToken": "B"})),
        (3, "s", "entries", "B", json.dumps({"entries": [{"i": 2}], "nextPageToken": "A"})),
        (4, "t", "entries", None, "not json"),
    ]
    df = spark.createDataFrame(pages, "page_id long, scan_id string, kind string, request_token string, body string")
    items, failed = P.replay_scans(P.parse_pages(df))
    got = sorted((r["scan_id"], r["page_no"], r["pos"]) for r in items.collect())
    assert got == [("s", 0, 0), ("s", 2, 0)]
    assert [r["scan_id"] for r in failed.collect()] == ["t"]
    unnested = P.unnest(P.parse_pages(df)).collect()
    assert sorted((r["page_id"], r["pos"]) for r in unnested) == [(1, 0), (3, 0)]
