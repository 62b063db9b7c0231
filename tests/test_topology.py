"""Protobuf snapshot decoding and graph analytics, on snapshots encoded by the test."""

import json
import struct


from stratus.operators import graph as G


def varint(n):
    out = b""
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out += bytes([b | 0x80])
        else:
            return out + bytes([b])


def field(num, payload):
    if isinstance(payload, str):
        payload = payload.encode()
    return varint(num << 3 | 2) + varint(len(payload)) + payload


def value(v):
    if v is None:
        return varint(1 << 3) + varint(0)
    if isinstance(v, bool):
        return varint(4 << 3) + varint(int(v))
    if isinstance(v, (int, float)):
        return varint(2 << 3 | 1) + struct.pack("<d", float(v))
    if isinstance(v, str):
        return field(3, v)
    if isinstance(v, dict):
        return field(5, struct_msg(v))
    return field(6, b"".join(field(1, value(x)) for x in v))


def struct_msg(d):
    return b"".join(field(1, field(1, k) + field(2, value(v))) for k, v in d.items())


def node(nid, labels, props):
    return field(1, field(3, struct_msg(props)) + field(4, nid) + b"".join(field(5, x) for x in labels))


def edge(src, dst, etype, props):
    return field(2, field(5, struct_msg(props)) + field(6, src) + field(7, dst) + field(8, etype)
                 + field(9, field(1, "l1")) + varint(99 << 3) + varint(5))


def snapshot(*items):
    return field(1, b"".join(items))


def brute_reach(edges):
    adj = {}
    for s, t in edges:
        adj.setdefault(s, set()).add(t)
    out = {}
    for v in {x for e in edges for x in e}:
        seen, frontier, depth = {}, {v}, 0
        while frontier:
            depth += 1
            nxt = set()
            for u in frontier:
                for w in adj.get(u, ()):
                    if w not in seen:
                        seen[w] = depth
                        nxt.add(w)
            frontier = nxt
        out[v] = seen
    return out


def test_reachability_and_components(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "e"), ("f", "g")]
    deps = spark.createDataFrame([("s", a, b) for a, b in pairs], "snapshot_id string, source_service string, target_service string")
    reach = {(r["src"], r["dst"]): r["hops"] for r in G.reachability(G.edge_list(deps)).collect()}
    want = {(s, t): h for s, m in brute_reach(pairs).items() for t, h in m.items()}
    assert reach == want
    comps = {r["service"]: r["component_id"] for r in G.components(G.edge_list(deps), G.vertices(deps)).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}


def test_cycles_equal_mutual_reachability(spark):
    import random
    from stratus.plans import topology
    r, edges = random.Random(6), set()
    for snapshot in ("s1", "s2", "s3"):
        nodes = [f"n{i:02}" for i in range(16)]
        edges |= {(snapshot, r.choice(nodes), r.choice(nodes)) for _ in range(r.choice([14, 20, 30]))}
    edges |= {("s4", "a", "b"), ("s4", "b", "c"), ("s5", "x", "x")}
    reach = {(s, a, b) for s, a, b in edges}
    while more := {(s, a, d) for s, a, b in reach for t, x, d in edges if (s, b) == (t, x)} - reach:
        reach |= more
    expected = set()
    for s, a in {(s, a) for s, a, b in reach if (s, b, a) in reach}:
        group = {b for t, x, b in reach if (t, x) == (s, a) and (s, b, a) in reach}
        expected.add((s, a, min(group), len(group)))
    got = topology.cycles(spark.createDataFrame(sorted(edges), "snapshot_id string, src string, dst string")).collect()
    assert {tuple(x) for x in got} == expected and len(got) == len(expected) > 8


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    nodes = [f"n{i}" for i in range(8)]
    ring = [("s", a, b) for a, b in zip(nodes, nodes[1:] + nodes[:1], strict=True)]
    found = G.strong_components(spark.createDataFrame(ring, "snapshot_id string, src string, dst string"))
    assert sorted(tuple(r) for r in found.collect()) == [("s", n, "n0") for n in nodes]
    found.explain("cost")
    shown = capsys.readouterr().out
    assert "sizeInBytes=" in shown and "E+" not in shown  # an exponent stands for over 2,000 EiB
