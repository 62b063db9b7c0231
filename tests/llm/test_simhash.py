"""SimHash groups against a plain re-computation, on texts and numbers made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from stratus.llm import simhash
from stratus.operators.graph import link_components


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """The first number that each one reaches in steps of at most two bits."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_groups_of_texts_equal_brute_force(spark):
    r = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "Ünï Codé É x", "two words", "x" * 5000]
    for g in range(8):
        base = [f"W{r.randrange(10_000)}" for _ in range(r.randrange(3, 400))]
        for _ in range(12):
            copy = list(base)
            copy[r.randrange(len(copy))] = f"e{r.randrange(5)}"
            texts.append(r.choice([" ", "\n ", "\t"]).join(copy))
    rows = [(i + 1, t, "x") for i, t in enumerate(texts)] + [(None, texts[9], "x"), (None, "alone " * 9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.fingerprint_groups(df).collect()
           if r["doc_id"] is not None}
    prints = [plain_print(t) for t in texts]
    assert got == {i + 1: (f"{p:016x}", g + 1) for i, (p, g) in enumerate(zip(prints, groups_of(prints), strict=True))}
    assert simhash.fingerprint_groups(df.where("doc_id < 0")).collect() == []


@pytest.mark.parametrize("crowd", [1, 16])
def test_links_reach_all_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    r, prints = random.Random(crowd), {0, (1 << 64) - 1}
    for _ in range(25):
        start = r.getrandbits(64)
        for _ in range(r.choice([1, 2, 40])):
            prints.add(start)
            for _ in range(r.randrange(1, 4)):
                start ^= 1 << r.randrange(64)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {row["node"]: row["component"] for row in link_components(links).collect()}
    expected = groups_of(prints)
    pairs = {(found.get(p, p), e) for p, e in zip(signed, expected, strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len(set(expected))


def test_code_words_of_neighbours_meet():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    near = simhash.near_code_words(words)
    for bit in range(23):
        other = simhash.near_code_words(words ^ (1 << bit))
        assert all({*a} & {*b} - {-1} for a, b in zip(near.tolist(), other.tolist(), strict=True))
