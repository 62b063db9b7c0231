"""The text operators against plain re-computations, on rows made up for the test."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from stratus.llm import (bpe, contamination, hashing, jaccard, language, passages, private, quality, sharding, toxicity,
                         transducer, vocabulary)
from stratus.session import stored

#: Two texts of 2,048 letters that sums of powers modulo 2^64 cannot tell apart.
TWINS = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]
ODD = [*TWINS, None, "", " ", "one", "one", "Hello, it's 1999!\n\n  Don't  ", "a" * 3000, "<|endoftext|>x<|endoftext|>", "漢字 é ñ 😀"]


def words(n, seed):
    r = random.Random(seed)
    return [f"w{r.randrange(100_000)}" for _ in range(n)]


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    pieces = ["'s", "the", "a", "aa", " ", "  ", "\n", "1", "22", "é", "漢", "!", "==", "😀", "<|endoftext|>", "ing"]
    return ODD + ["".join(r.choice(pieces) for _ in range(r.randrange(15))) for _ in range(2000)]


@pytest.fixture(scope="module")
def encoded(texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary.default_path()).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


def test_encoding_and_counts_equal_the_library(texts, encoded):
    known = vocabulary.read_vocabulary(vocabulary.default_path())
    assert bpe.encode_slice(known, pa.array(texts)).to_pylist() == encoded
    counts = transducer.count_slice(transducer.Transducer(known), pa.array(texts), known.special)
    assert counts.tolist() == [len(x) for x in encoded]


def test_round_trip_on_spark(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(df)).collect()
    assert [r["decoded"] for r in rows] == [t or "" for t in ODD]
    with pytest.raises(ValueError, match="already has a column"):
        bpe.encode_texts(df.withColumnRenamed("doc_id", "IDS"))


@pytest.mark.parametrize("rare", [1, 16])
def test_similar_groups_equal_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(jaccard, "RARE", rare)
    r, rows = random.Random(1), list(ODD)
    for g in range(12):
        base = words(r.randrange(5, 300), g)
        for _ in range(r.randrange(1, 25)):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 40)):
                copy[r.randrange(len(copy))] = f"e{r.random()}"
            rows.append(" ".join(copy))
    base = words(150, 99)
    for branch in range(30):  # branches too far from each other and from their origin, with near copies each
        start = list(base)
        for _ in range(r.randrange(1, 9)):
            start[r.randrange(150)] = f"b{branch}.{r.randrange(9)}"
        for _ in range(4):
            copy = list(start)
            for _ in range(r.randrange(4)):
                copy[r.randrange(150)] = f"e{r.randrange(99)}"
            rows.append(" ".join(copy))
    sets, root = [shingles(t, 4) for t in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if k == old else k for k in root]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in jaccard.similar_groups(df).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(rows))}
    assert jaccard.similar_groups(df.limit(0)).count() == 0


def test_sketches_rule_out_candidates_but_no_similar_pair(spark):
    r, base = random.Random(3), np.array([random.Random(4).getrandbits(64) for _ in range(300)], np.uint64)
    sets = [np.zeros(0, np.uint64), np.array([2**64 - 1, 0], np.uint64)]
    for _ in range(60):
        kept = base[np.array([r.random() > 0.12 for _ in base])]
        sets.append(np.concatenate([kept, np.array([r.getrandbits(64) for _ in range(r.randrange(40))], np.uint64)]))
    sets = [np.unique(x) for x in sets]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    parity = jaccard.parity_column(np.concatenate(sets), bounds).to_pylist()
    sketches = spark.createDataFrame([(i, len(x), p) for i, (x, p) in enumerate(zip(sets, parity, strict=True))],
                                     "node long, size long, parity array<long>")
    pairs = [(a, b) for a in range(1, len(sets)) for b in range(1, a)]
    shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
    similar = {(a, b) for a, b in pairs if 185 * shared[a, b] >= 85 * (len(sets[a]) + len(sets[b]))}
    found = {tuple(x) for x in jaccard.possible_pairs(
        spark.createDataFrame(pairs, "a long, b long"), sketches, 85).collect()}
    assert similar <= found and len(found) < len(similar) + len(pairs) // 10


def test_items_inside_documents(spark):
    item, short = words(40, 1), "tiny item"
    part = words(200, 2) + item[:36] + words(200, 3)
    docs = [" ".join(part), " ".join(words(300, 4)), short, None, " ".join(words(9, 5) + item[:20])]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, short), (9, None), (10, "")], "item_id long, text string")
    got = {(r["doc"], r["item"], r["n_shared"], r["n_shingles"]) for r in contamination.contained_items(df, items).collect()}
    assert got == {(0, 7, 32, 36), (2, 8, 1, 1)}
    assert contamination.contained_items(df, items.limit(0)).count() == 0


def test_passages_inside_lines_are_found(spark):
    shared = words(55, 1)
    docs = [" ".join(words(150, 10 + i) + (shared if i % 3 == 0 else []) + words(150, 50 + i)) for i in range(12)]
    df = spark.createDataFrame(list(enumerate([*docs, None, ""])), "doc_id long, text string")
    found = passages.repeated_passages(df).collect()
    assert {r["doc_id"] for r in found} == {0, 3, 6, 9}
    assert {r["doc_id"] for r in found if not r["removed"]} == {0}
    assert all(docs[r["doc_id"]][r["start"]:r["end"]] in " ".join(shared) for r in found)


def test_passages_are_reported_whole(spark):
    long, short = words(400, 1), words(24, 2)
    docs = [" ".join(words(40 + i, 10 + i) + (long if i < 3 else short) + words(60, 50 + i)) for i in range(6)]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {(r["doc_id"], docs[r["doc_id"]][r["start"]:r["end"]], r["removed"])
             for r in passages.repeated_passages(df).collect()}
    assert found == {(i, " ".join(long if i < 3 else short), i % 3 > 0) for i in range(6)}


def test_passages_with_changed_words_are_found_whole(spark):
    docs, expected = [], set()
    for i in range(20):
        base = words(60, i)
        for copy in (base, [*base[:29], "changed", *base[30:]]):
            docs.append(" ".join(words(70, 100 + len(docs)) + copy + words(70, 200 + len(docs))))
        expected.add((2 * i + 1, " ".join(copy)))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = passages.repeated_passages(df).collect()
    assert {(r["doc_id"], docs[r["doc_id"]][r["start"]:r["end"]]) for r in found if r["removed"]} == expected


def test_later_copies_that_share_more_are_found_whole(spark):
    shared = words(80, 1)
    docs = [" ".join(words(50, 10 + i) + shared[:80 if i else 68] + words(50, 20 + i)) for i in range(3)]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r["doc_id"]: docs[r["doc_id"]][r["start"]:r["end"]]
             for r in passages.repeated_passages(df).collect() if r["removed"]}
    assert found == {1: " ".join(shared[:68]), 2: " ".join(shared)}


def test_short_texts_are_compared_whole(spark):
    short, tiny, base = [words(10 + i, i) for i in range(12)], words(3, 20), words(48, 21)
    docs = [" ".join(words(90, 30 + i) + x + words(90, 60 + i)) for i, x in enumerate(short)]
    docs += [" ".join(x) for x in [*short, tiny, tiny, base, ["other", "start", *base[2:]]]]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {(r["doc_id"], docs[r["doc_id"]][r["start"]:r["end"]])
             for r in passages.repeated_passages(df).collect() if r["removed"]}
    assert {(12 + i, " ".join(x)) for i, x in enumerate(short)} | {(25, " ".join(tiny))} <= found
    assert {i for i, _ in found} == {*range(12, 24), 25, 27}


def test_an_earlier_text_with_part_of_a_passage_hides_nothing(spark):
    shared = words(30, 1)
    for part in (8, 15, 20):
        for start in range(0, 30 - part, 5):
            docs = [" ".join(words(60, 10 + i) + x + words(60, 20 + i))
                    for i, x in enumerate((shared[start:start + part], shared, shared))]
            keys = [set(band_keys(x)) for x in docs]
            assert keys[1] & keys[2] and (part > 15 or not keys[0] & (keys[1] | keys[2]))
    docs = [" ".join(words(60, 10 + i) + x + words(60, 20 + i)) for i, x in enumerate((shared[11:19], shared, shared))]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {(r["doc_id"], docs[r["doc_id"]][r["start"]:r["end"]], r["removed"])
             for r in passages.repeated_passages(df).collect()}
    assert found == {(1, " ".join(shared), False), (2, " ".join(shared), True)}


def band_keys(text):
    found = hashing.words_of(*hashing.flat_bytes(pa.array([text])))
    _, first = passages.band_places(found)
    return hashing.run_hashes(found, first, np.full(len(first), passages.BAND_WORDS)).tolist()


def test_repeated_passages_equal_brute_force(spark):
    """Every word in a run of 23 or more that an earlier text holds is removed, and no word outside a run of 16."""
    r = random.Random(3)
    pool = [words(r.randrange(16, 70), 1000 + i) for i in range(12)]
    texts = []
    for i in range(60):
        parts = []
        for k in range(r.randrange(1, 4)):
            piece = r.choice(pool)
            cut = r.randrange(len(piece) // 2)
            parts += words(r.randrange(30, 60), 5000 + 10 * i + k) + piece[cut:] + words(r.randrange(30, 60), 9000 + 10 * i + k)
        texts.append(parts)
    texts += [texts[0], texts[0], [], ["one"], ["one"]]
    rows = [(i, " ".join(x)) for i, x in enumerate(texts)] + [(None, " ".join(texts[1])), (70, None)]
    df = spark.createDataFrame([(*x, 0, 0) for x in rows], "doc_id long, text string, key int, first int")
    removed = [set() for _ in texts]
    for row in passages.repeated_passages(df).where("removed").collect():
        before = len(rows[row["doc_id"]][1][:row["start"]].split())
        inside = len(rows[row["doc_id"]][1][row["start"]:row["end"]].split())
        removed[row["doc_id"]] |= set(range(before, before + inside))

    def repeated(length):
        seen, found = set(), []
        for x in texts:
            own = [tuple(x[i:i + length]) for i in range(len(x) - length + 1)]
            found.append({i + k for i, run in enumerate(own) if run in seen for k in range(length)})
            seen |= set(own)
        return found

    certain, possible = repeated(23), repeated(16)
    missed = sum(len(a - b) for a, b in zip(certain, removed, strict=True))
    assert missed <= 0.02 * sum(map(len, certain))
    assert all(b <= a for a, b in zip(possible[:-1], removed[:-1], strict=True)) and removed[-1] == {0}
    assert passages.repeated_passages(df.limit(0)).count() == 0


def test_patterns_for_personal_data(spark):
    text = "Mail ab@c.de, call +1 (269) 555-3296; host 10.0.0.256 or 10.0.0.1. Card 4111 1111 1111 1111. Again 555-3296."
    field = private.fit_field([text])
    found = [(k, text[a:b]) for k, a, b in private.private_spans(field, text)]
    assert found == [("email", "ab@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (269) 555-3296"), ("linked", "555-3296")]
    clean = private.redacted(spark.createDataFrame([(text,), (None,), ("",)], "text string"), field).collect()
    assert "3296" not in clean[0]["text"] and [r["text"] for r in clean[1:]] == [None, ""]


def test_quality_counts_and_cutoffs(spark):
    good = [(i, " ".join(words(80, i)), "en", "a") for i in range(150)]
    bad = [(1000, " ".join(w + "###" for w in words(80, 7)), "en", "a"), (1001, "a b c " * 40, None, None),
           (1002, None, "en", None), (1003, "x\nx\n\n y\ny", "en", "a")]
    rows = {r["doc_id"]: r for r in quality.judged(
        spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")).collect()}
    assert all(rows[i]["kept"] for i in range(150)) and not any(rows[i]["kept"] for i in range(1000, 1004))
    assert (rows[1000]["n_symbols"], rows[1001]["n_repeat_words"], rows[1003]["n_dup_lines"]) == (240, 120, 1)


def test_filters_decide_by_row(spark):
    good, item = [" ".join(words(80, i)) for i in range(4)], " ".join(words(20, 9))
    schema = "doc_id long, text string, lang string, source string"

    def kept(stage, rows):
        return sorted(((r["doc_id"], r["text"]) for r in stage(
            spark.createDataFrame([(i, t, "en", "a") for i, t in rows], schema)).collect()), key=str)

    repeated = [(1, good[0]), (1, good[0]), (None, good[0]), (2, good[1]), (2, good[2]), (None, good[3]), (None, good[3])]
    assert kept(lambda df: corpus_pipeline.keep_one_per_group(spark, df, ""), repeated) == sorted(
        [(1, good[0]), (2, good[1]), (2, good[2]), (None, good[3])], key=str)
    assert kept(quality.passing, [(1, good[0]), (1, "too short"), (None, "too short"), (None, good[1])]) == sorted(
        [(1, good[0]), (None, good[1])], key=str)
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert kept(lambda df: contamination.without_items(df, items), [
        (1, good[0]), (1, good[1] + " " + item), (None, item), (None, good[2])]) == sorted(
        [(1, good[0]), (None, good[2])], key=str)


def test_filters_store_no_copy_of_the_texts(spark, tmp_path, monkeypatch):
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([(i, " ".join(words(80, i % 40)), "en", "a") for i in range(60)], schema).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    items = spark.createDataFrame([(7, " ".join(words(20, 99)))], "item_id long, text string")
    columns = []
    for module in (quality, contamination, corpus_pipeline):
        monkeypatch.setattr(module, "stored", lambda df: columns.extend(df.columns) or stored(df))
    assert quality.passing(docs).count() == contamination.without_items(docs, items).count() == 60
    assert corpus_pipeline.keep_one_per_group(spark, docs, "").count() == 40
    assert columns and "text" not in columns


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, 1 + i % 97, "en" if i % 3 else None, "same") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, size long, lang string, source string")
    dealt = sharding.with_slots(sharding.kd_shards(df, 6, "size", ["size", "lang", "source"])).toPandas()
    sums = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 3000 and len(sums) == 6 and sums.max() - sums.min() < 6 * 97
    assert all(sorted(g) == list(range(len(g))) for _, g in dealt.groupby("shard")["slot"])


def test_toxicity_on_held_out_texts():
    rows = [" ".join(words(60, i) + (["vile", "scum", "rotten"] if i % 5 == 0 else [])) for i in range(1500)]
    toxic = np.array([i % 5 == 0 for i in range(1500)], int)
    train = pa.array(rows[:1000])
    chance = toxicity.reached(toxicity.fit(train, toxicity.grades_of(train, toxic[:1000])), pa.array(rows[1000:]))
    assert (((chance[:, 0] > toxicity.TOXIC_FROM) == toxic[1000:]).mean()) > 0.99
    assert (np.diff(chance, axis=1) <= 0).all()


def test_hosts_and_markup_decide_where_text_is_missing(spark):
    samples = {"en": "the quick brown fox and the lazy dog ", "de": "der schnelle braune Fuchs und der faule Hund "}
    docs = [(i, samples[lang] * 5, lang) for i, lang in enumerate(["en", "de"] * 20)]
    model = language.fit_trigrams(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    pages = [(i, f"http://a.{lang}/x", f"<html lang='{lang}'><p>{samples[lang] * 3}</p>") for i, lang in
             enumerate(["en", "de"] * 20)] + [(100, "http://a.de/y", ""), (101, None, None)]
    got = {r["page_id"]: r["lang"] for r in language.page_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert got[100] == "de" and len(got) == 42 and all(got[i] == ("en", "de")[i % 2] for i in range(40))


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": pa.array(["x" * 10, None, "y" * 50, ""] * 5)})
    parts = list(hashing.slices(iter([batch]), limit=30))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()


def test_a_name_from_an_address_is_found_again():
    """Names and addresses made up for the test."""
    text = "Write to anna.schmidt@x.de or to support@x.de.\nAnna.Schmidt (anna.schmidt) asks for support."
    field = private.fit_field([text])
    found = [text[a:b] for kind, a, b in private.private_spans(field, text) if kind == private.LINKED]
    assert found == ["Anna.Schmidt", "anna.schmidt"]


def test_pages_without_a_known_language(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://x.de", "<html lang='de'>")], "page_id long, url string, html string")
    (row,) = language.page_languages(pages, language.fit_trigrams(docs)).collect()
    assert tuple(row) == (1, None, None, None, "de")


@pytest.mark.parametrize("job", [lambda docs: jaccard._prefixes(docs, 4, 85), lambda docs: jaccard._sets(docs, 4)])
def test_hashing_shingles_takes_little_memory(job):
    class Docs:
        """Hands out the function that would run on the rows."""
        schema = T.StructType([T.StructField("id", T.LongType())])

        def select(self, *_):
            return self

        def mapInArrow(self, run, _):
            return run

    texts = [" ".join(f"w{i * 7 + j}" for j in range(300)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(2000)), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in job(Docs())(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000
    assert peak < 40 << 20
