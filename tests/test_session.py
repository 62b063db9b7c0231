import os

import pyarrow as pa

from stratus.session import BATCH_BYTES, packed, stored, tidied


def test_intermediate_tables_go_when_the_job_is_done(spark, tmp_path):
    kept = {}

    @tidied
    def inner(n):
        return stored(spark.range(n)).union(stored(spark.range(1)))

    @tidied
    def outer(n, fails=False):
        kept["inner"] = inner(n).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(kept["inner"])
        return spark.range(1 // (not fails)).union(inner(n))

    assert sorted(r[0] for r in outer(3).collect()) == [0, 0, 0, 1, 2]
    assert not os.path.exists(kept["inner"])
    try:
        outer(2, fails=True)
    except ZeroDivisionError:
        assert not os.path.exists(kept["inner"])
    assert "/job-" not in stored(spark.range(1)).inputFiles()[0]


def test_long_texts_reach_python_workers_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = stored(spark.range(600).selectExpr("repeat('word ', 10000) AS text")).coalesce(1)
    largest, total = texts.mapInArrow(sizes, "bytes long").selectExpr("max(bytes)", "sum(bytes)").first()
    assert total > 600 * 50_000 and largest < 2 * BATCH_BYTES


def test_small_packed_tables_are_grouped_without_a_shuffle(spark, monkeypatch):
    rows = stored(spark.range(1000).selectExpr("id % 10 AS k", "id").repartition(7, "id"))
    plan = lambda df: df.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan(rows) and "Exchange" not in plan(packed(rows))
    monkeypatch.setattr("stratus.session.PACKED_ROWS", 400)
    assert packed(rows).rdd.getNumPartitions() == min(3, rows.rdd.getNumPartitions())
