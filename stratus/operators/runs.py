"""Runs of consecutive points that meet a condition, in series of any length.

Each series is cut into days. Inside a day, the points since the last one that failed the condition
form a piece. A day needs only a small summary for its neighbours: whether it holds a failing point
and when the run at its end began. From these summaries, one row per series and day, every run that
crosses midnight learns its true start, so no task ever holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import floor_div
from stratus.operators.windows import DAY_NS

c = F.col


def with_run_start(points: DataFrame, keys: list[str], time: str, met: str, chunk_ns: int = DAY_NS) -> DataFrame:
    """The rows whose ``met`` is true, with ``run_start``: the ``time`` of the first row of their run,
    which is broken by any row of the series (equal ``keys``) whose ``met`` is not true."""
    breaks = F.coalesce(~c(met), F.lit(True)).cast("int")
    day = Window.partitionBy(*keys, "_chunk")
    cut = (points.withColumn("_chunk", floor_div(c(time), chunk_ns))
           .withColumn("_piece", F.sum(breaks).over(day.orderBy(time))))
    piece = Window.partitionBy(*keys, "_chunk", "_piece")
    cut = cut.withColumn("_begin", F.min(F.when(c(met), c(time))).over(piece))

    summary = cut.groupBy(*keys, "_chunk").agg(F.max("_piece").alias("_breaks"),
                                               F.max_by(F.when(c(met), c("_begin")), time).alias("_tail"))
    series = Window.partitionBy(*keys).orderBy("_chunk")
    # a chain is a run's days up to one that holds a failing point or follows a day that ended with one
    summary = summary.withColumn("_before", F.lag("_tail").over(series))
    summary = summary.withColumn("_chain", F.sum(((c("_breaks") > 0) | c("_before").isNull()).cast("int")).over(series))
    first = F.min("_tail").over(Window.partitionBy(*keys, "_chain"))
    summary = summary.withColumn("_first", first)
    summary = summary.withColumn("_carried", F.when(c("_before").isNotNull(), F.lag("_first").over(series)))

    carried = summary.where(c("_carried").isNotNull()).select(*keys, "_chunk", "_carried")
    start = F.when(c("_piece") == 0, F.coalesce("_carried", "_begin")).otherwise(c("_begin"))
    return (cut.where(c(met)).join(carried, [*keys, "_chunk"], "left").withColumn("run_start", start)
            .drop("_chunk", "_piece", "_begin", "_carried"))
