"""Continuous jobs over landed files.

Every job reads its landed table as a file stream (each new file is new input) and runs with a
checkpoint in the shared folder, so a restart resumes after the last committed micro-batch. The log
and point streams run the batch operators on each micro-batch and write its output into a folder
keyed by its batch id, which a replay of that batch overwrites, so replays never duplicate rows;
de-duplication against earlier batches is an anti-join on the stored keys.

Error counts and aligned metrics are streams of their own over these tables. What they know of
windows and buckets that can still change lies in Spark's state store, by event time.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.times import ns_to_date, ns_to_timestamp
from stratus.operators import logs as L
from stratus.operators import metrics as M
from stratus.sources.landed import SCHEMAS

c = F.col


#: Landed files of up to this size together make one micro-batch, unless their number is limited.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A landed table as a file stream. ``path`` is a folder that receives files, or a single
    file, which is then watched in its folder by name. Every micro-batch has its price, as it looks
    at what earlier ones stored. Without ``max_files_per_trigger`` their number follows the amount
    of data that waits, not into how many files it was cut."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def run_to_completion(writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


#: The log table as the stream stores it: the log columns, the keys of repeats, and the folders.
STORED_LOGS = T.StructType([
    *L.LOG_SCHEMA.fields, T.StructField("_log_name", T.StringType()), T.StructField("_insert_id", T.StringType()),
    T.StructField("_ingest_id", T.LongType()), T.StructField("batch_id", T.LongType()),
    T.StructField("event_date", T.DateType())])


def error_windows(rows: DataFrame, min_severity_number: int = 17, window: str = "1 minute") -> DataFrame:
    """Error-class entries per service and tumbling event-time window."""
    errors = rows.where((c("severity_number") >= min_severity_number) & c("time_unix_nano").isNotNull())
    return errors.groupBy(F.window(ns_to_timestamp(c("time_unix_nano")), window).start.alias("window_start"),
                          "service_name").agg(F.count(F.lit(1)).alias("error_count"))


def stream_logs(spark: SparkSession, source: str, output: str, checkpoint: str,
                max_files_per_trigger: int | None = 1, max_batches: int | None = None) -> DataFrame:
    """Append normalised, de-duplicated log rows to ``output`` as files arrive.

    Each micro-batch runs the batch normalisation, then drops entries whose (log name, time,
    insert id) — or, for entries without one, whose landing id — an earlier micro-batch
    already wrote. Rows go to ``output/batch_id=N`` by event date, so a replayed batch
    overwrites its own attempt and rows already written are never rewritten; lateness never
    drops a row. Non-object values go to ``output_quarantine/batch_id=N``. With ``max_batches``
    the stream stops after that many micro-batches; the next call reads on from there.
    """
    stream = read_stream(spark, source, "log_entries", max_files_per_trigger)
    begun: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        begun.append(batch_id)
        if max_batches is not None and len(begun) > max_batches:
            raise StopIteration("enough micro-batches")  # this one is not committed and comes again
        rows, bad = L.normalize(batch.select("ingest_id", "value"))
        bad.write.mode("overwrite").parquet(f"{output}_quarantine/batch_id={batch_id}")
        rows = rows.select(*L.LOG_COLUMNS, c("log_name").alias("_log_name"), c("insert_id").alias("_insert_id"),
                           c("ingest_id").alias("_ingest_id"),
                           ns_to_date(c("time_unix_nano")).alias("event_date"))
        if batch_id > 0:
            # a replayed batch must not see its own earlier attempt
            earlier = spark.read.schema(STORED_LOGS).parquet(output).where(c("batch_id") < batch_id)
            keyed = c("time_unix_nano").isNotNull() & c("_insert_id").isNotNull()
            new, old = rows.where(keyed).alias("new"), earlier.where(keyed).alias("old")
            same = c("new._log_name").eqNullSafe(c("old._log_name"))
            for key in ("event_date", "time_unix_nano", "_insert_id"):
                same = same & (c(f"new.{key}") == c(f"old.{key}"))
            seen_ids = earlier.where(~keyed).select("_ingest_id")
            rows = (new.join(old, same, "left_anti")
                    .unionByName(rows.where(~keyed).join(seen_ids, "_ingest_id", "left_anti")))
        # dealt by date first, so that a task does not write a file for every date
        (rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date")
         .parquet(f"{output}/batch_id={batch_id}"))

    try:
        run_to_completion(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    except StreamingQueryException:
        if max_batches is None or len(begun) <= max_batches:
            raise
    return spark.read.schema(STORED_LOGS).parquet(output).select(*L.LOG_COLUMNS)


def reconciled(streamed: DataFrame, landed: DataFrame) -> DataFrame:
    """Per event date the rows of both log tables and how many only one of them has. Whole rows are
    compared, each as often as it occurs; JSON bags count as equal if their values are."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        row = F.to_json(F.struct(*[F.coalesce(F.to_json(F.try_parse_json(x)), c(x)).alias(x) if x.endswith("_attributes")
                                   else c(x) for x in L.LOG_COLUMNS]))
        return (df.groupBy(ns_to_date(c("time_unix_nano")).alias("event_date"), F.sha2(row, 256).alias("row"))
                .agg(F.count("*").alias(name)))

    both = counted(landed, "l").withColumn("s", F.lit(0)).unionByName(counted(streamed, "s").withColumn("l", F.lit(0)))
    both = both.groupBy("event_date", "row").agg(F.sum("l").alias("l"), F.sum("s").alias("s"))
    return both.groupBy("event_date").agg(
        F.sum("l").alias("land_rows"), F.sum("s").alias("stream_rows"),
        F.sum(F.greatest(c("l") - c("s"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(c("s") - c("l"), F.lit(0))).alias("extra_rows"))


def stream_error_counts(spark: SparkSession, logs: str, output: str, checkpoint: str, delay: str = "45 days",
                        complete: bool = True) -> DataFrame:
    """Error-class entries per service in one-minute event-time windows, over the log table that
    :func:`stream_logs` keeps in ``logs``. Call it after that stream, not beside it.

    Open windows lie in Spark's state. Each one is written once, when the watermark has passed it:
    the newest event time seen less ``delay``, which must cover the latest arrivals. With
    ``complete`` the input counts as ended: a mark that is ``delay`` ahead of the newest entry closes
    all windows. Entries that still arrive for them later are too late.
    """
    def times(rows: DataFrame) -> DataFrame:
        return rows.select(ns_to_timestamp(c("time_unix_nano")).alias("time"), "service_name", "is_mark")

    marks = output + "_marks"
    mark_schema = "time_unix_nano long, service_name string, is_mark boolean"
    spark.createDataFrame([], mark_schema).write.mode("append").parquet(marks)  # the folder must exist
    entries = (spark.readStream.schema(STORED_LOGS).parquet(logs)
               .where((c("severity_number") >= 17) & c("time_unix_nano").isNotNull()))
    both = times(entries.withColumn("is_mark", F.lit(False))).unionByName(
        times(spark.readStream.schema(mark_schema).parquet(marks)))
    # marks are left out only after the aggregation: a filter on them must not reach the scan
    counts = (both.withWatermark("time", delay).groupBy(F.window("time", "1 minute").alias("w"), "service_name")
              .agg(F.count_if(~c("is_mark")).alias("error_count")).where("error_count > 0")
              .select(c("w.start").alias("window_start"), "service_name", "error_count"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint)
    run_to_completion(writer)
    if complete:
        newest = spark.read.schema(STORED_LOGS).parquet(logs).agg(F.max("time_unix_nano")).first()[0]
        ahead = F.expr(f"timestamp_micros({(newest or 0) // 1000}) + interval {delay} + interval 2 minutes")
        mark = spark.range(1).select((F.unix_micros(ahead) * 1000).alias("time_unix_nano"),
                                     F.lit(None).cast("string").alias("service_name"), F.lit(True).alias("is_mark"))
        known = spark.read.schema(mark_schema).parquet(marks)
        if newest is not None and known.join(mark, "time_unix_nano").isEmpty():
            mark.write.mode("append").parquet(marks)
            run_to_completion(writer)
    return spark.read.schema("window_start timestamp, service_name string, error_count long").parquet(output)


def stream_metric_points(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parse landed time series continuously: quarantine per micro-batch and store each
    batch's points under its batch id. Returns the stored points."""
    stream = read_stream(spark, source, "time_series", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = M.parse_documents(batch)
        docs.where(c("error").isNotNull()).select("ingest_id", c("error").alias("reason")).write \
            .mode("overwrite").parquet(f"{output}_quarantine/batch_id={batch_id}")
        M.explode_points(docs).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_to_completion(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return spark.read.parquet(output).drop("batch_id")


def stream_metric_alignment(spark: SparkSession, points: str, output: str, checkpoint: str, period_s: int = 300,
                            delay: str = "45 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-series alignment over the points that :func:`stream_metric_points` keeps in ``points``.

    Spark's state holds the points of every bucket that may still change, so a point landed again
    with another value replaces the earlier one. A micro-batch aligns only the buckets that it
    touched and writes them to ``output/batch_id=N``; of a bucket written several times the last one
    counts. Buckets older than the newest one less ``delay`` leave the state: a point that arrives
    later than that is dropped.
    """
    stored = spark.read.parquet(points).schema
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    point = F.struct("time_unix_nano", "ingested_at", "ingest_id", "int_value", "double_value")
    buckets = (reader.parquet(points)
               .withColumn("bucket", ns_to_timestamp(M.bucket_end(c("time_unix_nano"), period_s)))
               .withWatermark("bucket", delay).groupBy("bucket", *M.SERIES).agg(F.collect_set(point).alias("points")))

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = M.latest_per_point(batch.select(*M.SERIES, F.explode("points").alias("p")).select(*M.SERIES, "p.*"))
        M.align_series(touched, period_s).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_to_completion(buckets.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", checkpoint))
    written = spark.read.parquet(output)
    keys = [*M.SERIES, "bucket_end_unix_nano"]
    values = [name for name in written.columns if name not in (*keys, "batch_id")]
    return (written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
            .select(*keys, "last.*"))


def stream_export(spark: SparkSession, source: str, table: str, deliver, id_col: str, output: str,
                  checkpoint: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run an export per micro-batch into ``output/batch_id=N`` (overwritten on replay) and
    return every receipt. Copies of a row keep numbering across micro-batches, so insert ids
    do not depend on batch boundaries."""
    stream = read_stream(spark, source, table, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        base = f"{output}/batch_id={batch_id}"
        deliver(batch, batch_id, base)

    run_to_completion(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    receipts = spark.read.parquet(f"{output}/*/receipts")
    return receipts.select(id_col, "receipt")
