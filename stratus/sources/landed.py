"""Landed telemetry tables, read with fixed schemas (never inferred).

Each table lands one wire document per row. Declaring the schema up front keeps the read
independent of whatever a file's footer claims and lets Parquet prune to the columns used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus.session import checkpoint_dir

LANDED_DOCUMENTS = T.StructType([
    T.StructField("ingest_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "log_entries": T.StructType([
        T.StructField("ingest_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "time_series": LANDED_DOCUMENTS,
    "incidents": LANDED_DOCUMENTS,
    "alert_policies": LANDED_DOCUMENTS,
    "topology_snapshots": T.StructType([
        T.StructField("snapshot_id", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "response_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("scan_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("request_token", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "app_logs": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("observed_time_unix_nano", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("severity_number", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("service_namespace", T.StringType()),
        T.StructField("service_instance_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("trace_sampled", T.BooleanType()),
        T.StructField("insert_id", T.StringType()),
        T.StructField("log_id", T.StringType()),
        T.StructField("log_name", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_attributes", T.StringType()),
        T.StructField("log_attributes", T.StringType()),
    ]),
    "metric_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("time_unix_nano", T.LongType()),
        T.StructField("start_time_unix_nano", T.LongType()),
        T.StructField("metric_kind", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("service_namespace", T.StringType()),
        T.StructField("service_instance_id", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("resource_attributes", T.StringType()),
        T.StructField("metric_attributes", T.StringType()),
    ]),
}


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else (
        data_dir.rstrip("/") + f"/{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table from ``<data_dir>/<name>.parquet`` with its fixed schema.

    Also makes sure the session has its shared checkpoint folder, which jobs use to cut
    lineage."""
    checkpoint_dir(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_landed_stream(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: each new Parquet file in the folder is new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)
