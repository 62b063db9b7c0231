"""Jobs over stored API responses (``response_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import table_path
from stratus.sources import pages as P
from stratus.sources.landed import read_landed


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_pages(read_landed(spark, data_dir, "response_pages"))


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = parsed(spark, data_dir)
    P.quarantine(pages).write.mode("overwrite").parquet(table_path(spark, "pages_quarantine"))
    return P.unnest(pages)


def api_scan_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    items, failed = P.replay_scans(parsed(spark, data_dir))
    failed.write.mode("overwrite").parquet(table_path(spark, "failed_scans"))
    return items
