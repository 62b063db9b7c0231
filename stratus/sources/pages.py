"""Stored API responses: unnesting pages and replaying paged scans.

``unnest_pages`` explodes every stored page. ``replay_scans`` follows each stored cursor
chain as the paged scan would: the chain walk runs per scan over page metadata only
(ids and cursors, a few bytes per page), and items are attached afterwards by a join on the
page id, so no scan's item payloads pass through one Python group.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import json as J

# Ship this module's code with the task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

c = F.col
KINDS = ["entries", "timeSeries", "alerts", "alertPolicies"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``doc`` (NULL for a body that is not JSON), ``items`` (the array under the page's
    kind) and ``next_page_token`` (NULL when absent or empty)."""
    doc = J.parse_document(c("body"))
    items: Column = F.lit(None).cast("array<variant>")
    for k in reversed(KINDS):
        items = F.when(c("kind") == k, F.when(J.is_array(c("doc"), k),
                                              F.try_variant_get(c("doc"), J.path(k), "array<variant>"))
                       ).otherwise(items)
    return (pages.withColumn("doc", doc).withColumn("items", items)
            .withColumn("next_page_token", F.nullif(J.get_str(c("doc"), "nextPageToken"), F.lit(""))))


def unnest(parsed: DataFrame) -> DataFrame:
    """One row per object item: page_id, scan_id, kind, pos, item, next_page_token."""
    rows = parsed.where(c("doc").isNotNull()).select(
        "page_id", "scan_id", "kind", "next_page_token", F.posexplode("items").alias("pos", "v"))
    return rows.where(F.schema_of_variant(c("v")).startswith("OBJECT")).select(
        "page_id", "scan_id", "kind", c("pos").cast("int").alias("pos"), F.to_json(c("v")).alias("item"),
        "next_page_token")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(c("doc").isNull()).select("page_id", F.lit("body is not JSON").alias("reason"))


CHAIN_SCHEMA = "scan_id string, page_id long, page_no int, error string"


def _walk(meta: pd.DataFrame) -> pd.DataFrame:
    """Follow one scan's cursor chain over its page metadata."""
    scan = meta["scan_id"].iloc[0]
    meta = meta.sort_values("page_id")
    by_token: dict = {}
    for row in meta.itertuples(index=False):
        key = row.request_token if isinstance(row.request_token, str) else None
        by_token.setdefault(key, row)
    out = []
    requested = {None}
    page = by_token.get(None)
    page_no = 0
    while page is not None:
        if not page.is_json:
            out.append((scan, int(page.page_id), page_no, "page body is not JSON"))
            break
        out.append((scan, int(page.page_id), page_no, None))
        token = page.next_page_token if isinstance(page.next_page_token, str) else None
        if not token or token in requested:
            break
        requested.add(token)
        page = by_token.get(token)
        page_no += 1
    return pd.DataFrame(out, columns=["scan_id", "page_id", "page_no", "error"])


def replay_scans(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(items the scans would have read: scan_id, page_no, pos, item; failed scans)."""
    meta = parsed.select("scan_id", "page_id", "request_token", "next_page_token",
                         c("doc").isNotNull().alias("is_json"))
    chain = meta.groupBy("scan_id").applyInPandas(_walk, CHAIN_SCHEMA)
    visited = chain.where(c("error").isNull()).select("page_id", "page_no")
    failed = chain.where(c("error").isNotNull()).select("scan_id", c("error").alias("reason"))
    items = unnest(parsed).join(visited, "page_id").select("scan_id", "page_no", "pos", "item")
    return items, failed
