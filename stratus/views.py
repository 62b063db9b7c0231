"""Named SQL views over the landed tables, sharing one set of options.

``attach(spark, "ops", data_dir, project=..., start_time="-7d")`` registers
``ops_logs_entries``, ``ops_alerts_open``, ``ops_alerts_policies`` and
``ops_service_map_dependencies``. The filter, time window and order apply to the log view;
the row cap applies to all four. Unknown options are rejected. Relative times count back from the
time of each query, unless ``now`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import filters
from stratus.operators import logs as L
from stratus.plans import PROJECT, alerts, topology
from stratus.plans import logs as log_jobs

OPTIONS = {"project", "resource_names", "filter", "start_time", "end_time", "now", "order_by", "max_rows"}
VIEWS = ["logs_entries", "alerts_open", "alerts_policies", "service_map_dependencies"]


def attach(spark: SparkSession, name: str, data_dir: str, **options) -> list[str]:
    unknown = set(options) - OPTIONS
    if unknown:
        raise ValueError(f"unknown attach options: {sorted(unknown)}")
    project = options.get("project", PROJECT)
    names = options.get("resource_names") or [f"projects/{project}"]
    now = options.get("now")
    order_by = options.get("order_by", "timestamp desc")
    max_rows = int(options.get("max_rows", 0))
    filters.check_cap(order_by, max_rows)
    start, end = options.get("start_time"), options.get("end_time")
    filters.window_bounds(start, end, 0 if now is None else now)

    def chosen(entries: DataFrame) -> DataFrame:
        entries = filters.resource_scope(entries, names)
        return filters.time_window(entries, start, end, now) if start or end else entries

    logs = log_jobs.log_rows(spark, data_dir, within=chosen)
    if options.get("filter"):
        logs = filters.filter_predicate(logs, options["filter"])
    if max_rows:
        logs = filters.top_rows(logs, order_by, max_rows)
    logs = logs.select(*L.LOG_COLUMNS)
    tables = {
        "logs_entries": logs,
        "alerts_open": alerts.read_open_alerts(spark, data_dir),
        "alerts_policies": alerts.read_alert_policies(spark, data_dir),
        "service_map_dependencies": topology.read_service_dependencies(spark, data_dir),
    }
    created = []
    for view, df in tables.items():
        if max_rows and view != "logs_entries":
            df = df.limit(max_rows)
        full = f"{name}_{view}"
        df.createOrReplaceTempView(full)
        created.append(full)
    return created


def detach(spark: SparkSession, name: str) -> None:
    for view in VIEWS:
        spark.catalog.dropTempView(f"{name}_{view}")


def catalog_summary(spark: SparkSession, name: str):
    """One row per attached view with its row count, through Spark SQL."""
    parts = [f"SELECT '{name}_{v}' AS view_name, count(*) AS row_count FROM {name}_{v}" for v in VIEWS]
    return spark.sql(" UNION ALL ".join(parts))


def attach_catalog(spark: SparkSession, data_dir: str, name: str = "gcloud") -> DataFrame:
    attach(spark, name, data_dir)
    return catalog_summary(spark, name)
