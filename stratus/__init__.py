"""Spark-native telemetry engine.

Turns landed cloud telemetry (log entries, time series, alert incidents and policies,
service-topology snapshots, stored API pages) into flat OpenTelemetry-shaped tables, and
turns application tables back into validated, encoded and batched write requests.
Everything is expressed with DataFrame operators so it partitions and scales with Spark.
"""

__version__ = "0.1.0"
