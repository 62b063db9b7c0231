"""Ready-to-run jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet folder per landed
table, and returns a DataFrame. Parameters default to the standard report settings below and
can be overridden by keyword.
"""

# Project whose logs and metrics the standard reports read and export to.
PROJECT = "orbital-prod-7731"
# Fixed "now" of the standard reports, so relative windows give repeatable results.
NOW = "2026-03-30T00:00:00Z"
