"""Sources: landed telemetry tables, stored API pages, topology snapshots, written requests."""
