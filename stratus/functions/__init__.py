"""Column-level building blocks: typed JSON lookups, nanosecond times and text rules."""
