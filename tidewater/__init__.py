"""tidewater: brand-sales event processing on Spark SQL and Structured Streaming.

Every job is a function of ``(spark, base_dir)`` built from plain
``DataFrame -> DataFrame`` steps.  Order-dependent logic (running aggregates,
watermarks, count windows, sessions, as-of joins) takes the arrival order as a
column and runs as a segmented prefix scan, so a hot key or an order over all
keys is spread over many tasks instead of one.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
