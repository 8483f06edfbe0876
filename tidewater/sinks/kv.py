"""Key-value store entries: plain values and hash fields, latest value per entry.

Entries are ``(kv_key, field, value)``; a null field is a plain value
(``SET kv_key value``), otherwise a hash field (``HSET kv_key field value``).
The latest entry per ``(kv_key, field)`` is chosen in Spark, so the store
receives one write per entry whatever the input order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.changelog import latest_per_key


def latest_entries(entries: DataFrame, order: Column) -> DataFrame:
    """One row per ``(kv_key, field)``: the value with the largest ``order``."""
    return latest_per_key(entries.withColumn("_tw_order", order), ["kv_key", "field"], [F.col("_tw_order")], ["value"])


def write_entries(entries: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send entries to a key-value store, one client per partition.

    ``client_factory`` returns an object with ``set(key, value)``,
    ``hset(key, field, value)`` and ``close()``.
    """
    def send(rows):
        client = client_factory()
        try:
            for r in rows:
                if r["field"] is None:
                    client.set(r["kv_key"], r["value"])
                else:
                    client.hset(r["kv_key"], r["field"], r["value"])
        finally:
            client.close()

    entries.select("kv_key", "field", "value").foreachPartition(send)
