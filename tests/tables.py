"""Write small shop tables that a test builds itself, in the layout the jobs read."""

from __future__ import annotations

import datetime

from tidewater.sources.tables import SCHEMAS

BASE_MS = 1_681_709_300_000  # a whole multiple of 10 s, so t seconds after it falls in window floor(t/10)


def at(t_seconds: float) -> int:
    return BASE_MS + int(t_seconds * 1000)


def ts(ms: int) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc)


def write_table(spark, folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> None:
    """Write ``rows`` (tuples in the table's column order) as ``folder/<file_name or name>.parquet``."""
    df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
    target = f"{folder}/{file_name or name}.parquet"
    df.write.mode("overwrite").parquet(target)


def amount_rows(items: list[tuple]) -> list[tuple]:
    """Amount events from ``(offset, brand_id, amount, t_seconds[, ingest_seconds])``; status '1', name 'b<id>'."""
    out = []
    for it in items:
        off, brand, amount, t = it[:4]
        ingest = it[4] if len(it) > 4 else t
        out.append((off, brand, f"b{brand}", "1", amount, at(t), ts(at(ingest))))
    return out
