"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each label value (all, where there are fewer), chosen by the hash of
    their key, so that the same rows are taken each time."""
    counts = rows.groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label) == r[0], min(1.0, most / r["count"])).otherwise(share)
    return rows.where(draw < share)
