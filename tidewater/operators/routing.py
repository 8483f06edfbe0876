"""Named ways to spread rows over partitions, as single DataFrame calls.

``global``     all rows in one partition (only for small, bounded inputs);
``forward``    keep the current partitioning;
``shuffle``    spread rows evenly by a hash of a row identity, so a retried
               task sends every row to the same partition as before (a random
               assignment would not);
``rebalance``  round-robin into ``n`` partitions;
``rescale``    merge into fewer partitions without a shuffle;
``custom``     partition by the hash of ``key`` columns;
``range``      disjoint, ordered key ranges (about equal row counts).
A broadcast side of a join is :func:`tidewater.operators.joins.join_dimension`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("global", "forward", "shuffle", "rebalance", "rescale", "custom", "range")


def distribute(df: DataFrame, strategy: str, n: int | None = None, key: list[str] | None = None) -> DataFrame:
    """Repartition ``df`` by a named strategy; ``shuffle`` hashes ``key`` (default: every column)."""
    if strategy == "forward":
        return df
    if strategy == "global":
        return df.repartition(1)
    if n is None:
        raise ValueError(f"strategy {strategy!r} needs a partition count")
    if strategy == "shuffle":
        return df.repartition(n, *[F.col(c) for c in key or df.columns])
    if strategy == "rebalance":
        return df.repartition(n)
    if strategy == "rescale":
        return df.coalesce(n)
    if strategy == "custom":
        return df.repartition(n, *[F.col(c) for c in key or []])
    if strategy == "range":
        return df.repartitionByRange(n, *[F.col(c) for c in key or []])
    raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
