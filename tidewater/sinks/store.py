"""A keyed table kept as Parquet batches: the local stand-in for external keyed stores.

Each write lands in its own ``batch=<id>`` folder.  A batch that was written to
its end is skipped when it comes again, and one that broke off is replaced, so
replaying a batch never duplicates it.  Reading resolves the
latest value per key across batches (later batch first, then the caller's
order within a batch), which is the same rule a key-value or wide-column
store applies on write.  Deletes are rows whose ``_deleted`` flag is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import latest_per_key
from tidewater.session import path_exists


class KeyedStore:
    """Latest-value-per-key table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], values: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.values = values

    def write(self, rows: DataFrame, batch_id: int, order: Column | None = None, deleted: Column | None = None) -> None:
        """Write one batch: the last row per key (by ``order``) is the batch's value for that key."""
        folder = f"{self.path}/batch={int(batch_id)}"
        if path_exists(self.spark, f"{folder}/_SUCCESS"):  # Spark's mark of a complete write
            return
        ordered = rows.withColumn("_order", order if order is not None else F.lit(0))
        ordered = ordered.withColumn("_deleted", deleted if deleted is not None else F.lit(False))
        last = latest_per_key(ordered, self.keys, [F.col("_order")], self.values + ["_deleted"])
        last.write.mode("overwrite").parquet(folder)

    def exists(self) -> bool:
        """Whether any batch has been written."""
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The store's content: one row per present key."""
        batches = self.spark.read.parquet(self.path)
        latest = latest_per_key(batches, self.keys, [F.col("batch")], self.values + ["_deleted"])
        return latest.where(~F.col("_deleted")).drop("_deleted")
