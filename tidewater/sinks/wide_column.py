"""Wide-column rows as cells: ``(rowkey, family, qualifier, value)`` with a version.

A row is unpivoted into one cell per non-null column; the store keeps the
highest version of each cell; reading pivots the latest cells back into
columns.  The cell form is what a wide-column client writes, partition by
partition (:func:`write_cells`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.changelog import latest_per_key

CELL_KEYS = ["rowkey", "family", "qualifier"]


def cells_from_rows(rows: DataFrame, rowkey: str, family: str, qualifiers: list[str], version: Column) -> DataFrame:
    """One cell per non-null qualifier column of each row, values as UTF-8 text, with ``version``."""
    stack = F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value"))
                                for q in qualifiers]))
    cells = rows.select(F.col(rowkey).alias("rowkey"), F.lit(family).alias("family"), version.alias("version"),
                        stack.alias("_c"))
    return cells.select("rowkey", "family", "_c.qualifier", "_c.value", "version").where(F.col("value").isNotNull())


def latest_cells(cells: DataFrame) -> DataFrame:
    """The store's content: the highest version of every cell."""
    return latest_per_key(cells, CELL_KEYS, [F.col("version")], ["value"])


def rows_from_cells(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """Pivot the latest cells of one family back into one row per row key (missing cells are null)."""
    latest = latest_cells(cells.where(F.col("family") == family))
    return latest.groupBy("rowkey").pivot("qualifier", qualifiers).agg(F.first("value")).select(
        "rowkey", *qualifiers)


def write_cells(cells: DataFrame, client_factory: Callable[[], object]) -> None:
    """Send cells to a wide-column store, one client per partition.

    ``client_factory`` returns an object with ``create_table_if_absent()``,
    ``put(rowkey, family, qualifier, value_bytes)`` and ``close()``; cells
    of a partition are written in version order so the last write wins.
    """
    def send(rows):
        client = client_factory()
        try:
            client.create_table_if_absent()
            for r in sorted(rows, key=lambda r: (r["rowkey"], r["family"], r["qualifier"], r["version"])):
                client.put(r["rowkey"], r["family"], r["qualifier"], r["value"].encode("utf-8"))
        finally:
            client.close()

    latest_per_key(cells, CELL_KEYS, [F.col("version")], ["value", "version"]).foreachPartition(send)
