"""Several output tables written in one pass: every row names its table in a column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_work_dir


def write_routes(rows: DataFrame, folder: str, route: str) -> None:
    """Write each row to the table ``<folder>/<route>=<its route>``; a rerun replaces what the run before wrote."""
    rows.write.mode("overwrite").partitionBy(route).parquet(folder)


def read_routes(written: DataFrame, folder: str) -> DataFrame:
    """All tables under ``folder`` with the columns of ``written``, the rows they were written from."""
    return written.sparkSession.read.schema(written.schema).parquet(folder).select(written.columns)


def routed(rows: DataFrame, name: str, route: str) -> DataFrame:
    """Write ``rows`` to the tables of a new folder called ``name`` and read them back."""
    folder = new_work_dir(rows.sparkSession, name) + "/tables"
    write_routes(rows, folder, route)
    return read_routes(rows, folder)
