"""Relational tables over JDBC: parallel range reads, appends, and idempotent upserts.

Spark's JDBC writer only appends or overwrites.  An upsert here writes the
batch in parallel to a staging table and then runs one ``MERGE`` in the
database; when a batch id is given, the merge and the record of the batch id
commit in one transaction and a replayed batch is skipped, so a retry after
a failure leaves no duplicates or double effects.

Statements run through the JVM's ``java.sql.DriverManager`` on the Spark
driver; only the small control statements go that way, never the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_TABLE = "TW_APPLIED_BATCHES"


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def connect(spark: SparkSession, url: str, props: dict[str, str] | None = None):
    """A JDBC connection opened on the Spark driver for control statements."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in (props or {}).items():
        info.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, info)


def execute(spark: SparkSession, url: str, statements: list[str], props: dict[str, str] | None = None) -> None:
    """Run control statements in one transaction."""
    conn = connect(spark, url, props)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def query_one(spark: SparkSession, url: str, sql: str, props: dict[str, str] | None = None):
    """The first column of the first row of ``sql`` (or None)."""
    conn = connect(spark, url, props)
    try:
        rs = conn.createStatement().executeQuery(sql)
        return rs.getObject(1) if rs.next() else None
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> bool:
    """Whether ``table`` exists in the database."""
    conn = connect(spark, url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        return bool(rs.next())
    finally:
        conn.close()


def column_types(df: DataFrame, keys: list[str], key_width: int = 256) -> str:
    """DDL types for a created table: text keys as bounded VARCHAR so the database can compare them."""
    return ", ".join(f"{k} VARCHAR({key_width})" for k, t in df.dtypes if k in keys and t == "string")


def _create_writer(df: DataFrame, keys: list[str]):
    types = column_types(df, keys)
    return df.write.option("createTableColumnTypes", types) if types else df.write


def write_append(df: DataFrame, url: str, table: str, props: dict[str, str] | None = None, batch_size: int = 1000,
                 partitions: int | None = None) -> None:
    """Append rows in parallel, one connection per partition, in batches of ``batch_size``."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if partitions:
        writer = writer.option("numPartitions", str(partitions))
    writer.jdbc(url, table, properties=props or {})


def upsert(df: DataFrame, url: str, table: str, keys: list[str], batch_id: int | None = None,
           delete_flag: str | None = None, props: dict[str, str] | None = None) -> bool:
    """Merge ``df`` (one row per key) into ``table``; rows with ``delete_flag`` true delete their key.

    Returns False when ``batch_id`` was applied before and the batch is skipped.
    """
    spark = df.sparkSession
    props = props or {}
    values = [c for c in df.columns if c not in keys and c != delete_flag]
    if not table_exists(spark, url, table, props):
        empty = df.drop(*([delete_flag] if delete_flag else [])).limit(0)
        _create_writer(empty, keys).jdbc(url, table, mode="append", properties=props)
    if batch_id is not None:
        if not table_exists(spark, url, BATCH_TABLE, props):
            execute(spark, url, [f"CREATE TABLE {BATCH_TABLE} (TARGET VARCHAR(256) NOT NULL, BATCH_ID BIGINT NOT NULL, "
                                 f"PRIMARY KEY (TARGET, BATCH_ID))"], props)
        seen = query_one(spark, url, f"SELECT COUNT(*) FROM {BATCH_TABLE} WHERE TARGET = '{table.upper()}' "
                                     f"AND BATCH_ID = {int(batch_id)}", props)
        if seen and int(seen) > 0:
            return False
    stage = f"{table}_STAGE_{uuid.uuid4().hex[:10]}".upper()
    _create_writer(df, keys).jdbc(url, stage, mode="overwrite", properties=props)
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    sets = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in values)
    cols = keys + values
    insert = f"INSERT ({', '.join(_q(c) for c in cols)}) VALUES ({', '.join('s.' + _q(c) for c in cols)})"
    if delete_flag:
        merge = (f"MERGE INTO {table} t USING {stage} s ON {on} "
                 f"WHEN MATCHED AND s.{_q(delete_flag)} THEN DELETE "
                 f"WHEN MATCHED AND NOT s.{_q(delete_flag)} THEN UPDATE SET {sets} "
                 f"WHEN NOT MATCHED AND NOT s.{_q(delete_flag)} THEN {insert}")
    else:
        merge = f"MERGE INTO {table} t USING {stage} s ON {on} WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN {insert}"
    statements = [merge]
    if batch_id is not None:
        statements.append(f"INSERT INTO {BATCH_TABLE} VALUES ('{table.upper()}', {int(batch_id)})")
    try:
        execute(spark, url, statements, props)
    finally:
        execute(spark, url, [f"DROP TABLE {stage}"], props)
    return True


def read_key_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                    props: dict[str, str] | None = None) -> DataFrame:
    """Read a table in parallel, one disjoint range of an integer ``key`` per partition.

    Bounds come from the table's own min and max, so the ranges cover every
    key; Spark adds open ends below the first and above the last range.
    """
    props = props or {}
    lo = query_one(spark, url, f"SELECT MIN({_q(key)}) FROM {table}", props)
    hi = query_one(spark, url, f"SELECT MAX({_q(key)}) FROM {table}", props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
