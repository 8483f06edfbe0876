"""Jobs over the brand table and its change feed: mirrors, syncs, scans and change statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import null_as_text
from tidewater.functions.timefmt import utc_date, utc_format
from tidewater.operators.changelog import apply_changes, upsert_messages
from tidewater.operators.ordering import last_value, running_sum, segmented_scan
from tidewater.session import new_work_dir
from tidewater.sinks.store import KeyedStore
from tidewater.sinks.wide_column import cells_from_rows, rows_from_cells
from tidewater.sources.tables import BRAND_INFO, read_table

MIRROR_COLUMNS = ["brand_name", "telephone", "brand_status", "brand_order", "modified_time"]
DEDUP_CHANGES = "(SELECT DISTINCT * FROM brand_changes)"


def brand_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brand snapshot table."""
    return read_table(spark, base_dir, "brand_info")


def changes(spark: SparkSession, base_dir: str, ops: tuple[str, ...] | None = None) -> DataFrame:
    """Brand changes, one row per log position; the op filter runs before copies are dropped."""
    raw = read_table(spark, base_dir, "brand_changes")
    return (raw.where(F.col("op").isin(*ops)) if ops else raw).dropDuplicates(["change_seq"])


def scan_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach the status label from a literal dimension (1 enabled, 0 disabled); unknown gives null."""
    labels = spark.createDataFrame([(1, "enabled"), (0, "disabled")], "brand_status int, status_label string")
    return brand_table(spark, base_dir).select("brand_id", "brand_status").join(
        F.broadcast(labels), "brand_status", "left").select("brand_id", "brand_status", "status_label")


SCAN_VALUES_SQL = """
SELECT b.brand_id, b.brand_status, v.status_label
FROM brand_info b LEFT JOIN (VALUES (1, 'enabled'), (0, 'disabled')) v(brand_status, status_label)
  ON v.brand_status = b.brand_status
"""


def brand_cdc_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brand table rebuilt from its snapshot plus the change feed, applied in log order."""
    return apply_changes(brand_table(spark, base_dir), changes(spark, base_dir), "brand_id", "change_seq",
                         MIRROR_COLUMNS)


BRAND_CDC_MIRROR_SQL = f"""
SELECT brand_id, brand_name, telephone, brand_status, brand_order, modified_time FROM (
  SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY seq DESC) AS rn FROM (
    SELECT brand_id, brand_name, telephone, brand_status, brand_order, modified_time, '+I' AS op, -1 AS seq FROM brand_info
    UNION ALL
    SELECT brand_id, brand_name, telephone, brand_status, brand_order, modified_time, op, change_seq
    FROM {DEDUP_CHANGES} WHERE op <> '-U'))
WHERE rn = 1 AND op <> '-D'
"""


def apply_change_batches(store: KeyedStore, snapshot: DataFrame, feed: DataFrame, batch_bounds: list[tuple[int, int]],
                         replay: set[int] = frozenset()) -> None:
    """Apply the change feed to a keyed store in micro-batches of log positions.

    The snapshot is batch 0.  Batch ``i`` holds the changes with position in
    ``batch_bounds[i-1]`` (``[lo, hi)``), reduced to the last change per key.
    A batch listed in ``replay`` is sent twice, as after a failure; the
    store skips a batch that it holds already.
    """
    cols = ["brand_id"] + MIRROR_COLUMNS
    store.write(snapshot.select(*cols), 0)
    kept = feed.where(F.col("op") != "-U")
    for i, (lo, hi) in enumerate(batch_bounds, start=1):
        part = kept.where((F.col("change_seq") >= lo) & (F.col("change_seq") < hi))
        for _ in range(2 if i in replay else 1):
            store.write(part.select(*cols, "change_seq", "op"), i, order=F.col("change_seq"),
                        deleted=F.col("op") == "-D")


def sink_jdbc_exactly_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand changes upserted into a keyed target in micro-batches, every other batch replayed.

    Each batch is recorded under its id together with its writes, so the
    replayed batches change nothing and the target equals the mirror.  The
    same batch protocol drives a relational target through
    :func:`tidewater.sinks.jdbc.upsert`.
    """
    feed = changes(spark, base_dir)
    bounds = feed.agg(F.min("change_seq").alias("lo"), F.max("change_seq").alias("hi")).first()
    store = KeyedStore(spark, new_work_dir(spark, "brand-target"), ["brand_id"], MIRROR_COLUMNS)
    if bounds["lo"] is None:
        batches = []
    else:
        lo, hi, n = int(bounds["lo"]), int(bounds["hi"]) + 1, 4
        step = max(1, -(-(hi - lo) // n))
        batches = [(lo + i * step, min(hi, lo + (i + 1) * step)) for i in range(n) if lo + i * step < hi]
    apply_change_batches(store, brand_table(spark, base_dir), feed, batches, replay={1, 3})
    return store.read().select("brand_id", *MIRROR_COLUMNS)


SINK_JDBC_EXACTLY_ONCE_SQL = BRAND_CDC_MIRROR_SQL


def sink_upsert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed as upsert messages keyed by brand id: JSON image, or null for a delete.

    The messages are written to a folder topic in log order, so those of each key are in order too.
    """
    fields = [F.col("brand_id"), F.col("brand_name"), F.col("telephone"), F.col("brand_status"), F.col("brand_order"),
              utc_format(F.col("modified_time"), "yyyy-MM-dd HH:mm:ss.SSS").alias("modified_time")]
    messages = upsert_messages(changes(spark, base_dir), "brand_id", "change_seq", fields)
    topic = new_work_dir(spark, "brand-upserts") + "/topic"
    messages.repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(topic)
    return spark.read.schema(messages.schema).parquet(topic)


SINK_UPSERT_LOG_SQL = f"""
SELECT change_seq AS seq, CAST(brand_id AS VARCHAR) AS key,
       CASE WHEN op = '-D' THEN NULL ELSE
         json_object('brand_id', brand_id, 'brand_name', brand_name, 'telephone', telephone, 'brand_status', brand_status,
                     'brand_order', brand_order, 'modified_time', strftime(modified_time, '%Y-%m-%d %H:%M:%S.%g'))::VARCHAR END AS value
FROM {DEDUP_CHANGES} WHERE op <> '-U'
"""


def change_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells written for each insert or update image: row key brand id, family ``cf``, version = log position."""
    images = changes(spark, base_dir, ("+I", "+U")).select(
        F.col("brand_id").cast("string").alias("rowkey"), "brand_name", "telephone",
        F.col("brand_status").cast("string").alias("brand_status"), "change_seq")
    return cells_from_rows(images, "rowkey", "cf", ["brand_name", "telephone", "brand_status"], F.col("change_seq"))


def scan_wide_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the wide-column brand table back into rows: latest cell per qualifier, pivoted to columns."""
    return rows_from_cells(change_cells(spark, base_dir), "cf", ["brand_name", "telephone", "brand_status"])


SCAN_WIDE_COLUMN_SQL = f"""
WITH cells AS (
  SELECT CAST(brand_id AS VARCHAR) AS rowkey, change_seq, unnest(['brand_name', 'telephone', 'brand_status']) AS q,
         unnest([brand_name, telephone, CAST(brand_status AS VARCHAR)]) AS v
  FROM {DEDUP_CHANGES} WHERE op IN ('+I', '+U')),
latest AS (SELECT rowkey, q, arg_max(v, change_seq) AS v FROM cells WHERE v IS NOT NULL GROUP BY rowkey, q)
SELECT rowkey, max(v) FILTER (WHERE q = 'brand_name') AS brand_name, max(v) FILTER (WHERE q = 'telephone') AS telephone,
       max(v) FILTER (WHERE q = 'brand_status') AS brand_status
FROM latest GROUP BY rowkey
"""


def brand_change_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of inserts, updates and deletes, with the number of distinct brands touched."""
    ch = changes(spark, base_dir, ("+I", "+U", "-D"))
    return ch.groupBy(utc_date(F.col("commit_ts")).alias("day"), "op").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("brand_id").alias("brands"))


BRAND_CHANGE_STATS_SQL = f"""
SELECT CAST(commit_ts AS DATE) AS day, op, count(*) AS cnt, count(DISTINCT brand_id) AS brands
FROM {DEDUP_CHANGES} WHERE op IN ('+I', '+U', '-D') GROUP BY 1, 2
"""


def brand_lines(table: DataFrame) -> DataFrame:
    """Render brand rows as ``brand_id,brand_name,telephone,brand_status`` lines (null prints as ``null``)."""
    parts = [null_as_text(F.col(c)) for c in ["brand_id", "brand_name", "telephone", "brand_status"]]
    return table.select(F.concat_ws(",", *parts).alias("line"))


def parse_polled_lines(lines: DataFrame) -> DataFrame:
    """Split polled lines on commas and take the first four fields as text."""
    f = F.split(F.col("line"), ",")
    return lines.select(F.get(f, 0).alias("brand_id"), F.get(f, 1).alias("brand_name"),
                        F.get(f, 2).alias("telephone"), F.get(f, 3).alias("brand_status"))


def poll_brand_lines(table: DataFrame, partitions: int | None = None) -> DataFrame:
    """One poll: read disjoint key ranges in parallel, render each row as a line and parse it back.

    ``partitions`` defaults to the session's default parallelism.
    """
    partitions = partitions or table.sparkSession.sparkContext.defaultParallelism
    polled = read_key_ranges(table, "brand_id", partitions)
    return parse_polled_lines(brand_lines(polled))


def brand_table_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poll the brand table twice into a target that replaces rows by brand id; read the target back.

    A repeated poll replaces every row with the same values, so the target
    after two polls equals the target after one.
    """
    target = KeyedStore(spark, new_work_dir(spark, "brand-sync"), ["brand_id"], ["brand_name", "telephone", "brand_status"])
    for batch in (1, 2):
        target.write(poll_brand_lines(brand_table(spark, base_dir)), batch)
    return target.read().select("brand_id", "brand_name", "telephone", "brand_status")


BRAND_TABLE_SYNC_SQL = """
SELECT f[1] AS brand_id, f[2] AS brand_name, f[3] AS telephone, f[4] AS brand_status
FROM (SELECT string_split(concat_ws(',', coalesce(CAST(brand_id AS VARCHAR), 'null'), coalesce(brand_name, 'null'),
                                    coalesce(telephone, 'null'), coalesce(CAST(brand_status AS VARCHAR), 'null')), ',') AS f
      FROM brand_info)
"""


def read_key_ranges(table: DataFrame, key: str, partitions: int) -> DataFrame:
    """The table split into ``partitions`` disjoint, covering ranges of ``key``, one range per partition.

    Range bounds come from a sample of the key, so ranges hold about equal
    row counts.  A relational source is read the same way with
    :func:`tidewater.sinks.jdbc.read_key_ranges`, one query per range.
    """
    return table.repartitionByRange(partitions, F.col(key))


def jdbc_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded scan of the brand table split into disjoint brand id ranges, every row exactly once."""
    return read_key_ranges(brand_table(spark, base_dir), "brand_id", spark.sparkContext.defaultParallelism)


JDBC_TABLE_SCAN_SQL = "SELECT * FROM brand_info"
CATALOG_TABLE_SCAN_SQL = "SELECT * FROM brand_info"

CATALOG_DATABASE = "tidewater_shop"


def register_catalog_table(df: DataFrame, database: str, table: str, location: str,
                           database_location: str | None = None) -> str:
    """Save ``df`` as an external catalog table ``database.table`` stored at ``location``.

    The database is created when absent, at ``database_location`` when given.
    """
    spark = df.sparkSession
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    name = f"{database}.{table}"
    df.write.mode("overwrite").option("path", location).saveAsTable(name)
    return name


def catalog_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the brand table in the catalog, list catalogs and tables, and scan it back by name."""
    location = new_work_dir(spark, "catalog-brand-info")
    name = register_catalog_table(brand_table(spark, base_dir), CATALOG_DATABASE, "brand_info", f"{location}/table",
                                  database_location=f"{location}/database")
    reader = spark.newSession()
    catalogs = [r[0] for r in reader.sql("SHOW CATALOGS").collect()]
    tables = [r.tableName for r in reader.sql(f"SHOW TABLES IN {CATALOG_DATABASE}").collect()]
    if "brand_info" not in tables or not catalogs:
        raise RuntimeError(f"catalog table {name} is not listed")
    return reader.table(name).select(*[f.name for f in BRAND_INFO.fields])


HISTORY_COLUMNS = ["brand_name", "telephone", "brand_status", "brand_order"]


def brand_versions(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every brand with its period of validity.

    A version is valid from its own change until the brand's next one, found by a scan from the last change
    back to the first; the snapshot's versions have no start.  A delete ends a version and makes none.
    """
    first = snapshot.select("brand_id", F.lit(-1).cast("bigint").alias("change_seq"), F.lit("+I").alias("op"), *HISTORY_COLUMNS,
                            F.lit(None).cast("timestamp").alias("valid_from"))
    rows = first.unionByName(feed.select("brand_id", "change_seq", "op", *HISTORY_COLUMNS, F.col("commit_ts").alias("valid_from")))
    rows = rows.withColumns({"_back": -F.col("change_seq"), "_is_version": (F.col("op") != "-D").cast("bigint")})
    ended = segmented_scan(rows, ["brand_id"], ["_back"], {"_next": last_value(["_back"], F.col("valid_from"), inclusive=False)})
    numbered = segmented_scan(ended, ["brand_id"], ["change_seq"], {"version_no": running_sum(F.col("_is_version"))})
    return numbered.where("_is_version = 1").select("brand_id", "version_no", *HISTORY_COLUMNS, "valid_from", F.col("_next.v").alias("valid_to"))


def brand_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every brand from the snapshot and the change feed, written as a table for reports as of any date."""
    folder = new_work_dir(spark, "brand-history") + "/table"
    brand_versions(brand_table(spark, base_dir), changes(spark, base_dir, ("+I", "+U", "-D"))).write.parquet(folder)
    return spark.read.parquet(folder)


BRAND_HISTORY_TABLE_SQL = f"""
WITH c AS (SELECT brand_id, -1 AS seq, '+I' AS op, {', '.join(HISTORY_COLUMNS)}, NULL::TIMESTAMP AS valid_from FROM brand_info
           UNION ALL SELECT brand_id, change_seq, op, {', '.join(HISTORY_COLUMNS)}, commit_ts FROM {DEDUP_CHANGES} WHERE op <> '-U'),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY brand_id ORDER BY seq) AS valid_to FROM c)
SELECT brand_id, row_number() OVER (PARTITION BY brand_id ORDER BY seq) AS version_no, {', '.join(HISTORY_COLUMNS)}, valid_from, valid_to
FROM n WHERE op <> '-D'
"""

AUDITED = ["brand_name", "telephone", "brand_status", "brand_order"]


def compare_copy(copy: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``copy`` that are missing, surplus or changed against ``source``, with the columns that differ."""
    side = lambda df, name: df.select(key, F.struct(*columns).alias(name))
    both = side(copy, "copy").join(side(source, "source"), key, "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"copy.{c}").eqNullSafe(F.col(f"source.{c}")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "surplus").when(F.size(differ) > 0, "changed")
    return both.select(key, kind.alias("difference"), F.when(kind == "changed", differ).alias("changed_columns")).where("difference is not null")


def brand_copy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands that the brand table misses, has too many or holds with other values than its change feed gives."""
    return compare_copy(brand_table(spark, base_dir), brand_cdc_mirror(spark, base_dir), "brand_id", AUDITED)


BRAND_COPY_AUDIT_SQL = f"""
WITH b AS (SELECT coalesce(c.brand_id, s.brand_id) AS brand_id, c.brand_id IS NULL AS missing, s.brand_id IS NULL AS surplus,
                  list_filter([{', '.join(f"CASE WHEN c.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in AUDITED)}], lambda x: x IS NOT NULL) AS differ
           FROM brand_info c FULL JOIN ({BRAND_CDC_MIRROR_SQL}) s ON s.brand_id = c.brand_id)
SELECT brand_id, CASE WHEN missing THEN 'missing' WHEN surplus THEN 'surplus' ELSE 'changed' END AS difference,
       CASE WHEN NOT missing AND NOT surplus THEN differ END AS changed_columns
FROM b WHERE missing OR surplus OR len(differ) > 0
"""
