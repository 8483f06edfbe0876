"""Jobs over brand feed text files, as read line by line from a landing folder.

``raw_lines`` holds every line of every file version read (a file changed
later is read again whole under its new modification time).  A feed line is
``brand_id,brand_name,telephone,brand_status[,amount]`` with no quoting;
lines apply in ``(file_mtime, file_path, line_no)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import parse_brand_lines
from tidewater.functions.text import split_keep_inner
from tidewater.session import new_work_dir
from tidewater.sinks.store import KeyedStore
from tidewater.sources.tables import read_table
from tidewater.streaming.jobs import finish, table_stream

LINE_ORDER = ["file_mtime", "file_path", "line_no"]


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every feed file version, with its file, modification time and line number."""
    return read_table(spark, base_dir, "raw_lines")


def parsed_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line with its parsed brand fields and a ``valid`` flag."""
    return parse_brand_lines(feed_lines(spark, base_dir))


def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject output of the feed loads: empty lines, non-numeric ids, too few fields."""
    return parsed_feed(spark, base_dir).where(~F.col("valid")).select(*LINE_ORDER, "brand_id")


# The parsed feed in SQL: strip characters at or below U+0020 at both ends,
# split on commas with trailing empty fields dropped.
PARSED_FEED_SQL = r"""
(SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS brand_id,
        f[2] AS brand_name, f[3] AS telephone, f[4] AS brand_status, TRY_CAST(f[5] AS DOUBLE) AS amount,
        coalesce(len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false) AS valid
 FROM (SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS f
       FROM (SELECT *, regexp_replace(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ',+$', '') AS s
             FROM raw_lines)))
"""


def word_count_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count each distinct comma-separated token over all feed lines; empty tokens are not words."""
    tokens = feed_lines(spark, base_dir).select(F.explode(F.split(F.col("line"), ",")).alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


WORD_COUNT_FILE_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(line, ',')) AS word FROM raw_lines)
WHERE word <> '' GROUP BY word
"""


def flat_map_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of each line, split on commas with trailing empty tokens dropped."""
    lines = feed_lines(spark, base_dir)
    return lines.select("file_path", "file_mtime", "line_no",
                        F.posexplode(split_keep_inner(F.col("line"), ",")).alias("pos", "token")).select(
        "file_path", "file_mtime", "line_no", F.col("pos").cast("int").alias("pos"), "token")


FLAT_MAP_TOKENS_SQL = """
SELECT file_path, file_mtime, line_no, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT file_path, file_mtime, line_no, unnest(f) AS token, unnest(generate_series(1, len(f))) AS pos
      FROM (SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM raw_lines)
      WHERE len(f) > 0)
"""


def parse_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every feed line by position; bad fields become null and ``ok`` flags usable lines."""
    p = parsed_feed(spark, base_dir)
    return p.select("file_path", "file_mtime", "line_no", "brand_id", "brand_name", "telephone", "brand_status",
                    "amount", F.col("valid").alias("ok"))


PARSE_DELIMITED_SQL = f"""
SELECT file_path, file_mtime, line_no, brand_id, brand_name, telephone, brand_status, amount, valid AS ok
FROM {PARSED_FEED_SQL}
"""


def brand_feed_upsert_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert every valid feed line into the brand table by brand id (last line wins); other lines go to a reject table."""
    work = new_work_dir(spark, "brand-feed")
    feed_rejects(spark, base_dir).write.parquet(f"{work}/rejects")
    target = KeyedStore(spark, f"{work}/brands", ["brand_id"], ["brand_name", "telephone", "brand_status"])
    target.write(parsed_feed(spark, base_dir).where("valid"), 1, order=F.struct(*LINE_ORDER))
    return target.read().select("brand_id", "brand_name", "telephone", "brand_status")


BRAND_FEED_UPSERT_LOAD_SQL = f"""
SELECT brand_id, brand_name, telephone, brand_status FROM (
  SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY file_mtime DESC, file_path DESC, line_no DESC) AS rn
  FROM {PARSED_FEED_SQL} WHERE valid)
WHERE rn = 1
"""


def feed_appends(lines: DataFrame) -> DataFrame:
    """Every valid feed line as a text row for an append-only store (duplicates kept)."""
    valid = parse_brand_lines(lines).where(F.col("valid"))
    return valid.select(F.col("brand_id").cast("string").alias("brand_id"), "brand_name", "telephone",
                        "brand_status", *LINE_ORDER)


def append_feed(appended: DataFrame, checkpoint: str, folder: str) -> None:
    """Append a stream of rows to the table under ``folder``, batch by batch; a batch that failed is written again whole."""
    finish(appended.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(folder))


def brand_feed_append_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append every valid line of every file version to a table of text columns."""
    work = new_work_dir(spark, "brand-appends")
    rows = feed_appends(table_stream(spark, f"{base_dir}/raw_lines.parquet", "raw_lines"))
    append_feed(rows, f"{work}/checkpoint", f"{work}/table")
    return spark.read.schema(rows.schema).parquet(f"{work}/table").select("brand_id", "brand_name", "telephone", "brand_status")


BRAND_FEED_APPEND_LOAD_SQL = f"""
SELECT CAST(brand_id AS VARCHAR) AS brand_id, brand_name, telephone, brand_status FROM {PARSED_FEED_SQL} WHERE valid
"""

_INT_TEXT = r"^[+-]?[0-9]+\z"


def csv_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read lines as comma-separated values with a fixed schema, skipping lines that do not fit it.

    The schema is brand_id bigint, brand_name string, telephone string,
    brand_status int, amount bigint.  No quoting and no trimming: a field
    converts only when it is exactly an integer.  Four fields, or five with
    an empty or integer amount, are kept.
    """
    f = F.split(F.col(line_col), ",", -1)
    n = F.size(f)

    def integer(c, kind):
        return F.when(c.rlike(_INT_TEXT), c.try_cast(kind))

    brand_id = integer(F.get(f, 0), "bigint")
    status = integer(F.get(f, 3), "int")
    amount_text = F.get(f, 4)
    amount = integer(amount_text, "bigint")
    ok = ((F.col(line_col) != "") & n.between(4, 5) & brand_id.isNotNull() & status.isNotNull()
          & (amount_text.isNull() | (amount_text == "") | amount.isNotNull()))
    return lines.where(ok).select(*[c for c in lines.columns if c != line_col],
                                  brand_id.alias("brand_id"), F.get(f, 1).alias("brand_name"),
                                  F.get(f, 2).alias("telephone"), status.alias("brand_status"), amount.alias("amount"))


def csv_feed_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed read as typed CSV rows, bad rows skipped."""
    out = csv_rows(feed_lines(spark, base_dir).select("file_path", "line_no", "line"))
    return out.select("file_path", "line_no", "brand_id", "brand_name", "telephone", "brand_status", "amount")


CSV_FEED_READ_SQL = r"""
SELECT file_path, line_no, CAST(f[1] AS BIGINT) AS brand_id, f[2] AS brand_name, f[3] AS telephone,
       CAST(f[4] AS INTEGER) AS brand_status, CASE WHEN len(f) = 5 AND f[5] <> '' THEN CAST(f[5] AS BIGINT) END AS amount
FROM (SELECT *, string_split(line, ',') AS f FROM raw_lines)
WHERE line <> '' AND len(f) BETWEEN 4 AND 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND (len(f) = 4 OR f[5] = '' OR (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL))
"""


def scan_text_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every file version seen by the folder watcher (changed files are re-read whole)."""
    return feed_lines(spark, base_dir).select("file_path", "file_mtime", "line_no", "line")


SCAN_TEXT_WATCH_SQL = "SELECT file_path, file_mtime, line_no, line FROM raw_lines"


def brand_stream_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three brand record streams in one shape, unioned with duplicates kept and tagged by source."""
    table = read_table(spark, base_dir, "brand_info").select(
        F.lit("table").alias("source"), F.col("brand_id").cast("string").alias("brand_id"), "brand_name", "telephone",
        F.col("brand_status").cast("string").alias("brand_status"))
    changes = (read_table(spark, base_dir, "brand_changes").where(F.col("op").isin("+I", "+U"))
               .dropDuplicates(["change_seq"]).select(
        F.lit("changes").alias("source"), F.col("brand_id").cast("string").alias("brand_id"), "brand_name", "telephone",
        F.col("brand_status").cast("string").alias("brand_status")))
    feed = parsed_feed(spark, base_dir).where(F.col("valid")).select(
        F.lit("feed").alias("source"), F.col("brand_id").cast("string").alias("brand_id"), "brand_name", "telephone",
        "brand_status")
    return table.unionByName(changes).unionByName(feed)


BRAND_STREAM_UNION_SQL = f"""
SELECT 'table' AS source, CAST(brand_id AS VARCHAR) AS brand_id, brand_name, telephone, CAST(brand_status AS VARCHAR) AS brand_status
FROM brand_info
UNION ALL
SELECT 'changes', CAST(brand_id AS VARCHAR), brand_name, telephone, CAST(brand_status AS VARCHAR)
FROM (SELECT DISTINCT * FROM brand_changes) WHERE op IN ('+I', '+U')
UNION ALL
SELECT 'feed', CAST(brand_id AS VARCHAR), brand_name, telephone, brand_status FROM {PARSED_FEED_SQL} WHERE valid
"""


def feed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-column cells written by the feed: row key brand id, family ``cf``, three qualifiers."""
    from tidewater.sinks.wide_column import cells_from_rows

    valid = parsed_feed(spark, base_dir).where(F.col("valid")).withColumn("rowkey", F.col("brand_id").cast("string"))
    return cells_from_rows(valid, "rowkey", "cf", ["brand_name", "telephone", "brand_status"],
                           F.struct(*[F.col(c) for c in LINE_ORDER]))


BRAND_WIDE_COLUMN_LOAD_SQL = f"""
SELECT CAST(brand_id AS VARCHAR) AS rowkey, 'cf' AS family, q AS qualifier, v AS value FROM (
  SELECT brand_id, unnest(['brand_name', 'telephone', 'brand_status']) AS q, unnest([brand_name, telephone, brand_status]) AS v
  FROM ({BRAND_FEED_UPSERT_LOAD_SQL}))
"""


RELAY_TO_TOPIC_SQL = "SELECT line AS value FROM raw_lines"
ROLLING_TEXT_ARCHIVE_SQL = "SELECT line FROM raw_lines"
