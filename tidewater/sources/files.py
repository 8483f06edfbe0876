"""File sources: text lines with their position, a folder watcher that re-reads changed files, JSON and CSV.

Every reader takes an explicit schema; nothing is inferred from the data.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import split_keep_inner
from tidewater.session import path_exists


def read_lines(spark: SparkSession, folder: str | list[str], modified_after: datetime.datetime | None = None,
               glob: str | None = None) -> DataFrame:
    """Every line of every file under ``folder`` (or of listed files) with its file, modification time and 1-based line number.

    A file is read whole (one task per file) so its lines can be numbered;
    lines end at ``\\n`` and a trailing line break does not make an extra
    empty line.  ``modified_after`` keeps only files changed after that time.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if modified_after is not None:
        reader = reader.option("modifiedAfter", modified_after.strftime("%Y-%m-%dT%H:%M:%S"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("value"))
    body = F.regexp_replace("value", "\n\\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    lines = files.select("file_path", "file_mtime", F.posexplode(parts).alias("_pos", "line"))
    return lines.select("file_path", "file_mtime", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


class FolderWatch:
    """Poll a landing folder; a new or changed file is read again whole, once per version.

    The versions read, told apart by path and modification time, are kept
    under ``state_dir`` per poll (``poll=<n>``), so a restarted watcher
    continues after the last complete poll, a repeated poll number re-reads
    the same versions, and a file that arrives with an old time is read too.
    """

    def __init__(self, spark: SparkSession, folder: str, state_dir: str):
        self.spark, self.folder, self.state = spark, folder, state_dir.rstrip("/")

    def poll(self, poll: int) -> DataFrame:
        """Lines of the file versions that appeared since the previous poll."""
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.folder)
                 .select("path", F.col("modificationTime").alias("seen")))
        if path_exists(self.spark, self.state):
            before = self.spark.read.schema("path string, seen timestamp, poll bigint").parquet(self.state).where(F.col("poll") < poll)
            found = found.join(before, ["path", "seen"], "left_anti")
        new = found.toArrow()
        self.spark.createDataFrame(new, "path string, seen timestamp").write.mode("overwrite").parquet(f"{self.state}/poll={poll}")
        if not new.num_rows:
            return read_lines(self.spark, self.folder).where(F.lit(False))
        return read_lines(self.spark, [re.sub(r"([\\*?{}\[\]])", r"\\\1", p) for p in new.column("path").to_pylist()])


def tokens(lines: DataFrame, sep: str = ",", line_col: str = "line") -> DataFrame:
    """One row per token of each line with its 0-based position; trailing empty tokens are dropped."""
    keep = [c for c in lines.columns if c != line_col]
    out = lines.select(*keep, F.posexplode(split_keep_inner(F.col(line_col), sep)).alias("pos", "token"))
    return out.withColumn("pos", F.col("pos").cast("int"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS", corrupt_column: str = "_corrupt") -> DataFrame:
    """JSON lines with a fixed (possibly nested) schema; a line that does not parse keeps its text in ``corrupt_column``."""
    if isinstance(schema, str):
        full: T.StructType | str = f"{schema}, {corrupt_column} string"
    else:
        full = T.StructType(list(schema.fields) + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
            .option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format).json(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", quote: str | None = None,
             escape: str | None = None, comment: str | None = None, null_value: str | None = None,
             skip_bad_rows: bool = True) -> DataFrame:
    """Delimited text with a fixed schema; bad rows are skipped or fail the read."""
    reader = spark.read.schema(schema).option("sep", sep).option("mode", "DROPMALFORMED" if skip_bad_rows else "FAILFAST")
    reader = reader.option("quote", quote if quote is not None else "\u0000")
    for key, value in (("escape", escape), ("comment", comment), ("nullValue", null_value)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.csv(path)
