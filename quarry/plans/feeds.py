"""Import of raw feed files into the line tables that the other jobs read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import materialize, new_output_dir

# Feed tables and the column that names the file a line came from.
FEEDS = {"bid_feed": "feed_file", "web_requests": "log_file", "ad_impressions": "log_file", "sensor_readings": "source_file"}


BYTE_ORDER_MARK = "\ufeff"


def plain_name(name: Column) -> Column:
    """A file's name as it is; Spark reports it with ``%`` codes."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def copy_hidden_files(spark: SparkSession, folder: str, target: str) -> bool:
    """Copy files whose names begin with ``_``, which Spark passes over, to names that begin with ``x_``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf, source = spark._jsc.hadoopConfiguration(), hadoop.Path(folder)
    files = source.getFileSystem(conf)
    hidden = [f for f in files.listStatus(source) if f.isFile() and f.getPath().getName().startswith("_") and f.getPath().getName() != "_SUCCESS"]
    for f in hidden:
        to = hadoop.Path(target, f"x{f.getPath().getName()}")
        hadoop.FileUtil.copy(files, f.getPath(), to.getFileSystem(conf), to, False, conf)
    return bool(hidden)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every text file in ``folder``.

    Only a line feed ends a line; everything else stays as it is. Large files
    are read in blocks by many tasks. The lines are stored once with their place
    in their block; a table with one row per block then tells how many lines of
    the file come before it.

    Spark's reader drops a byte-order mark at the start of a file. Where a
    file's lines are three bytes short of its size, the mark is put back.
    """
    def read(path: str, name: Column) -> DataFrame:
        return (spark.read.option("lineSep", "\n").text(path)
                .select(name.alias("file_name"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))

    name, copies = plain_name(F.col("_metadata.file_name")), new_output_dir(spark, "hidden-files")
    lines = materialize(read(folder, name), new_output_dir(spark, "raw-lines"))
    if copy_hidden_files(spark, folder, copies):
        lines = lines.union(materialize(read(copies, F.substring(name, 2, 1 << 30)), new_output_dir(spark, "raw-lines")))
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    # The last line may lack its line feed, so the lines' bytes are those of the file or one more.
    blocks = (lines.groupBy("file_name", "size", "block").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"),
                                                              F.sum(F.octet_length("line") + 1).alias("bytes"))
              .select("file_name", "block", (before - F.col("first") + 1).alias("shift"), (F.sum("bytes").over(whole) < F.col("size")).alias("marked")))
    number = F.col("place") + F.col("shift")
    return (lines.join(blocks, ["file_name", "block"])
            .select("file_name", number.alias("line_no"),
                    F.when(F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("line")))


def import_feed(spark: SparkSession, folder: str, target: str, name_column: str) -> DataFrame:
    """Write the lines of the files in ``folder`` as the line table ``target`` and return it."""
    lines = read_numbered_lines(spark, folder).withColumnRenamed("file_name", name_column)
    return materialize(lines, target)


def import_feed_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Import ``<folder>/<feed>/*`` of every feed into ``<target>/<feed>.parquet``.

    Jobs can then run with ``target`` as their folder of tables. Returns all
    lines as ``(feed, file_name, line_no, line)``.
    """
    result = None
    for feed, name_column in FEEDS.items():
        lines = import_feed(spark, os.path.join(folder, feed), os.path.join(target, f"{feed}.parquet"), name_column)
        part = lines.select(F.lit(feed).alias("feed"), F.col(name_column).alias("file_name"), "line_no", "line")
        result = part if result is None else result.union(part)
    return result
