"""File writers for reports and format conversion.

Every writer writes in parallel, one file per task. A single output file is
opt-in (``single_file=True``) because it funnels the whole result through
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _maybe_single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Comma-separated files with a header; text is written exactly, spaces kept."""
    (_maybe_single(df, single_file).write.mode(mode)
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back files written by :func:`write_csv` with an explicit schema.

    Nulls are written as empty fields and empty text as ``""``; reading with
    no null marker keeps the two apart.
    """
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def text_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """Each row as one headerless line, columns joined by ``sep`` (nulls as empty)."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_text_report(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite",
                      single_file: bool = False) -> None:
    """Write headerless report lines such as ``key<TAB>value``."""
    _maybe_single(text_lines(df, sep), single_file).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Parquet copy of a table."""
    _maybe_single(df, single_file).write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Write partitioned by ``by``, replacing only the partitions present in ``df``.

    Uses dynamic partition overwrite, so partitions of earlier runs that this
    input does not touch stay as they are. A null value goes to Spark's
    default partition. Rows of a partition are brought together first, so that
    it gets few files; a large one is divided over several tasks.
    """
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by)
     .format(fmt)
     .save(path))


def write_sequence_file(pairs: DataFrame, path: str) -> None:
    """Write ``(key, value)`` text pairs as a Hadoop Text/Text SequenceFile.

    PySpark has no DataFrame writer for this format, so the pairs go through
    the RDD API; the conversion is one pass with no shuffle.
    """
    (pairs.select(F.coalesce("key", F.lit("")), F.coalesce("value", F.lit(""))).rdd
     .map(tuple)
     .saveAsSequenceFile(path))


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Text/Text SequenceFile into ``(key, value)`` rows."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "key string, value string")
