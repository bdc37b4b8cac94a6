"""Generic readers for text lines, quoted CSV and Parquet, and cached lookup views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of text files: ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_quoted_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Quoted CSV with an explicit schema; the header line, when present, is skipped."""
    return (spark.read.schema(schema).option("header", header).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder (column pruning and filter pushdown apply)."""
    return spark.read.parquet(path)


def cache_lookup(df: DataFrame, name: str) -> DataFrame:
    """Publish a small lookup table as a cached temporary view usable from SQL by ``name``."""
    df.createOrReplaceTempView(name)
    df.sparkSession.catalog.cacheTable(name)
    return df.sparkSession.table(name)
