"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_output_dir


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet beside the session's checkpoints and read it back.

    Several later steps can then use the rows without computing them again,
    also after an executor is lost. The files live as long as the checkpoints.
    """
    schema = df.schema
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(schema).parquet(path)
