"""Repeated deliveries of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def once_per_line(df: DataFrame) -> DataFrame:
    """One row per delivered line.

    The raw line tables promise that rows sharing a file name and line number
    are exact copies, and every column derived here is computed from those
    fields, so repeated deliveries are removed with ``distinct()`` over the
    projected columns (which include the file name and line number). That is
    an aggregation keyed by all columns: combined map-side before the shuffle,
    so a line delivered many times costs one partial row per task, and planned
    as a hash aggregate.
    """
    return df.distinct()
