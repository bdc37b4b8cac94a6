"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit(k)`` plans as a take-ordered: every task keeps only its
    own best ``k`` rows, so nothing is fully sorted and at most ``k`` rows per
    task reach the final merge. The rank window then runs over ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sorted_report(df: DataFrame, by: list[str], descending: bool = False) -> DataFrame:
    """The whole report ordered by ``by`` (a range-partitioned global sort)."""
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in by]
    return df.orderBy(*order)
