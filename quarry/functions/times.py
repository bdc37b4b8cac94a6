"""Timestamp text formats used by the feeds.

Bid hours and rate hours are written hour first, ``HH-dd-MM-yyyy``. Reports
print them as ``yyyy-MM-dd HH:mm:ss.S`` so that they sort as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_FIRST = "HH-dd-MM-yyyy"
REPORT_TIME = "yyyy-MM-dd HH:mm:ss.S"


def parse_hour_first(col: Column | str) -> Column:
    """``HH-dd-MM-yyyy`` text to a timestamp (session zone UTC); invalid gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(HOUR_FIRST))


def report_time(col: Column | str) -> Column:
    """``HH-dd-MM-yyyy`` text printed as ``yyyy-MM-dd HH:mm:ss.S``; invalid gives null."""
    return F.date_format(parse_hour_first(col), REPORT_TIME)
