"""Column expressions for splitting and cleaning raw text fields.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around fields: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"

DIGITS = r"\A[0-9]+\z"


def ws_trim(col: Column | str) -> Column:
    """Trim ASCII white space, carriage returns included, from both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def split_keep(col: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields."""
    pattern = "\\t" if sep == "\t" else ("\\" + sep if sep in ".|*+?()[]{}^$\\" else sep)
    return F.split(F.col(col) if isinstance(col, str) else col, pattern, -1)


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return col.rlike(DIGITS)


def digits_as(col: Column, type_name: str) -> Column:
    """The integer value of an all-digit text, else null (overflow gives null)."""
    return F.when(is_digits(col), col.try_cast(type_name))
