"""Readers for on-time flight records, airports and carriers.

Every flight column is stored as text, as in the source CSV. Year, month and
the cancellation flag are typed once here; everything else stays text so that
``NA`` and empty values survive untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ws_trim

FLIGHT_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time",
    "unique_carrier", "flight_num", "tail_num", "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay",
    "dep_delay", "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled", "cancellation_code", "diverted",
    "carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
]
_TYPED = ("year", "month", "cancelled")


def int_text(col: str) -> F.Column:
    """Integer value of the trimmed text ('06' is 6); anything else, such as 'NA', is null."""
    t = ws_trim(F.col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def load_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flights with integer year, month and cancelled; ``columns`` limits the output (pruning the scan)."""
    cols = columns or FLIGHT_COLUMNS
    return flights.select(*[int_text(c).alias(c) if c in _TYPED else F.col(c) for c in cols])
