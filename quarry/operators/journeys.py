"""Journeys by air: how early each airport can be reached from one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import digits_as
from quarry.session import cut_lineage

DAY = 24 * 60


def clock_minutes(col: str) -> Column:
    """Minutes since midnight of an ``hmm`` time (``5`` is 00:05), null if there is no such time."""
    n = digits_as(F.trim(F.col(col)), "int")
    return F.when((n < 2400) & (n % 100 < 60), F.floor(n / 100) * 60 + n % 100).cast("int")


def timetable(flights: DataFrame) -> DataFrame:
    """``(day, origin, dest, leaves, arrives)`` of each flight in minutes from midnight of ``day``, repeats once."""
    date = F.try_to_date(F.concat_ws("-", "year", "month", digits_as(F.trim(F.col("day_of_month")), "int")), "y-M-d")
    rows = flights.select(date.alias("day"), "origin", "dest", clock_minutes("crs_dep_time").alias("leaves"), clock_minutes("crs_arr_time").alias("there"))
    return (rows.dropna().select("day", "origin", "dest", "leaves", F.when(F.col("there") < F.col("leaves"), F.col("there") + DAY)
                                 .otherwise(F.col("there")).alias("arrives")).distinct())


def earliest_arrivals(flights: DataFrame, origin: str = "VMV", change: int = 45) -> DataFrame:
    """``(day, airport, arrival)``: the earliest arrival at each airport on journeys from ``origin``.

    All flights of a journey leave on ``day``, each at least ``change`` minutes
    after the one before has arrived. Arrival times are improved in rounds: each
    round takes the flights onwards from the airports that the last one reached
    earlier than before. All days are searched at once. The timetable is dealt
    by day and airport once, so that a round moves only the arrivals.
    """
    legs = cut_lineage(timetable(flights).repartition("day", "origin"))
    best = new = legs.where(F.col("origin") == origin).groupBy("day", F.col("dest").alias("airport")).agg(F.min("arrives").alias("arrives"))
    best = new = cut_lineage(best.where(F.col("airport") != origin))
    while not new.isEmpty():
        ready = new.select("day", F.col("airport").alias("origin"), (F.col("arrives") + change).alias("ready"))
        onward = legs.join(ready, ["day", "origin"]).where("leaves >= ready").groupBy("day", F.col("dest").alias("airport")).agg(F.min("arrives").alias("next"))
        joined = best.join(onward.where(F.col("airport") != origin), ["day", "airport"], "full")
        better = F.col("next").isNotNull() & (F.col("arrives").isNull() | (F.col("next") < F.col("arrives")))
        joined = cut_lineage(joined.select("day", "airport", F.least("arrives", "next").alias("arrives"), better.alias("better")))
        best, new = joined.drop("better"), joined.where("better")
    return best.select("day", "airport", F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400 + F.col("arrives") * 60).alias("arrival"))
