"""Flight, airport and carrier reports.

Airports are a small, fixed dimension joined by broadcast after a size check.
Departures and arrivals are stacked with one ``unpivot`` over a single scan
rather than a union of two scans. Counts are partial-aggregated before every
shuffle, so the busiest airport (a large share of all flights) costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.sources.flights import int_text

ROLES = ("origin", "dest")


def filter_flights(flights: DataFrame, year: int | None = 2007, months: tuple | None = (6, 8),
                   cancelled: int | None = None) -> DataFrame:
    """Keep rows matching every given condition; a null value fails any condition on it."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("year") == year)
    if months is not None:
        cond = cond & F.col("month").between(months[0], months[1])
    if cancelled is not None:
        cond = cond & (F.col("cancelled") == cancelled)
    return flights.where(cond)


def movements(flights: DataFrame, keep: tuple = ("year", "month")) -> DataFrame:
    """One row per flight end: (role, airport) plus the ``keep`` columns."""
    return (flights.select(*keep, "origin", "dest")
            .unpivot(list(keep), list(ROLES), "role", "airport"))


def attach_airport(flights: DataFrame, airports: DataFrame, role: str = "dest", city: str | None = None,
                   country: str | None = None) -> DataFrame:
    """Inner join of the ``role`` column to ``iata``, optionally restricted to a city and country."""
    a = airports
    if city is not None:
        a = a.where(F.col("city") == city)
    if country is not None:
        a = a.where(F.col("country") == country)
    a = a.select("iata", "city", "state", "country")
    return flights.join(a, flights[role] == a["iata"])


def airport_movements(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals at known airports: (airport, role, year, month, city, country)."""
    a = airports.select(F.col("iata").alias("airport"), "city", "country")
    return movements(flights).join(a, "airport").select("airport", "role", "year", "month", "city", "country")


def count_per(df: DataFrame, key: str, name: str = "flights") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def busiest_airports(flights: DataFrame, airports: DataFrame, country: str = "USA", months: tuple = (6, 8),
                     k: int = 5) -> DataFrame:
    """The ``k`` airports of ``country`` with most arrivals plus departures in the month range."""
    f = flights.where(F.col("month").between(months[0], months[1]))
    a = airports.where(F.col("country") == country).select(F.col("iata").alias("airport"))
    counts = count_per(movements(f, ()).join(a, "airport"), "airport")
    return top_k(counts, k, [F.col("flights").desc(), F.col("airport").asc()]).select("rank", "airport", "flights")


def city_flight_total(flights: DataFrame, airports: DataFrame, city: str = "New York", month: int = 6) -> DataFrame:
    """Departures plus arrivals at all airports of ``city`` in ``month``; one row, 0 when none."""
    f = flights.where(F.col("month") == month)
    a = airports.where(F.col("city") == city).select(F.col("iata").alias("airport"))
    return movements(f, ()).join(a, "airport").agg(F.count(F.lit(1)).alias("flights"))


def flights_per_carrier(flights: DataFrame, year: int = 2007) -> DataFrame:
    """Flights per carrier in ``year``, cancelled ones included; null carrier is its own row."""
    return (flights.where(F.col("year") == year)
            .groupBy(F.col("unique_carrier").alias("carrier")).agg(F.count(F.lit(1)).alias("flights")))


def top_carrier(flights: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` non-null carriers with most flights, ties by code."""
    counts = (flights.where(F.col("unique_carrier").isNotNull())
              .groupBy(F.col("unique_carrier").alias("carrier")).agg(F.count(F.lit(1)).alias("flights")))
    return top_k(counts, k, [F.col("flights").desc(), F.col("carrier").asc()], rank_col=None)


def cancellations_by_carrier(flights: DataFrame, airports: DataFrame, role: str = "dest", min_count: int = 1,
                             year: int | None = None) -> DataFrame:
    """Cancelled flights per carrier at known airports, with their distinct cities comma-joined.

    The city set per carrier is bounded by the number of airports.
    """
    f = flights.where(F.col("cancelled") == 1)
    if year is not None:
        f = f.where(F.col("year") == year)
    joined = attach_airport(f.select("unique_carrier", role), airports, role)
    return (joined.groupBy(F.col("unique_carrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("cancelled"),
                 F.array_join(F.array_sort(F.collect_set("city")), ",").alias("cities"))
            .where(F.col("cancelled") >= min_count)
            .orderBy(F.col("cancelled").desc(), F.col("carrier").asc()))


def carrier_cancellation_rate(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and their ratio per (year, carrier)."""
    return (flights.groupBy("year", F.col("unique_carrier").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled") == 1).alias("cancelled"))
            .withColumn("rate", (F.col("cancelled") / F.col("flights")).cast("double")))


def monthly_airport_traffic(moves: DataFrame) -> DataFrame:
    """Departures, arrivals and total per (airport, year, month)."""
    return (moves.groupBy("airport", "year", "month")
            .agg(F.count_if(F.col("role") == "origin").alias("departures"),
                 F.count_if(F.col("role") == "dest").alias("arrivals"))
            .withColumn("total", F.col("departures") + F.col("arrivals")))


DELAY_CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")


def carrier_delay_by_cause(flights: DataFrame) -> DataFrame:
    """Per (year, carrier): flights, flights reporting causes, and minutes per delay cause.

    Cause columns are text; ``NA``, empty or non-numeric values count as
    missing. A flight reports causes when any cause is a number.
    """
    minutes = {c: F.col(c).try_cast("double") for c in DELAY_CAUSES}
    reported = F.lit(False)
    for m in minutes.values():
        reported = reported | m.isNotNull()
    aggs = [F.count(F.lit(1)).alias("flights"), F.count_if(reported).alias("with_causes")]
    aggs += [F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{c}_minutes") for c, m in minutes.items()]
    return flights.groupBy("year", F.col("unique_carrier").alias("carrier")).agg(*aggs)


def airport_departure_delay(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (origin, year, month), flights not cancelled with a numeric delay: count, mean and ~90th percentile.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so the busiest airport costs one summary per task.
    """
    delay = F.col("dep_delay").try_cast("double")
    f = flights.where(F.coalesce(F.col("cancelled"), F.lit(0)) != 1).where(delay.isNotNull() & ~F.isnan(delay))
    return (f.groupBy("origin", "year", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg(delay).alias("mean_delay"),
                 F.percentile_approx(delay, 0.9, accuracy).alias("p90_delay")))


def clock_minutes(col: str) -> F.Column:
    """Minutes after midnight of an ``hmm`` time (5 is 00:05); anything else is null."""
    t = int_text(col)
    return F.when(t.between(0, 2359) & (t % 100 < 60), F.floor(t / 100) * 60 + t % 100)


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Connections per airport and how many broke through delays or cancellations.

    An arrival connects to every departure scheduled ``shortest`` to
    ``longest`` minutes later. Flights are first counted per airport, scheduled
    minute and delay. An arrival then meets the departures of its own stretch
    of ``longest`` minutes and the next one, so a busy airport is spread over
    its whole calendar and no flight is paired with all others.
    """
    day = F.unix_date(F.try_to_date(F.concat_ws("-", F.col("year"), F.col("month"), int_text("day_of_month")), "y-M-d")).cast("bigint")
    leaves, lands = clock_minutes("crs_dep_time"), clock_minutes("crs_arr_time")
    lands = lands + F.when(lands < leaves, 1440).otherwise(0)

    def ends(airport: str, minute: F.Column, delay: str, names: tuple) -> DataFrame:
        at = day * 1440 + minute
        return (flights.select(F.col(airport).alias("airport"), at.alias(names[0]), (at + int_text(delay)).alias(names[1]))
                .where(F.col("airport").isNotNull() & F.col(names[0]).isNotNull())
                .groupBy("airport", *names[:2]).agg(F.count(F.lit(1)).alias(names[2])))

    arrivals = ends("dest", lands, "arr_delay", ("due_in", "real_in", "n_in"))
    departures = ends("origin", leaves, "dep_delay", ("due_out", "real_out", "n_out"))
    stretch = F.floor(F.col("due_in") / longest)
    pairs = (arrivals.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
             .join(departures.withColumn("stretch", F.floor(F.col("due_out") / longest)), ["airport", "stretch"])
             .where((F.col("due_out") - F.col("due_in")).between(shortest, longest)))
    n = F.col("n_in") * F.col("n_out")
    made = F.coalesce(F.col("real_in") <= F.col("real_out"), F.lit(False))
    return (pairs.groupBy("airport").agg(F.sum(n).alias("connections"), F.sum(F.when(made, 0).otherwise(n)).cast("bigint").alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))
