"""Flight jobs over ``flights``, ``airports`` and ``carriers``.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. Jobs read only the flight columns they need, so the
Parquet scan is pruned to them. The ``*_SQL`` constants state the same
results in SQL over the raw tables (DuckDB dialect) for checking.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import flights as ops
from quarry.operators import journeys
from quarry.session import new_output_dir, table
from quarry.sources import flights as src
from quarry.sources.catalog import register_tables
from quarry.sources.sinks import write_partitioned


def _flights(spark, root, cols=None):
    return src.load_flights(table(spark, root, "flights"), cols)


def _airports(spark, root):
    return table(spark, root, "airports")


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    """Every flight row with integer year, month and cancelled."""
    return _flights(spark, root)


def filter_flights(spark: SparkSession, root: str, year: int | None = 2007, months: tuple | None = (6, 8),
                   cancelled: int | None = None) -> DataFrame:
    """Flights of a year, inclusive month range and cancellation flag."""
    cols = ["year", "month", "unique_carrier", "flight_num", "origin", "dest", "cancelled"]
    return ops.filter_flights(_flights(spark, root, cols), year, months, cancelled)


def flights_per_carrier(spark: SparkSession, root: str, year: int = 2007) -> DataFrame:
    """Flights per carrier in one year."""
    return ops.flights_per_carrier(_flights(spark, root, ["year", "unique_carrier"]), year)


def city_flight_total(spark: SparkSession, root: str, city: str = "New York", month: int = 6) -> DataFrame:
    """Departures plus arrivals at all airports of one city in one month."""
    return ops.city_flight_total(_flights(spark, root, ["month", "origin", "dest"]), _airports(spark, root), city, month)


def busiest_airports(spark: SparkSession, root: str, country: str = "USA", months: tuple = (6, 8), k: int = 5) -> DataFrame:
    """The k busiest airports of a country over a month range."""
    return ops.busiest_airports(_flights(spark, root, ["month", "origin", "dest"]), _airports(spark, root),
                                country, months, k)


def top_carrier(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The carrier with most flights over all years."""
    return ops.top_carrier(_flights(spark, root, ["unique_carrier"]), k)


def cancellations_by_carrier(spark: SparkSession, root: str, role: str = "dest", min_count: int = 1,
                             year: int | None = None) -> DataFrame:
    """Cancelled flights per carrier with the distinct cities of the joined airports."""
    f = _flights(spark, root, ["year", "unique_carrier", "cancelled", role])
    return ops.cancellations_by_carrier(f, _airports(spark, root), role, min_count, year)


def cancellations_by_departure_city(spark: SparkSession, root: str) -> DataFrame:
    """Carriers with at least two cancelled 2007 departures from known airports, with departure cities."""
    return cancellations_by_carrier(spark, root, role="origin", min_count=2, year=2007)


def airport_movements(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals at known airports."""
    return ops.airport_movements(_flights(spark, root, ["year", "month", "origin", "dest"]), _airports(spark, root))


def attach_airport(spark: SparkSession, root: str, role: str = "dest", city: str | None = None,
                   country: str | None = None) -> DataFrame:
    """Flights joined to the airport on one side."""
    f = _flights(spark, root, ["year", "month", "unique_carrier", "cancelled", role])
    return (ops.attach_airport(f, _airports(spark, root), role, city, country)
            .select("year", "month", "unique_carrier", "cancelled", "iata", "city", "state", "country"))


def carrier_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and rate per carrier and year."""
    return ops.carrier_cancellation_rate(_flights(spark, root, ["year", "unique_carrier", "cancelled"]))


def monthly_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per known airport, year and month."""
    return ops.monthly_airport_traffic(airport_movements(spark, root))


def carrier_delay_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of each delay cause per carrier and year."""
    f = _flights(spark, root, ["year", "unique_carrier", *ops.DELAY_CAUSES])
    return ops.carrier_delay_by_cause(f)


def airport_departure_delay(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay per origin airport and month: flights, mean and approximate 90th percentile."""
    return ops.airport_departure_delay(_flights(spark, root, ["year", "month", "origin", "dep_delay", "cancelled"]))


def missed_connections(spark: SparkSession, root: str, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Scheduled connections per airport and how many were missed."""
    cols = ["year", "month", "day_of_month", "crs_dep_time", "crs_arr_time", "arr_delay", "dep_delay", "origin", "dest"]
    return ops.missed_connections(_flights(spark, root, cols), shortest, longest)


def partition_flight_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write airports by country and flights by month, replacing only the partitions present.

    Returns one row per written partition with its row count, read back from
    the stored tables.
    """
    out = out or new_output_dir(spark, "flight_tables")
    a_path, f_path = os.path.join(out, "airports"), os.path.join(out, "flights")
    airports, flights = _airports(spark, root), _flights(spark, root)
    write_partitioned(airports, a_path, ["country"])
    write_partitioned(flights, f_path, ["month"])
    a = spark.read.schema(airports.schema).parquet(a_path).groupBy(F.col("country").cast("string").alias("partition_value")).count()
    f = spark.read.schema(flights.schema).parquet(f_path).groupBy(F.col("month").cast("string").alias("partition_value")).count()
    return (a.select(F.lit("airports").alias("table_name"), "partition_value", F.col("count").alias("rows"))
            .unionByName(f.select(F.lit("flights").alias("table_name"), "partition_value", F.col("count").alias("rows"))))


def register_flight_tables(spark: SparkSession, root: str, database: str = "flights_db") -> DataFrame:
    """Drop and recreate ``database`` with tables flights, airports and carriers over the stored files."""
    names = ("flights", "airports", "carriers")
    register_tables(spark, database, {n: (os.path.join(root, f"{n}.parquet"), "parquet") for n in names})
    counts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in names]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def earliest_arrivals(spark: SparkSession, root: str, origin: str = "VMV", change: int = 45) -> DataFrame:
    """Earliest arrival at every airport that can be reached from one airport, for each day."""
    cols = ["year", "month", "day_of_month", "crs_dep_time", "crs_arr_time", "origin", "dest"]
    return journeys.earliest_arrivals(_flights(spark, root, cols), origin, change)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables (DuckDB dialect).

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"


def _int(c):
    return f"CASE WHEN regexp_full_match(trim({c}, {_WS}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, {_WS}) AS INTEGER) END AS {c}"


FLIGHTS_SQL = "f AS (SELECT " + ", ".join(_int(c) if c in ("year", "month", "cancelled") else c for c in src.FLIGHT_COLUMNS) + " FROM flights)"
MOVES_SQL = FLIGHTS_SQL + """, moves AS (
  SELECT a.iata AS airport, m.role, m.year, m.month, a.city, a.country FROM (
    SELECT year, month, 'origin' AS role, origin AS code FROM f
    UNION ALL SELECT year, month, 'dest', dest FROM f) m JOIN airports a ON m.code = a.iata
)"""

LOAD_FLIGHTS_SQL = f"WITH {FLIGHTS_SQL} SELECT * FROM f"
FILTER_FLIGHTS_SQL = f"""WITH {FLIGHTS_SQL}
SELECT year, month, unique_carrier, flight_num, origin, dest, cancelled FROM f WHERE year = 2007 AND month BETWEEN 6 AND 8"""
FLIGHTS_PER_CARRIER_SQL = f"WITH {FLIGHTS_SQL} SELECT unique_carrier AS carrier, count(*) AS flights FROM f WHERE year = 2007 GROUP BY 1"
CITY_FLIGHT_TOTAL_SQL = f"""WITH {MOVES_SQL}
SELECT count(*) AS flights FROM moves WHERE month = 6 AND city = 'New York'"""
BUSIEST_AIRPORTS_SQL = f"""WITH {MOVES_SQL}
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights FROM (
  SELECT airport, count(*) AS flights FROM moves WHERE country = 'USA' AND month BETWEEN 6 AND 8 GROUP BY airport)
ORDER BY flights DESC, airport LIMIT 5"""
TOP_CARRIER_SQL = f"""WITH {FLIGHTS_SQL}
SELECT unique_carrier AS carrier, count(*) AS flights FROM f WHERE unique_carrier IS NOT NULL
GROUP BY 1 ORDER BY flights DESC, carrier LIMIT 1"""
CANCELLATIONS_BY_CARRIER_SQL = f"""WITH {MOVES_SQL}
SELECT f.unique_carrier AS carrier, count(*) AS cancelled, array_to_string(list_sort(list_distinct(list(a.city))), ',') AS cities
FROM f JOIN airports a ON f.dest = a.iata WHERE f.cancelled = 1 GROUP BY 1 HAVING count(*) >= 1"""
CANCELLATIONS_BY_DEPARTURE_CITY_SQL = f"""WITH {MOVES_SQL}
SELECT f.unique_carrier AS carrier, count(*) AS cancelled, array_to_string(list_sort(list_distinct(list(a.city))), ',') AS cities
FROM f JOIN airports a ON f.origin = a.iata WHERE f.cancelled = 1 AND f.year = 2007 GROUP BY 1 HAVING count(*) >= 2"""
AIRPORT_MOVEMENTS_SQL = f"WITH {MOVES_SQL} SELECT * FROM moves"
ATTACH_AIRPORT_SQL = f"""WITH {FLIGHTS_SQL}
SELECT f.year, f.month, f.unique_carrier, f.cancelled, a.iata, a.city, a.state, a.country FROM f JOIN airports a ON f.dest = a.iata"""
CARRIER_CANCELLATION_RATE_SQL = f"""WITH {FLIGHTS_SQL}
SELECT year, unique_carrier AS carrier, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS DOUBLE) / count(*) AS rate FROM f GROUP BY ALL"""
MONTHLY_AIRPORT_TRAFFIC_SQL = f"""WITH {MOVES_SQL}
SELECT airport, year, month, count(*) FILTER (WHERE role = 'origin') AS departures,
       count(*) FILTER (WHERE role = 'dest') AS arrivals, count(*) AS total FROM moves GROUP BY ALL"""
PARTITION_FLIGHT_TABLES_SQL = f"""WITH {FLIGHTS_SQL}
SELECT 'airports' AS table_name, country AS partition_value, count(*) AS rows FROM airports GROUP BY ALL
UNION ALL SELECT 'flights', CAST(month AS VARCHAR), count(*) FROM f GROUP BY ALL"""
REGISTER_FLIGHT_TABLES_SQL = """
SELECT 'flights' AS table_name, count(*) AS rows FROM flights
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'carriers', count(*) FROM carriers"""
_CAUSE_SUMS = ", ".join(f"coalesce(sum(TRY_CAST({c} AS DOUBLE)), 0.0) AS {c}_minutes" for c in ops.DELAY_CAUSES)
_ANY_CAUSE = " OR ".join(f"TRY_CAST({c} AS DOUBLE) IS NOT NULL" for c in ops.DELAY_CAUSES)
CARRIER_DELAY_BY_CAUSE_SQL = f"""WITH {FLIGHTS_SQL}
SELECT year, unique_carrier AS carrier, count(*) AS flights, count(*) FILTER (WHERE {_ANY_CAUSE}) AS with_causes, {_CAUSE_SUMS}
FROM f GROUP BY ALL"""
# Exact counterpart of the delay report (values per group), used to bound the percentile.
EXACT_DEPARTURE_DELAYS_SQL = f"""WITH {FLIGHTS_SQL}
SELECT origin, year, month, TRY_CAST(dep_delay AS DOUBLE) AS delay FROM f
WHERE coalesce(cancelled, 0) <> 1 AND TRY_CAST(dep_delay AS DOUBLE) IS NOT NULL AND NOT isnan(TRY_CAST(dep_delay AS DOUBLE))"""
_CLOCK = lambda c: f"CASE WHEN TRY_CAST({c} AS INTEGER) BETWEEN 0 AND 2359 AND CAST({c} AS INTEGER) % 100 < 60 THEN CAST({c} AS INTEGER) // 100 * 60 + CAST({c} AS INTEGER) % 100 END"
MISSED_CONNECTIONS_SQL = f"""WITH {FLIGHTS_SQL}, timed AS (
  SELECT origin, dest, TRY_CAST(arr_delay AS INTEGER) AS late_in, TRY_CAST(dep_delay AS INTEGER) AS late_out,
         datediff('day', DATE '2000-01-01', TRY_CAST(year || '-' || month || '-' || day_of_month AS DATE)) * 1440 AS day,
         {_CLOCK('crs_dep_time')} AS leaves, {_CLOCK('crs_arr_time')} AS lands FROM f
), placed AS (
  SELECT *, day + leaves AS due_out, day + lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END AS due_in FROM timed
)
SELECT a.dest AS airport, count(*) AS connections,
       count(*) FILTER (WHERE NOT coalesce(a.due_in + a.late_in <= d.due_out + d.late_out, false)) AS missed, missed / connections AS missed_share
FROM placed a JOIN placed d ON a.dest = d.origin AND d.due_out BETWEEN a.due_in + 45 AND a.due_in + 180 GROUP BY a.dest"""
