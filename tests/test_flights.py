"""Flight jobs against their SQL statements, plus partition and catalog round trips."""

from __future__ import annotations

import os

import pytest

from quarry.plans import flights as plans
from tests.oracle import assert_same

CASES = [
    (plans.load_flights, plans.LOAD_FLIGHTS_SQL),
    (plans.filter_flights, plans.FILTER_FLIGHTS_SQL),
    (plans.flights_per_carrier, plans.FLIGHTS_PER_CARRIER_SQL),
    (plans.city_flight_total, plans.CITY_FLIGHT_TOTAL_SQL),
    (plans.busiest_airports, plans.BUSIEST_AIRPORTS_SQL),
    (plans.top_carrier, plans.TOP_CARRIER_SQL),
    (plans.cancellations_by_carrier, plans.CANCELLATIONS_BY_CARRIER_SQL),
    (plans.cancellations_by_departure_city, plans.CANCELLATIONS_BY_DEPARTURE_CITY_SQL),
    (plans.airport_movements, plans.AIRPORT_MOVEMENTS_SQL),
    (plans.attach_airport, plans.ATTACH_AIRPORT_SQL),
    (plans.carrier_cancellation_rate, plans.CARRIER_CANCELLATION_RATE_SQL),
    (plans.monthly_airport_traffic, plans.MONTHLY_AIRPORT_TRAFFIC_SQL),
    (plans.partition_flight_tables, plans.PARTITION_FLIGHT_TABLES_SQL),
    (plans.register_flight_tables, plans.REGISTER_FLIGHT_TABLES_SQL),
    (plans.carrier_delay_by_cause, plans.CARRIER_DELAY_BY_CAUSE_SQL),
    (plans.missed_connections, plans.MISSED_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("job,sql", CASES[3:8], ids=[c[0].__name__ for c in CASES[3:8]])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same(job(spark, small_root), small_root, sql)


def test_partition_overwrite_keeps_untouched_partitions(spark, scratch):
    from quarry.sources.sinks import write_partitioned
    path = os.path.join(scratch, "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), path, ["p"])
    write_partitioned(spark.createDataFrame([(3, "b"), (4, None)], "v int, p string"), path, ["p"])
    got = sorted((r.v, r.p) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (3, "b"), (4, None)]


def test_city_flight_within_one_city_counts_twice(spark, scratch):
    from quarry.operators import flights as ops
    from quarry.sources.flights import load_flights
    f = spark.createDataFrame([("2007", "6", "JFK", "LGA", "0"), ("2007", "06", "JFK", "BOS", "0"), ("2007", "7", "JFK", "LGA", "1")],
                              "year string, month string, origin string, dest string, cancelled string")
    a = spark.createDataFrame([("JFK", "New York", "USA"), ("LGA", "New York", "USA"), ("BOS", "Boston", "USA")],
                              "iata string, city string, country string")
    assert ops.city_flight_total(load_flights(f, ["month", "origin", "dest"]), a).collect()[0].flights == 3
    empty = ops.city_flight_total(load_flights(f, ["month", "origin", "dest"]), a, city="NEW YORK").collect()
    assert empty[0].flights == 0


def test_departure_delay_within_bounds(spark, odd_root):
    from collections import defaultdict

    from tests.oracle import duck
    got = {(r.origin, r.year, r.month): r for r in plans.airport_departure_delay(spark, odd_root).collect()}
    _, rows = duck(odd_root, plans.EXACT_DEPARTURE_DELAYS_SQL)
    groups = defaultdict(list)
    for origin, year, month, delay in rows:
        groups[(origin, year, month)].append(delay)
    assert set(got) == set(groups)
    for key, values in groups.items():
        r, n = got[key], len(values)
        assert r.flights == n
        assert abs(r.mean_delay - sum(values) / n) < 1e-6
        assert sum(v < r.p90_delay for v in values) <= 0.91 * n
        assert sum(v <= r.p90_delay for v in values) >= 0.89 * n
