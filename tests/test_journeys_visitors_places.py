"""Journeys, click attribution, reach and nearest places against plain loops over rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from quarry.operators import journeys, places, visitors
from quarry.plans import ads, flights, sensors
from tests.oracle import assert_same

T0 = dt.datetime(2025, 3, 1)
LOG = "log_file string, line_no long, visitor string, timestamp_ string, log_type int, advertiser_id string"


def stamp(ms):
    return f"{T0 + dt.timedelta(milliseconds=ms):%Y%m%d%H%M%S}{ms % 1000:03d}"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(ads.agent_totals(spark, root), root, ads.AGENT_TOTALS_SQL)
    assert_same(sensors.nearest_airports(spark, root), root, sensors.NEAREST_AIRPORTS_SQL)


def test_click_attribution(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        visitor = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c", "", "null", None])
        time = stamp(rng.randrange(0, 900_000)) if rng.random() < 0.98 else rng.choice(["null", "2025", "20250230000000000"])
        rows.append((f"f{i % 3}", i, visitor, time, rng.choice([1, 1, 2, 3]), f"adv{i % 7}"))
    rows += [("f0", 5000, "tie", stamp(5), 1, "x"), ("f1", 5001, "tie", stamp(5), 1, "y"), ("f0", 5002, "tie", stamp(5), 2, "z"),
             ("f0", 5003, "tie", stamp(6), 2, "z")]
    used = [(v, t, k, f, n, a) for f, n, v, t, k, a in rows if v not in ("", "null", None) and len(t) == 17 and t != "20250230000000000"]
    expected = set()
    for v, t, k, f, n, _ in used:
        if k == 2:
            seen = max(((t2, f2, n2, a2) for v2, t2, k2, f2, n2, a2 in used if k2 == 1 and v2 == v and t2 < t), default=None)
            expected.add((f, n, v, *(seen[1:] if seen else (None,) * 3)))
    found = visitors.attribute_clicks(spark.createDataFrame(rows, LOG).repartition(6)).collect()
    assert {(r.log_file, r.line_no, r.visitor, r.impression_file, r.impression_line, r.advertiser_id) for r in found} == expected
    assert len(found) == len(expected)
    delay = {r.line_no: r.delay_ms for r in found}
    assert delay[5002] is None and delay[5003] == 1


def test_reach_from_stored_summaries(spark, scratch):
    rng = random.Random(5)
    rows = [("f", i, rng.choice(["", None]) if rng.random() < 0.05 else f"v{int(rng.paretovariate(0.4)) % 900}",
             stamp(rng.randrange(20) * 86_400_000), 1, rng.choice("ABC")) for i in range(6000)]
    rows += [("f", 9000, None, stamp(0), 1, "empty"), ("f", 9001, "v1", stamp(0), 2, "A"), ("f", 9002, "v1", "bad", 1, "A")]
    for batch in (0, 1, 1):  # the second one is added again
        visitors.add_reach(spark.createDataFrame(rows[batch::2], LOG), scratch, str(batch))
    stored = visitors.stored_reach(spark, scratch)
    on = {}
    for _, _, v, t, kind, a in rows:
        if kind == 1 and t != "bad":
            on.setdefault((a, dt.datetime.strptime(t[:8], "%Y%m%d").date()), []).append(v)
    ids = lambda a, first, last: {v for (b, d), vs in on.items() if b == a and first <= d <= last for v in vs} - {"", None}
    for r in visitors.campaign_reach(stored).collect():
        assert r.impressions == len(on[r.advertiser_id, r.day])
        assert r.visitors_day == len(ids(r.advertiser_id, r.day, r.day))
        assert r.visitors_7_days == len(ids(r.advertiser_id, r.day - dt.timedelta(6), r.day))
        assert r.visitors_to_date == len(ids(r.advertiser_id, dt.date.min, r.day))
    every = {a: ids(a, dt.date.min, dt.date.max) for a in "ABC"}
    assert visitors.reached(stored.where("advertiser_id IN ('A', 'B')")) == len(every["A"] | every["B"])
    assert visitors.shared_visitors(stored, "A", "B") == len(every["A"] & every["B"])
    assert visitors.reached(stored.where("false")) == visitors.shared_visitors(stored, "A", "none") == 0


def plain_arrivals(rows, origin, change):
    """Arrivals in minutes by trying all flights until nothing improves."""
    best = {}
    while True:
        before = dict(best)
        for day, a, b, leaves, arrives in rows:
            if (a == origin or best.get((day, a), math.inf) + change <= leaves) and b != origin:
                best[day, b] = min(best.get((day, b), math.inf), arrives)
        if best == before:
            return best


@pytest.mark.parametrize("change", [0, 45])
def test_earliest_arrivals(spark, change):
    rng = random.Random(6)
    clock = lambda m: str(m // 60 * 100 + m % 60)
    rows, table = [], []
    for _ in range(700):
        day, a, b = rng.randint(1, 3), rng.choice("OABCDEFGH"), rng.choice("OABCDEFGHI")
        leaves = rng.randrange(1440)
        arrives = leaves + rng.randint(0, 400)
        rows.append((2007, 2, f"{day:02d}" if day % 2 else str(day), clock(leaves), clock(arrives % 1440), a, b))
        table.append((dt.date(2007, 2, day), a, b, leaves, arrives))
    bad = [(2007, 2, "30", "1", "2", "O", "X"), (2007, 2, "1", "2400", "2", "O", "X"), (2007, 2, "1", "1275", "2", "O", "X"),
           (2007, 2, "NA", "1", "2", "O", "X"), (2007, 2, "1", "NA", "2", "O", "X"), (None, 2, "1", "1", "2", "O", "X"), (2007, 2, "1", "1", None, "O", "X")]
    df = spark.createDataFrame(rows + rows[:5] + bad, "year int, month int, day_of_month string, crs_dep_time string, crs_arr_time string, origin string, dest string")
    found = {(r.day, r.airport): r.arrival for r in journeys.earliest_arrivals(df, "O", change).collect()}
    assert found == {(d, a): dt.datetime.combine(d, dt.time()) + dt.timedelta(minutes=m) for (d, a), m in plain_arrivals(table, "O", change).items()}
    assert journeys.earliest_arrivals(df, "nowhere").count() == 0


def test_earliest_arrivals_of_the_tables(spark, small_root):
    assert flights.earliest_arrivals(spark, small_root).count() > 0


def km(a, b):
    (y1, x1), (y2, x2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("places_known", [1, 4, 80])
def test_nearest_place_anywhere_on_the_globe(spark, places_known):
    rng = random.Random(places_known)
    spot = lambda: (round(math.degrees(math.asin(rng.uniform(-1, 1))), 3), round(rng.uniform(-180, 180), 3))
    points = [spot() for _ in range(60)] + [(89.9, 10.0), (-89.99, -170.0), (5.0, 179.999), (5.0, -180.0), (0.0, 0.0), (0.0, 0.0)]
    known = [(f"p{i:02d}", *spot()) for i in range(places_known - 1)] + [("z", 5.0, 180.0), ("y", 5.0, 180.0)]
    found = places.nearest(spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, latitude double, longitude double"),
                           spark.createDataFrame(known, "name string, latitude double, longitude double")).collect()
    assert len(found) == len(points)
    for r in found:
        far, name = min((round(km(points[r.id], p[1:]), 6), p[0]) for p in known)
        assert r.name == name and r.distance_km == pytest.approx(far, abs=1e-5)


def test_no_places(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert places.nearest(points, spark.createDataFrame([], "name string, latitude double, longitude double")).count() == 0
