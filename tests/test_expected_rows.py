"""Reports against rows written out by hand. All input is made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.user_agents import agent_labels
from quarry.operators import ads, bids, flights, weblogs
from quarry.plans import bids as bid_plans
from quarry.plans import feeds
from quarry.sources import weblogs as log_source
from tests.oracle import assert_same

# Agents that fit several rules, so that two swapped rules give another label.
AGENTS = [
    ("Helper-Bot Opera/9 Windows NT 5.1", "ROBOT", "BOT", "WINDOWS_XP"),
    ("SPIDER iPhone", "ROBOT", "BOT", "IOS"),
    ("iPhone Android Mac OS X Version/5.1 Safari/7", "MOBILE", "SAFARI5", "IOS"),
    ("iPad Mobile Mac OS X", "MOBILE", "UNKNOWN", "IOS"),
    ("iPad Windows Windows NT 6.1", "TABLET", "UNKNOWN", "WINDOWS_7"),
    ("Android X11 Linux Chrome/30 Version/4 Safari/5", "TABLET", "CHROME30", "ANDROID"),
    ("X11 Linux Firefox/12 Chrome/20", "COMPUTER", "FIREFOX12", "LINUX"),
    ("Macintosh Mac OS X Android", "TABLET", "UNKNOWN", "MAC_OS_X"),
    ("Windows NT 10.0 Chrome/99 Edg/98", "COMPUTER", "EDGE98", "WINDOWS_10"),
    ("Windows NT 5.1 Opera/8 MSIE 6", "COMPUTER", "OPERA8", "WINDOWS_XP"),
    ("Windows NT 5.1 Windows NT 6.1 MSIE 7 Firefox/3", "COMPUTER", "IE7", "WINDOWS_XP"),
    ("Opera/9 Edg/1", "UNKNOWN", "OPERA9", "UNKNOWN"),
    ("Edg/1 MSIE 9", "UNKNOWN", "EDGE1", "UNKNOWN"),
    ("Version/5", "UNKNOWN", "UNKNOWN", "UNKNOWN"),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_agent_rules_and_their_order(spark):
    df = spark.createDataFrame([(a[0],) for a in AGENTS], "ua string").select("ua", *agent_labels(F.col("ua")))
    assert rows(df) == sorted(AGENTS, key=repr)


def test_agent_counts_by_city(spark):
    logs = spark.createDataFrame([("x", "PC", "A", "W"), ("x", "PC", "A", "W"), ("x", "PC", "B", "L"), ("y", "PC", "A", "W")],
                                 "city string, device_type string, browser string, operating_system string")
    assert rows(ads.agent_counts_by_city(logs)) == [
        ("x", "PC", "A", "W", 3, 2, 2), ("x", "PC", "B", "L", 3, 1, 1), ("y", "PC", "A", "W", 1, 1, 1)]


def test_cancellations_by_carrier(spark):
    flown = spark.createDataFrame([(2007, "AA", 1, "P"), (2007, "AA", 1, "Q"), (2007, "AA", 0, "Q"), (2007, "BB", 1, "Q"), (2007, "BB", 1, "?")],
                                  "year int, unique_carrier string, cancelled int, dest string")
    airports = spark.createDataFrame([("P", "Rome", "", "IT"), ("Q", "Bonn", "", "DE")], "iata string, city string, state string, country string")
    assert [tuple(r) for r in flights.cancellations_by_carrier(flown, airports).collect()] == [("AA", 2, "Bonn,Rome"), ("BB", 1, "Bonn")]


def test_browser_traffic(spark):
    log = spark.createDataFrame([("i1", 5, "Firefox/3 Linux"), ("i1", 7, "Firefox/3 Linux"), ("i2", 1, "Firefox/3 Linux"), ("i2", 2, None)],
                                "ip string, bytes long, user_agent string")
    assert rows(weblogs.browser_traffic(log)) == sorted([("FIREFOX3", "LINUX", 3, 13, 2), (None, None, 1, 2, 1)], key=repr)


def at(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute)


def test_visits_end_after_a_longer_pause_only(spark):
    times = [("a", at(23, 50)), ("a", at(0, 20, 2)), ("a", at(0, 20, 2)), ("a", at(0, 51, 2)), ("b", at(5)), ("b", None)]
    got = weblogs.web_sessions(spark.createDataFrame([(ip, t, 10) for ip, t in times], "ip string, time timestamp, bytes long"))
    assert rows(got) == [("a", at(23, 50), at(0, 20, 2), 3, 30), ("a", at(0, 51, 2), at(0, 51, 2), 1, 10), ("b", at(5), at(5), 1, 10)]


def test_connections_at_their_limits(spark):
    flight = lambda origin, dest, leaves, lands, late_in="0", late_out="0": (2007, 3, "04", leaves, lands, late_in, late_out, origin, dest)
    flown = spark.createDataFrame([
        flight("A", "H", "800", "1000", "30"), flight("H", "B", "1044", "1200"), flight("H", "B", "1045", "1200"),
        flight("H", "C", "1300", "1400", late_out="NA"), flight("H", "C", "1301", "1400"), flight("C", "H", "2359", "5", "NA")],
        "year int, month int, day_of_month string, crs_dep_time string, crs_arr_time string, arr_delay string, dep_delay string, origin string, dest string")
    assert rows(flights.missed_connections(flown)) == [("H", 2, 1, 0.5)]
    assert rows(flights.missed_connections(flown, 46, 181)) == [("H", 2, 1, 0.5)]


def test_campaign_and_tag_rates(spark):
    log = [(1, "20250601xx", "5", "ad", ["t", "t", ""]), (1, "20250601", "x", "ad", ["u"]), (2, "20250601", "7", "ad", ["t"]),
           (3, "20250602", "7", "ad", None), (4, "20250601", "9", "ad", ["t"]), (1, "20251301", "9", "ad", None), (1, "20250601", "9", None, None)]
    df = spark.createDataFrame(log, "log_type int, timestamp_ string, paying_price string, advertiser_id string, user_profile_ids array<string>")
    assert rows(ads.campaign_report(df)) == [("ad", dt.date(2025, 6, 1), 2, 1, 0, 5, 0.5, 5.0), ("ad", dt.date(2025, 6, 2), 0, 0, 1, 0, None, None)]
    assert rows(ads.audience_tag_response(df)) == [("t", 1, 1, 0, 1.0, 4.0), ("u", 1, 0, 0, 0.0, 0.0)]


def test_line_outcomes(spark):
    lines = [("f", 1, "error", "m", "h", 0), ("f", 2, "bid", "1", "h", 5), ("f", 3, "bid", "1", "h", 5), ("f", 4, "bid", "1", "h", 4),
             ("f", 5, "bid", "1", "other", 9), ("f", 6, "bid", "2", "h", 9)]
    df = spark.createDataFrame(lines, "feed_file string, line_no long, kind string, motel_id string, bid_date string, top int")
    rates = spark.createDataFrame([("h", Decimal("0.5"))], "valid_from string, exchange_rate decimal(12,6)")
    names = spark.createDataFrame([(1, "One")], "motel_key long, motel_name string")
    assert rows(bids.bid_line_outcomes(df, rates, names)) == [
        ("f", "best", 2), ("f", "error", 1), ("f", "no_rate", 1), ("f", "outbid", 1), ("f", "unknown_motel", 1)]


@pytest.mark.parametrize("order", [["a", "b"], ["b", "a", "b"]])
def test_stored_prices_do_not_depend_on_arrival(spark, scratch, order):
    line = lambda hour, *prices: ",".join(["0000001", hour, *prices, *[""] * (16 - len(prices))])
    feed = spark.createDataFrame([("a", 1, line("05-01-06-2025", "1.00", "2.00")), ("a", 2, line("06-01-06-2025", "", "3.00")),
                                  ("b", 1, line("05-01-06-2025", "0.00")), ("b", 2, line("99-01-06-2025", "8.00"))],
                                 "feed_file string, line_no long, line string")
    for name in order:
        got = bid_plans.merge_motel_prices(spark, os.path.join(scratch, "prices"), feed.where(F.col("feed_file") == name))
    assert rows(got.select("market", F.col("price").cast("double"), "feed_file", "line_no")) == [("HU", 0.0, "b", 1), ("UK", 3.0, "a", 2)]


def test_raw_files_keep_their_lines_however_they_are_divided(spark, scratch):
    texts = {"one.csv": ["a\tb\r", "", ' "q" ', "é" * 40, " x"] * 9, "two.csv": ["last"]}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(x + "\n" for x in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        lines = feeds.read_numbered_lines(spark, scratch)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows(lines) == sorted(((n, i + 1, x) for n, ls in texts.items() for i, x in enumerate(ls)), key=repr)


def test_price_spans(spark):
    prices = [("f1", 1, 1, "5"), ("f1", 2, 1, "6"), ("f0", 9, 1, "7"), ("f1", 3, 2, "6"), ("f1", 4, 5, "6"), ("f1", 5, 6, "0"), ("f1", 6, 7, "6")]
    df = spark.createDataFrame([("m", "US", Decimal(p), at(h), f, n) for f, n, h, p in prices],
                               "motel_id string, market string, price decimal(18,4), valid_from timestamp, feed_file string, line_no long")
    assert rows(bids.price_history(df)) == sorted([
        ("m", "US", at(1), at(6), at(5), Decimal("6.0000"), 3), ("m", "US", at(6), at(7), at(6), Decimal("0.0000"), 1),
        ("m", "US", at(7), None, at(7), Decimal("6.0000"), 1)], key=repr)


def test_moves_between_sections(spark):
    visits = [("a", at(1, 50), 1, "x"), ("a", at(1, 50), 2, "y"), ("a", at(2, 20), 3, "x"), ("a", at(2, 51), 4, "x"), ("b", at(5), 5, "x"), ("b", None, 6, "z")]
    df = spark.createDataFrame([(ip, t, "f", n, s) for ip, t, n, s in visits], "ip string, time timestamp, log_file string, line_no long, section string")
    assert rows(weblogs.visit_flow(df)) == sorted([
        (None, "x", 3, 1.0), ("x", "y", 1, 0.25), ("y", "x", 1, 1.0), ("x", None, 3, 0.75)], key=repr)


def test_broken_links_keep_spaces_in_paths(spark):
    lines = ['1 - - [t] "GET /a b?q HTTP/1.1" 404 - "-" "agent"', '2 - - [t] "GET /a b HTTP/1.1" 404 - "-" "agent"', '2 - - [t] "GET /a b" 404 - "-" "agent"',
             '2 - - [t] "GET /a b HTTP/1.1" 200 404 "-" "agent"', '2 - - [t] "GET" 404 - "/from"', '2 - - [t] "GET /cut HTTP/1.1" 404 - "/fr']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines + lines[:1])], "log_file string, line_no long, line string")
    assert rows(weblogs.broken_links(log_source.missing_pages(df))) == sorted([("/a b", "-", 4, 2), ("", "/from", 1, 1)], key=repr)
