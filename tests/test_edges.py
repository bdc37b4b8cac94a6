"""Edge cases: empty inputs, ties, and thresholds met exactly."""

from __future__ import annotations

import datetime as dt

from quarry.operators import ads as ad_ops
from quarry.operators import bids as bid_ops
from quarry.operators import flights as flight_ops
from quarry.operators import text as text_ops
from quarry.operators import weblogs as web_ops
from quarry.sources import adlogs, bids as bid_src, weblogs


def test_empty_inputs_give_empty_or_zero_results(spark):
    feed = spark.createDataFrame([], "feed_file string, line_no bigint, line string")
    rates = spark.createDataFrame([], "valid_from string, currency_name string, currency_code string, exchange_rate string")
    assert bid_ops.best_bids_with_ties(bid_ops.convert_currency(bid_ops.unpivot_bids_zero(bid_src.load_bids(feed)),
                                                                 bid_src.rate_pairs(rates))).count() == 0
    logs = spark.createDataFrame([], "log_file string, line_no bigint, line string")
    audit = adlogs.validated(logs).agg({"*": "count"}).collect()[0][0]
    assert audit == 0
    assert web_ops.traffic_by_ip(weblogs.load_access_log(logs)).count() == 0
    counts = {r.browser: r.requests for r in web_ops.browser_counts(weblogs.load_access_log(logs)).collect()}
    assert counts == {"IE6": 0, "FIREFOX3": 0}
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert text_ops.longest_word(text_ops.corpus_tokens(docs)).count() == 0
    assert text_ops.words_by_length(text_ops.corpus_tokens(docs)).count() == 0


def test_ties_break_by_value(spark):
    logs = spark.createDataFrame([("a", "PHONE", "X", "IOS", 1), ("a", "COMPUTER", "Y", "IOS", 1),
                                  ("a", "COMPUTER", "X", None, 1), ("a", "PHONE", "Y", None, 1)],
                                 "city string, device_type string, browser string, operating_system string, city_id int")
    row = ad_ops.top_agents_by_city(logs).collect()[0]
    assert row.most_popular_device == "Device: COMPUTER Count: 2"
    assert row.most_popular_browser == "Browser: X Count: 2"
    assert row.most_popular_os == "OS: IOS Count: 2"  # nulls lose ties
    flights = spark.createDataFrame([(7, "BBB", "AAA"), (7, "AAA", "BBB"), (7, "CCC", "ZZZ")],
                                    "month int, origin string, dest string")
    airports = spark.createDataFrame([("AAA", "A", "USA"), ("BBB", "B", "USA"), ("CCC", "C", "USA")],
                                     "iata string, city string, country string")
    top = [tuple(r) for r in flight_ops.busiest_airports(flights, airports, k=2).collect()]
    assert top == [(1, "AAA", 2), (2, "BBB", 2)]
