"""Bid jobs against their SQL statements, plus golden and edge cases."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import bids as ops
from quarry.plans import bids as plans
from quarry.sources import bids as src
from tests.oracle import assert_same

CASES = [
    (plans.load_bids, plans.LOAD_BIDS_SQL),
    (plans.split_bid_errors, plans.SPLIT_BID_ERRORS_SQL),
    (plans.filter_bid_errors, plans.FILTER_BID_ERRORS_SQL),
    (plans.bid_error_counts, plans.BID_ERROR_COUNTS_SQL),
    (plans.unpivot_bids_zero, plans.UNPIVOT_BIDS_ZERO_SQL),
    (plans.unpivot_bids_drop, plans.UNPIVOT_BIDS_DROP_SQL),
    (plans.convert_currency, plans.CONVERT_CURRENCY_SQL),
    (plans.convert_currency_even, plans.CONVERT_CURRENCY_EVEN_SQL),
    (plans.best_bid, plans.BEST_BID_SQL),
    (plans.best_bids_with_ties, plans.BEST_BIDS_WITH_TIES_SQL),
    (plans.attach_motel, plans.ATTACH_MOTEL_SQL),
    (plans.motel_best_bids, plans.MOTEL_BEST_BIDS_SQL),
    (plans.motel_single_best_bid, plans.MOTEL_SINGLE_BEST_BID_SQL),
    (plans.normalize_bid_times, plans.NORMALIZE_BID_TIMES_SQL),
    (plans.load_motels, plans.LOAD_MOTELS_SQL),
    (plans.load_rates, plans.LOAD_RATES_SQL),
    (plans.bids_to_parquet, plans.BIDS_TO_PARQUET_SQL),
    (plans.bids_to_sequence, plans.BIDS_TO_SEQUENCE_SQL),
    (plans.motel_feed_quality, plans.MOTEL_FEED_QUALITY_SQL),
    (plans.uppercase_columns, plans.UPPERCASE_COLUMNS_SQL),
    (plans.bid_market_spread, plans.BID_MARKET_SPREAD_SQL),
    (plans.error_codes_by_day, plans.ERROR_CODES_BY_DAY_SQL),
    (plans.bid_line_outcomes, plans.BID_LINE_OUTCOMES_SQL),
    (plans.current_motel_prices, plans.CURRENT_MOTEL_PRICES_SQL),
    (plans.motel_price_history, plans.MOTEL_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("job,sql", CASES[:13], ids=[c[0].__name__ for c in CASES[:13]])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same(job(spark, small_root), small_root, sql)


def _feed(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "feed_file string, line_no bigint, line string")


def _bid(motel, hour, us="", mx="", ca=""):
    prices = ["", "", "", us, mx, "", ca] + [""] * 9
    return ",".join([motel, hour] + prices)


def test_golden_flagship_row(spark):
    feed = _feed(spark, [_bid("0000004", "21-04-08-2016", "1.60", "1.79", ""),
                         "0000004,22-04-08-2016,ERROR_INCONSISTENT_DATA",
                         "0000004,22-04-08-2016,ERROR_INCONSISTENT_DATA"])
    rates = spark.createDataFrame([("21-04-08-2016", "Euro", "EUR", "0.933")],
                                  "valid_from string, currency_name string, currency_code string, exchange_rate string")
    motels = spark.createDataFrame([("0000004", "Majestic Big River Elegance Plaza")], "motel_id string, motel_name string")
    long_bids = ops.unpivot_bids_zero(src.load_bids(feed))
    got = {(r.market, r.price) for r in long_bids.collect()}
    assert got == {("US", decimal.Decimal("1.6000")), ("MX", decimal.Decimal("1.7900")), ("CA", decimal.Decimal("0.0000"))}
    euro = ops.convert_currency(long_bids, src.rate_pairs(rates))
    assert {(r.market, str(r.price)) for r in euro.collect()} == {("US", "1.4928"), ("MX", "1.6701"), ("CA", "0.0000")}
    best = ops.attach_motel(ops.best_bids_with_ties(euro), src.motel_names(motels))
    row = ops.normalize_bid_times(best).select("bid_date", "motel_name", "market", "max_price").collect()
    assert [tuple(map(str, r)) for r in row] == [("2016-08-04 21:00:00.0", "Majestic Big River Elegance Plaza", "MX", "1.6701")]
    counts = ops.bid_error_counts(src.split_bid_errors(feed)).collect()
    assert [(r.bid_date, r.error, r["count"]) for r in counts] == [("22-04-08-2016", "ERROR_INCONSISTENT_DATA", 2)]
    # The single-winner variant drops the blank market and rounds to three places.
    single = ops.best_bid(ops.convert_currency_even(ops.unpivot_bids_drop(src.load_bids(feed)), src.rate_pairs(rates)))
    assert [(r.market, str(r.price)) for r in single.collect()] == [("MX", "1.670")]


def test_all_blank_bid_gives_three_ties_and_half_even_rounding(spark):
    feed = _feed(spark, [_bid("0000001", "01-01-06-2025"), _bid("0000002", "01-01-06-2025", "1.25")])
    rates = spark.createDataFrame([("01-01-06-2025", "E", "EUR", "0.5")], "valid_from string, currency_name string, currency_code string, exchange_rate string")
    ties = ops.best_bids_with_ties(ops.convert_currency(ops.unpivot_bids_zero(src.load_bids(feed)), src.rate_pairs(rates)))
    assert sorted(r.market for r in ties.where("motel_id = '0000001'").collect()) == ["CA", "MX", "US"]
    even = ops.convert_currency_even(ops.unpivot_bids_drop(src.load_bids(feed)), src.rate_pairs(rates)).collect()
    assert [str(r.price) for r in even] == ["0.625"]  # 0.625 exact; the half-even step keeps it
    rates2 = spark.createDataFrame([("01-01-06-2025", "E", "EUR", "0.1")], "valid_from string, currency_name string, currency_code string, exchange_rate string")
    feed2 = _feed(spark, [_bid("0000002", "01-01-06-2025", "1.25"), _bid("0000003", "01-01-06-2025", "1.35")])
    even2 = ops.convert_currency_even(ops.unpivot_bids_drop(src.load_bids(feed2)), src.rate_pairs(rates2))
    assert sorted(str(r.price) for r in even2.collect()) == ["0.125", "0.135"]
    euro = ops.convert_currency_even(ops.unpivot_bids_drop(src.load_bids(feed2)), src.rate_pairs(rates2.withColumn("exchange_rate", F.lit("0.01"))))
    assert sorted(str(r.price) for r in euro.collect()) == ["0.012", "0.014"]  # 0.0125 -> 0.012, 0.0135 -> 0.014


def test_classification_and_quarantine(spark):
    feed = _feed(spark, ["0000001,01-01-06-2025,error_timeout",  # lower case: not an error line
                         "0000001,01-01-06-2025,1.00",  # cut short
                         _bid("0000001", "01-01-06-2025", "n/a"),
                         _bid("0000001", "01-01-06-2025", "1.00") + "\r",
                         "0000001,01-01-06-2025,ERROR_TIMEOUT\r"])
    kinds = [r.kind for r in src.classify_feed(feed).orderBy("line_no").collect()]
    assert kinds == ["malformed", "malformed", "malformed", "bid", "error"]
    assert [r.error for r in src.split_bid_errors(feed).collect()] == ["ERROR_TIMEOUT"]
    assert src.malformed_lines(feed).where("reason IS NULL").count() == 0


def test_hour_without_rate_vanishes(spark):
    feed = _feed(spark, [_bid("0000001", "03-01-06-2025", "1.00")])
    rates = spark.createDataFrame([("04-01-06-2025", "E", "EUR", "0.9")], "valid_from string, currency_name string, currency_code string, exchange_rate string")
    assert ops.convert_currency(ops.unpivot_bids_zero(src.load_bids(feed)), src.rate_pairs(rates)).count() == 0


def test_sequence_round_trip(spark, small_root, scratch):
    import os
    seq = plans.bids_to_sequence(spark, small_root, out=scratch)
    back = plans.read_sequence_bids(spark, os.path.join(scratch, "bids.seq"))
    assert_same(back, small_root, plans.READ_SEQUENCE_BIDS_SQL)
    assert seq.count() == back.count()


def test_flagship_writes_error_report_and_quarantine(spark, odd_root, scratch):
    import os

    from quarry.sources.sinks import read_csv
    plans.motel_best_bids(spark, odd_root, out=scratch)
    errors = read_csv(spark, os.path.join(scratch, "errors"), "bid_date string, error string, count bigint")
    assert_same(errors, odd_root, plans.BID_ERROR_COUNTS_SQL)
    best = read_csv(spark, os.path.join(scratch, "best_bids"), "date string, motel_name string, market string, max_price decimal(18,4)")
    assert_same(best, odd_root, plans.MOTEL_BEST_BIDS_SQL)
    malformed = spark.read.parquet(os.path.join(scratch, "rejects")).where("kind = 'malformed'")
    assert malformed.where("reason IS NULL").count() == 0
    assert_same(malformed.select("feed_file", "line_no"), odd_root,
                f"WITH {plans.FEED_LINES_SQL} SELECT feed_file, line_no FROM classified WHERE kind = 'malformed'")
