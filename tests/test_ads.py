"""Ad-impression jobs against their SQL statements, plus golden and edge cases."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.functions.user_agents import agent_labels
from quarry.operators import ads as ops
from quarry.plans import ads as plans
from quarry.sources import adlogs as src
from tests.oracle import assert_same, duck

CASES = [
    (plans.validate_impressions, plans.VALIDATE_IMPRESSIONS_SQL),
    (plans.high_bid_impressions, plans.HIGH_BID_IMPRESSIONS_SQL),
    (plans.impression_audit, plans.IMPRESSION_AUDIT_SQL),
    (plans.attach_city, plans.ATTACH_CITY_SQL),
    (plans.high_bids_by_city, plans.HIGH_BIDS_BY_CITY_SQL),
    (plans.high_bids_by_city_os, plans.HIGH_BIDS_BY_CITY_OS_SQL),
    (plans.materialize_parsed_logs, plans.MATERIALIZE_PARSED_LOGS_SQL),
    (plans.known_city_logs, plans.KNOWN_CITY_LOGS_SQL),
    (plans.agent_counts_by_city, plans.AGENT_COUNTS_BY_CITY_SQL),
    (plans.top_agents_by_city, plans.TOP_AGENTS_BY_CITY_SQL),
    (plans.load_cities, plans.LOAD_CITIES_SQL),
    (plans.load_impressions, plans.LOAD_IMPRESSIONS_SQL),
    (plans.flag_profile_tag, plans.FLAG_PROFILE_TAG_SQL),
    (plans.city_high_bid_share, plans.CITY_HIGH_BID_SHARE_SQL),
    (plans.campaign_report, plans.CAMPAIGN_REPORT_SQL),
    (plans.audience_tag_response, plans.AUDIENCE_TAG_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("job,sql", CASES[4:6], ids=[c[0].__name__ for c in CASES[4:6]])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same(job(spark, small_root), small_root, sql)


def test_approx_visitors_within_bound(spark, odd_root):
    got = {r.city: r.visitors for r in plans.approx_distinct_visitors_by_city(spark, odd_root).collect()}
    _, exact = duck(odd_root, plans.EXACT_VISITORS_BY_CITY_SQL)
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        assert abs(got[city] - n) <= max(1, 0.05 * n)


def test_price_quantiles_within_bound(spark, odd_root):
    got = {r.city: r for r in plans.bid_price_quantiles_by_city(spark, odd_root).collect()}
    _, rows = duck(odd_root, plans.EXACT_PRICES_BY_CITY_SQL)
    prices = defaultdict(list)
    for city, p in rows:
        prices[city].append(p)
    assert set(got) == set(prices)
    for city, ps in prices.items():
        n = len(ps)
        assert got[city].impressions == n
        for q, v in ((0.5, got[city].p50), (0.9, got[city].p90)):
            assert sum(p < v for p in ps) <= (q + 0.01) * n
            assert sum(p <= v for p in ps) >= (q - 0.01) * n


def _lines(spark, rows):
    return spark.createDataFrame([("f", i + 1, "\t".join(r)) for i, r in enumerate(rows)], "log_file string, line_no bigint, line string")


def _imp(log_type="1", city="234", price="277", agent="Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1; SV1)"):
    f = ["id", "20250601000425945", log_type, "V1", agent, "1.2.3.*", "1", city] + ["x"] * 11 + [price, "1", "u", "2", "null"]
    return f


def test_golden_city_count_and_threshold(spark):
    logs = _lines(spark, [_imp("1", "234", "277"), _imp("3", "234", "294"), _imp("1", "234", "294"),
                          _imp("1", "234", "250"), _imp("1", "999", "300"), _imp("1", "0", "300"),
                          _imp("1", "null", "300"), _imp("1", "234", "")])
    cities = spark.createDataFrame([(234, "zhongshan"), (0, "unknown")], "city_id int, city string")
    hb = src.high_bid_impressions(logs)
    got = {r.city: r.impressions for r in ops.count_by_city(hb, cities).collect()}
    assert got == {"zhongshan": 2, "Unknown": 1, "unknown": 1}
    reasons = {r.line_no: r.reason for r in src.validate_impressions(logs).collect()}
    assert reasons[7] == "bad_city" and reasons[8] == "bad_price" and reasons[1] is None


def test_agent_labels_golden(spark):
    df = spark.createDataFrame([("Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1; SV1)",),
                                ("Mozilla/5.0 (Windows; U; Windows NT 5.1; en-US; rv:1.9.2.16) Gecko/20110319 Firefox/3.6.16",),
                                (None,),
                                ("Mozilla/5.0 (compatible; Quillbot-Crawler/2.1)",)], "ua string")
    got = [tuple(r) for r in df.select(*agent_labels(F.col("ua"))).collect()]
    assert got[0] == ("COMPUTER", "IE6", "WINDOWS_XP")
    assert got[1][1] == "FIREFOX3"
    assert got[2] == (None, None, None)
    assert got[3][:2] == ("ROBOT", "BOT")


def test_flag_tag_null_and_miss(spark):
    from quarry.operators.text import flag_tag
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", None],), (None,)], "tags array<string>")
    assert [r[0] for r in df.select(flag_tag("tags", "a")).collect()] == [True, True, None]
    assert [r[0] for r in df.select(flag_tag("tags", "d")).collect()] == [False, False, None]
    assert [r[0] for r in df.select(flag_tag("tags", None)).collect()] == [None, None, None]


def test_whole_job_writes_audit_rejects_and_report(spark, odd_root, scratch):
    import os
    result = plans.high_bids_by_city(spark, odd_root, out=scratch)
    assert_same(result, odd_root, plans.HIGH_BIDS_BY_CITY_SQL)
    assert_same(spark.read.parquet(os.path.join(scratch, "audit")), odd_root, plans.IMPRESSION_AUDIT_SQL)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert_same(rejected.select("log_file", "line_no", "reason"), odd_root,
                plans.VALIDATE_IMPRESSIONS_SQL.replace("SELECT * EXCLUDE (p) FROM validated",
                                                       "SELECT log_file, line_no, reason FROM validated WHERE NOT valid"))
    assert rejected.where("line IS NULL").count() == 0
    report = spark.read.text(os.path.join(scratch, "report")).collect()
    assert len(report) == result.count()
