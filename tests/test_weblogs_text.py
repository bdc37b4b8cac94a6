"""Web-log and text jobs against their SQL statements, plus golden cases."""

from __future__ import annotations

import pytest

from quarry.operators import text as text_ops
from quarry.operators import weblogs as web_ops
from quarry.plans import text as text_plans
from quarry.plans import weblogs as web_plans
from quarry.sources import weblogs as web_src
from tests.oracle import assert_same, duck

CASES = [
    (web_plans.load_access_log, web_plans.LOAD_ACCESS_LOG_SQL),
    (web_plans.enrich_user_agents, web_plans.ENRICH_USER_AGENTS_SQL),
    (web_plans.traffic_by_ip, web_plans.TRAFFIC_BY_IP_SQL),
    (web_plans.browser_counts, web_plans.BROWSER_COUNTS_SQL),
    (web_plans.browser_traffic, web_plans.BROWSER_TRAFFIC_SQL),
    (web_plans.top_ips_by_bytes, web_plans.TOP_IPS_BY_BYTES_SQL),
    (web_plans.hourly_request_profile, web_plans.HOURLY_REQUEST_PROFILE_SQL),
    (text_plans.corpus_tokens, text_plans.CORPUS_TOKENS_SQL),
    (text_plans.longest_word, text_plans.LONGEST_WORD_SQL),
    (text_plans.words_by_length, text_plans.WORDS_BY_LENGTH_SQL),
    (text_plans.word_length_pairs, text_plans.WORD_LENGTH_PAIRS_SQL),
    (text_plans.expand_names, text_plans.EXPAND_NAMES_SQL),
    (text_plans.total_letters, text_plans.TOTAL_LETTERS_SQL),
    (web_plans.web_sessions, web_plans.WEB_SESSIONS_SQL),
    (web_plans.visit_flow, web_plans.VISIT_FLOW_SQL),
    (web_plans.broken_links, web_plans.BROKEN_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("job,sql", [CASES[2], CASES[8]], ids=["traffic_by_ip", "words_by_length"])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same(job(spark, small_root), small_root, sql)


def test_approx_clients_within_bound(spark, odd_root):
    got = {r.day: r.clients for r in web_plans.approx_distinct_clients_by_day(spark, odd_root).collect()}
    _, exact = duck(odd_root, web_plans.EXACT_CLIENTS_BY_DAY_SQL)
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def _log(spark, lines):
    return spark.createDataFrame([("a.log", i + 1, l) for i, l in enumerate(lines)], "log_file string, line_no bigint, line string")


def test_traffic_golden_and_dash_bytes(spark):
    agent = '"Mozilla/5.0 (Windows; U; Windows NT 5.1; en-US; rv:1.9.2.16) Gecko/20110319 Firefox/3.6.16"'
    lines = [f'ip140 - - [24/Apr/2011:04:20:11 -0400] "GET /a HTTP/1.1" 200 8342 "-" {agent}',
             f'ip140 - - [24/Apr/2011:04:20:12 -0400] "GET /b HTTP/1.1" 200 29554 "-" {agent}',
             'ip7 - - [24/Apr/2011:04:20:13 -0400] "GET /c HTTP/1.1" 304 - "-" "-"',
             'ip7 - - [24/Apr/2011:04:20:14 -0400] "GET /d HTTP/1.1" 200 10 "-" "-"',
             'ip9 - - [24/Apr/2011:04:20:14 -0400] "GET /d',  # cut short
             'ip9 - - [24/Apr/2011:04:20:14 -0400] "GET /d HTTP/1.1" 200 abc "-" "-"']
    log = web_src.load_access_log(_log(spark, lines))
    got = {r.ip: (r.total_bytes, r.avg_bytes) for r in web_ops.traffic_by_ip(log).collect()}
    assert got == {"ip140": (37896, 18948.0), "ip7": (10, 5.0)}
    counts = {r.browser: r.requests for r in web_ops.browser_counts(log).collect()}
    assert counts == {"IE6": 0, "FIREFOX3": 2}
    reasons = sorted(r.reason for r in web_src.rejected_access_log(_log(spark, lines)).collect())
    assert reasons == ["bad_bytes", "short"]


def test_words_golden(spark):
    docs = spark.createDataFrame([(1, "1 12 123 1234 12345"), (2, "12345 1234 123 12 1 54321"), (3, None), (4, "\t \f")],
                                 "doc_id bigint, text string")
    tokens = text_ops.corpus_tokens(docs)
    assert [tuple(r) for r in text_ops.longest_word(tokens).collect()] == [("12345", 5)]
    by_len = {r.length: r.words for r in text_ops.words_by_length(tokens).collect()}
    assert by_len[5] == "12345, 54321" and len(by_len) == 5
    empty = text_ops.corpus_tokens(docs.where("doc_id > 2"))
    assert text_ops.longest_word(empty).count() == 0


def test_names_golden(spark):
    people = spark.createDataFrame([(1, "Smith"), (2, "John Smith"), (3, "John and Ann White"), (4, "Blah Blah Blah Blah"),
                                    (5, None), (6, "  Ann   Lee "), (7, "A AND B C"), (8, "")], "person_id bigint, full_name string")
    got = sorted(tuple(r) for r in text_ops.expand_names(people).collect())
    assert got == [(2, "John", "Smith"), (3, "Ann", "White"), (3, "John", "White"), (6, "Ann", "Lee")]
    assert text_ops.total_letters(people, "full_name").collect()[0].letters == sum(
        len(n) for n in ["Smith", "John Smith", "John and Ann White", "Blah Blah Blah Blah", "  Ann   Lee ", "A AND B C", ""])
    assert text_ops.total_letters(people.where("full_name IS NULL"), "full_name").collect()[0].letters == 0


def test_whole_web_job_writes_rejects_and_browsers(spark, odd_root, scratch):
    import os
    result = web_plans.traffic_by_ip(spark, odd_root, out=scratch)
    assert_same(result, odd_root, web_plans.TRAFFIC_BY_IP_SQL)
    assert_same(spark.read.parquet(os.path.join(scratch, "browsers")), odd_root, web_plans.BROWSER_COUNTS_SQL)
    rejected = spark.read.parquet(os.path.join(scratch, "rejected"))
    assert rejected.where("line IS NULL OR reason IS NULL").count() == 0
    _, n = duck(odd_root, f"WITH {web_plans.ACCESS_LOG_SQL} SELECT (SELECT count(*) FROM lines) - (SELECT count(*) FROM accepted)")
    assert rejected.count() == n[0][0]
