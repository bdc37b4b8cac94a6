"""Property tests: the pattern-based line classifier agrees with a plain per-field check."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.sources import bids as bid_src

WS = " \t\n\r\f\x0b"

# Field values of the kinds the feed delivers, odd ones included.
FIELDS = st.sampled_from(["", "1.23", "0.00", "12", "n/a", " 2.5 ", "2.80\r", "ERROR_TIMEOUT", "error_timeout",
                          "x", "1.", ".5", "-1.0", "ERROR_BAD_PAYLOAD ", "3.14159"])


def classify(line: str) -> str:
    parts = line.split(",")
    if len(parts) >= 3 and "ERROR" in parts[2]:
        return "error"
    if len(parts) == 18 and all(re.fullmatch(r"([0-9]+(\.[0-9]+)?)?", p.strip(WS)) for p in parts[2:]):
        return "bid"
    return "malformed"


LINES = st.lists(st.integers(min_value=1, max_value=20).flatmap(
    lambda n: st.lists(FIELDS, min_size=n, max_size=n)).map(lambda fs: ",".join(["0000001", "01-01-06-2025"] + fs)),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_line_classes_match_per_field_check(spark, lines):
    feed = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "feed_file string, line_no bigint, line string")
    got = {r.line_no: r.kind for r in bid_src.classify_feed(feed).collect()}
    assert got == {i: classify(line) for i, line in enumerate(lines)}


NAME_TOKENS = st.sampled_from(["Ann", "José", "and", "AND", "&", "Lee", "O'Neil", "van"])
NAMES = st.one_of(st.none(), st.lists(NAME_TOKENS, min_size=0, max_size=5).flatmap(
    lambda ts: st.sampled_from([" ", "  ", "\t"]).map(lambda sep: (" " if ts and ts[0] == "Lee" else "") + sep.join(ts) + " ")))


def expand(full_name):
    if full_name is None:
        return []
    t = full_name.strip(WS).split()
    if len(t) == 2:
        return [(t[0], t[1])]
    if len(t) == 4 and t[1] == "and":
        return [(t[0], t[3]), (t[2], t[3])]
    return []


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(NAMES, min_size=1, max_size=30))
def test_name_expansion_matches_plain_split(spark, names):
    from quarry.operators.text import expand_names
    people = spark.createDataFrame(list(enumerate(names)), "person_id bigint, full_name string")
    got = sorted(tuple(r) for r in expand_names(people).collect())
    want = sorted((i, a, b) for i, n in enumerate(names) for a, b in expand(n))
    assert got == want


TEXT_PIECES = st.sampled_from(["word", "Wörd", "x", " ", "  ", "\t", "\n", "\r\n", "\f", "\x0b", " ", "😀", ",", ""])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), st.lists(TEXT_PIECES, max_size=12).map("".join)), min_size=1, max_size=20))
def test_tokens_match_plain_split(spark, texts):
    from quarry.operators.text import corpus_tokens
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.word, r.length) for r in corpus_tokens(docs).collect())
    want = sorted((i, w, len(w)) for i, t in enumerate(texts) if t is not None
                  for w in re.split(r"[ \t\n\r\f]+", t) if w)
    assert got == want


SIZES = st.sampled_from(["-", "0", "512", "12x", "", "99999999999"])
AGENTS = st.sampled_from(['"Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)"', '"-"', '"cut', '""', "none"])
# Made-up log lines for the test: a request with a raw space in the path shifts the size field.
PATHS = st.sampled_from(["/a", "/a b", "/x?q=1"])


def access_line(ip, path, size, agent, cut):
    line = f'{ip} - - [01/Mar/2025:00:01:39 +0000] "GET {path} HTTP/1.1" 200 {size} "-" {agent}'
    return line[:cut] if cut else line


def parse(line):
    f = line.split(" ")
    if len(f) < 10:
        return None
    size = f[9]
    if size == "-":
        n = 0
    elif re.fullmatch(r"[0-9]+", size) and int(size) < 2 ** 63:
        n = int(size)
    else:
        return None
    m = re.search(r'"([^"]*)"\Z', line)
    return (f[0], n, m.group(1) if m else None)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["10.0.0.1", "10.0.0.2"]), PATHS, SIZES, AGENTS,
                               st.sampled_from([0, 0, 20, 60])), min_size=1, max_size=30))
def test_access_log_matches_plain_parse(spark, rows):
    from quarry.sources.weblogs import load_access_log
    lines = [access_line(*r) for r in rows]
    logs = spark.createDataFrame([("a.log", i, l) for i, l in enumerate(lines)], "log_file string, line_no bigint, line string")
    got = sorted((r.line_no, r.ip, r.bytes, r.user_agent) for r in load_access_log(logs).collect())
    want = sorted((i,) + p for i, l in enumerate(lines) if (p := parse(l)) is not None)
    assert got == want


IMP_VALUES = st.sampled_from(["1", "250", "251", "007", "null", "", "-3", " 4", "4\r", "x", "99999999999"])


def validate(line):
    f = line.split("\t")
    if len(f) < 20:
        return (False, None, None, None, "short")
    for i, reason in ((2, "bad_log_type"), (7, "bad_city"), (19, "bad_price")):
        if not re.fullmatch(r"[0-9]+", f[i]):
            return (False, None, None, None, reason)

    def as_int(v):
        return int(v) if int(v) < 2 ** 31 else None
    return (True, as_int(f[2]), as_int(f[7]), as_int(f[19]), None)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(min_value=15, max_value=24), IMP_VALUES, IMP_VALUES, IMP_VALUES),
                     min_size=1, max_size=30))
def test_impression_validation_matches_plain_check(spark, rows):
    from quarry.sources.adlogs import validate_impressions
    lines = []
    for n, lt, city, price in rows:
        f = ["x"] * n
        f[2], f[7] = lt, city
        if n > 19:
            f[19] = price
        lines.append("\t".join(f))
    logs = spark.createDataFrame([("a", i, l) for i, l in enumerate(lines)], "log_file string, line_no bigint, line string")
    got = sorted((r.line_no, r.valid, r.log_type, r.city_id, r.bidding_price, r.reason)
                 for r in validate_impressions(logs).collect())
    want = sorted((i,) + validate(l) for i, l in enumerate(lines))
    assert got == want


CSV_VALUES = st.sampled_from(["01", "", "0.025", '"A, B"', "Ozone", "x y", "-0.001", "0.5"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.sampled_from([24, 27, 28, 29]).flatmap(
    lambda n: st.lists(CSV_VALUES, min_size=n, max_size=n)), min_size=1, max_size=20))
def test_reading_parse_matches_csv_module(spark, rows):
    import csv

    from quarry.sources.sensors import READING_FIELDS, SCORE_FIELDS, stream_readings
    lines = [",".join(r) for r in rows]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "source_file string, line_no bigint, line string")
    got = {r.line_no: r for r in stream_readings(df).collect()}
    for i, line in enumerate(lines):
        fields = next(csv.reader([line]))
        row = got[i]
        for j, name in enumerate(READING_FIELDS):
            assert row[name] == (fields[j] or None)
        for j, name in enumerate(SCORE_FIELDS):
            if len(fields) == 28:
                try:
                    expected = float(fields[24 + j])
                except ValueError:
                    expected = 0.0
            else:
                expected = 0.0
            assert row[name] == expected
