"""Round trips through the generic readers and writers."""

from __future__ import annotations

import os

from quarry.operators.ranking import sorted_report
from quarry.sources import files
from quarry.sources.sinks import read_csv, write_csv, write_text_report


def test_lines_csv_and_report_round_trip(spark, scratch):
    # Made-up rows with a comma, a quote, surrounding spaces and a null.
    df = spark.createDataFrame([("a, b", " x ", 1), ('say "hi"', None, 2), ("", "z", None)], "s string, t string, n int")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, "s string, t string, n int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = os.path.join(scratch, "text")
    write_text_report(df.select("s", "n"), text, sep="\t")
    lines = sorted(r.line for r in files.read_lines(spark, text).collect())
    assert lines == sorted(["a, b\t1", 'say "hi"\t2', "\t"])


def test_quoted_csv_skips_header(spark, scratch):
    path = os.path.join(scratch, "airports.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('"iata","city"\n"JFK","New York"\n"XYZ","Somewhere, Else"\n')
    df = files.read_quoted_csv(spark, path, "iata string, city string")
    assert sorted(tuple(r) for r in df.collect()) == [("JFK", "New York"), ("XYZ", "Somewhere, Else")]


def test_cache_lookup_and_sorted_report(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    files.cache_lookup(df, "lookup_test")
    assert [r.v for r in sorted_report(spark.sql("SELECT * FROM lookup_test"), ["k"]).collect()] == ["a", "b", "c"]
    assert [r.k for r in sorted_report(df, ["k"], descending=True).collect()] == [3, 2, 1]
    assert spark.catalog.isCached("lookup_test")


def test_motel_lines_keep_comment_commas(spark):
    from quarry.sources.bids import motels_from_lines
    lines = spark.createDataFrame([("0000001,  Name ,DE,http://x,one, two,, three",), ("0000002,B,US,,",)], "line string")
    got = [tuple(r) for r in motels_from_lines(lines).collect()]
    assert got == [("0000001", "  Name ", "DE", "http://x", "one, two,, three"), ("0000002", "B", "US", "", "")]


def test_register_tables_over_csv(spark, scratch):
    from quarry.sources.catalog import register_tables
    path = os.path.join(scratch, "c.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("code,description\nAA,Air A\nBB,\"Air, B\"\n")
    register_tables(spark, "catalog_test_db", {"carriers": (path, "csv")}, {"carriers": {"header": "true"}})
    rows = sorted(tuple(r) for r in spark.table("catalog_test_db.carriers").collect())
    assert rows == [("AA", "Air A"), ("BB", "Air, B")]
