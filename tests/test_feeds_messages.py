"""Raw files and message bodies with everything that can be odd about them, made up for the test."""

from __future__ import annotations

import os

import pytest

from quarry.plans.feeds import read_numbered_lines
from quarry.streaming import messages


def test_files_come_back_as_they_are(spark, scratch):
    files = {"a b.csv": "one\n\n two\t\r\nlast", "_hidden.csv": "h1\nh2\n", "c+d%20e.csv": "x\n", "mark.csv": "﻿first\nsecond\n", "bare_mark.csv": "﻿only",
             "é.csv": "ü﻿\n", "empty.csv": "", "_marked.csv": "﻿q\n", "blank.csv": "\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    found = {(r.file_name, r.line_no): r.line for r in read_numbered_lines(spark, scratch).collect()}
    assert found == {(name, i): line for name, text in files.items() if text for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)}


@pytest.mark.parametrize("body, good", [
    ('{"poc":"1"}', True), ('{"poc":"1"} x', False), ('{"poc":"0","poc":"1"}', True), ('{"poc":"1"}] x', False), ('{"poc":"1"},{"a":2}', False),
    (' {"poc":"1","more":{"a":[1,{}]}}\n', True), ("{}", True), ("[{}]", False), ("null", False), ('"poc"', False), ("5", False), ("", False), (None, False),
    ('{"poc":"1"', False), ("{'poc':'1'}", False), ('{"poc":NaN}', False), ('{"poc":"1"}}', False)])
def test_only_json_objects_decode(spark, body, good):
    decoded, rejected = messages.decode_messages(spark.createDataFrame([("k", body)], "key string, value string"))
    assert [r.poc for r in decoded.collect()] == (["1" if "poc" in body else None] if good else [])
    assert [r.raw for r in rejected.collect()] == ([] if good else [body])


def test_intake_is_capped(spark, scratch):
    rows = [("k", f'{{"poc":"{i}"}}' if i % 10 else "bad", "f", i) for i in range(100)]
    source, sink, bad, ckpt = (os.path.join(scratch, x) for x in ("in", "out", "bad", "ckpt"))
    messages.write_messages(spark.createDataFrame(rows, "key string, value string, source_file string, line_no long"), source, file_rows=20)
    messages.consume_readings(spark, source, sink, bad, ckpt, available_now=True).awaitTermination()
    taken = [r["count"] for r in spark.read.parquet(sink).groupBy("batch").count().collect()]
    assert sum(taken) == 90 and max(taken) <= 20
    assert spark.read.parquet(bad).where("raw = 'bad'").count() == 10
