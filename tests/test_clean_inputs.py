"""Inputs without the rows that a report usually has, and fields with stray line breaks (all made up for these tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.functions.text import is_digits
from quarry.plans import ads, bids, sensors
from quarry.streaming.messages import decode_messages, write_messages


def linked_root(small_root, scratch, name, df):
    """A copy of the table folder in which one table is replaced."""
    for f in os.listdir(small_root):
        if f != f"{name}.parquet":
            os.symlink(os.path.join(small_root, f), os.path.join(scratch, f))
    df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_best_bids_of_a_feed_without_errors(spark, small_root, scratch):
    feed = spark.read.parquet(os.path.join(small_root, "bid_feed.parquet"))
    clean = feed.where(F.col("line").rlike(r"\A[0-9]{7},[0-9-]{13}(,([0-9]+\.[0-9]+)?){16}\z"))
    assert bids.motel_best_bids(spark, linked_root(small_root, scratch, "bid_feed", clean)).count() > 0


def test_reports_of_empty_tables_are_empty(spark, small_root, scratch):
    logs = spark.read.parquet(os.path.join(small_root, "ad_impressions.parquet")).limit(0)
    assert ads.high_bids_by_city_os(spark, linked_root(small_root, scratch, "ad_impressions", logs)).count() == 0


def test_publishing_no_readings(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "sensor_readings.parquet")).limit(0)
    assert sensors.publish_readings(spark, linked_root(small_root, scratch, "sensor_readings", lines)).count() == 0


def test_digits_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("4",), ("4\r",), ("4\n",), ("",)], "x string")
    assert [r[0] for r in df.select(is_digits(F.col("x"))).collect()] == [True, False, False, False]


def test_any_json_object_decodes(spark):
    values = ['\n {"stateCode": "06"}', "[1]", '"{"', "{", None, "{}"]
    decoded, rejected = decode_messages(spark.createDataFrame([("k", v) for v in values], "key string, value string"))
    assert [r.state_code for r in decoded.collect()] == ["06", None]
    assert rejected.count() == 4


def test_each_device_keeps_its_order_in_the_files(spark, scratch):
    rows = [(f"d{i % 7}", str(i), f"f{i // 100}", i % 100) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, value string, source_file string, line_no long").repartition(5)
    path = os.path.join(scratch, "messages")
    write_messages(df, path, shards=3)
    seen: dict[str, int] = {}
    for folder, _, files in sorted(os.walk(path)):
        for f in sorted(x for x in files if x.startswith("part-")):
            for r in spark.read.parquet(os.path.join(folder, f)).collect():
                assert int(r.value) > seen.get(r.key, -1)
                seen[r.key] = int(r.value)
    assert len(seen) == 7
