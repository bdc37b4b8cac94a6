"""Streaming jobs: equal to their batch/SQL form for any cut into micro-batches and across a restart."""

from __future__ import annotations

import glob
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.plans import sensors as sensor_plans
from quarry.streaming import messages
from tests.oracle import assert_same


def stage(spark, root, table, key, folder, files, rename=None):
    """Write ``table`` as ``files`` line files in arrival order, oldest first."""
    pdf = spark.read.parquet(os.path.join(root, f"{table}.parquet")).toPandas()
    if rename:
        pdf = pdf.rename(columns=rename)
    pdf = pdf.sort_values(list(key)).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    step = -(-len(pdf) // files)
    paths = []
    base = time.time() - 1000
    for i in range(files):
        chunk = pdf.iloc[i * step:(i + 1) * step]
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk[["source_file", "line_no", "line"]], preserve_index=False), path)
        os.utime(path, (base + i, base + i))
        paths.append(path)
    return paths


def test_consume_stream_caps_files_per_trigger(spark, odd_root, scratch):
    sensor_plans.publish_readings(spark, odd_root, out=scratch, shards=4)
    stream = messages.consume_stream(spark, os.path.join(scratch, "messages"), max_files_per_trigger=1)
    sink, ckpt = os.path.join(scratch, "decoded"), os.path.join(scratch, "ckpt")

    def decode(batch, batch_id):
        decoded, _ = sensor_plans.consume_readings(batch)
        decoded.write.mode("append").parquet(sink)

    q = (stream.writeStream.option("checkpointLocation", ckpt).trigger(availableNow=True)
         .foreachBatch(decode).start())
    q.awaitTermination()
    assert len(q.recentProgress) >= 2
    assert_same(spark.read.parquet(sink), odd_root, sensor_plans.CONSUMED_READINGS_SQL)


def test_publish_then_consume_round_trip(spark, odd_root, scratch):
    out = sensor_plans.publish_readings(spark, odd_root, out=scratch)
    # Corrupt bodies made up for the test.
    corrupt = spark.createDataFrame([("d", "not json"), ("d", "[1, 2]"), ("d", None), ("d", '{"stateCode": "01"')],
                                    "key string, value string")
    decoded, rejected = sensor_plans.consume_readings(out.unionByName(corrupt))
    assert rejected.count() == 4
    assert_same(decoded, odd_root, sensor_plans.CONSUMED_READINGS_SQL)
    assert_same(out.select("key"), odd_root, "SELECT key FROM (" + sensor_plans.PUBLISHED_READINGS_SQL + ")")


def reading_line(device, when, value):
    """A raw reading line, made up for the test."""
    fields = ["01", "003", f"{device:04d}", "44201", "1", "30.5", "-87.8", "NAD83", "Ozone", when[:10], when[11:], when[:10], when[11:], str(value)]
    return ",".join(fields + ["x"] * (24 - len(fields)))


def arrive(folder, number, rows):
    """Put a line file into ``folder`` that is newer than the ones before."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number:03d}.parquet")
    files, lines = [f"f{number:03d}"] * len(rows), [reading_line(*r) for r in rows]
    pq.write_table(pa.table({"source_file": files, "line_no": pa.array(range(1, len(rows) + 1), pa.int64()), "line": lines}), path)
    os.utime(path, (time.time() - 1000 + number,) * 2)


class CountedState(dict):
    """Map state that counts how often it is used."""

    uses = 0

    def containsKey(self, key):
        CountedState.uses += 1
        return key in self

    def getValue(self, key):
        CountedState.uses += 1
        return self[key]

    def updateValue(self, key, value):
        CountedState.uses += 1
        self[key] = value
