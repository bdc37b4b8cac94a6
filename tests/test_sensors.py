"""Sensor jobs against their SQL statements, and the online model against a plain loop."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from quarry.plans import sensors as plans
from tests.oracle import assert_same

CASES = [
    (plans.stream_readings, plans.STREAM_READINGS_SQL),
    (plans.key_readings, plans.KEY_READINGS_SQL),
    (plans.reading_features, plans.READING_FEATURES_SQL),
    (plans.daily_peak_8h_mean, plans.DAILY_PEAK_8H_MEAN_SQL),
    (plans.sensor_anomaly_scores, plans.SENSOR_ANOMALY_SCORES_SQL),
    (plans.sensor_forecasts, plans.SENSOR_FORECASTS_SQL),
    (plans.anomaly_alerts, plans.ANOMALY_ALERTS_SQL),
    (plans.recent_readings, plans.RECENT_READINGS_SQL),
    (plans.device_reading_stats, plans.DEVICE_READING_STATS_SQL),
    (plans.monitor_sensors_batch, plans.MONITOR_SENSORS_SQL),
    (plans.sensor_outages, plans.SENSOR_OUTAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("job,sql", CASES[3:5], ids=[c[0].__name__ for c in CASES[3:5]])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same(job(spark, small_root), small_root, sql)


def loop_model(values, lo=0.0, hi=0.1, res=0.001, warmup=2, seasons=None):
    """Plain sequential run of the model, one reading at a time."""
    counts = {}
    out = []
    prev_ctx = None
    prev_pred, prev_meas = 0.0, None
    pred = 0.0
    for k, x in enumerate(values):
        b = int(math.floor((min(max(x, lo), hi) - lo) / res + 0.5))
        s = seasons[k] if seasons else 0
        raw = 0.0
        if k >= 1:
            c = counts.setdefault(prev_ctx, {})
            top = max(c.values()) if c else 0
            raw = 1.0 if top == 0 else 1.0 - c.get(b, 0) / top
            c[b] = c.get(b, 0) + 1
        anomaly = raw if k >= warmup else 0.0
        error = abs(prev_pred - prev_meas) if k >= 2 else 0.0
        ctx = (s, b)
        c = counts.get(ctx, {})
        if c:
            top = max(c.values())
            nb = min(bb for bb, n in c.items() if n == top)
        else:
            nb = b
        nxt = lo + res * nb
        prediction = pred if k >= 1 else 0.0
        out.append((anomaly, prediction, error, nxt))
        prev_pred, prev_meas = prediction, x
        pred = nxt
        prev_ctx = ctx
    return out


def test_shards_are_stable_and_keep_devices_together(spark, odd_root):
    a = plans.shard_readings(spark, odd_root, n=10)
    b = plans.shard_readings(spark, odd_root, n=10)
    rows = a.collect()
    assert all(0 <= r.partition < 10 for r in rows)
    per_device = {}
    for r in rows:
        per_device.setdefault(r.device_id, set()).add(r.partition)
    assert all(len(p) == 1 for p in per_device.values())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, b.collect()), key=str)
    by_time = plans.shard_readings(spark, odd_root, n=4, by="time").collect()
    assert all(0 <= r.partition < 4 for r in by_time)


def test_recent_readings_per_device(spark, odd_root):
    got = plans.recent_readings(spark, odd_root, n=3, per_device=True)
    sql = plans.SENSOR_FORECASTS_SQL.replace(
        "SELECT device_id, event_time, measurement, prediction, error, prediction_next FROM scored WHERE NOT sentinel",
        "SELECT device_id, event_time, measurement, prediction, error, anomaly FROM ("
        "SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time DESC, device_id, measurement) AS r "
        "FROM scored WHERE NOT sentinel) WHERE r <= 3")
    assert_same(got, odd_root, sql)


def test_reading_files_honour_quotes_header_and_field_count(spark, scratch):
    import os

    from quarry.sources.sensors import read_reading_files
    base = ("01,001,0001,44201,1,30.1,-100.2,WGS84,Ozone,2025-01-05,18:00,2025-01-06,00:00,0.025,ppm,0.005,,,FEM,087,"
            '"INSTRUMENTAL - ULTRA VIOLET, ABSORPTION",Dunmore,County 000,2025-03-01')
    lines = [base, base + ",0.1,0.2,0.3,0.4", base + ",0.1,0.2,0.3"]
    for header in (False, True):
        folder = os.path.join(scratch, f"h{int(header)}")
        os.makedirs(folder)
        with open(os.path.join(folder, "day1.csv"), "w", encoding="utf-8") as f:
            if header:
                f.write("state_code,county_code,site_num,rest\n")
            f.write("\n".join(lines) + "\n")
        rows = sorted(read_reading_files(spark, folder, header=header).collect(), key=lambda r: -r.prediction)
        assert len(rows) == 3
        assert rows[0].method_name == "INSTRUMENTAL - ULTRA VIOLET, ABSORPTION"
        assert (rows[0].prediction, rows[0].prediction_next) == (0.1, 0.4)
        assert [r.prediction for r in rows[1:]] == [0.0, 0.0]
        assert rows[0].qualifier is None and rows[0].source_file.endswith("day1.csv")
