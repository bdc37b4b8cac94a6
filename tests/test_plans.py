"""Physical plans: batch jobs stay on the JVM, scans are pruned, lookups are broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest

from quarry.plans import ads, bids, flights, sensors, text, weblogs
from tests.oracle import assert_same

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [bids.unpivot_bids_zero, bids.best_bid, bids.best_bids_with_ties, bids.attach_motel, bids.motel_feed_quality,
              ads.agent_counts_by_city, ads.city_high_bid_share, ads.bid_price_quantiles_by_city,
              flights.busiest_airports, flights.cancellations_by_carrier, flights.monthly_airport_traffic,
              weblogs.browser_traffic, weblogs.top_ips_by_bytes, text.words_by_length, text.longest_word,
              sensors.sensor_forecasts, sensors.device_reading_stats, sensors.monitor_sensors_batch]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = plan_of(bids.best_bids_with_ties(spark, small_root))
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    plan = plan_of(flights.busiest_airports(spark, small_root))
    assert "struct<month:string,origin:string,dest:string>" in plan


def test_lookups_are_broadcast(spark, small_root):
    assert "BroadcastHashJoin" in plan_of(bids.attach_motel(spark, small_root))
    assert "BroadcastHashJoin" in plan_of(ads.attach_city(spark, small_root))
    assert "BroadcastHashJoin" in plan_of(flights.airport_movements(spark, small_root))


def test_top_per_group_is_limited_before_the_shuffle(spark, small_root):
    plan = plan_of(bids.best_bids_with_ties(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_input_partitioning(spark, small_root):
    from tests.oracle import rows_of
    from quarry.operators import bids as bid_ops
    from quarry.sources import bids as bid_src
    from quarry.session import table
    feed = table(spark, small_root, "bid_feed")
    rates = bid_src.rate_pairs(table(spark, small_root, "exchange_rates"))
    results = []
    for n in (1, 3, 11):
        f = feed.repartition(n)
        results.append(sorted(rows_of(bid_ops.best_bids_with_ties(
            bid_ops.convert_currency(bid_ops.unpivot_bids_zero(bid_src.load_bids(f)), rates))), key=str))
    assert results[0] == results[1] == results[2]


def test_bids_in_buckets_are_grouped_without_a_shuffle(spark, small_root):
    best = bids.best_bids_by_bucket(spark, small_root, "bids_by_motel_test")
    assert "Exchange" not in plan_of(best)
    assert_same(best, small_root, bids.BEST_BIDS_WITH_TIES_SQL)
    spark.sql("DROP TABLE bids_by_motel_test")


def test_price_history_orders_hours_once_in_tasks_of_few_lines(spark, small_root, monkeypatch):
    monkeypatch.setattr(bids, "LINES_PER_TASK", 100)
    history = bids.motel_price_history(spark, small_root)
    last_step = plan_of(history).split("== Physical Plan ==")[1].split("Exchange")[0]
    assert last_step.count("Sort") == 1 and "Aggregate" not in last_step
    parts = spark.read.parquet(f"{small_root}/bid_feed.parquet").count() // 100 + 1
    assert history.rdd.getNumPartitions() == parts > 1
    assert_same(history, small_root, bids.MOTEL_PRICE_HISTORY_SQL)
