"""Sensor jobs over ``sensor_readings``: parsing, features, scores, forecasts and stats.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in SQL
over the raw table (DuckDB dialect) for checking; the model's windows are
written there with an integer encoding of the running state instead of a
struct, as an independent formulation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import places
from quarry.operators import sensors as ops
from quarry.session import new_output_dir, table
from quarry.sources import sensors as src
from quarry.streaming.messages import STORED_SCHEMA, decode_messages, write_messages
from quarry.streaming.messages import publish_readings as publish

KEYS = ("source_file", "line_no")


def _keyed(spark, root):
    return src.key_readings(src.stream_readings(table(spark, root, "sensor_readings")))


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every line, scores 0.0 unless the line carries them."""
    return src.stream_readings(table(spark, root, "sensor_readings"))


def key_readings(spark: SparkSession, root: str) -> DataFrame:
    """Series key, GMT time and numeric value of every reading."""
    return _keyed(spark, root)


def shard_readings(spark: SparkSession, root: str, n: int = 10, by: str = "device") -> DataFrame:
    """A stable output shard per reading: by device (default) or by GMT date and time."""
    parsed = src.stream_readings(table(spark, root, "sensor_readings"))
    key = src.device_id() if by == "device" else F.concat_ws(" ", "date_gmt", "time_gmt")
    return parsed.select(*KEYS, src.device_id().alias("device_id"), ops.shard(key, n).alias("partition"))


def reading_features(spark: SparkSession, root: str) -> DataFrame:
    """Keyed readings with bucket and season."""
    return ops.reading_features(_keyed(spark, root))


def _scored(spark, root):
    return ops.sequence_scores(ops.reading_features(_keyed(spark, root)))


def sensor_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score of every distinct reading, learned online per device."""
    return _scored(spark, root).select("device_id", "event_time", "measurement", "anomaly")


def sensor_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One-step forecasts with the previous forecast and its absolute error."""
    return _scored(spark, root).select("device_id", "event_time", "measurement", "prediction", "error", "prediction_next")


def anomaly_alerts(spark: SparkSession, root: str, threshold: float = ops.ALERT_THRESHOLD) -> DataFrame:
    """Readings whose anomaly score reaches the threshold."""
    return ops.anomaly_alerts(sensor_anomaly_scores(spark, root), threshold)


def recent_readings(spark: SparkSession, root: str, n: int = 501, per_device: bool = False) -> DataFrame:
    """The latest readings with forecast, error and anomaly score."""
    scored = _scored(spark, root).select("device_id", "event_time", "measurement", "prediction", "error", "anomaly")
    return ops.recent_readings(scored, n, per_device)


def device_reading_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-device counts, time span, value range, missing values and late arrivals."""
    return ops.device_reading_stats(_keyed(spark, root))


def daily_peak_8h_mean(spark: SparkSession, root: str) -> DataFrame:
    """Highest 8-hour mean per device and day."""
    return ops.daily_peak_mean(_keyed(spark, root))


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """When and for how long each device delivered no values."""
    return ops.outages(_keyed(spark, root))


def publish_readings(spark: SparkSession, root: str, out: str | None = None, shards: int = 10) -> DataFrame:
    """Readings as JSON messages keyed by device, written to a keyed sink; returns (key, value) read back."""
    path = os.path.join(out or new_output_dir(spark, "publish_readings"), "messages")
    write_messages(publish(src.stream_readings(table(spark, root, "sensor_readings"))), path, shards)
    return spark.read.schema(STORED_SCHEMA).parquet(path).select("key", "value")


CONSUMED_COLUMNS = ["key", "state_code", "county_code", "site_num", "parameter_code", "poc", "date_gmt", "time_gmt",
                    "sample_measurement", "prediction", "error", "anomaly", "prediction_next"]


def consume_readings(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode (key, value) messages into readings; returns (decoded, rejected with raw body)."""
    decoded, rejected = decode_messages(messages)
    return decoded.select(*CONSUMED_COLUMNS), rejected


def monitor_sensors_batch(spark: SparkSession, root: str) -> DataFrame:
    """The final result of the streaming monitor, computed as one batch job."""
    return ops.monitor_batch(_keyed(spark, root))


def nearest_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport nearest to each measuring site, and its distance. A site that moved has a row for each position."""
    position = lambda lat, lon: (places.degrees(lat, 90).alias("latitude"), places.degrees(lon, 180).alias("longitude"))
    parts = [F.col(c) for c in ("state_code", "county_code", "site_num")]
    site = F.when(parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(), F.concat_ws("-", *parts))
    sites = src.stream_readings(table(spark, root, "sensor_readings")).select(site.alias("site_id"), *position("latitude", "longitude")).dropna()
    airports = table(spark, root, "airports").select(F.col("iata").alias("name"), *position("lat", "long")).dropna()
    return places.nearest(sites, airports).withColumnRenamed("name", "airport")


# ---------------------------------------------------------------------------
# The same results in SQL over the raw table (DuckDB dialect).

_TEXT = ", ".join(f"nullif(f[{i + 1}], '') AS {c}" for i, c in enumerate(src.READING_FIELDS))
_SCORES = ", ".join(f"CASE WHEN n = 28 THEN coalesce(TRY_CAST(f[{25 + i}] AS DOUBLE), 0.0) ELSE 0.0 END AS {c}"
                    for i, c in enumerate(src.SCORE_FIELDS))

READINGS_SQL = f"""
split AS (
  SELECT source_file, line_no, regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1) AS raw FROM sensor_readings
), fields AS (
  SELECT source_file, line_no, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN x[2:-2] ELSE x END) AS f
  FROM split
), readings AS (
  SELECT source_file, line_no, {_TEXT}, {_SCORES} FROM fields
), keyed AS (
  SELECT source_file, line_no,
         state_code || '-' || county_code || '-' || site_num || '-' || parameter_code || '-' || poc AS device_id,
         try_strptime(date_gmt || ' ' || time_gmt, '%Y-%m-%d %H:%M') AS event_time,
         CASE WHEN NOT isnan(TRY_CAST(sample_measurement AS DOUBLE)) THEN TRY_CAST(sample_measurement AS DOUBLE) END AS measurement
  FROM readings
), features AS (
  SELECT *,
         CASE WHEN measurement IS NOT NULL THEN
           CAST(floor((least(greatest(measurement, 0.0::DOUBLE), 0.1::DOUBLE) - 0.0::DOUBLE) / 0.001::DOUBLE + 0.5::DOUBLE) AS INTEGER) END AS bucket,
         CAST(floor((dayofyear(event_time) - 1) / 91.5::DOUBLE) AS INTEGER) AS season
  FROM keyed
)"""


def _model_sql(source: str, order: str) -> str:
    """The online model over ``source`` (one row per reading) in ``order``, as CTEs ending in ``scored``."""
    return f"""
s0 AS (
  SELECT *, row_number() OVER w - 1 AS k, lag(season) OVER w AS ps, lag(bucket) OVER w AS pb,
         row_number() OVER (PARTITION BY device_id ORDER BY {order.replace(',', ' DESC,')} DESC) AS from_end
  FROM {source} WINDOW w AS (PARTITION BY device_id ORDER BY {order})
), s1 AS (
  SELECT device_id, k, ps, pb, bucket, measurement, false AS sentinel, s0.* EXCLUDE (device_id, k, ps, pb, bucket, measurement, from_end) FROM s0
  UNION ALL BY NAME
  SELECT device_id, k + 1 AS k, season AS ps, bucket AS pb, NULL::INTEGER AS bucket, NULL::DOUBLE AS measurement, true AS sentinel
  FROM s0 WHERE from_end = 1
), s2 AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, ps, pb, bucket ORDER BY k) AS rn FROM s1
), s3 AS (
  SELECT *, max(rn * 1000 - bucket) OVER (PARTITION BY device_id, ps, pb ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM s2
), s4 AS (
  SELECT *,
         CASE WHEN k < 2 THEN 0.0::DOUBLE WHEN st IS NULL THEN 1.0::DOUBLE
              ELSE 1.0::DOUBLE - CAST(rn - 1 AS DOUBLE) / CAST((st + 999) // 1000 AS DOUBLE) END AS anomaly,
         CASE WHEN k = 0 THEN 0.0::DOUBLE
              ELSE 0.0::DOUBLE + 0.001::DOUBLE * CAST(CASE WHEN st IS NULL THEN pb ELSE ((st + 999) // 1000) * 1000 - st END AS DOUBLE) END AS prediction
  FROM s3
), scored AS (
  SELECT *, lead(prediction) OVER (PARTITION BY device_id ORDER BY k) AS prediction_next,
         CASE WHEN k < 2 THEN 0.0::DOUBLE ELSE lag(abs(prediction - measurement)) OVER (PARTITION BY device_id ORDER BY k) END AS error
  FROM s4
)"""


DISTINCT_SQL = """
distinct_readings AS (
  SELECT device_id, event_time, measurement, bucket, season, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, event_time, measurement ORDER BY source_file, line_no) AS r
    FROM features WHERE event_time IS NOT NULL AND measurement IS NOT NULL) WHERE r = 1
)"""
SCORES_SQL = f"{READINGS_SQL}, {DISTINCT_SQL}, {_model_sql('distinct_readings', 'event_time, source_file, line_no')}"

LATE_SQL = """
marked AS (
  SELECT *, coalesce(event_time <= max(event_time) OVER (PARTITION BY device_id ORDER BY source_file, line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM features WHERE event_time IS NOT NULL AND measurement IS NOT NULL
), in_sequence AS (
  SELECT * FROM marked WHERE NOT late
)"""
MONITOR_SQL = f"{READINGS_SQL}, {LATE_SQL}, {_model_sql('in_sequence', 'source_file, line_no')}"

STREAM_READINGS_SQL = f"WITH {READINGS_SQL} SELECT * FROM readings"
KEY_READINGS_SQL = f"WITH {READINGS_SQL} SELECT * FROM keyed"
READING_FEATURES_SQL = f"WITH {READINGS_SQL} SELECT source_file, line_no, device_id, event_time, measurement, bucket, season FROM features"
SENSOR_ANOMALY_SCORES_SQL = f"WITH {SCORES_SQL} SELECT device_id, event_time, measurement, anomaly FROM scored WHERE NOT sentinel"
SENSOR_FORECASTS_SQL = f"""WITH {SCORES_SQL}
SELECT device_id, event_time, measurement, prediction, error, prediction_next FROM scored WHERE NOT sentinel"""
ANOMALY_ALERTS_SQL = f"WITH {SCORES_SQL} SELECT device_id, event_time, measurement, anomaly FROM scored WHERE NOT sentinel AND anomaly >= 0.7"
RECENT_READINGS_SQL = f"""WITH {SCORES_SQL}
SELECT device_id, event_time, measurement, prediction, error, anomaly FROM scored WHERE NOT sentinel
ORDER BY event_time DESC, device_id, measurement LIMIT 501"""
MONITOR_SENSORS_SQL = f"""WITH {MONITOR_SQL}
SELECT source_file, line_no, device_id, event_time, measurement, prediction, error, anomaly, prediction_next, false AS late
FROM scored WHERE NOT sentinel
UNION ALL
SELECT source_file, line_no, device_id, event_time, measurement, NULL, NULL, NULL, NULL, true FROM marked WHERE late"""
ANOMALY_ALERT_STREAM_SQL = f"""WITH {MONITOR_SQL}
SELECT source_file, line_no, device_id, event_time, measurement, anomaly FROM scored WHERE NOT sentinel AND anomaly >= 0.7"""
PUBLISHED_READINGS_SQL = f"""WITH {READINGS_SQL}
SELECT state_code || '-' || county_code || '-' || site_num || '-' || parameter_code || '-' || poc AS key, readings.* EXCLUDE (source_file, line_no)
FROM readings"""
CONSUMED_READINGS_SQL = f"""WITH {READINGS_SQL}
SELECT state_code || '-' || county_code || '-' || site_num || '-' || parameter_code || '-' || poc AS key,
       state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt, sample_measurement,
       prediction, error, anomaly, prediction_next
FROM readings"""
DEVICE_READING_STATS_SQL = f"""WITH {READINGS_SQL}, {LATE_SQL},
pairs AS (SELECT DISTINCT device_id, event_time, measurement FROM keyed WHERE event_time IS NOT NULL AND measurement IS NOT NULL)
SELECT k.device_id, count(*) AS lines, count(*) FILTER (WHERE k.measurement IS NULL OR k.event_time IS NULL) AS missing,
       coalesce(any_value(p.readings), 0) AS readings, min(k.event_time) AS first_time, max(k.event_time) AS last_time,
       any_value(p.min_value) AS min_value, any_value(p.max_value) AS max_value, any_value(p.mean_value) AS mean_value,
       coalesce(any_value(l.late), 0) AS late
FROM keyed k
LEFT JOIN (SELECT device_id, count(*) AS readings, min(measurement) AS min_value, max(measurement) AS max_value,
                  avg(measurement) AS mean_value FROM pairs GROUP BY device_id) p ON k.device_id = p.device_id
LEFT JOIN (SELECT device_id, count(*) FILTER (WHERE late) AS late FROM marked GROUP BY device_id) l ON k.device_id = l.device_id
WHERE k.device_id IS NOT NULL GROUP BY k.device_id"""
DAILY_PEAK_8H_MEAN_SQL = f"""WITH {READINGS_SQL}, hourly AS (
  SELECT device_id, date_trunc('hour', event_time) AS h, max(measurement) AS v FROM keyed
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND measurement IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT DISTINCT device_id, h - INTERVAL 1 HOUR * i AS s FROM hourly, range(8) r(i)
), means AS (
  SELECT s.device_id, s.s, avg(v) AS mean FROM starts s JOIN hourly h
  ON s.device_id = h.device_id AND h.h BETWEEN s.s AND s.s + INTERVAL 7 HOUR GROUP BY ALL HAVING count(*) >= 6
)
SELECT device_id, s::DATE AS day, max(mean) AS peak_mean, CAST(count(*) AS INTEGER) AS means FROM means GROUP BY ALL"""
MONITOR_MESSAGES_SQL = f"SELECT * EXCLUDE (source_file, line_no) FROM ({MONITOR_SENSORS_SQL})"

NEAREST_AIRPORTS_SQL = f"""WITH {READINGS_SQL}, sites AS (
  SELECT DISTINCT state_code || '-' || county_code || '-' || site_num AS site_id, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
  FROM readings WHERE regexp_full_match(latitude, '{places.NUMBER[2:-2]}') AND regexp_full_match(longitude, '{places.NUMBER[2:-2]}')
), ports AS (
  SELECT iata, CAST(lat AS DOUBLE) AS y, CAST("long" AS DOUBLE) AS x
  FROM airports WHERE regexp_full_match(lat, '{places.NUMBER[2:-2]}') AND regexp_full_match("long", '{places.NUMBER[2:-2]}')
), pairs AS (
  SELECT *, 2 * {places.EARTH_KM} * asin(sqrt(least(1, pow(sin(radians(y - latitude) / 2), 2)
         + cos(radians(latitude)) * cos(radians(y)) * pow(sin(radians(x - longitude) / 2), 2)))) AS km
  FROM sites, ports WHERE site_id IS NOT NULL AND abs(latitude) <= 90 AND abs(y) <= 90 AND abs(longitude) <= 180 AND abs(x) <= 180
)
SELECT site_id, latitude, longitude, iata AS airport, km AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY site_id, latitude, longitude ORDER BY km, iata) = 1"""

STREAM_DAILY_MEANS_SQL = f"""WITH {READINGS_SQL}, once AS (
  SELECT * FROM keyed WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND measurement IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id, event_time, measurement ORDER BY source_file, line_no) = 1
), timed AS (
  SELECT *, max(event_time) OVER (PARTITION BY device_id ORDER BY source_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM once
)
SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS readings, avg(measurement) AS mean_value
FROM timed WHERE latest IS NULL OR event_time >= latest - INTERVAL 48 HOURS GROUP BY ALL"""

SENSOR_OUTAGES_SQL = f"""WITH {READINGS_SQL}, hourly AS (
  SELECT DISTINCT device_id, date_trunc('hour', event_time) AS h FROM keyed
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND measurement IS NOT NULL
), silent AS (
  SELECT device_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM hourly GROUP BY device_id
  EXCEPT SELECT device_id, h FROM hourly
), runs AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY device_id ORDER BY h) AS run FROM silent
)
SELECT device_id, min(h) AS first_hour, max(h) AS last_hour, count(*) AS hours FROM runs GROUP BY device_id, run"""
