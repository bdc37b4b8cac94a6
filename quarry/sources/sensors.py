"""Readers for hourly air-quality readings delivered as CSV lines.

A line has 24 fields, or 28 when it already carries model scores (prediction,
error, anomaly, next prediction). Fields follow CSV quoting: a quoted method
name may contain commas. Parsing uses Spark's CSV expression parser
(``from_csv``), so quoting is honoured without any per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_FIELDS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude", "longitude", "datum",
    "parameter_name", "date_local", "time_local", "date_gmt", "time_gmt", "sample_measurement",
    "units_of_measure", "mdl", "uncertainty", "qualifier", "method_type", "method_code", "method_name",
    "state_name", "county_name", "date_of_last_change",
]
SCORE_FIELDS = ["prediction", "error", "anomaly", "prediction_next"]
DEVICE_FIELDS = ["state_code", "county_code", "site_num", "parameter_code", "poc"]

_CSV_SCHEMA = ", ".join(f"{c} string" for c in READING_FIELDS + SCORE_FIELDS)
_CSV_OPTIONS = {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "quote": '"', "escape": '"'}


def field_count(line: F.Column) -> F.Column:
    """Number of CSV fields: commas outside quoted sections, plus one."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def _score(col: str) -> F.Column:
    return F.coalesce(F.col(col).try_cast("double"), F.lit(0.0))


def stream_readings(lines: DataFrame, keys=("source_file", "line_no")) -> DataFrame:
    """Typed readings: the 24 text fields (empty as null) and four scores (0.0 unless 28 fields)."""
    parsed = lines.select(*keys, F.from_csv(F.col("line"), _CSV_SCHEMA, _CSV_OPTIONS).alias("r"),
                          field_count(F.col("line")).alias("_n"))
    text = [F.nullif(F.col(f"r.{c}"), F.lit("")).alias(c) for c in READING_FIELDS]
    scores = [F.when(F.col("_n") == 28, _score(f"r.{c}")).otherwise(F.lit(0.0)).alias(c) for c in SCORE_FIELDS]
    return parsed.select(*keys, *text, *scores)


def device_id(df: DataFrame | None = None) -> F.Column:
    """Series key ``state-county-site-parameter-poc``; null when any part is null."""
    parts = []
    for i, c in enumerate(DEVICE_FIELDS):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.col(c))
    return F.concat(*parts)


def event_time() -> F.Column:
    """GMT date and time (``yyyy-MM-dd HH:mm``) as a UTC timestamp; unreadable gives null."""
    return F.try_to_timestamp(F.concat_ws(" ", F.col("date_gmt"), F.col("time_gmt")), F.lit("yyyy-MM-dd HH:mm"))


def measurement() -> F.Column:
    """The measured value as a double; empty or non-numeric gives null."""
    v = F.col("sample_measurement").try_cast("double")
    return F.when(~F.isnan(v), v)


def key_readings(readings: DataFrame, keys=("source_file", "line_no")) -> DataFrame:
    """(keys, device_id, event_time, measurement) for each parsed reading."""
    return readings.select(*keys, device_id().alias("device_id"), event_time().alias("event_time"),
                           measurement().alias("measurement"))


_FILE_SCHEMA = ", ".join([f"{c} string" for c in READING_FIELDS + SCORE_FIELDS] + ["_raw string"])


def read_reading_files(spark, folder: str, header: bool = False, stream: bool = False,
                       max_files_per_trigger: int = 1):
    """Readings from a folder of raw CSV files (batch, or a stream that watches the folder).

    Quoting follows CSV (commas inside quotes belong to the field) and a header
    line is skipped when ``header`` is set. Lines that do not have exactly 28
    fields are flagged by the parser, so their four scores become 0.0 like in
    :func:`stream_readings`. ``source_file`` is the file the line came from.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.schema(_FILE_SCHEMA).option("header", header).option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_raw")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if stream:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.csv(folder)
    full = F.col("_raw").isNull()
    text = [F.nullif(F.col(c), F.lit("")).alias(c) for c in READING_FIELDS]
    scores = [F.when(full, _score(c)).otherwise(F.lit(0.0)).alias(c) for c in SCORE_FIELDS]
    return df.select(F.col("_metadata.file_path").alias("source_file"), *text, *scores)
