"""Keyed JSON messages for readings: publish and consume.

A message is ``(key, value)``: the device id and a JSON object with the 28
reading fields under camelCase names. Publishing partitions messages by a
stable hash of the key, so one device's messages land in one shard and keep
their arrival order within it. Consuming decodes JSON objects back into
readings and sets aside anything else with its raw body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sensors import shard
from quarry.sources.sensors import READING_FIELDS, SCORE_FIELDS, device_id


def camel(name: str) -> str:
    """``date_gmt`` -> ``dateGMT``; ``state_code`` -> ``stateCode``."""
    head, *rest = name.split("_")
    return head + "".join("GMT" if p == "gmt" else p.capitalize() for p in rest)


FILE_ROWS = 8000
STORED_SCHEMA = "key string, value string, source_file string, line_no long, partition int"
MESSAGE_FIELDS = READING_FIELDS + SCORE_FIELDS
MESSAGE_SCHEMA = ", ".join([f"{camel(c)} string" for c in READING_FIELDS] + [f"{camel(c)} double" for c in SCORE_FIELDS])


def publish_readings(readings: DataFrame) -> DataFrame:
    """(key, value) messages for parsed readings, nulls kept as JSON nulls."""
    body = F.struct(*[F.col(c).alias(camel(c)) for c in MESSAGE_FIELDS])
    return readings.select(device_id().alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
                           *[c for c in ("source_file", "line_no") if c in readings.columns])


def write_messages(messages: DataFrame, path: str, shards: int = 10, order=("source_file", "line_no"), file_rows: int = FILE_ROWS) -> None:
    """Write messages to a keyed sink: one folder per shard, each device's messages in arrival order.

    Rows are divided by ranges of shard, device and arrival, so the number of
    tasks follows the data and a device that spans several files goes on in the next one.
    No file has more than ``file_rows`` messages, so a reader that takes a number of files
    at a time takes a bounded number of messages.
    """
    cols = [c for c in order if c in messages.columns]
    (messages.withColumn("partition", shard(F.col("key"), shards))
     .repartitionByRange("partition", "key", *cols)
     .sortWithinPartitions("partition", "key", *cols)
     .select("key", "value", "partition", *cols)
     .write.mode("overwrite").option("maxRecordsPerFile", file_rows).partitionBy("partition").parquet(path))


def is_reading(value: str = "value") -> Column:
    """True when a message's body is one JSON object and nothing else.

    The body is read as the first item of a list whose last item has a name that
    the body can't know, so text after the object breaks the list or is found
    between the two. A member may occur more than once.
    """
    own = F.xxhash64(value).cast("string")
    text = F.concat(F.lit("["), F.col(value), F.lit(',{"'), own, F.lit('":0}]'))
    items = F.from_json(text, "array<map<string,string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(items) == 2) & F.get(items, 0).isNotNull() & F.map_contains_key(F.get(items, 1), own)
    return F.coalesce(whole, F.lit(False))


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded readings, rejected messages with their raw body).

    A value decodes when it is a JSON object; missing members are null and
    missing scores 0.0.
    """
    tagged = messages.withColumn("_ok", is_reading())
    body = F.from_json(F.col("value"), MESSAGE_SCHEMA)
    decoded = tagged.where("_ok").select("key", body.alias("m"))
    cols = [F.col(f"m.{camel(c)}").alias(c) for c in READING_FIELDS]
    cols += [F.coalesce(F.col(f"m.{camel(c)}"), F.lit(0.0)).alias(c) for c in SCORE_FIELDS]
    rejected = tagged.where(~F.col("_ok")).select("key", F.col("value").alias("raw"),
                                                  F.lit("not a JSON object").alias("reason"))
    return decoded.select("key", *cols), rejected


def message_readings(messages: DataFrame) -> DataFrame:
    """Every message with its place, its raw body as ``line``, whether it decodes, and the reading's text fields."""
    fields = ", ".join(f"{camel(c)} string" for c in READING_FIELDS)
    tagged = messages.select("source_file", "line_no", F.col("value").alias("line"), is_reading().alias("decodes"))
    body = F.when(F.col("decodes"), F.from_json("line", fields)).alias("m")
    return (tagged.select("source_file", "line_no", "line", "decodes", body)
            .select("source_file", "line_no", "line", "decodes", *[F.col(f"m.{camel(c)}").alias(c) for c in READING_FIELDS]))


def consume_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of raw messages from a keyed file sink, oldest files first, capped per trigger."""
    return (spark.readStream.schema(STORED_SCHEMA).format("parquet")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(path))


def consume_readings(spark: SparkSession, source: str, sink: str, rejected: str, checkpoint: str, max_files_per_trigger: int = 1,
                     available_now: bool = False):
    """Start a query that decodes arriving messages into readings.

    Each micro-batch takes at most ``max_files_per_trigger`` files and writes its
    readings to ``<sink>/batch=<id>``, and the messages that don't decode, with
    their raw body, to ``<rejected>/batch=<id>``. A batch that is run again
    replaces what it wrote.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for part, folder in zip(decode_messages(batch), (sink, rejected)):
            part.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        batch.unpersist()

    query = consume_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).foreachBatch(write_batch).start()
