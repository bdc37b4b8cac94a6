"""What visitors saw before they clicked, and how many visitors campaigns reached.

Both take the impression table with the visitor's id in ``visitor``. An id
that is null, empty or the text ``null`` is no visitor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import is_digits
from quarry.session import cut_lineage

SKETCH_BITS = 14  # 16,384 ids a sketch: a standard error of 0.8 %; smaller sets are counted exactly
STORE_SCHEMA = "advertiser_id string, day date, impressions long, visitors binary, batch string"


def known_visitor() -> Column:
    """The visitor's id, or null."""
    return F.when(~F.col("visitor").isin("", "null"), F.col("visitor"))


def log_time() -> Column:
    """``yyyyMMddHHmmssSSS`` text as a UTC timestamp; anything else is null."""
    text = F.col("timestamp_")
    whole = F.when(text.rlike(r"\A[0-9]{17}\z"), F.try_to_timestamp(F.substring(text, 1, 14), F.lit("yyyyMMddHHmmss")))
    return F.timestamp_millis(F.unix_millis(whole) + F.substring(text, 15, 3).try_cast("bigint"))


def attribute_clicks(impressions: DataFrame) -> DataFrame:
    """Each click with the last impression that its visitor saw before it, or nulls.

    Rows are put in order of visitor and time and cut into ranges of similar
    size, so that a visitor with very many rows is spread over several. Each
    range is searched by itself. A click with no impression before it in its
    range takes the last one of the visitor's earlier ranges; only those, one
    row for each visitor and range, are carried on.
    """
    seen = F.struct(F.col("time"), F.col("log_file"), F.col("line_no"), F.col("advertiser_id"))
    rows = (impressions.select("log_file", "line_no", known_visitor().alias("visitor"), log_time().alias("time"), "log_type", "advertiser_id")
            .where(F.col("log_type").isin(1, 2) & F.col("visitor").isNotNull() & F.col("time").isNotNull())
            .withColumn("click", F.col("log_type") == 2)
            .withColumn("advertiser_id", F.when(~F.col("click"), F.col("advertiser_id"))).drop("log_type"))
    # At equal times clicks come first, because only earlier impressions count.
    order = ["visitor", "time", F.col("click").desc(), "log_file", "line_no"]
    ranged = cut_lineage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("visitor", "range").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.withColumn("shown", F.last(F.when(~F.col("click"), seen), ignorenulls=True).over(before)).where("click")
    earlier = Window.partitionBy("visitor").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("visitor", "range").agg(F.max(F.when(~F.col("click"), seen)).alias("last"))
               .withColumn("carried", F.max("last").over(earlier)).where("carried IS NOT NULL").select("visitor", "range", "carried"))
    shown = F.coalesce("shown", "carried")
    return (found.join(carried, ["visitor", "range"], "left").withColumn("shown", shown)
            .select("log_file", "line_no", "visitor", F.col("time").alias("click_time"), F.col("shown.log_file").alias("impression_file"),
                    F.col("shown.line_no").alias("impression_line"), "shown.advertiser_id",
                    (F.unix_millis("time") - F.unix_millis("shown.time")).alias("delay_ms")))


def daily_reach(impressions: DataFrame) -> DataFrame:
    """``(advertiser_id, day, impressions, visitors)``: impressions and a sketch of the visitors per advertiser and day."""
    text = F.substring("timestamp_", 1, 8)
    day = F.when(is_digits(text) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    return (impressions.where("log_type = 1").select("advertiser_id", day.alias("day"), known_visitor().alias("visitor"))
            .where("advertiser_id IS NOT NULL AND day IS NOT NULL").groupBy("advertiser_id", "day")
            .agg(F.count("*").alias("impressions"), F.theta_sketch_agg("visitor", SKETCH_BITS).alias("visitors")))


def add_reach(impressions: DataFrame, store: str, batch: str) -> None:
    """Add the impressions of new logs to the summaries in ``store``; earlier logs aren't read.

    ``batch`` names the logs. Adding the same batch again replaces it.
    """
    daily_reach(impressions).write.mode("overwrite").parquet(os.path.join(store, f"batch={batch}"))


def stored_reach(spark: SparkSession, store: str) -> DataFrame:
    """One summary per advertiser and day, put together from all batches."""
    return (spark.read.schema(STORE_SCHEMA).parquet(store).groupBy("advertiser_id", "day")
            .agg(F.sum("impressions").alias("impressions"), F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors")))


def reached(summaries: DataFrame) -> int:
    """How many visitors the given summaries have together: any days, any advertisers."""
    sketch = summaries.agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("v"))
    return sketch.select(F.coalesce(F.theta_sketch_estimate("v"), F.lit(0))).first()[0]


def shared_visitors(summaries: DataFrame, one: str, other: str) -> int:
    """How many visitors two advertisers have in common."""
    each = [summaries.where(F.col("advertiser_id") == a).agg(F.theta_union_agg("visitors", SKETCH_BITS).alias(c)) for a, c in ((one, "a"), (other, "b"))]
    # Two tables of one row each.
    both = each[0].join(each[1])
    return both.select(F.coalesce(F.theta_sketch_estimate(F.theta_intersection("a", "b")), F.lit(0))).first()[0]


def campaign_reach(summaries: DataFrame) -> DataFrame:
    """Visitors of each advertiser on each day, on the seven days that end with it, and so far."""
    rows = summaries.withColumn("n", F.unix_date("day"))
    own = Window.partitionBy("advertiser_id").orderBy("n")
    joint = lambda first: F.theta_sketch_estimate(F.theta_union_agg("visitors", SKETCH_BITS).over(own.rangeBetween(first, 0)))
    return rows.select("advertiser_id", "day", "impressions", F.theta_sketch_estimate("visitors").alias("visitors_day"),
                       joint(-6).alias("visitors_7_days"), joint(Window.unboundedPreceding).alias("visitors_to_date"))
