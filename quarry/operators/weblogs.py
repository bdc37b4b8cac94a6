"""Web traffic reports: bytes per client, browser mix and distinct clients per day.

All reports are plain aggregations with map-side partial results, so the one
crawler IP that makes a large share of requests costs one partial row per
task rather than a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.user_agents import agent_labels, browser
from quarry.operators.ranking import top_k

DEFAULT_BROWSERS = ("IE6", "FIREFOX3")


def enrich_user_agents(log: DataFrame, col: str = "user_agent") -> DataFrame:
    """Adds device_type, browser and operating_system labels of the agent column."""
    return log.select("*", *agent_labels(F.col(col)))


def traffic_by_ip(log: DataFrame) -> DataFrame:
    """Total bytes and mean bytes per accepted line, per client IP."""
    return log.groupBy("ip").agg(F.sum("bytes").cast("bigint").alias("total_bytes"),
                                 F.avg("bytes").cast("double").alias("avg_bytes"))


def browser_counts(log: DataFrame, browsers=DEFAULT_BROWSERS, col: str = "user_agent") -> DataFrame:
    """Requests per chosen browser label, 0 when none, in one pass with conditional counts."""
    label = browser(F.col(col))
    counts = log.select(label.alias("_b")).agg(
        *[F.count_if(F.col("_b") == F.lit(b)).alias(f"c{i}") for i, b in enumerate(browsers)])
    stack = F.inline(F.array(*[F.struct(F.lit(b).alias("browser"), F.col(f"c{i}").alias("requests"))
                               for i, b in enumerate(browsers)]))
    return counts.select(stack)


def browser_traffic(log: DataFrame) -> DataFrame:
    """Requests, bytes and distinct client IPs per (browser, operating_system)."""
    return (enrich_user_agents(log)
            .groupBy("browser", "operating_system")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"),
                 F.countDistinct("ip").alias("clients")))


def top_ips_by_bytes(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` IPs with most bytes, ties by IP; ranked 1..k."""
    return top_k(traffic, k, [F.col("total_bytes").desc(), F.col("ip").asc()]).select("rank", "ip", "total_bytes")


def approx_distinct_clients_by_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client IPs per day; lines without a day are skipped."""
    return (log.where(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("ip", rsd).alias("clients")))


def hourly_request_profile(log: DataFrame) -> DataFrame:
    """Requests and bytes per hour of day and status class (``2xx``, ``3xx``, ... or ``other``)."""
    return (log.where(F.col("hour").isNotNull())
            .groupBy("hour", "status_class")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes")))


def _visits(rows: DataFrame, within: list[str], gap: int) -> DataFrame:
    """Join stretches ``(ip, first, last, requests, bytes)`` that follow each other by at most ``gap`` seconds."""
    order = Window.partitionBy("ip", *within).orderBy("first", "last")
    before = F.lag("last").over(order)
    new = F.coalesce((F.unix_micros("first") - F.unix_micros(before) > gap * 1_000_000).cast("int"), F.lit(1))
    return (rows.withColumn("new", new).withColumn("visit", F.sum("new").over(order))
            .groupBy("ip", *within, "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))


def web_sessions(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """Visits of each client: requests that follow each other by at most ``gap`` seconds.

    Visits are put together per client and hour first, after requests of the
    same second have been added up, and then across hours. A crawler that makes
    a large share of all requests is thereby spread over many tasks, and only a
    few rows an hour are left of it for the last step.
    """
    moments = (requests.where(F.col("time").isNotNull()).groupBy("ip", "time")
               .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
               .select("ip", F.col("time").alias("first"), F.col("time").alias("last"), "requests", "bytes",
                       F.date_trunc("hour", "time").alias("hour")))
    return (_visits(_visits(moments, ["hour"], gap), [], gap)
            .select("ip", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "requests", "bytes"))


def visit_flow(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """Moves between sections of a website within visits, and each move's share of all that leave its section.

    ``requests`` holds ``ip, time, log_file, line_no, section``. A visit ends
    with a pause of more than ``gap`` seconds; its start is a move from null and
    its end a move to null. Requests are put in order per client and hour, and
    only the first and last one of each hour are compared across hours, so a
    crawler with a large share of all requests is spread over many tasks.
    """
    at = F.struct("time", "log_file", "line_no", "section")
    timed = requests.where(F.col("time").isNotNull()).select("ip", F.date_trunc("hour", "time").alias("hour"), at.alias("at"))
    none = F.lit(None).cast("string")
    move = lambda a, b: F.array(F.struct(a.alias("from_section"), b.alias("to_section")))

    def moves(last, first):
        pause = F.unix_micros(first["time"]) - F.unix_micros(last["time"]) > gap * 1_000_000
        return (F.when(last.isNull(), move(none, first["section"]))
                .when(pause, F.concat(move(last["section"], none), move(none, first["section"])))
                .otherwise(move(last["section"], first["section"])))

    inside = timed.withColumn("before", F.lag("at").over(Window.partitionBy("ip", "hour").orderBy("at")))
    hours = timed.groupBy("ip", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_hour = Window.partitionBy("ip").orderBy("hour")
    across = hours.select("first", "last", F.lag("last").over(by_hour).alias("before"), F.lead("hour").over(by_hour).isNull().alias("ends"))
    end = F.when(F.col("ends"), move(F.col("last.section"), none)).otherwise(F.slice(move(none, none), 1, 0))
    counts = (inside.where("before IS NOT NULL").select(F.inline(moves(F.col("before"), F.col("at"))))
              .union(across.select(F.inline(F.concat(moves(F.col("before"), F.col("first")), end))))
              .groupBy("from_section", "to_section").agg(F.count(F.lit(1)).alias("moves")))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_section")))


def broken_links(missing: DataFrame) -> DataFrame:
    """Requests and distinct clients per missing page and the page that links to it."""
    return missing.groupBy("path", "referrer").agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client").alias("clients"))
