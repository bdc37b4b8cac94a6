"""Ad-impression reports: high bids per city, agent mix per city, price statistics.

Counts are reduced by ``city_id`` before city names are attached. The city
dictionary is small and bounded, and a partial aggregate holds one row per
city per task, so the hot city that carries a large share of all lines never
concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import digits_as, is_digits

UNKNOWN_CITY = "Unknown"


def attach_city(df: DataFrame, cities: DataFrame, default: str = UNKNOWN_CITY) -> DataFrame:
    """Left join on ``city_id``; ``city`` is the dictionary name or ``default`` when unmatched.

    ``cities`` is ``(city_id, city)`` with unique ids, so every input row
    appears exactly once.
    """
    c = cities.select("city_id", F.col("city").alias("_name"))
    return (df.join(c, "city_id", "left")
            .withColumn("city", F.coalesce(F.col("_name"), F.lit(default)))
            .drop("_name"))


def known_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join on ``city_id`` keeping rows whose dictionary name is not null."""
    c = cities.where(F.col("city").isNotNull())
    return df.join(c, "city_id")


def count_by_city(df: DataFrame, cities: DataFrame, by: tuple = (), name: str = "impressions") -> DataFrame:
    """Row counts per city name (and ``by`` columns), reduced by id before the names join."""
    per_id = df.groupBy(*by, "city_id").agg(F.count(F.lit(1)).alias("_n"))
    named = attach_city(per_id, cities)
    return named.groupBy(*by, "city").agg(F.sum("_n").cast("bigint").alias(name))


def os_bucket(os_col: str, split_os: str) -> F.Column:
    """0 for the chosen operating system, 1 for everything else (null labels included)."""
    return F.when(F.col(os_col) == F.lit(split_os), 0).otherwise(1).cast("int")


def agent_counts_by_city(logs: DataFrame) -> DataFrame:
    """Per distinct (city, device, browser, os): the city's count of each attribute value.

    One aggregation to distinct combinations (map-side combined), then three
    window sums over that small result.
    """
    combos = (logs.groupBy("city", "device_type", "browser", "operating_system")
              .agg(F.count(F.lit(1)).alias("n")))
    out = combos
    for attr, name in (("device_type", "device_count"), ("browser", "browser_count"), ("operating_system", "os_count")):
        out = out.withColumn(name, F.sum("n").over(Window.partitionBy("city", attr)).cast("bigint"))
    return out.drop("n")


def _top(combos: DataFrame, attr: str, label: str, out: str) -> DataFrame:
    counts = combos.groupBy("city", attr).agg(F.sum("n").alias("cnt"))
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col(attr).isNull().alias("isnull"), F.col(attr).alias("v")))
    return (counts.groupBy("city").agg(best.alias("b"))
            .select("city", F.concat(F.lit(f"{label}: "), F.col("b.v"), F.lit(" Count: "),
                                     (-F.col("b.neg")).cast("string")).alias(out)))


def top_agents_by_city(logs: DataFrame) -> DataFrame:
    """Most common device, browser and OS per city as ``Device: X Count: n`` text.

    Ties go to the smallest value, nulls last.
    """
    combos = (logs.groupBy("city", "device_type", "browser", "operating_system")
              .agg(F.count(F.lit(1)).alias("n")))
    d = _top(combos, "device_type", "Device", "most_popular_device")
    b = _top(combos, "browser", "Browser", "most_popular_browser")
    o = _top(combos, "operating_system", "OS", "most_popular_os")
    return d.join(b, "city").join(o, "city")


def approx_distinct_by_city(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per city (mergeable partial sketches)."""
    return df.groupBy("city").agg(F.approx_count_distinct(col, rsd).alias(name))


def price_quantiles_by_city(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate p50/p90 bidding price per city.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    partial summaries, so a hot city costs one summary per task.
    """
    q = F.percentile_approx("bidding_price", [0.5, 0.9], accuracy)
    return (df.groupBy("city").agg(F.count(F.lit(1)).alias("impressions"), q.alias("q"))
            .select("city", "impressions", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


def high_bid_share(df: DataFrame, threshold: int = 250) -> DataFrame:
    """Per city: impressions, those bid above ``threshold`` and their share."""
    return (df.groupBy("city").agg(F.count(F.lit(1)).alias("impressions"),
                                   F.count_if(F.col("bidding_price") > threshold).alias("high_bids"))
            .withColumn("share", (F.col("high_bids") / F.col("impressions")).cast("double")))


def _counts_by_type() -> list:
    """Rows of each log type: impressions, clicks and conversions."""
    return [F.count_if(F.col("log_type") == n).alias(name) for n, name in ((1, "impressions"), (2, "clicks"), (3, "conversions"))]


def _ratio(part: str, whole: str) -> F.Column:
    """``part / whole`` as a double, null when there is nothing to divide by."""
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def campaign_report(impressions: DataFrame) -> DataFrame:
    """Impressions, clicks, conversions, money paid and rates per advertiser and day.

    The day is taken from the log's own time as written. Only impressions cost
    money; a price that isn't a whole number costs nothing.
    """
    date_text = F.substring("timestamp_", 1, 8)
    day = F.when(is_digits(date_text) & (F.length(date_text) == 8), F.try_to_date(date_text, "yyyyMMdd"))
    price = F.when(F.col("log_type") == 1, digits_as(F.col("paying_price"), "bigint"))
    return (impressions.where(F.col("log_type").isin(1, 2, 3)).withColumn("day", day)
            .where(F.col("advertiser_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("advertiser_id", "day")
            .agg(*_counts_by_type(), F.coalesce(F.sum(price), F.lit(0)).cast("bigint").alias("paid"))
            .withColumns({"click_rate": _ratio("clicks", "impressions"), "cost_per_click": _ratio("paid", "clicks")}))


def audience_tag_response(impressions: DataFrame) -> DataFrame:
    """Responses of profiles that carry a tag, and how their click rate compares with everyone's.

    A tag counts once per profile. ``lift`` is the tag's click rate divided by
    the rate of all rows, those without tags included.
    """
    rows = impressions.where(F.col("log_type").isin(1, 2, 3))
    overall = rows.agg(*_counts_by_type()).select(_ratio("clicks", "impressions")).scalar()
    tags = rows.select("log_type", F.explode(F.array_distinct("user_profile_ids")).alias("tag")).where("tag <> ''")
    return (tags.groupBy("tag").agg(*_counts_by_type())
            .withColumn("click_rate", _ratio("clicks", "impressions"))
            .withColumn("lift", F.try_divide("click_rate", overall)))


TOTAL_LABELS = ["city", "device_type", "browser", "operating_system"]


def agent_totals(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Lines per combination of city and agent labels at every level of detail.

    ``level`` names the labels that a row goes by; the others are null in it. A
    null label that belongs to the level is a value like any other. Lines are
    counted once, at the finest level; all other levels add up those counts.
    """
    agents = ["device_type", "browser", "operating_system"]
    counts = known_city(parsed.groupBy("city_id", *agents).agg(F.count("*").alias("n")), cities)
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in TOTAL_LABELS))
    return (counts.cube(*TOTAL_LABELS).agg(level.alias("level"), F.sum("n").alias("lines")).select("level", *TOTAL_LABELS, "lines"))
