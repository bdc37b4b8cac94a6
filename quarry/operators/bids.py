"""Bid reshaping, currency conversion and best-bid selection.

Long bid rows are ``(bid_date, motel_id, market, price)``. Work is keyed by
``(bid_date, motel_id)``: one motel can send a large share of all lines, but
its lines are spread over every hour, so no single group holds a large share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import digits_as
from quarry.functions.times import parse_hour_first, report_time
from quarry.sources.bids import PRICE_TYPE

# Markets the best-bid reports look at, in the order they are emitted.
REPORT_MARKETS = ("US", "MX", "CA")


def _long(bids: DataFrame, markets) -> DataFrame:
    """Wide to long with ``DataFrame.unpivot`` (one Expand, no shuffle)."""
    cols = [m.lower() for m in markets]
    renamed = bids.select("bid_date", "motel_id", *[F.col(c).alias(m) for c, m in zip(cols, markets)])
    return renamed.unpivot(["bid_date", "motel_id"], list(markets), "market", "price")


def unpivot_bids_zero(bids: DataFrame, markets=REPORT_MARKETS) -> DataFrame:
    """One row per market, blank prices as 0.00, identical rows collapsed."""
    return (_long(bids, markets)
            .select("bid_date", "motel_id", "market",
                    F.coalesce(F.col("price"), F.lit(0).cast(PRICE_TYPE)).cast(PRICE_TYPE).alias("price"))
            .distinct())


def unpivot_bids_drop(bids: DataFrame, markets=REPORT_MARKETS) -> DataFrame:
    """One row per market with a price; blanks dropped, zeros and repeats kept."""
    return _long(bids, markets).where(F.col("price").isNotNull())


def _with_rates(long_bids: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each bid to every distinct rate of exactly its hour (text equality)."""
    r = rates.select(F.col("valid_from").alias("bid_date"), "exchange_rate")
    return long_bids.join(r, "bid_date")


def convert_currency(long_bids: DataFrame, rates: DataFrame, scale: int = 4) -> DataFrame:
    """Euro price = price x rate, exact decimal arithmetic, rounded half up."""
    return (_with_rates(long_bids, rates)
            .select("bid_date", "motel_id", "market",
                    F.round(F.col("price") * F.col("exchange_rate"), scale).cast(f"decimal(18,{scale})").alias("price")))


def convert_currency_even(long_bids: DataFrame, rates: DataFrame, scale: int = 3) -> DataFrame:
    """Euro price rounded half to even; integer motel id and report-formatted hour."""
    return (_with_rates(long_bids, rates)
            .select(report_time("bid_date").alias("date"),
                    digits_as(F.col("motel_id"), "bigint").alias("motel_id"),
                    "market",
                    F.bround(F.col("price") * F.col("exchange_rate"), scale).cast(f"decimal(18,{scale})").alias("price")))


def best_bid(converted: DataFrame, keys=("date", "motel_id")) -> DataFrame:
    """Exactly one row per key: highest price, smallest market code on ties.

    ``min(struct(-price, market))`` is an ordinary aggregate, so it is
    combined map-side before the shuffle and a hot key costs one partial row
    per task.
    """
    best = F.min(F.struct((-F.col("price")).alias("neg"), F.col("market").alias("market")))
    return (converted.groupBy(*keys).agg(best.alias("b"))
            .select(*keys, F.col("b.market").alias("market"), (-F.col("b.neg")).cast(converted.schema["price"].dataType).alias("price")))


def best_bids_with_ties(converted: DataFrame) -> DataFrame:
    """Every row at the top price per (bid_date, motel_id); ties all kept.

    ``rank() == 1`` lets Spark insert a partial window group limit before the
    shuffle, so each task ships only its own top rows per group.
    """
    w = Window.partitionBy("bid_date", "motel_id").orderBy(F.col("price").desc())
    return (converted.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
            .select("bid_date", "motel_id", "market", F.col("price").alias("max_price")))


def attach_motel(best: DataFrame, motel_names: DataFrame, id_col: str = "motel_id") -> DataFrame:
    """Inner join on the integer value of the motel id; adds ``motel_name`` as stored.

    ``motel_names`` is ``(motel_key, motel_name)``; it is broadcast only when
    its size is within the checked bound.
    """
    key = digits_as(F.col(id_col).cast("string"), "bigint")
    m = motel_names
    return (best.withColumn("_k", key)
            .join(m, F.col("_k") == m["motel_key"])
            .drop("_k", "motel_key"))


def bid_error_counts(errors: DataFrame) -> DataFrame:
    """Number of error lines per (bid_date, error)."""
    return errors.groupBy("bid_date", "error").agg(F.count(F.lit(1)).alias("count"))


def normalize_bid_times(bids: DataFrame) -> DataFrame:
    """Replace ``bid_date`` (``HH-dd-MM-yyyy``) with ``yyyy-MM-dd HH:mm:ss.S`` text."""
    return bids.withColumn("bid_date", report_time("bid_date"))


def market_spread(converted: DataFrame) -> DataFrame:
    """Per (date, market): motels bidding, lowest, highest and mean euro price."""
    return (converted.groupBy("date", "market")
            .agg(F.countDistinct("motel_id").alias("motels"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg(F.col("price").cast("double")).alias("avg_price")))


def bid_line_outcomes(lines: DataFrame, rates: DataFrame, motel_names: DataFrame) -> DataFrame:
    """Lines per feed file and outcome on the way to the best-bid report.

    ``lines`` has a row per distinct feed line: file, number, ``kind``, hour,
    motel and ``top``, the highest report-market price before conversion. Every
    price of a line is converted at the same rates, so the highest one stays
    the highest and one price per line is enough.
    """
    hours = rates.groupBy(F.col("valid_from").alias("bid_date")).agg(F.max("exchange_rate").alias("rate"), F.lit(True).alias("has_rate"))
    known = motel_names.select(F.col("motel_key").alias("_k"), F.lit(True).alias("known")).distinct()
    bids = (lines.where(F.col("kind") == "bid").join(hours, "bid_date", "left")
            .withColumn("_k", digits_as(F.col("motel_id"), "bigint")).join(known, "_k", "left")
            .withColumn("euro", F.round(F.col("top") * F.col("rate"), 4)))
    best = F.max("euro").over(Window.partitionBy("bid_date", "motel_id"))
    outcome = (F.when(F.col("has_rate").isNull(), "no_rate").when(F.col("known").isNull(), "unknown_motel")
               .when(F.col("euro") == F.col("best"), "best").otherwise("outbid"))
    judged = bids.withColumn("best", best).select("feed_file", outcome.alias("outcome"))
    rest = lines.where(F.col("kind") != "bid").select("feed_file", F.col("kind").alias("outcome"))
    return judged.union(rest).groupBy("feed_file", "outcome").agg(F.count(F.lit(1)).alias("lines"))


PRICE_KEYS = ("valid_from", "feed_file", "line_no")


def market_prices(bids: DataFrame, markets) -> DataFrame:
    """``(motel_id, market, price, valid_from, feed_file, line_no)`` for every price of the wide bid table."""
    keys = ["motel_id", *PRICE_KEYS]
    codes = {m: m.rstrip("_").upper() for m in markets}
    dated = bids.withColumn("valid_from", parse_hour_first("bid_date")).where(F.col("valid_from").isNotNull())
    return (dated.select(*keys, *[F.col(c).alias(name) for c, name in codes.items()])
            .unpivot(keys, list(codes.values()), "market", "price").where(F.col("price").isNotNull()))


def latest_prices(prices: DataFrame) -> DataFrame:
    """The latest price per motel and market; in one hour the last file and line win."""
    last = F.max(F.struct(*PRICE_KEYS, "price")).alias("last")
    return (prices.groupBy("motel_id", "market").agg(last)
            .select("motel_id", "market", "last.price", *[f"last.{c}" for c in PRICE_KEYS]))


def price_history(prices: DataFrame, parts: int | None = None) -> DataFrame:
    """Spans of time in which a motel's price on a market stayed the same, from ``market_prices`` rows.

    An hour with several prices counts once, with the price of the last file
    and line. Hours are reduced to one row each before they are put in order,
    so a motel that sends very many lines brings no more rows to a task than
    there are hours. They are put in order once, by ``parts`` tasks if given.
    Of each span only its first hour is kept, and of each motel and market also
    the last; the next kept row then tells where a span ends.
    """
    key = ["motel_id", "market"]
    order = Window.partitionBy(*key).orderBy("valid_from")
    hourly = (prices.groupBy(*key, "valid_from").agg(F.max(F.struct("feed_file", "line_no", "price")).alias("last"))
              .select(*key, "valid_from", "last.price").repartition(*([parts] if parts else []), *key))
    kept = (hourly.select("*", F.coalesce(F.col("price") != F.lag("price").over(order), F.lit(True)).alias("starts"),
                          F.lag("valid_from").over(order).alias("before"), F.row_number().over(order).cast("bigint").alias("n"),
                          F.lead("valid_from").over(order).isNull().alias("ends"))
            .where(F.col("starts") | F.col("ends")))
    following = F.lead(F.struct("starts", "valid_from", "before", "n")).over(order)
    new_price = F.col("next.starts")
    spans = kept.withColumn("next", following).where("starts")
    return spans.select(*key, "valid_from", F.when(new_price, F.col("next.valid_from")).alias("valid_to"),
                        F.when(new_price, F.col("next.before")).otherwise(F.coalesce("next.valid_from", "valid_from")).alias("last_seen"), "price",
                        F.when(new_price, F.col("next.n") - F.col("n")).otherwise(F.coalesce(F.col("next.n") - F.col("n") + 1, F.lit(1))).cast("bigint").alias("hours"))
