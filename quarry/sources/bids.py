"""Readers for the motel bid feed, the hourly exchange rates and the motel list.

The bid feed arrives as raw CSV lines without a header. A line is one of:

* an error line: at least three fields and field 2 contains ``ERROR``
  (case-sensitive), e.g. ``0000001,05-01-06-2025,ERROR_TIMEOUT``;
* a bid line: exactly 18 fields, motel id, hour ``HH-dd-MM-yyyy`` and 16
  market prices that are blank or plain decimal numbers;
* anything else is malformed and is quarantined with a reason.

The same ``(feed_file, line_no)`` delivered twice is one line. Duplicates are
removed only after a branch has been filtered and projected, so each shuffle
carries only the rows and columns that branch needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WHITE_SPACE, digits_as, split_keep, ws_trim
from quarry.functions.times import parse_hour_first
from quarry.sources.lines import once_per_line

# Market price columns in feed order (fields 2..17); ``in_`` stands for IN.
MARKETS = ["hu", "uk", "nl", "us", "mx", "au", "ca", "cn", "kr", "be", "i", "jp", "in_", "hn", "gy", "de"]

PRICE_TYPE = "decimal(18,4)"
RATE_TYPE = "decimal(12,6)"

# One pattern per line class, so classifying a line is one regex match rather
# than a check per field. Fields may carry surrounding white space. Possessive
# quantifiers (``*+``, ``++``, ``?+``) never backtrack, so a line that fails
# is rejected in time linear in its length.
_WS = "[ \\t\\n\\r\\f\\x0B]*+"
_PRICE = _WS + "(?:[0-9]++(?:\\.[0-9]++)?+)?+" + _WS
BID_LINE = "^[^,]*+,[^,]*+(?:," + _PRICE + "){16}\\z"
ERROR_LINE = "^[^,]*+,[^,]*+,[^,]*ERROR"

KEY = ["feed_file", "line_no"]


def classify_feed(feed: DataFrame) -> DataFrame:
    """Tag every feed line with ``kind`` ('bid', 'error', 'malformed') and a ``reason``.

    Adds ``parts``, the comma-split line with empty fields kept.
    """
    line = F.col("line")
    is_error = line.rlike(ERROR_LINE)
    is_bid = line.rlike(BID_LINE)
    kind = F.when(is_error, "error").when(is_bid, "bid").otherwise("malformed")
    df = feed.select("feed_file", "line_no", "line", split_keep("line", ",").alias("parts"), kind.alias("kind"))
    n = F.size("parts")
    reason = (F.when(F.col("kind") != "malformed", F.lit(None).cast("string"))
              .when(n != 18, F.concat(F.lit("expected 18 fields, got "), n.cast("string")))
              .otherwise(F.lit("price is not a decimal number")))
    return df.withColumn("reason", reason)


def _bid_columns() -> list:
    cols = [ws_trim(F.get("parts", 0)).alias("motel_id"), ws_trim(F.get("parts", 1)).alias("bid_date")]
    for i, m in enumerate(MARKETS):
        cols.append(F.nullif(ws_trim(F.get("parts", i + 2)), F.lit("")).try_cast(PRICE_TYPE).alias(m))
    return cols


def load_bids(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Wide bid table: feed_file, line_no, motel_id, bid_date and 16 prices (blank as null)."""
    df = (classify_feed(feed).where(F.col("kind") == "bid")
          .select("feed_file", "line_no", *_bid_columns()))
    return df.transform(once_per_line) if dedupe else df


def malformed_lines(feed: DataFrame) -> DataFrame:
    """Lines that are neither bids nor errors: feed_file, line_no, line, reason."""
    return (classify_feed(feed).where(F.col("kind") == "malformed")
            .select("feed_file", "line_no", "line", "reason")
            .transform(once_per_line))


def split_bid_errors(feed: DataFrame) -> DataFrame:
    """Error lines: feed_file, line_no, motel_id, bid_date, error (fields trimmed)."""
    return (classify_feed(feed).where(F.col("kind") == "error")
            .select("feed_file", "line_no",
                    ws_trim(F.get("parts", 0)).alias("motel_id"),
                    ws_trim(F.get("parts", 1)).alias("bid_date"),
                    ws_trim(F.get("parts", 2)).alias("error"))
            .transform(once_per_line))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Error and malformed lines in one pass: keys, line, kind, reason and the trimmed error fields.

    Written once, it serves both the error report and the quarantine, so the
    feed is scanned once for everything that is not a bid.
    """
    return (classify_feed(feed).where(F.col("kind") != "bid")
            .select("feed_file", "line_no", "line", "kind", "reason",
                    ws_trim(F.get("parts", 0)).alias("motel_id"),
                    ws_trim(F.get("parts", 1)).alias("bid_date"),
                    ws_trim(F.get("parts", 2)).alias("error"))
            .transform(once_per_line))


def filter_bid_errors(errors: DataFrame, text: str = "ERROR_TIMEOUT", exact: bool = True) -> DataFrame:
    """Error rows whose message equals ``text`` (or contains it when ``exact`` is false)."""
    cond = (F.col("error") == F.lit(text)) if exact else F.col("error").contains(text)
    return errors.where(cond)


def load_rates(rates: DataFrame) -> DataFrame:
    """Distinct typed rate rows: valid_from timestamp, names, exchange_rate decimal(12,6)."""
    return (rates.select(parse_hour_first("valid_from").alias("valid_from"),
                         "currency_name", "currency_code",
                         F.col("exchange_rate").try_cast(RATE_TYPE).alias("exchange_rate"))
            .distinct())


def rate_pairs(rates: DataFrame) -> DataFrame:
    """Distinct (valid_from text, exchange_rate decimal) pairs with a numeric rate.

    Rates are hourly, so this table is bounded by the number of hours covered,
    not by the bid volume.
    """
    return (rates.select("valid_from", F.col("exchange_rate").try_cast(RATE_TYPE).alias("exchange_rate"))
            .where(F.col("exchange_rate").isNotNull())
            .distinct())


def load_motels(motels: DataFrame) -> DataFrame:
    """Motels with an integer id (null when not digits); text columns as stored."""
    return motels.select(digits_as(F.col("motel_id"), "bigint").alias("motel_id"),
                         "motel_name", "country", "url", "comment")


def motels_from_lines(lines: DataFrame) -> DataFrame:
    """Motels from raw CSV lines: the first four commas split fields; the comment keeps the rest, commas included."""
    parts = F.split(F.col("line"), ",", 5)
    return lines.select(*[F.get(parts, i).alias(c) for i, c in enumerate(["motel_id", "motel_name", "country", "url", "comment"])])


def motel_names(motels: DataFrame) -> DataFrame:
    """(motel_key, motel_name) for joining bids on the integer value of the id."""
    return (motels.select(digits_as(F.col("motel_id"), "bigint").alias("motel_key"), "motel_name")
            .where(F.col("motel_key").isNotNull()))


__all__ = ["MARKETS", "WHITE_SPACE", "classify_feed", "load_bids", "malformed_lines", "split_bid_errors",
           "feed_rejects", "filter_bid_errors", "load_rates", "rate_pairs", "load_motels", "motels_from_lines", "motel_names"]
