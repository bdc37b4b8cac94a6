"""Readers for the ad-exchange impression logs and the city dictionary.

Impression logs are tab-separated lines with 24 fields, no header and no
quoting. The same ``(log_file, line_no)`` delivered twice is one line; the
duplicate is removed after each branch has narrowed its rows and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import digits_as, split_keep
from quarry.sources.lines import once_per_line

KEY = ["log_file", "line_no"]

# The 24 impression fields in file order.
IMPRESSION_FIELDS = [
    "bid_id", "timestamp_", "log_type", "ipinyou_id", "user_agent", "ip", "region_id", "city_id", "ad_exchange",
    "domain", "url", "anonymous_url", "ad_slot_id", "ad_slot_width", "ad_slot_height", "ad_slot_visibility",
    "ad_slot_format_fixed", "ad_slot_floor_price", "creative_id", "bidding_price", "paying_price",
    "landing_page_url", "advertiser_id", "user_profile_ids",
]
_INT_FIELDS = {"log_type", "city_id", "bidding_price"}


def split_impressions(logs: DataFrame) -> DataFrame:
    """Keys plus ``parts``, the tab-split line with empty fields kept."""
    return logs.select("log_file", "line_no", split_keep("line", "\t").alias("parts"))


def load_impressions(logs: DataFrame, columns: tuple | None = None) -> DataFrame:
    """The 24-column impression table (or some of its columns); digits-only id and price fields as integers."""
    cols = []
    for i, name in enumerate(IMPRESSION_FIELDS):
        if columns and name not in columns:
            continue
        f = F.get("parts", i)
        if name in _INT_FIELDS:
            f = digits_as(f, "int")
        elif name == "user_profile_ids":
            f = F.when(f.isNull() | f.isin("null", ""), F.lit(None).cast("array<string>")).otherwise(F.split(f, ",", -1))
        cols.append(f.alias(name))
    return split_impressions(logs).select("log_file", "line_no", *cols).transform(once_per_line)


# Validity checks as patterns over the whole line: one match per check, no
# per-field arrays. Field n is preceded by n tab-terminated fields.
def _field_is_digits(n: int) -> str:
    return "^([^\\t]*\\t){%d}[0-9]+(\\t|\\z)" % n


AT_LEAST_20_FIELDS = "^([^\\t]*\\t){19}"
LOG_TYPE_DIGITS = _field_is_digits(2)
CITY_DIGITS = _field_is_digits(7)
PRICE_DIGITS = _field_is_digits(19)
VALID_LINE = "^([^\\t]*\\t){2}[0-9]+\\t([^\\t]*\\t){4}[0-9]+\\t([^\\t]*\\t){11}[0-9]+(\\t|\\z)"


def validated(logs: DataFrame, extra: dict | None = None, keep_line: bool = False) -> DataFrame:
    """Every line with ``valid``, typed ``log_type``/``city_id``/``bidding_price`` and a ``reason``.

    Valid lines have at least 20 fields and all-digit log type (field 2), city
    id (field 7) and bidding price (field 19). ``extra`` maps output names to
    expressions over ``parts`` (the split line) to carry along; ``keep_line``
    keeps the raw line.
    """
    line = F.col("line")
    # The reason is decided first (valid lines stop at the first pattern);
    # everything else reads it, so each line is matched once in the common case.
    reason = (F.when(line.rlike(VALID_LINE), F.lit(None).cast("string"))
              .when(~line.rlike(AT_LEAST_20_FIELDS), "short")
              .when(~line.rlike(LOG_TYPE_DIGITS), "bad_log_type")
              .when(~line.rlike(CITY_DIGITS), "bad_city")
              .otherwise("bad_price"))
    p = logs.select("log_file", "line_no", "line", reason.alias("reason"))
    ok = F.col("reason").isNull()
    parts = split_keep("line", "\t")
    cols = [F.col("log_file"), F.col("line_no"), ok.alias("valid"),
            F.when(ok, F.get(parts, 2).try_cast("int")).alias("log_type"),
            F.when(ok, F.get(parts, 7).try_cast("int")).alias("city_id"),
            F.when(ok, F.get(parts, 19).try_cast("int")).alias("bidding_price"),
            F.col("reason")] + ([F.col("line")] if keep_line else [])
    df = p.select(*cols, parts.alias("parts"))
    return df.select(*[c for c in df.columns if c != "parts"], *[e.alias(k) for k, e in (extra or {}).items()])


def validate_impressions(logs: DataFrame) -> DataFrame:
    """One row per distinct line: valid flag, typed fields and the reason for rejects."""
    return validated(logs).transform(once_per_line)


def valid_impressions(logs: DataFrame, extra: dict | None = None, where=None) -> DataFrame:
    """Valid lines only (distinct), without the ``valid`` and ``reason`` columns.

    ``where`` narrows the rows further before duplicates are removed, so the
    de-duplicating shuffle carries only the rows a report needs.
    """
    df = validated(logs, extra).where("valid").drop("valid", "reason")
    if where is not None:
        df = df.where(where)
    return df.transform(once_per_line)


def high_bid(threshold: int = 250, log_type: int = 1):
    """Condition for impressions of ``log_type`` bid strictly above ``threshold``."""
    return (F.col("log_type") == log_type) & (F.col("bidding_price") > threshold)


def high_bid_impressions(logs: DataFrame, threshold: int = 250, log_type: int = 1, extra: dict | None = None) -> DataFrame:
    """Valid impressions of ``log_type`` bid strictly above ``threshold`` (250 itself is dropped)."""
    return valid_impressions(logs, extra, high_bid(threshold, log_type))


def load_cities(cities: DataFrame) -> DataFrame:
    """(city_id, city) as stored."""
    return cities.select("city_id", F.col("city_name").alias("city"))
