"""Motel bid jobs: best euro bid per motel and hour, error reports, format conversion.

Each job takes the session and the folder holding the input tables
(``bid_feed``, ``exchange_rates``, ``motels``) and returns a DataFrame. Jobs
that write reports write them under a fresh folder in the shared checkpoint
location (or under ``out`` when given) and return the stored result.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ws_trim
from quarry.functions.times import parse_hour_first, report_time
from quarry.operators import bids as ops
from quarry.operators.text import uppercase_columns as upper
from quarry.session import latest_version, materialize, new_output_dir, read_back, table
from quarry.sources import bids as src
from quarry.sources.lines import once_per_line
from quarry.sources.sinks import (read_sequence_file, write_csv, write_parquet, write_sequence_file,
                                  write_text_report)

LINES_PER_TASK = 20_000  # of the bid feed, where each price of a line becomes a row


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_output_dir(spark, job)


def _feed(spark, root):
    return table(spark, root, "bid_feed")


def load_bids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wide bid table from the feed; malformed lines are written to ``<out>/malformed``."""
    feed = _feed(spark, root)
    write_parquet(src.malformed_lines(feed), os.path.join(_out(spark, "load_bids", out), "malformed"))
    return src.load_bids(feed)


def split_bid_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error lines of the feed as (feed_file, line_no, motel_id, bid_date, error)."""
    return src.split_bid_errors(_feed(spark, root))


def filter_bid_errors(spark: SparkSession, root: str, text: str = "ERROR_TIMEOUT", exact: bool = True) -> DataFrame:
    """Error rows whose message equals (or contains) ``text``."""
    return src.filter_bid_errors(src.split_bid_errors(_feed(spark, root)), text, exact)


def bid_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per hour and message."""
    return ops.bid_error_counts(src.split_bid_errors(_feed(spark, root)))


def unpivot_bids_zero(spark: SparkSession, root: str) -> DataFrame:
    """Bids long on US, MX, CA; blank as 0.00; identical rows collapsed."""
    # Identical rows collapse anyway, so repeated feed lines need no separate pass.
    return ops.unpivot_bids_zero(src.load_bids(_feed(spark, root), dedupe=False))


def unpivot_bids_drop(spark: SparkSession, root: str) -> DataFrame:
    """Bids long on US, MX, CA; blanks dropped; repeats from different lines kept."""
    return ops.unpivot_bids_drop(src.load_bids(_feed(spark, root)))


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled long bids in euro, rounded half up to 4 decimals."""
    long_bids = ops.unpivot_bids_zero(src.load_bids(_feed(spark, root), dedupe=False))
    return ops.convert_currency(long_bids, src.rate_pairs(table(spark, root, "exchange_rates")))


def convert_currency_even(spark: SparkSession, root: str) -> DataFrame:
    """Long bids (blanks dropped) in euro, half-even to 3 decimals, integer motel id."""
    long_bids = ops.unpivot_bids_drop(src.load_bids(_feed(spark, root)))
    return ops.convert_currency_even(long_bids, src.rate_pairs(table(spark, root, "exchange_rates")))


def error_codes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Error lines per day and code, and their share of all of that day's feed lines.

    A line's day is the date of its hour field (field 1, ``HH-dd-MM-yyyy``);
    lines whose hour does not parse have no day. Repeated (feed_file, line_no)
    count once.
    """
    cls = (src.classify_feed(_feed(spark, root))
           .select("feed_file", "line_no", "kind",
                   F.to_date(parse_hour_first(ws_trim(F.get("parts", 1)))).alias("day"),
                   ws_trim(F.get("parts", 2)).alias("code"))
           .where(F.col("day").isNotNull())
           .transform(once_per_line))
    per_day = cls.groupBy("day").agg(F.count(F.lit(1)).alias("_lines"))
    errors = cls.where(F.col("kind") == "error").groupBy("day", "code").agg(F.count(F.lit(1)).alias("errors"))
    return (errors.join(per_day, "day")
            .select("day", "code", "errors", (F.col("errors") / F.col("_lines")).cast("double").alias("share")))


def bid_market_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and market: motels bidding and the lowest, highest and mean euro price."""
    return ops.market_spread(convert_currency_even(spark, root))


def best_bid(spark: SparkSession, root: str) -> DataFrame:
    """One winning euro bid per (date, motel_id)."""
    return ops.best_bid(convert_currency_even(spark, root))


def best_bids_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every euro bid at the top price per (bid_date, motel_id)."""
    return ops.best_bids_with_ties(convert_currency(spark, root))


def store_bids_by_motel(spark: SparkSession, root: str, table_name: str = "bids_by_motel", buckets: int = 64, out: str | None = None) -> None:
    """Store all euro bids as the catalog table ``table_name``, in buckets by hour and motel.

    Reports that group by hour and motel then read each group in one task and
    need no shuffle. Choose ``buckets`` so that one of them fits a task.
    """
    keys = ["bid_date", "motel_id"]
    path = os.path.join(out or new_output_dir(spark, "bids_by_motel"), table_name)
    (convert_currency(spark, root).repartition(buckets, *keys).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table_name))


def best_bids_by_bucket(spark: SparkSession, root: str, table_name: str = "bids_by_motel") -> DataFrame:
    """The best bids with ties, from a table that holds each motel's bids together."""
    store_bids_by_motel(spark, root, table_name)
    return ops.best_bids_with_ties(spark.table(table_name))


def attach_motel(spark: SparkSession, root: str) -> DataFrame:
    """Best bids with ties, named by motel."""
    return ops.attach_motel(best_bids_with_ties(spark, root), src.motel_names(table(spark, root, "motels")))


def normalize_bid_times(spark: SparkSession, root: str) -> DataFrame:
    """Bid rows with the hour printed as ``yyyy-MM-dd HH:mm:ss.S``."""
    bids = src.load_bids(_feed(spark, root)).select("feed_file", "line_no", "motel_id", "bid_date")
    return ops.normalize_bid_times(bids)


def load_motels(spark: SparkSession, root: str) -> DataFrame:
    """Motels with integer id; names and comments kept whole."""
    return src.load_motels(table(spark, root, "motels"))


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct typed exchange-rate rows."""
    return src.load_rates(table(spark, root, "exchange_rates"))


def uppercase_columns(spark: SparkSession, root: str, columns=("motel_name", "country")) -> DataFrame:
    """Motels with the chosen text columns upper-cased."""
    return upper(table(spark, root, "motels"), list(columns))


def motel_best_bids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship report: best converted bids per motel and hour, ties kept, named by motel.

    Writes ``<out>/best_bids`` (CSV with header), ``<out>/errors`` (error
    counts, CSV with header) and ``<out>/rejects`` (error and malformed lines
    with a reason, one folder per kind; the malformed ones are the quarantine).
    Returns the stored best-bid report.
    """
    out = _out(spark, "motel_best_bids", out)
    feed = _feed(spark, root)
    rates = src.rate_pairs(table(spark, root, "exchange_rates"))
    motels = src.motel_names(table(spark, root, "motels"))

    rejects = os.path.join(out, "rejects")
    found = src.feed_rejects(feed)
    stored = read_back(found, rejects, found.write.mode("overwrite").partitionBy("kind"))
    write_csv(ops.bid_error_counts(stored.where(F.col("kind") == "error")), os.path.join(out, "errors"))

    long_bids = ops.unpivot_bids_zero(src.load_bids(feed, dedupe=False))
    best = ops.best_bids_with_ties(ops.convert_currency(long_bids, rates))
    named = ops.attach_motel(best, motels)
    report = named.select(report_time("bid_date").alias("date"), "motel_name", "market", "max_price")
    stored = materialize(report, os.path.join(out, "result"))
    write_csv(stored, os.path.join(out, "best_bids"))
    return stored


def motel_single_best_bid(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One winning euro bid per motel and hour, three decimals, as comma-joined text lines.

    Writes ``<out>/best_bid`` (headerless comma-joined lines) and
    ``<out>/errors`` (``bid_date<TAB>error<TAB>count`` lines).
    """
    out = _out(spark, "motel_single_best_bid", out)
    feed = _feed(spark, root)
    rates = src.rate_pairs(table(spark, root, "exchange_rates"))
    motels = src.motel_names(table(spark, root, "motels"))

    write_text_report(ops.bid_error_counts(src.split_bid_errors(feed)), os.path.join(out, "errors"))

    long_bids = ops.unpivot_bids_drop(src.load_bids(feed))
    best = ops.best_bid(ops.convert_currency_even(long_bids, rates))
    report = ops.attach_motel(best, motels).select("date", "motel_id", "motel_name", "price", "market")
    stored = materialize(report, os.path.join(out, "result"))
    write_text_report(stored, os.path.join(out, "best_bid"), sep=",")
    return stored


def bids_to_parquet(spark: SparkSession, root: str, out: str | None = None, mode: str = "overwrite",
                    single_file: bool = False) -> DataFrame:
    """Parquet copy of the bid rows (no error or malformed lines); returns the copy read back."""
    path = os.path.join(_out(spark, "bids_to_parquet", out), "bids")
    write_parquet(src.load_bids(_feed(spark, root)).drop("feed_file", "line_no"), path, mode, single_file)
    return spark.read.parquet(path)


def sequence_pairs(bids_lines: DataFrame) -> DataFrame:
    """``(key, value)`` for each bid line: key ``motel,hour``, value ``,p1,...,p16`` as written."""
    cls = src.classify_feed(bids_lines).where(F.col("kind") == "bid")
    key = F.concat_ws(",", ws_trim(F.get("parts", 0)), ws_trim(F.get("parts", 1)))
    value = F.concat(*[F.concat(F.lit(","), ws_trim(F.get("parts", i))) for i in range(2, 18)])
    return (cls.select("feed_file", "line_no", key.alias("key"), value.alias("value"))
            .transform(once_per_line).select("key", "value"))


def bids_to_sequence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bid rows as a Text/Text SequenceFile; returns the pairs read back."""
    path = os.path.join(_out(spark, "bids_to_sequence", out), "bids.seq")
    write_sequence_file(sequence_pairs(_feed(spark, root)), path)
    return read_sequence_file(spark, path)


def read_sequence_bids(spark: SparkSession, path: str) -> DataFrame:
    """Parse a key/value bid file back into the wide bid table (key + value is one feed line)."""
    pairs = read_sequence_file(spark, path)
    lines = pairs.select(F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("bigint").alias("line_no"),
                         F.concat(F.coalesce("key", F.lit("")), F.coalesce("value", F.lit(""))).alias("line"))
    return src.load_bids(lines, dedupe=False).drop("feed_file", "line_no")


def motel_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per motel id: bid, error and malformed line counts and the share of error lines."""
    cls = (src.classify_feed(_feed(spark, root))
           .select("feed_file", "line_no", ws_trim(F.get("parts", 0)).alias("motel_id"), "kind")
           .transform(once_per_line))
    agg = cls.groupBy("motel_id").agg(
        F.count_if(F.col("kind") == "bid").alias("bid_lines"),
        F.count_if(F.col("kind") == "error").alias("error_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"))
    total = F.col("bid_lines") + F.col("error_lines") + F.col("malformed_lines")
    return agg.withColumn("error_share", (F.col("error_lines") / total).cast("double"))


def bid_line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What became of every feed line: error, malformed, no rate, unknown motel, best or outbid."""
    zero = F.lit(0).cast(src.PRICE_TYPE)
    price = lambda market: F.coalesce(F.nullif(ws_trim(F.get("parts", src.MARKETS.index(market.lower()) + 2)), F.lit(""))
                                      .try_cast(src.PRICE_TYPE), zero)
    lines = (src.classify_feed(_feed(spark, root))
             .select("feed_file", "line_no", "kind", ws_trim(F.get("parts", 0)).alias("motel_id"),
                     ws_trim(F.get("parts", 1)).alias("bid_date"), F.greatest(*map(price, ops.REPORT_MARKETS)).alias("top"))
             .transform(once_per_line))
    rates = table(spark, root, "exchange_rates").select("valid_from", F.col("exchange_rate").try_cast(src.RATE_TYPE).alias("exchange_rate"))
    return ops.bid_line_outcomes(lines, rates, src.motel_names(table(spark, root, "motels")))


def merge_motel_prices(spark: SparkSession, store: str, feed: DataFrame) -> DataFrame:
    """Merge new feed lines into the stored price table at ``store`` and return the table.

    Only the new lines and the stored table are read. Each merge writes a
    version of its own, so readers keep a whole table while it runs and a merge
    that fails leaves the last one in force. Merging the same lines again, or
    files in another order, gives the same table.
    """
    new, old = ops.market_prices(src.load_bids(feed, dedupe=False), src.MARKETS), latest_version(spark, store)
    rows = new if old is None else new.unionByName(spark.read.schema(new.schema).parquet(f"{store}/v={old}"))
    merged = ops.latest_prices(rows)
    path = f"{store}/v={0 if old is None else old + 1}"
    return read_back(merged, path, merged.write.mode("overwrite"))


def current_motel_prices(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every motel's latest price per market, kept in a stored table that takes in one feed file after the other."""
    store = store or os.path.join(_out(spark, "current_motel_prices", None), "prices")
    feed = _feed(spark, root)
    files = [r.feed_file for r in feed.select("feed_file").distinct().orderBy("feed_file").collect()]
    prices = merge_motel_prices(spark, store, feed.limit(0))
    for name in files:
        prices = merge_motel_prices(spark, store, feed.where(F.col("feed_file") == name))
    return prices


def motel_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every motel's prices per market over time, as spans with an unchanged price.

    A line takes few bytes but has up to 16 prices to put in order, so tasks are
    dealt out by the number of lines.
    """
    feed = _feed(spark, root)
    parts = feed.count() // LINES_PER_TASK + 1
    bids = src.load_bids(feed.repartition(parts, "feed_file", "line_no"), dedupe=False)
    return ops.price_history(ops.market_prices(bids, src.MARKETS), parts)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables (DuckDB dialect).

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
_PRICES = ", ".join(f"CAST(nullif(t[{i + 3}], '') AS DECIMAL(18,4)) AS {m}" for i, m in enumerate(src.MARKETS))

# Feed lines once per (feed_file, line_no), split and trimmed, classified as bid, error or malformed.
FEED_LINES_SQL = f"""
feed AS (
  SELECT feed_file, line_no, any_value(line) AS line FROM bid_feed GROUP BY feed_file, line_no
), parsed AS (
  SELECT feed_file, line_no, line, string_split(line, ',') AS p,
         list_transform(string_split(line, ','), lambda x: trim(x, {_WS})) AS t
  FROM feed
), classified AS (
  SELECT *, CASE
      WHEN len(p) >= 3 AND contains(p[3], 'ERROR') THEN 'error'
      WHEN len(p) = 18 AND list_bool_and(list_transform(t[3:18], lambda x: regexp_full_match(x, '([0-9]+(\\.[0-9]+)?)?'))) THEN 'bid'
      ELSE 'malformed' END AS kind
  FROM parsed
), bids AS (
  SELECT feed_file, line_no, t[1] AS motel_id, t[2] AS bid_date, {_PRICES} FROM classified WHERE kind = 'bid'
), errors AS (
  SELECT feed_file, line_no, t[1] AS motel_id, t[2] AS bid_date, t[3] AS error FROM classified WHERE kind = 'error'
), rates AS (
  SELECT DISTINCT valid_from, TRY_CAST(exchange_rate AS DECIMAL(12,6)) AS rate
  FROM exchange_rates WHERE TRY_CAST(exchange_rate AS DECIMAL(12,6)) IS NOT NULL
), motel_keys AS (
  SELECT CASE WHEN regexp_full_match(motel_id, '[0-9]+') THEN TRY_CAST(motel_id AS BIGINT) END AS k, motel_name
  FROM motels
), long_zero AS (
  SELECT DISTINCT bid_date, motel_id, market, price FROM (
    SELECT bid_date, motel_id, 'US' AS market, coalesce(us, CAST(0 AS DECIMAL(18,4))) AS price FROM bids
    UNION ALL SELECT bid_date, motel_id, 'MX', coalesce(mx, CAST(0 AS DECIMAL(18,4))) FROM bids
    UNION ALL SELECT bid_date, motel_id, 'CA', coalesce(ca, CAST(0 AS DECIMAL(18,4))) FROM bids)
), long_drop AS (
  SELECT bid_date, motel_id, 'US' AS market, us AS price FROM bids WHERE us IS NOT NULL
  UNION ALL SELECT bid_date, motel_id, 'MX', mx FROM bids WHERE mx IS NOT NULL
  UNION ALL SELECT bid_date, motel_id, 'CA', ca FROM bids WHERE ca IS NOT NULL
), euro4 AS (
  SELECT bid_date, motel_id, market, CAST(round(price * rate, 4) AS DECIMAL(18,4)) AS price
  FROM long_zero JOIN rates ON long_zero.bid_date = rates.valid_from
), euro3_raw AS (
  SELECT bid_date, motel_id, market, CAST(price * rate * 1000 AS DECIMAL(30,10)) AS x
  FROM long_drop JOIN rates ON long_drop.bid_date = rates.valid_from
), euro3 AS (
  SELECT strftime(try_strptime(bid_date, '%H-%d-%m-%Y'), '%Y-%m-%d %H:%M:%S') || '.0' AS date,
         CASE WHEN regexp_full_match(motel_id, '[0-9]+') THEN TRY_CAST(motel_id AS BIGINT) END AS motel_id,
         market,
         CAST(CAST(CASE WHEN x - floor(x) > 0.5 THEN floor(x) + 1
                        WHEN x - floor(x) < 0.5 THEN floor(x)
                        WHEN floor(x) % 2 = 0 THEN floor(x) ELSE floor(x) + 1 END AS DECIMAL(18,0))
              * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3)) AS price
  FROM euro3_raw
), ties AS (
  SELECT bid_date, motel_id, market, price AS max_price FROM (
    SELECT *, rank() OVER (PARTITION BY bid_date, motel_id ORDER BY price DESC) AS r FROM euro4) WHERE r = 1
), single AS (
  SELECT date, motel_id, market, price FROM (
    SELECT *, row_number() OVER (PARTITION BY date, motel_id ORDER BY price DESC, market) AS r FROM euro3) WHERE r = 1
)"""

LOAD_BIDS_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM bids"
SPLIT_BID_ERRORS_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM errors"
FILTER_BID_ERRORS_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM errors WHERE error = 'ERROR_TIMEOUT'"
BID_ERROR_COUNTS_SQL = f"WITH {FEED_LINES_SQL} SELECT bid_date, error, count(*) AS count FROM errors GROUP BY ALL"
UNPIVOT_BIDS_ZERO_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM long_zero"
UNPIVOT_BIDS_DROP_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM long_drop"
CONVERT_CURRENCY_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM euro4"
CONVERT_CURRENCY_EVEN_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM euro3"
BEST_BID_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM single"
BEST_BIDS_WITH_TIES_SQL = f"WITH {FEED_LINES_SQL} SELECT * FROM ties"
ATTACH_MOTEL_SQL = f"""WITH {FEED_LINES_SQL}
SELECT ties.*, motel_keys.motel_name FROM ties JOIN motel_keys
  ON CASE WHEN regexp_full_match(ties.motel_id, '[0-9]+') THEN TRY_CAST(ties.motel_id AS BIGINT) END = motel_keys.k"""
MOTEL_BEST_BIDS_SQL = f"""WITH {FEED_LINES_SQL}
SELECT strftime(try_strptime(bid_date, '%H-%d-%m-%Y'), '%Y-%m-%d %H:%M:%S') || '.0' AS date,
       motel_keys.motel_name, market, max_price
FROM ties JOIN motel_keys
  ON CASE WHEN regexp_full_match(ties.motel_id, '[0-9]+') THEN TRY_CAST(ties.motel_id AS BIGINT) END = motel_keys.k"""
MOTEL_SINGLE_BEST_BID_SQL = f"""WITH {FEED_LINES_SQL}
SELECT date, motel_id, motel_keys.motel_name, price, market
FROM single JOIN motel_keys ON single.motel_id = motel_keys.k"""
NORMALIZE_BID_TIMES_SQL = f"""WITH {FEED_LINES_SQL}
SELECT feed_file, line_no, motel_id,
       strftime(try_strptime(bid_date, '%H-%d-%m-%Y'), '%Y-%m-%d %H:%M:%S') || '.0' AS bid_date
FROM bids"""
BIDS_TO_PARQUET_SQL = f"WITH {FEED_LINES_SQL} SELECT * EXCLUDE (feed_file, line_no) FROM bids"
BIDS_TO_SEQUENCE_SQL = f"""WITH {FEED_LINES_SQL}
SELECT t[1] || ',' || t[2] AS key, array_to_string(list_transform(t[3:18], lambda x: ',' || x), '') AS value
FROM classified WHERE kind = 'bid'"""
READ_SEQUENCE_BIDS_SQL = BIDS_TO_PARQUET_SQL
MOTEL_FEED_QUALITY_SQL = f"""WITH {FEED_LINES_SQL}
SELECT t[1] AS motel_id,
       count(*) FILTER (WHERE kind = 'bid') AS bid_lines,
       count(*) FILTER (WHERE kind = 'error') AS error_lines,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
       CAST(count(*) FILTER (WHERE kind = 'error') AS DOUBLE) / count(*) AS error_share
FROM classified GROUP BY t[1]"""
LOAD_MOTELS_SQL = """
SELECT CASE WHEN regexp_full_match(motel_id, '[0-9]+') THEN TRY_CAST(motel_id AS BIGINT) END AS motel_id,
       motel_name, country, url, comment FROM motels"""
LOAD_RATES_SQL = """
SELECT DISTINCT try_strptime(valid_from, '%H-%d-%m-%Y') AS valid_from, currency_name, currency_code,
       TRY_CAST(exchange_rate AS DECIMAL(12,6)) AS exchange_rate FROM exchange_rates"""
UPPERCASE_COLUMNS_SQL = "SELECT motel_id, upper(motel_name) AS motel_name, upper(country) AS country, url, comment FROM motels"
BID_MARKET_SPREAD_SQL = f"""WITH {FEED_LINES_SQL}
SELECT date, market, count(DISTINCT motel_id) AS motels, min(price) AS min_price, max(price) AS max_price,
       CAST(avg(price) AS DOUBLE) AS avg_price
FROM euro3 GROUP BY ALL"""
ERROR_CODES_BY_DAY_SQL = f"""WITH {FEED_LINES_SQL}, dated AS (
  SELECT kind, t[3] AS code, CAST(try_strptime(t[2], '%H-%d-%m-%Y') AS DATE) AS day FROM classified
), days AS (SELECT day, count(*) AS n FROM dated WHERE day IS NOT NULL GROUP BY day)
SELECT d.day, d.code, count(*) AS errors, CAST(count(*) AS DOUBLE) / any_value(days.n) AS share
FROM dated d JOIN days ON d.day = days.day WHERE d.kind = 'error' GROUP BY d.day, d.code"""
BID_LINE_OUTCOMES_SQL = f"""WITH {FEED_LINES_SQL}, priced AS (
  SELECT b.feed_file, b.line_no, b.bid_date, b.motel_id, max(round(greatest(coalesce(us, 0), coalesce(mx, 0), coalesce(ca, 0)) * r.rate, 4)) AS euro
  FROM bids b LEFT JOIN rates r ON b.bid_date = r.valid_from GROUP BY ALL
), judged AS (
  SELECT *, max(euro) OVER (PARTITION BY bid_date, motel_id) AS best FROM priced
)
SELECT feed_file, kind AS outcome, count(*) AS lines FROM classified WHERE kind <> 'bid' GROUP BY ALL
UNION ALL
SELECT feed_file, CASE WHEN bid_date NOT IN (SELECT valid_from FROM exchange_rates WHERE valid_from IS NOT NULL) THEN 'no_rate'
    WHEN coalesce(TRY_CAST(motel_id AS BIGINT), -1) NOT IN (SELECT CAST(motel_id AS BIGINT) FROM motels WHERE regexp_full_match(motel_id, '[0-9]+')) THEN 'unknown_motel'
    WHEN euro = best THEN 'best' ELSE 'outbid' END AS outcome, count(*) AS lines FROM judged GROUP BY ALL"""
_MARKET_ROWS = " UNION ALL ".join(f"SELECT motel_id, '{m.rstrip('_').upper()}' AS market, {m} AS price, bid_date, feed_file, line_no FROM bids"
                                  for m in src.MARKETS)
CURRENT_MOTEL_PRICES_SQL = f"""WITH {FEED_LINES_SQL}, prices AS ({_MARKET_ROWS}), dated AS (
  SELECT *, try_strptime(bid_date, '%H-%d-%m-%Y') AS valid_from FROM prices WHERE price IS NOT NULL
)
SELECT motel_id, market, price, valid_from, feed_file, line_no FROM dated WHERE valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY motel_id, market ORDER BY valid_from DESC, feed_file DESC, line_no DESC) = 1"""
MOTEL_PRICE_HISTORY_SQL = f"""WITH {FEED_LINES_SQL}, prices AS ({_MARKET_ROWS}), hourly AS (
  SELECT *, try_strptime(bid_date, '%H-%d-%m-%Y') AS h FROM prices WHERE price IS NOT NULL AND try_strptime(bid_date, '%H-%d-%m-%Y') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY motel_id, market, h ORDER BY feed_file DESC, line_no DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY motel_id, market ORDER BY h) AS i,
         lag(price) OVER (PARTITION BY motel_id, market ORDER BY h) AS before FROM hourly
), starts AS (
  SELECT motel_id, market, price, h, i, lead(h) OVER w AS valid_to, lead(i) OVER w AS next_i
  FROM numbered WHERE before IS DISTINCT FROM price WINDOW w AS (PARTITION BY motel_id, market ORDER BY h)
)
SELECT s.motel_id, s.market, s.h AS valid_from, s.valid_to, max(n.h) AS last_seen, s.price, count(*) AS hours
FROM starts s JOIN numbered n ON s.motel_id = n.motel_id AND s.market = n.market AND n.i >= s.i AND n.i < coalesce(s.next_i, n.i + 1)
GROUP BY ALL"""
