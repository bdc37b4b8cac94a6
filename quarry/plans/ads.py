"""Ad-impression jobs over ``ad_impressions`` and ``city_names``.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs with report steps write under a fresh folder in the
shared checkpoint location (or ``out``). The ``*_SQL`` constants state the
exact results in SQL over the raw tables (DuckDB dialect) for checking.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import digits_as, is_digits, split_keep
from quarry.functions.user_agents import agent_labels, agent_labels_sql, operating_system, operating_system_sql
from quarry.operators import ads as ops
from quarry.operators.text import flag_tag
from quarry.session import materialize, new_output_dir, read_back, table
from quarry.sources import adlogs as src
from quarry.sources.lines import once_per_line
from quarry.sources.sinks import write_parquet, write_text_report

DEFAULT_TAG = "14171"


def _out(spark, job, out):
    return out or new_output_dir(spark, job)


def _logs(spark, root):
    return table(spark, root, "ad_impressions")


def _cities(spark, root):
    return src.load_cities(table(spark, root, "city_names"))


def load_impressions(spark: SparkSession, root: str) -> DataFrame:
    """The 24-column impression table."""
    return src.load_impressions(_logs(spark, root))


def load_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city dictionary (city_id, city)."""
    return _cities(spark, root)


def validate_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line with its validity, typed fields and reject reason."""
    return src.validate_impressions(_logs(spark, root))


def high_bid_impressions(spark: SparkSession, root: str, threshold: int = 250, log_type: int = 1) -> DataFrame:
    """Valid impressions of a log type bid strictly above a threshold."""
    return src.high_bid_impressions(_logs(spark, root), threshold, log_type)


def impression_audit(spark: SparkSession, root: str, threshold: int = 250, log_type: int = 1) -> DataFrame:
    """Lines read (distinct) and lines that pass validation and the high-bid filter."""
    v = src.validated(_logs(spark, root))
    flags = v.select("log_file", "line_no", (F.col("valid") & src.high_bid(threshold, log_type)).alias("used"))
    return (flags.transform(once_per_line)
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("used")).alias("processed")))


def attach_city(spark: SparkSession, root: str) -> DataFrame:
    """High-bid impressions with their city name ('Unknown' when not in the dictionary)."""
    hb = src.high_bid_impressions(_logs(spark, root)).select("log_file", "line_no", "city_id", "bidding_price")
    return ops.attach_city(hb, _cities(spark, root)).select("log_file", "line_no", "city_id", "bidding_price", "city")


def high_bids_by_city(spark: SparkSession, root: str, out: str | None = None, threshold: int = 250) -> DataFrame:
    """Whole ad-log job: high-bid impressions per city name.

    The log is parsed once into a narrow table of distinct lines (validity,
    reason, city id, high-bid flag, and the text of rejected lines only),
    stored under ``<out>/lines``. From it the job writes ``<out>/audit``
    (lines read and used), ``<out>/rejected`` (invalid lines with a reason)
    and ``<out>/report`` (``city<TAB>count`` lines).
    """
    out = _out(spark, "high_bids_by_city", out)
    v = src.validated(_logs(spark, root), keep_line=True)
    narrow = v.select("log_file", "line_no", "valid", "reason", "city_id",
                      (F.col("valid") & src.high_bid(threshold)).alias("used"),
                      F.when(~F.col("valid"), F.col("line")).alias("line")).transform(once_per_line)
    lines = materialize(narrow, os.path.join(out, "lines"))
    write_parquet(lines.agg(F.count(F.lit(1)).alias("total"), F.count_if("used").alias("processed")),
                  os.path.join(out, "audit"))
    write_parquet(lines.where(~F.col("valid")).select("log_file", "line_no", "line", "reason"),
                  os.path.join(out, "rejected"))
    result = materialize(ops.count_by_city(lines.where("used").select("city_id"), _cities(spark, root)),
                         os.path.join(out, "result"))
    write_text_report(result, os.path.join(out, "report"))
    return result


def high_bids_by_city_os(spark: SparkSession, root: str, out: str | None = None, split_os: str = "WINDOWS_XP",
                         threshold: int = 250) -> DataFrame:
    """High-bid impressions per (os_bucket, city); written in one part per bucket."""
    out = _out(spark, "high_bids_by_city_os", out)
    hb = src.high_bid_impressions(_logs(spark, root), threshold,
                                  extra={"os": operating_system(F.get("parts", 4))})
    counts = ops.count_by_city(hb.select("city_id", ops.os_bucket("os", split_os).alias("os_bucket")),
                               _cities(spark, root), by=("os_bucket",))
    path = os.path.join(out, "report")
    return (read_back(counts, path, counts.write.mode("overwrite").partitionBy("os_bucket"))
            .select("os_bucket", "city", "impressions"))


def parsed_logs(logs: DataFrame) -> DataFrame:
    """(device_type, browser, operating_system, city_id) for lines with a digit city id (field 7)."""
    p = split_keep("line", "\t")
    df = logs.select("log_file", "line_no", p.alias("parts"))
    agent = F.nullif(F.get("parts", 4), F.lit(""))
    return (df.where((F.size("parts") >= 8) & is_digits(F.get("parts", 7)))
            .select("log_file", "line_no", *agent_labels(agent), digits_as(F.get("parts", 7), "int").alias("city_id"))
            .transform(once_per_line)
            .drop("log_file", "line_no"))


def materialize_parsed_logs(spark: SparkSession, root: str, table_name: str = "parsed_logs",
                            out: str | None = None) -> DataFrame:
    """Replace the catalog table ``table_name`` with the parsed ad-log rows; returns it read back."""
    path = os.path.join(_out(spark, "parsed_logs", out), table_name)
    parsed_logs(_logs(spark, root)).write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.catalog.createTable(table_name, path, "parquet")
    return spark.table(table_name)


def known_city_logs(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows of cities present in the dictionary, with the city name."""
    return (ops.known_city(parsed_logs(_logs(spark, root)), _cities(spark, root))
            .select("device_type", "browser", "operating_system", "city_id", "city"))


def agent_counts_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city and agent combination, the city's count of each attribute value."""
    return ops.agent_counts_by_city(known_city_logs(spark, root))


def top_agents_by_city(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Most common device, browser and OS per city; the parsed table is written first."""
    parsed = materialize_parsed_logs(spark, root, out=out)
    logs = ops.known_city(parsed, _cities(spark, root))
    return ops.top_agents_by_city(logs)


def flag_profile_tag(spark: SparkSession, root: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Whether each impression's user profile list holds ``tag``."""
    imp = src.load_impressions(_logs(spark, root))
    return imp.select("log_file", "line_no", flag_tag("user_profile_ids", tag))


def _valid_with_city(spark, root, extra=None, where=None):
    v = src.valid_impressions(_logs(spark, root), extra, where)
    return ops.attach_city(v, _cities(spark, root))


def approx_distinct_visitors_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitor ids per city (all log types)."""
    visitor = F.get("parts", 3)
    v = _valid_with_city(spark, root, extra={"visitor": F.when(~visitor.isin("null", ""), visitor)})
    v = v.where(F.col("visitor").isNotNull())
    return ops.approx_distinct_by_city(v, "visitor", "visitors")


def bid_price_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact impressions and approximate median and 90th percentile bid per city (log type 1)."""
    return ops.price_quantiles_by_city(_valid_with_city(spark, root, where=F.col("log_type") == 1))


def city_high_bid_share(spark: SparkSession, root: str, threshold: int = 250) -> DataFrame:
    """Share of valid type-1 impressions bid above the threshold, per city."""
    return ops.high_bid_share(_valid_with_city(spark, root, where=F.col("log_type") == 1), threshold)


def campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily report per advertiser: responses, money paid, click rate and cost per click."""
    return ops.campaign_report(src.load_impressions(_logs(spark, root), ("timestamp_", "log_type", "paying_price", "advertiser_id")))


def audience_tag_response(spark: SparkSession, root: str) -> DataFrame:
    """Responses per audience tag, compared with the average click rate."""
    return ops.audience_tag_response(src.load_impressions(_logs(spark, root), ("log_type", "user_profile_ids")))


def agent_totals(spark: SparkSession, root: str) -> DataFrame:
    """Ad-log lines for each combination of city, device, browser and system, with all subtotals."""
    return ops.agent_totals(parsed_logs(_logs(spark, root)), _cities(spark, root))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables (DuckDB dialect).

IMPRESSION_LINES_SQL = """
lines AS (
  SELECT log_file, line_no, any_value(line) AS line FROM ad_impressions GROUP BY log_file, line_no
), split AS (
  SELECT log_file, line_no, line, string_split(line, chr(9)) AS p FROM lines
), checked AS (
  SELECT log_file, line_no, p, CASE
      WHEN len(p) < 20 THEN 'short'
      WHEN NOT regexp_full_match(p[3], '[0-9]+') THEN 'bad_log_type'
      WHEN NOT regexp_full_match(p[8], '[0-9]+') THEN 'bad_city'
      WHEN NOT regexp_full_match(p[20], '[0-9]+') THEN 'bad_price' END AS reason
  FROM split
), validated AS (
  SELECT log_file, line_no, reason IS NULL AS valid,
         CASE WHEN reason IS NULL THEN TRY_CAST(p[3] AS INTEGER) END AS log_type,
         CASE WHEN reason IS NULL THEN TRY_CAST(p[8] AS INTEGER) END AS city_id,
         CASE WHEN reason IS NULL THEN TRY_CAST(p[20] AS INTEGER) END AS bidding_price,
         reason, p
  FROM checked
), valid AS (
  SELECT v.*, coalesce(c.city_name, 'Unknown') AS city
  FROM validated v LEFT JOIN city_names c ON v.city_id = c.city_id WHERE v.valid
), high AS (
  SELECT * FROM valid WHERE log_type = 1 AND bidding_price > 250
)"""

VALIDATE_IMPRESSIONS_SQL = f"WITH {IMPRESSION_LINES_SQL} SELECT * EXCLUDE (p) FROM validated"
HIGH_BID_IMPRESSIONS_SQL = f"WITH {IMPRESSION_LINES_SQL} SELECT log_file, line_no, log_type, city_id, bidding_price FROM high"
IMPRESSION_AUDIT_SQL = f"""WITH {IMPRESSION_LINES_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE valid AND log_type = 1 AND bidding_price > 250) AS processed FROM validated"""
ATTACH_CITY_SQL = f"WITH {IMPRESSION_LINES_SQL} SELECT log_file, line_no, city_id, bidding_price, city FROM high"
HIGH_BIDS_BY_CITY_SQL = f"WITH {IMPRESSION_LINES_SQL} SELECT city, count(*) AS impressions FROM high GROUP BY city"
HIGH_BIDS_BY_CITY_OS_SQL = f"""WITH {IMPRESSION_LINES_SQL}
SELECT CAST(CASE WHEN ({operating_system_sql('p[5]')}) = 'WINDOWS_XP' THEN 0 ELSE 1 END AS INTEGER) AS os_bucket, city, count(*) AS impressions
FROM high GROUP BY ALL"""
PARSED_LOGS_SQL = f"""
parsed AS (
  SELECT {agent_labels_sql("nullif(p[5], '')")}, TRY_CAST(p[8] AS INTEGER) AS city_id
  FROM (SELECT string_split(any_value(line), chr(9)) AS p FROM ad_impressions GROUP BY log_file, line_no)
  WHERE len(p) >= 8 AND regexp_full_match(p[8], '[0-9]+')
), known AS (
  SELECT parsed.*, c.city_name AS city FROM parsed JOIN city_names c ON parsed.city_id = c.city_id
  WHERE c.city_name IS NOT NULL
), combos AS (
  SELECT city, device_type, browser, operating_system, count(*) AS n FROM known GROUP BY ALL
)"""
MATERIALIZE_PARSED_LOGS_SQL = f"WITH {PARSED_LOGS_SQL} SELECT * FROM parsed"
KNOWN_CITY_LOGS_SQL = f"WITH {PARSED_LOGS_SQL} SELECT * FROM known"
AGENT_COUNTS_BY_CITY_SQL = f"""WITH {PARSED_LOGS_SQL}
SELECT city, device_type, browser, operating_system,
       CAST(sum(n) OVER (PARTITION BY city, device_type) AS BIGINT) AS device_count,
       CAST(sum(n) OVER (PARTITION BY city, browser) AS BIGINT) AS browser_count,
       CAST(sum(n) OVER (PARTITION BY city, operating_system) AS BIGINT) AS os_count
FROM combos"""
TOP_AGENTS_BY_CITY_SQL = f"""WITH {PARSED_LOGS_SQL},
d AS (SELECT city, device_type AS v, sum(n) AS c FROM combos GROUP BY ALL),
b AS (SELECT city, browser AS v, sum(n) AS c FROM combos GROUP BY ALL),
o AS (SELECT city, operating_system AS v, sum(n) AS c FROM combos GROUP BY ALL),
dt AS (SELECT city, 'Device: ' || v || ' Count: ' || c AS s FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY c DESC, v ASC NULLS LAST) r FROM d) WHERE r = 1),
bt AS (SELECT city, 'Browser: ' || v || ' Count: ' || c AS s FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY c DESC, v ASC NULLS LAST) r FROM b) WHERE r = 1),
ot AS (SELECT city, 'OS: ' || v || ' Count: ' || c AS s FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY c DESC, v ASC NULLS LAST) r FROM o) WHERE r = 1)
SELECT dt.city, dt.s AS most_popular_device, bt.s AS most_popular_browser, ot.s AS most_popular_os
FROM dt JOIN bt ON dt.city = bt.city JOIN ot ON dt.city = ot.city"""
LOAD_CITIES_SQL = "SELECT city_id, city_name AS city FROM city_names"
_FIELDS = ", ".join(
    (f"CASE WHEN regexp_full_match(p[{i + 1}], '[0-9]+') THEN TRY_CAST(p[{i + 1}] AS INTEGER) END AS {n}"
     if n in ("log_type", "city_id", "bidding_price") else
     f"CASE WHEN p[{i + 1}] IS NULL OR p[{i + 1}] IN ('null', '') THEN NULL ELSE string_split(p[{i + 1}], ',') END AS {n}"
     if n == "user_profile_ids" else f"p[{i + 1}] AS {n}")
    for i, n in enumerate(src.IMPRESSION_FIELDS))
LOAD_IMPRESSIONS_SQL = f"""
SELECT log_file, line_no, {_FIELDS}
FROM (SELECT log_file, line_no, string_split(any_value(line), chr(9)) AS p FROM ad_impressions GROUP BY log_file, line_no)"""
FLAG_PROFILE_TAG_SQL = f"""
SELECT log_file, line_no,
       CASE WHEN ids IS NULL THEN NULL ELSE coalesce(list_contains(ids, '{DEFAULT_TAG}'), false) END AS has_tag
FROM (SELECT log_file, line_no,
             CASE WHEN p[24] IS NULL OR p[24] IN ('null', '') THEN NULL ELSE string_split(p[24], ',') END AS ids
      FROM (SELECT log_file, line_no, string_split(any_value(line), chr(9)) AS p FROM ad_impressions GROUP BY log_file, line_no))"""
CITY_HIGH_BID_SHARE_SQL = f"""WITH {IMPRESSION_LINES_SQL}
SELECT city, count(*) AS impressions, count(*) FILTER (WHERE bidding_price > 250) AS high_bids,
       CAST(count(*) FILTER (WHERE bidding_price > 250) AS DOUBLE) / count(*) AS share
FROM valid WHERE log_type = 1 GROUP BY city"""
# Exact counterparts of the approximate reports, used to bound their error.
EXACT_VISITORS_BY_CITY_SQL = f"""WITH {IMPRESSION_LINES_SQL}
SELECT city, count(DISTINCT p[4]) AS visitors FROM valid WHERE p[4] NOT IN ('null', '') GROUP BY city"""
EXACT_PRICES_BY_CITY_SQL = f"""WITH {IMPRESSION_LINES_SQL}
SELECT city, bidding_price FROM valid WHERE log_type = 1"""
RESPONSES_SQL = IMPRESSION_LINES_SQL + """, responses AS (
  SELECT CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS log_type, p FROM split
), typed AS (SELECT * FROM responses WHERE log_type IN (1, 2, 3))"""
CAMPAIGN_REPORT_SQL = f"""WITH {RESPONSES_SQL}, dated AS (
  SELECT log_type, p[23] AS advertiser_id, try_strptime(substr(p[2], 1, 8), '%Y%m%d')::DATE AS day,
         CASE WHEN log_type = 1 AND regexp_full_match(p[21], '[0-9]+') THEN TRY_CAST(p[21] AS BIGINT) ELSE 0 END AS price
  FROM typed WHERE regexp_matches(p[2], '^[0-9]{{8}}')
)
SELECT advertiser_id, day, count(*) FILTER (WHERE log_type = 1) AS impressions, count(*) FILTER (WHERE log_type = 2) AS clicks,
       count(*) FILTER (WHERE log_type = 3) AS conversions, CAST(sum(price) AS BIGINT) AS paid,
       clicks / nullif(impressions, 0) AS click_rate, CAST(sum(price) AS BIGINT) / nullif(clicks, 0) AS cost_per_click
FROM dated WHERE advertiser_id IS NOT NULL AND day IS NOT NULL GROUP BY advertiser_id, day"""
AUDIENCE_TAG_RESPONSE_SQL = f"""WITH {RESPONSES_SQL}, tags AS (
  SELECT log_type, unnest(list_distinct(string_split(p[24], ','))) AS tag FROM typed WHERE p[24] NOT IN ('', 'null')
), counted AS (
  SELECT tag, count(*) FILTER (WHERE log_type = 1) AS impressions, count(*) FILTER (WHERE log_type = 2) AS clicks,
         count(*) FILTER (WHERE log_type = 3) AS conversions FROM tags WHERE tag <> '' GROUP BY tag
), overall AS (
  SELECT count(*) FILTER (WHERE log_type = 2) / nullif(count(*) FILTER (WHERE log_type = 1), 0) AS rate FROM typed
)
SELECT *, clicks / nullif(impressions, 0) AS click_rate,
       clicks / nullif(impressions, 0) / nullif((SELECT rate FROM overall), 0) AS lift FROM counted"""
AGENT_TOTALS_SQL = f"""SELECT concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
         CASE WHEN grouping(browser) = 0 THEN 'browser' END, CASE WHEN grouping(operating_system) = 0 THEN 'operating_system' END) AS level,
       city, device_type, browser, operating_system, count(*) AS lines
FROM ({KNOWN_CITY_LOGS_SQL}) GROUP BY CUBE (city, device_type, browser, operating_system) HAVING count(*) > 0"""
