"""Web-log jobs over ``web_requests``.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the exact results in SQL
over the raw table (DuckDB dialect) for checking.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.user_agents import agent_labels_sql, browser_sql
from quarry.operators import weblogs as ops
from quarry.session import materialize, new_output_dir, table
from quarry.sources import weblogs as src
from quarry.sources.lines import once_per_line
from quarry.sources.sinks import write_parquet, write_text_report


def _logs(spark, root):
    return table(spark, root, "web_requests")


def load_access_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted lines as (log_file, line_no, ip, bytes, user_agent); rejects go to ``<out>/rejected``."""
    logs = _logs(spark, root)
    out = out or new_output_dir(spark, "load_access_log")
    write_parquet(src.rejected_access_log(logs), os.path.join(out, "rejected"))
    return src.load_access_log(logs)


def enrich_user_agents(spark: SparkSession, root: str) -> DataFrame:
    """Device type, browser and operating system of each accepted request."""
    log = src.load_access_log(_logs(spark, root))
    return ops.enrich_user_agents(log).select("log_file", "line_no", "device_type", "browser", "operating_system")


def traffic_by_ip(spark: SparkSession, root: str, out: str | None = None, browsers=ops.DEFAULT_BROWSERS) -> DataFrame:
    """Whole web-log job: total and mean bytes per IP.

    The log is parsed once into a narrow table of distinct lines (ip, bytes,
    user agent and reason, with the text of rejected lines only), stored under
    ``<out>/lines``. From it the job writes ``<out>/report``
    (``ip<TAB>total<TAB>mean`` lines), ``<out>/browsers`` (requests per chosen
    browser) and ``<out>/rejected`` (unparsed lines with a reason).
    """
    out = out or new_output_dir(spark, "traffic_by_ip")
    parsed = src.parsed_access_log(_logs(spark, root))
    narrow = parsed.select("log_file", "line_no", "ip", "bytes", "user_agent", "reason",
                           F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")).transform(once_per_line)
    lines = materialize(narrow, os.path.join(out, "lines"))
    accepted = lines.where(F.col("reason").isNull())
    write_parquet(lines.where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason"),
                  os.path.join(out, "rejected"))
    write_parquet(ops.browser_counts(accepted, browsers), os.path.join(out, "browsers"))
    result = materialize(ops.traffic_by_ip(accepted), os.path.join(out, "result"))
    write_text_report(result, os.path.join(out, "report"))
    return result


def browser_counts(spark: SparkSession, root: str, browsers=ops.DEFAULT_BROWSERS) -> DataFrame:
    """Requests per chosen browser label."""
    return ops.browser_counts(src.load_access_log(_logs(spark, root)), browsers)


def browser_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and distinct clients per browser and operating system."""
    return ops.browser_traffic(src.load_access_log(_logs(spark, root)))


def top_ips_by_bytes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k client IPs that received the most bytes."""
    return ops.top_ips_by_bytes(ops.traffic_by_ip(src.load_access_log(_logs(spark, root))), k)


def hourly_request_profile(spark: SparkSession, root: str) -> DataFrame:
    """Accepted requests and bytes per hour of day and status class."""
    return ops.hourly_request_profile(src.load_access_log(_logs(spark, root), extra=("hour", "status_class")))


def approx_distinct_clients_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client IPs per day."""
    return ops.approx_distinct_clients_by_day(src.load_access_log(_logs(spark, root), extra=("day",)))


def web_sessions(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Each client's visits, separated by pauses of more than ``gap`` seconds."""
    return ops.web_sessions(src.load_access_log(_logs(spark, root), extra=("time",)), gap)


def visit_flow(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """How visitors move between the sections of the website, with the starts and ends of their visits."""
    return ops.visit_flow(src.load_access_log(_logs(spark, root), extra=("time", "section")), gap)


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Pages that were asked for but not found, with the pages that link to them."""
    return ops.broken_links(src.missing_pages(_logs(spark, root)))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw table (DuckDB dialect).

ACCESS_LOG_SQL = """
lines AS (
  SELECT log_file, line_no, any_value(line) AS line FROM web_requests GROUP BY log_file, line_no
), parsed AS (
  SELECT log_file, line_no, line, string_split(line, ' ') AS p FROM lines
), accepted AS (
  SELECT log_file, line_no, p[1] AS ip,
         CASE WHEN p[10] = '-' THEN CAST(0 AS BIGINT) ELSE TRY_CAST(p[10] AS BIGINT) END AS bytes,
         CASE WHEN regexp_matches(line, '"[^"]*"$') THEN regexp_extract(line, '"([^"]*)"$', 1) END AS user_agent,
         try_strptime(regexp_extract(p[4], '^\\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):', 1), '%d/%b/%Y')::DATE AS day
  FROM parsed WHERE len(p) >= 10 AND (p[10] = '-' OR regexp_full_match(p[10], '[0-9]+'))
), traffic AS (
  SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, avg(bytes) AS avg_bytes FROM accepted GROUP BY ip
)"""

LOAD_ACCESS_LOG_SQL = f"WITH {ACCESS_LOG_SQL} SELECT log_file, line_no, ip, bytes, user_agent FROM accepted"
ENRICH_USER_AGENTS_SQL = f"WITH {ACCESS_LOG_SQL} SELECT log_file, line_no, {agent_labels_sql('user_agent')} FROM accepted"
TRAFFIC_BY_IP_SQL = f"WITH {ACCESS_LOG_SQL} SELECT * FROM traffic"
BROWSER_COUNTS_SQL = f"""WITH {ACCESS_LOG_SQL}, labelled AS (SELECT {browser_sql('user_agent')} AS b FROM accepted)
SELECT 'IE6' AS browser, count(*) FILTER (WHERE b = 'IE6') AS requests FROM labelled
UNION ALL SELECT 'FIREFOX3', count(*) FILTER (WHERE b = 'FIREFOX3') FROM labelled"""
BROWSER_TRAFFIC_SQL = f"""WITH {ACCESS_LOG_SQL}, labelled AS (SELECT *, {agent_labels_sql('user_agent')} FROM accepted)
SELECT browser, operating_system, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT ip) AS clients FROM labelled GROUP BY ALL"""
TOP_IPS_BY_BYTES_SQL = f"""WITH {ACCESS_LOG_SQL}
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, ip) AS INTEGER) AS rank, ip, total_bytes
FROM traffic ORDER BY total_bytes DESC, ip LIMIT 10"""
# Exact counterpart of the approximate report, used to bound its error.
EXACT_CLIENTS_BY_DAY_SQL = f"WITH {ACCESS_LOG_SQL} SELECT day, count(DISTINCT ip) AS clients FROM accepted WHERE day IS NOT NULL GROUP BY day"
HOURLY_REQUEST_PROFILE_SQL = f"""WITH {ACCESS_LOG_SQL}, timed AS (
  SELECT a.bytes, TRY_CAST(nullif(regexp_extract(p.p[4], '^\\[[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:([0-9]{{2}}):', 1), '') AS INTEGER) AS hour,
         CASE WHEN regexp_full_match(p.p[9], '[0-9]{{3}}') THEN substr(p.p[9], 1, 1) || 'xx' ELSE 'other' END AS status_class
  FROM accepted a JOIN parsed p ON a.log_file = p.log_file AND a.line_no = p.line_no
)
SELECT hour, status_class, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM timed WHERE hour IS NOT NULL GROUP BY ALL"""
WEB_SESSIONS_SQL = f"""WITH {ACCESS_LOG_SQL}, timed AS (
  SELECT a.ip, a.bytes, try_strptime(regexp_extract(l.line, '^[^\\[]*\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS t
  FROM accepted a JOIN lines l ON a.log_file = l.log_file AND a.line_no = l.line_no
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM timed WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY ip ORDER BY t)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT ip, min(t) AS session_start, max(t) AS session_end, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY ip, visit"""
VISIT_FLOW_SQL = f"""WITH {ACCESS_LOG_SQL}, timed AS (
  SELECT a.ip, a.log_file, a.line_no, try_strptime(regexp_extract(l.line, '^[^\\[]*\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS t,
         string_split(string_split(CASE WHEN l.p[7][1] = '/' THEN l.p[7][2:] ELSE l.p[7] END, '/')[1], '?')[1] AS section
  FROM accepted a JOIN parsed l ON a.log_file = l.log_file AND a.line_no = l.line_no
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts, coalesce(lead(t) OVER w - t > INTERVAL 30 MINUTE, true) AS ends,
         lag(section) OVER w AS before
  FROM timed WHERE t IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY t, log_file, line_no)
), moves AS (
  SELECT CASE WHEN NOT starts THEN before END AS from_section, section AS to_section FROM marked
  UNION ALL SELECT section, NULL FROM marked WHERE ends
)
SELECT from_section, to_section, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_section) AS share
FROM moves GROUP BY from_section, to_section"""
BROKEN_LINKS_SQL = """WITH lines AS (
  SELECT log_file, line_no, any_value(line) AS line FROM web_requests GROUP BY log_file, line_no
), parts AS (
  SELECT string_split(line, ' ')[1] AS client, string_split(line, '"') AS q FROM lines
), words AS (
  SELECT client, q[4] AS referrer, list_filter(string_split(q[3], ' '), lambda x: x <> '')[1] AS status, string_split(trim(q[2], ' '), ' ')[2:] AS w
  FROM parts WHERE len(q) >= 5
), paths AS (
  SELECT client, referrer, trim(string_split(array_to_string(CASE WHEN starts_with(w[-1], 'HTTP/') THEN w[:-2] ELSE w END, ' '), '?')[1], ' ') AS path
  FROM words WHERE status = '404'
)
SELECT coalesce(path, '') AS path, referrer, count(*) AS requests, count(DISTINCT client) AS clients FROM paths GROUP BY ALL"""
