"""Reader for web-server access logs in combined format.

``IP - - [dd/Mon/yyyy:HH:MM:SS +0000] "METHOD path HTTP/1.1" status bytes "referrer" "agent"``

A line is split on single spaces with empty fields kept. Field 0 is the
client IP and field 9 the response size, where ``-`` means 0. A line with
fewer than ten fields or a size that is neither ``-`` nor digits is rejected
with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_keep
from quarry.sources.lines import once_per_line

KEY = ["log_file", "line_no"]

_LAST_QUOTED = r'"([^"]*)"\z'


def parsed_access_log(logs: DataFrame) -> DataFrame:
    """Every line with ip, bytes, user_agent, day and a reject ``reason`` (null when accepted)."""
    parts = split_keep("line", " ")
    df = logs.select("log_file", "line_no", "line", parts.alias("parts"))
    size_f = F.get("parts", 9)
    digits = size_f.rlike(r"\A[0-9]+\z")
    n_bytes = F.when(size_f == "-", F.lit(0).cast("bigint")).when(digits, size_f.try_cast("bigint"))
    reason = (F.when(F.size("parts") < 10, "short")
              .when(n_bytes.isNull(), "bad_bytes"))
    agent = F.when(F.col("line").rlike(_LAST_QUOTED), F.regexp_extract("line", _LAST_QUOTED, 1))
    day_text = F.regexp_extract(F.get("parts", 3), r"^\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):", 1)
    hour_text = F.regexp_extract(F.get("parts", 3), r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:([0-9]{2}):", 1)
    status = F.get("parts", 8)
    return df.select("log_file", "line_no", "line",
                     F.get("parts", 0).alias("ip"),
                     n_bytes.alias("bytes"),
                     agent.alias("user_agent"),
                     F.try_to_date(F.nullif(day_text, F.lit("")), "dd/MMM/yyyy").alias("day"),
                     F.nullif(hour_text, F.lit("")).try_cast("int").alias("hour"),
                     F.try_to_timestamp(F.regexp_extract("line", r"^[^\[]*\[([^\]]*)\]", 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("time"),
                     F.when(status.rlike(r"^[0-9]{3}$"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
                     .otherwise(F.lit("other")).alias("status_class"),
                     F.regexp_extract(F.get("parts", 6), r"\A/?([^/?]*)", 1).alias("section"),
                     reason.alias("reason"))


def load_access_log(logs: DataFrame, extra: tuple = ()) -> DataFrame:
    """Accepted lines, once per (log_file, line_no): log_file, line_no, ip, bytes, user_agent (+ ``extra``)."""
    return (parsed_access_log(logs).where(F.col("reason").isNull())
            .select("log_file", "line_no", "ip", "bytes", "user_agent", *extra)
            .transform(once_per_line))


def rejected_access_log(logs: DataFrame) -> DataFrame:
    """Rejected lines with log_file, line_no, line and reason."""
    return (parsed_access_log(logs).where(F.col("reason").isNotNull())
            .select("log_file", "line_no", "line", "reason")
            .transform(once_per_line))


def missing_pages(logs: DataFrame) -> DataFrame:
    """Requests answered with status 404, once per line: log_file, line_no, client, path, referrer.

    A path may hold spaces, so the line is cut at its double quotes: the first
    quoted text is the request, the second the referrer, and the status stands
    between them. The path comes without method, protocol and query string.
    """
    quoted = logs.select("log_file", "line_no", F.substring_index("line", " ", 1).alias("client"), split_keep("line", '"').alias("parts"))
    without_method = F.regexp_replace(F.get("parts", 1), r"\A *[^ ]*", "")
    path = F.regexp_replace(without_method, r" HTTP/[^ ]* *\z", "")
    status = F.regexp_extract(F.get("parts", 2), r"\A *([^ ]*)", 1)
    return (quoted.where((F.size("parts") > 4) & (status == "404"))
            .select("log_file", "line_no", "client", F.trim(F.substring_index(path, "?", 1)).alias("path"), F.get("parts", 3).alias("referrer"))
            .transform(once_per_line))
