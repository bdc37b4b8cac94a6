"""SQL functions for analysts who query the tables with Spark SQL.

``register_sql_functions(spark)`` defines temporary SQL functions whose
bodies are plain SQL expressions, so they are inlined into the query plan
like any built-in expression (no Python at run time):

* ``ua_device_type(agent)``, ``ua_browser(agent)``, ``ua_os(agent)``: the
  user-agent labels of :mod:`quarry.functions.user_agents`;
* ``has_tag(tags, tag)``: null when either is null, else whether the array
  holds the tag (false on a miss even with null elements);
* ``bid_hour_text(hour)``: ``HH-dd-MM-yyyy`` printed as ``yyyy-MM-dd HH:mm:ss.S``;
* ``expand_name(full_name)``: table function giving (name, surname) rows,
  two rows for ``A and B Surname``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.functions.times import HOUR_FIRST, REPORT_TIME
from quarry.functions.user_agents import browser_sql, device_type_sql, operating_system_sql

_NAME_TOKENS = "split(trim(full_name), '[ \\\\t\\\\n\\\\r\\\\f]+')"


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    statements = {
        "ua_device_type": f"CREATE OR REPLACE TEMPORARY FUNCTION ua_device_type(agent STRING) RETURNS STRING "
                          f"RETURN {device_type_sql('agent')}",
        "ua_browser": f"CREATE OR REPLACE TEMPORARY FUNCTION ua_browser(agent STRING) RETURNS STRING "
                      f"RETURN {browser_sql('agent')}",
        "ua_os": f"CREATE OR REPLACE TEMPORARY FUNCTION ua_os(agent STRING) RETURNS STRING "
                 f"RETURN {operating_system_sql('agent')}",
        "has_tag": "CREATE OR REPLACE TEMPORARY FUNCTION has_tag(tags ARRAY<STRING>, tag STRING) RETURNS BOOLEAN "
                   "RETURN CASE WHEN tags IS NULL OR tag IS NULL THEN NULL "
                   "ELSE coalesce(array_contains(tags, tag), false) END",
        "bid_hour_text": "CREATE OR REPLACE TEMPORARY FUNCTION bid_hour_text(hour STRING) RETURNS STRING "
                         f"RETURN date_format(try_to_timestamp(hour, '{HOUR_FIRST}'), '{REPORT_TIME}')",
        "expand_name": "CREATE OR REPLACE TEMPORARY FUNCTION expand_name(full_name STRING) "
                       "RETURNS TABLE (name STRING, surname STRING) RETURN "
                       f"SELECT t[0], t[1] FROM (SELECT {_NAME_TOKENS} AS t) WHERE size(t) = 2 AND t[0] <> '' "
                       f"UNION ALL SELECT t[0], t[3] FROM (SELECT {_NAME_TOKENS} AS t) WHERE size(t) = 4 AND t[1] = 'and' "
                       f"UNION ALL SELECT t[2], t[3] FROM (SELECT {_NAME_TOKENS} AS t) WHERE size(t) = 4 AND t[1] = 'and'",
    }
    for sql in statements.values():
        spark.sql(sql)
    return list(statements)
