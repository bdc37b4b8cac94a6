"""User-agent classification as ordered column rules.

Three labels per agent string: device type, browser (with major version) and
operating system. The first rule that fits wins; matching is case-sensitive
except for the robot words. A null agent gives null labels.

The rules are ``when``/``rlike`` chains, so they run as generated JVM code
with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a robot, matched in any case.
ROBOT_WORDS = ("bot", "crawler", "spider")

# Browser rules in order: label prefix and the token its major version follows.
BROWSER_TOKENS = (("OPERA", "Opera/"), ("EDGE", "Edg/"), ("IE", "MSIE "), ("FIREFOX", "Firefox/"), ("CHROME", "Chrome/"))

# Operating-system rules in order: label and the texts that select it.
OS_RULES = (("WINDOWS_XP", ("Windows NT 5.1",)), ("WINDOWS_7", ("Windows NT 6.1",)), ("WINDOWS_10", ("Windows NT 10.0",)),
            ("IOS", ("iPhone", "iPad")), ("MAC_OS_X", ("Mac OS X",)), ("ANDROID", ("Android",)), ("LINUX", ("Linux",)))


def _any(agent: Column, texts) -> Column:
    cond = F.lit(False)
    for t in texts:
        cond = cond | agent.contains(t)
    return cond


def is_robot(agent: Column) -> Column:
    low = F.lower(agent)
    return _any(low, ROBOT_WORDS)


def device_type(agent: Column) -> Column:
    return (F.when(agent.isNull(), F.lit(None).cast("string"))
            .when(is_robot(agent), "ROBOT")
            .when(_any(agent, ("iPhone", "Mobile")), "MOBILE")
            .when(_any(agent, ("iPad", "Android")), "TABLET")
            .when(_any(agent, ("Windows", "Macintosh", "X11")), "COMPUTER")
            .otherwise("UNKNOWN"))


def _major(agent: Column, token: str) -> Column:
    return F.regexp_extract(agent, _escape(token) + "([0-9]+)", 1)


def _escape(token: str) -> str:
    return "".join("\\" + c if c in "/.+*?()[]{}^$|\\" else c for c in token)


def browser(agent: Column) -> Column:
    rule = F.when(agent.isNull(), F.lit(None).cast("string")).when(is_robot(agent), "BOT")
    for label, token in BROWSER_TOKENS:
        major = _major(agent, token)
        rule = rule.when(major != "", F.concat(F.lit(label), major))
    safari = _major(agent, "Version/")
    rule = rule.when(agent.contains("Safari/") & (safari != ""), F.concat(F.lit("SAFARI"), safari))
    return rule.otherwise("UNKNOWN")


def operating_system(agent: Column) -> Column:
    rule = F.when(agent.isNull(), F.lit(None).cast("string"))
    for label, texts in OS_RULES:
        rule = rule.when(_any(agent, texts), label)
    return rule.otherwise("UNKNOWN")


def agent_labels(agent: Column) -> list[Column]:
    """``device_type``, ``browser`` and ``operating_system`` columns for an agent column."""
    return [device_type(agent).alias("device_type"), browser(agent).alias("browser"),
            operating_system(agent).alias("operating_system")]


def _sql_contains_any(col: str, texts) -> str:
    return "(" + " OR ".join(f"contains({col}, '{t}')" for t in texts) + ")"


def device_type_sql(col: str) -> str:
    """Device-type rule as a SQL expression (valid in Spark SQL and DuckDB)."""
    robot = _sql_contains_any(f"lower({col})", ROBOT_WORDS)
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {robot} THEN 'ROBOT' "
            f"WHEN {_sql_contains_any(col, ('iPhone', 'Mobile'))} THEN 'MOBILE' "
            f"WHEN {_sql_contains_any(col, ('iPad', 'Android'))} THEN 'TABLET' "
            f"WHEN {_sql_contains_any(col, ('Windows', 'Macintosh', 'X11'))} THEN 'COMPUTER' ELSE 'UNKNOWN' END")


def browser_sql(col: str) -> str:
    """Browser rule as a SQL expression (valid in Spark SQL and DuckDB)."""
    robot = _sql_contains_any(f"lower({col})", ROBOT_WORDS)
    parts = [f"CASE WHEN {col} IS NULL THEN NULL WHEN {robot} THEN 'BOT'"]
    for label, token in BROWSER_TOKENS:
        rx = _escape(token) + "([0-9]+)"
        parts.append(f"WHEN regexp_extract({col}, '{rx}', 1) <> '' THEN '{label}' || regexp_extract({col}, '{rx}', 1)")
    parts.append(f"WHEN contains({col}, 'Safari/') AND regexp_extract({col}, 'Version\\/([0-9]+)', 1) <> '' "
                 f"THEN 'SAFARI' || regexp_extract({col}, 'Version\\/([0-9]+)', 1) ELSE 'UNKNOWN' END")
    return " ".join(parts)


def operating_system_sql(col: str) -> str:
    """Operating-system rule as a SQL expression (valid in Spark SQL and DuckDB)."""
    osr = [f"CASE WHEN {col} IS NULL THEN NULL"]
    for label, texts in OS_RULES:
        osr.append(f"WHEN {_sql_contains_any(col, texts)} THEN '{label}'")
    osr.append("ELSE 'UNKNOWN' END")
    return " ".join(osr)


def agent_labels_sql(col: str) -> str:
    """The three labels as a SQL select list (valid in Spark SQL and DuckDB)."""
    return (f"{device_type_sql(col)} AS device_type, {browser_sql(col)} AS browser, "
            f"{operating_system_sql(col)} AS operating_system")
