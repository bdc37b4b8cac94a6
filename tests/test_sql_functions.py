"""SQL functions give the same answers as the DataFrame operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.sql import register_sql_functions
from quarry.functions.user_agents import agent_labels
from quarry.operators.text import expand_names, flag_tag
from quarry.plans import weblogs
from quarry.session import table


def test_agent_labels_in_sql_match_columns(spark, odd_root):
    register_sql_functions(spark)
    log = weblogs.load_access_log(spark, odd_root)
    got = log.selectExpr("line_no", "log_file", "ua_device_type(user_agent) AS d", "ua_browser(user_agent) AS b",
                         "ua_os(user_agent) AS o")
    want = log.select("line_no", "log_file", *agent_labels(F.col("user_agent")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_tag_hour_and_names_in_sql(spark, odd_root):
    register_sql_functions(spark)
    df = spark.createDataFrame([(["a", None], "a"), (["a", None], "b"), (None, "a")], "tags array<string>, tag string")
    assert [r[0] for r in df.selectExpr("has_tag(tags, tag)").collect()] == [True, False, None]
    assert [r[0] for r in df.select(flag_tag("tags", "b")).collect()] == [False, False, None]
    assert spark.sql("SELECT bid_hour_text('21-04-08-2016')").collect()[0][0] == "2016-08-04 21:00:00.0"
    people = table(spark, odd_root, "people")
    people.createOrReplaceTempView("people_sql_test")
    got = spark.sql("SELECT p.person_id, e.name, e.surname FROM people_sql_test p, LATERAL expand_name(p.full_name) e")
    want = expand_names(people)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
