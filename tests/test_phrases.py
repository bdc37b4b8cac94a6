"""Phrase search against a plain search through all words. The texts are made up for the test."""

from __future__ import annotations

import random
import re

from quarry.operators import phrases


def test_finds_what_a_plain_search_finds(spark, scratch):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "a", "b", "B", "c,", "é"]) + rng.choice([" ", " ", "\n", " \t "]) for _ in range(rng.choice([1, 2, 5, 40])))
             for _ in range(60)] + [None, "", " \n", "a a a a a a a", "a a", "a b a b"]
    docs = list(enumerate(texts))
    words = {d: [w for w in re.split(r"[ \t\n\r\f]+", t or "") if w] for d, t in docs}
    wanted = [["a"], ["é"], ["a", "a"], ["a", "b"], ["a", "a", "a"], ["b", "a", "a", "a"], ["a"] * 5, ["a"] * 6, ["a"] * 7, ["z"], ["a", "z"], [], ["a b"], ["a"]]
    wanted += [w[i:i + n] for n in (3, 4, 8, 12) for w in words.values() for i in [len(w) // 3] if len(w) >= i + n]
    expected = set()
    for phrase in map(list, {tuple(p) for p in wanted if p}):
        for d, w in words.items():
            at = [i + 1 for i in range(len(w) - len(phrase) + 1) if w[i:i + len(phrase)] == phrase]
            if at:
                expected.add((" ".join(phrase), d, len(at), at[0]))
    phrases.write_phrase_index(spark.createDataFrame(docs, "doc_id long, text string"), scratch)
    found = phrases.search_phrases(spark, scratch, spark.createDataFrame([(p,) for p in [*wanted, ["a", None]]], "words array<string>")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_rows_of_the_index_move_between_tasks(spark, scratch):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(0, 99), i -> concat('w', id * 100 + i))) AS text")
    phrases.write_phrase_index(docs, scratch)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = phrases.search_phrases(spark, scratch, docs.selectExpr("slice(split(text, ' '), 1, 3) AS words"))
        assert found.where("occurrences = 1 AND first_position = 1").count() == found.count() == 3000
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One join drops rows where they are read; only phrases of three words are looked for.
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
