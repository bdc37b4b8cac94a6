"""Quality rules for documents and for the hosts they come from.

Documents are measured first: words, symbols, repeated lines and repeated
phrases. A host (the document's source) then answers for all of its documents:
failures are summed per host, the rates are drawn towards the overall rate by
a beta prior fitted to all hosts, so that a host with few documents isn't
judged by chance, and the rate is joined back to the documents. A document goes
if it fails a rule itself or if nearly all of its host's documents do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import text_key
from quarry.llm.stored import stored
from quarry.session import table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_SHARE = 0.1
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_HOST_FAILURES = 0.8


def measure(docs: DataFrame) -> DataFrame:
    """``(_key, doc_id, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines)`` per row.

    ``n_repeat_words`` counts the words inside three-word phrases that occur at
    least twice in the text. Phrases are compared by a 64-bit hash; sorted with
    their positions, equal ones become neighbours. Null texts have no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(text_key().alias("_key"), F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                        lines.alias("lines"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    after = lambda i, n: F.get("words", i + n)
    phrases = F.slice(F.transform("words", lambda w, i: F.xxhash64(w, after(i, 1), after(i, 2))),
                      1, F.greatest(F.size("words") - 2, F.lit(0)))
    hashed = split.select("_key", "doc_id", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
                          F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          phrases.alias("phrases"))
    has_repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    in_order = hashed.withColumn("phrases", F.when(has_repeats, F.sort_array(
        F.transform("phrases", lambda p, i: F.struct(p.alias("p"), i.alias("i"))))))
    same = lambda x, i: F.get("phrases", i)["p"] == x["p"]
    repeated = F.filter("phrases", lambda x, i: F.coalesce(same(x, i + 1), F.lit(False))
                        | ((i > 0) & F.coalesce(same(x, F.greatest(i - 1, F.lit(0))), F.lit(False))))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return in_order.select("_key", "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
                           "n_lines")


def host_verdicts(judged: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``(source, documents, failures, failure_rate, host_kept)`` for ``judged(source, failed)``.

    The prior's mean is the share of all documents that fail; its weight comes
    from how much more the hosts' rates vary than chance alone would explain.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    n, x = F.col("documents"), F.col("failures")
    total = hosts.agg(F.count("*"), F.sum(n), F.sum(x), F.sum(x * x / n), F.sum(n * n)).first()
    count, documents, failures, squares, sizes = (float(v or 0) for v in total)
    mean = failures / documents if documents else 0.0
    chance = mean * (1 - mean)
    between = squares - documents * mean ** 2 - (count - 1) * chance
    spread = max(between / (documents - sizes / documents), 0.0) if count > 1 and documents > count else 0.0
    weight = min(max(chance / spread - 1, 1.0), 1e6) if spread else 1e6 if count > 1 else 1.0
    rate = (x + F.lit(weight * mean)) / (n + F.lit(weight))
    return hosts.select("source", "documents", "failures", rate.alias("failure_rate"), (rate <= max_failures).alias("host_kept"))


def _judge(docs: DataFrame, max_failures: float) -> DataFrame:
    """What ``judge`` returns, and each row's key."""
    measured = measure(docs)
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
              | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")))
    judged = stored(measured.withColumn("base_failed", base).withColumn("failed", failed), "judged")
    hosts = host_verdicts(judged, max_failures)
    return (judged.alias("d").join(hosts.alias("h"), F.col("d.source").eqNullSafe(F.col("h.source")), "left")
            .select("_key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("failed") & F.col("host_kept")).alias("kept"), "d.source", "failure_rate"))


def judge(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measures, ``base_failed``, ``failure_rate`` and ``kept`` for each row of ``docs(doc_id, text, source)``.

    A document fails the base rules if it is short or repeats itself. It fails
    as a whole, and counts against its host, if it fails them or has too many
    symbols or repeated lines. It is kept if it doesn't fail and its host is
    kept. A null source is a host of its own; repeated rows count as often as
    they occur.
    """
    return _judge(docs, max_failures).drop("_key")


def keep_good(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Each row is judged by its own text and source, also where rows share an id or have none.
    """
    dropped = _judge(docs, max_failures).where("not kept").select("_key", "source").distinct()
    rows = docs.select(text_key().alias("_key"), F.col("source").cast("string").alias("source"), F.struct("*").alias("row"))
    return (rows.alias("d").join(dropped.alias("x"), (F.col("d._key") == F.col("x._key"))
                                 & F.col("d.source").eqNullSafe(F.col("x.source")), "left_anti").select("row.*"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(table(spark, root, "documents"))
