"""Exact phrase search in a text corpus through a stored index of word positions.

The index has a row for each word of each document: the word, the two words
after it, the document and the position. Each file of the index covers some of
the documents and has its rows in order of the three words, so equal words lie
together and take little space, and writing moves only the texts between tasks.
A phrase of one or two words is the beginning of such a row; a longer one is
put together from several.

A search of many phrases first drops the rows that can't begin a part of one,
by a small table of bits, so only few rows move between tasks. The words of
those that are left are compared as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import TOKEN_SEPARATORS
from quarry.session import materialize, new_output_dir

WIDTH = 3
WORDS = [f"word{i}" for i in range(WIDTH)]
FILE_CHARACTERS = 8_000_000  # of text in one file of the index, so that a task orders about a million words
CODES = 1 << 24  # one bit each, 64 to a row
INDEX_SCHEMA = ", ".join(f"{w} string" for w in WORDS) + ", doc_id long, position int"


def write_phrase_index(docs: DataFrame, path: str) -> None:
    """Index ``docs(doc_id, text)`` in the folder ``path``. Words are divided by white space; nothing is normalised."""
    files = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // FILE_CHARACTERS + 1
    words = (docs.select(F.col("doc_id").cast("long"), "text").repartition(files, "doc_id")
             .select("doc_id", F.array_remove(F.split("text", TOKEN_SEPARATORS, -1), "").alias("words")))
    later = [F.slice("words", F.lit(i + 1), F.greatest(F.size("words") - i, F.lit(0))).alias(w) for i, w in enumerate(WORDS)]
    rows = words.select("doc_id", F.posexplode(F.arrays_zip(*later)).alias("position", "at"))
    (rows.select(*[F.col(f"at.{w}") for w in WORDS], "doc_id", (F.col("position") + 1).alias("position"))
     .sortWithinPartitions(*WORDS, "doc_id", "position")
     .write.mode("overwrite").option("parquet.writer.version", "v2").option("compression", "zstd").parquet(path))


def _with_code(rows: DataFrame, words: list[str]) -> DataFrame:
    """Adds a number below ``CODES`` that equal words share, as ``block`` and ``bit``."""
    code = F.pmod(F.xxhash64(*words), F.lit(CODES))
    return rows.withColumns({"block": F.floor(code / 64).cast("int"), "bit": F.pmod(code, F.lit(64)).cast("int")})


def search_phrases(spark: SparkSession, index: str, phrases: DataFrame) -> DataFrame:
    """Where each of ``phrases(words array<string>)`` occurs: ``(phrase, doc_id, occurrences, first_position)``.

    Occurrences may overlap. A phrase given twice is searched once; one without
    words, or with a null among them, is found nowhere.
    """
    postings = spark.read.schema(INDEX_SCHEMA).parquet(index)
    n = F.size("words")
    # Rows that cover a long phrase stand three words apart; the last one ends with the phrase.
    offsets = F.when(n <= WIDTH, F.array(F.lit(0))).otherwise(F.array_distinct(F.concat(F.sequence(F.lit(0), n - WIDTH, F.lit(WIDTH)), F.array(n - WIDTH))))
    wanted = phrases.select("words").where((n > 0) & ~F.exists("words", F.isnull)).distinct()
    parts = (wanted.select(F.array_join("words", " ").alias("phrase"), F.least(n, F.lit(WIDTH)).alias("width"), "words", F.size(offsets).alias("parts"), F.explode(offsets).alias("offset"))
             .select("phrase", "width", "parts", "offset", *[F.get("words", F.col("offset") + i).alias(w) for i, w in enumerate(WORDS)]))
    parts = materialize(parts, new_output_dir(spark, "phrases"))
    hits = parts.select("phrase", "parts", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("start")).limit(0)
    for width in sorted(r.width for r in parts.select("width").distinct().collect()):
        first = WORDS[:width]
        given = parts.where(F.col("width") == width).select("phrase", "parts", "offset", *first)
        bits = _with_code(given, first).groupBy("block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        likely = (_with_code(postings.where(F.col(first[-1]).isNotNull()), first).join(F.broadcast(bits), "block")
                  .where(F.getbit("bits", "bit") == 1).select(*first, "doc_id", "position"))
        some = given.join(likely, first).select("phrase", "parts", "doc_id", (F.col("position") - F.col("offset")).alias("start"))
        hits = hits.union(some)
    whole = hits.groupBy("phrase", "doc_id", "start").agg(F.count("*").alias("found"), F.first("parts").alias("parts")).where("found = parts")
    return whole.groupBy("phrase", "doc_id").agg(F.count("*").alias("occurrences"), F.min("start").cast("bigint").alias("first_position"))
