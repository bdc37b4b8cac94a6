"""Text jobs: token statistics over ``documents`` and name/letter jobs over ``people``.

Each job takes the session and the folder holding the input tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in SQL
(DuckDB dialect) for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text as ops
from quarry.session import table


def _tokens(spark, root):
    return ops.corpus_tokens(table(spark, root, "documents").select("doc_id", "text"))


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence: doc_id, word, length in code points."""
    return _tokens(spark, root)


def longest_word(spark: SparkSession, root: str) -> DataFrame:
    """The longest token of the corpus (smallest on ties)."""
    return ops.longest_word(_tokens(spark, root))


def words_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens of each length, comma-joined, shortest length first."""
    return ops.words_by_length(_tokens(spark, root))


def word_length_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct token with its length and number of occurrences."""
    return ops.word_length_pairs(_tokens(spark, root))


def expand_names(spark: SparkSession, root: str) -> DataFrame:
    """People table of (person_id, name, surname), couples expanded."""
    return ops.expand_names(table(spark, root, "people"))


def total_letters(spark: SparkSession, root: str) -> DataFrame:
    """Total characters of all full names, spaces included."""
    return ops.total_letters(table(spark, root, "people"), "full_name")


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

TOKENS_SQL = """
tokens AS (
  SELECT doc_id, word, CAST(length(word) AS INTEGER) AS length FROM (
    SELECT doc_id, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents WHERE text IS NOT NULL)
  WHERE word <> ''
)"""
CORPUS_TOKENS_SQL = f"WITH {TOKENS_SQL} SELECT * FROM tokens"
LONGEST_WORD_SQL = f"WITH {TOKENS_SQL} SELECT word, length FROM tokens ORDER BY length DESC, word LIMIT 1"
WORDS_BY_LENGTH_SQL = f"""WITH {TOKENS_SQL}
SELECT length, array_to_string(list_sort(list(DISTINCT word)), ', ') AS words FROM tokens GROUP BY length"""
WORD_LENGTH_PAIRS_SQL = f"WITH {TOKENS_SQL} SELECT any_value(length) AS length, word, count(*) AS occurrences FROM tokens GROUP BY word"
EXPAND_NAMES_SQL = """
WITH t AS (
  SELECT person_id, regexp_split_to_array(trim(full_name, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '[ \\t\\n\\r\\f\\v]+') AS p
  FROM people WHERE full_name IS NOT NULL)
SELECT person_id, p[1] AS name, p[2] AS surname FROM t WHERE len(p) = 2 AND p[1] <> ''
UNION ALL SELECT person_id, p[1], p[4] FROM t WHERE len(p) = 4 AND p[2] = 'and'
UNION ALL SELECT person_id, p[3], p[4] FROM t WHERE len(p) = 4 AND p[2] = 'and'"""
TOTAL_LETTERS_SQL = "SELECT CAST(coalesce(sum(length(full_name)), 0) AS BIGINT) AS letters FROM people"
