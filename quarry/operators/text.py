"""Text statistics over a corpus, name splitting and small column reshapes.

Tokens are split on runs of space, tab, line feed, carriage return and form
feed only; every other character, Unicode spaces included, belongs to a
token. Lengths are counted in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"


def corpus_tokens(docs: DataFrame, text_col: str = "text", id_col: str | None = "doc_id") -> DataFrame:
    """One row per token occurrence: (doc_id, word, length)."""
    keep = [id_col] if id_col else []
    words = docs.select(*keep, F.explode(F.split(F.col(text_col), TOKEN_SEPARATORS, -1)).alias("word"))
    return words.where(F.col("word") != "").select(*keep, "word", F.char_length("word").alias("length"))


def word_length_pairs(tokens: DataFrame) -> DataFrame:
    """One row per distinct token with its length and number of occurrences."""
    return tokens.groupBy("word").agg(F.first("length").alias("length"), F.count(F.lit(1)).alias("occurrences")) \
        .select("length", "word", "occurrences")


def longest_word(tokens: DataFrame) -> DataFrame:
    """The longest token, the smallest by code points among equals; no row when empty.

    The top-1 is a take-ordered: every task keeps its single best candidate,
    so nothing is shuffled but one row per task.
    """
    return tokens.select("word", "length").orderBy(F.col("length").desc(), F.col("word").asc()).limit(1)


def words_by_length(tokens: DataFrame) -> DataFrame:
    """Distinct tokens of each length, sorted and joined by ', '; shortest length first.

    Tokens are made distinct first (map-side combined). Each length's list is
    then built in two levels: sorted, joined pieces per (length, first
    character), and those pieces concatenated in first-character order, which
    is the same code-point order as sorting the whole list. No task sorts a
    whole length's vocabulary; only the final row holds it, by definition.
    """
    distinct = tokens.select("length", "word").distinct()
    pieces = (distinct.groupBy("length", F.substring("word", 1, 1).alias("_first"))
              .agg(F.array_join(F.array_sort(F.collect_list("word")), ", ").alias("_piece")))
    ordered = F.array_sort(F.collect_list(F.struct("_first", "_piece")))
    return (pieces.groupBy("length")
            .agg(F.array_join(F.transform(ordered, lambda p: p["_piece"]), ", ").alias("words"))
            .orderBy("length"))


def total_letters(df: DataFrame, col: str, by: tuple = ()) -> DataFrame:
    """Sum of code-point lengths of ``col`` (spaces included, nulls skipped); 0 when none."""
    agg = F.coalesce(F.sum(F.char_length(F.col(col))), F.lit(0)).cast("bigint").alias("letters")
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def expand_names(people: DataFrame, col: str = "full_name", id_col: str = "person_id") -> DataFrame:
    """(person_id, name, surname) from free-text names.

    ``A B`` gives (A, B); ``A and B C`` gives (A, C) and (B, C); anything else,
    null or empty gives no row. Names are trimmed and split on white space.
    """
    t = F.split(F.trim(F.col(col), F.lit(" \t\n\r\f\x0b")), "[ \\t\\n\\r\\f\\x0B]+", -1)
    pair = F.struct(F.get(t, 0).alias("name"), F.get(t, 1).alias("surname"))
    couple = F.array(F.struct(F.get(t, 0).alias("name"), F.get(t, 3).alias("surname")),
                     F.struct(F.get(t, 2).alias("name"), F.get(t, 3).alias("surname")))
    rows = (F.when((F.size(t) == 2) & (F.get(t, 0) != ""), F.array(pair))
            .when((F.size(t) == 4) & (F.get(t, 1) == "and"), couple)
            .otherwise(F.array().cast("array<struct<name:string,surname:string>>")))
    return people.select(id_col, F.inline(rows))


def flag_tag(tags_col: str, tag: str | None, out: str = "has_tag") -> Column:
    """Whether the string array holds ``tag``: null when either is null, false on a miss."""
    tag_lit = F.lit(tag).cast("string")
    return F.when(F.col(tags_col).isNotNull() & tag_lit.isNotNull(),
                  F.coalesce(F.array_contains(F.col(tags_col), tag_lit), F.lit(False))).alias(out)


def uppercase_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Upper-case the listed text columns; the others pass through unchanged."""
    return df.select(*[F.upper(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
