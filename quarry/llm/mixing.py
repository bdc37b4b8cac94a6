"""Mixing text sources to target weights by systematic sampling.

Every source gets a target size in words. Within a source each document
expects the same number of copies, target size by source size. The expected
copies are summed up along the source, one random offset is added, and a
document is taken once for every whole number that its part of the sum
crosses. Documents are lined up by size, half of them rising and the other half
falling, so that large and small ones are taken in proportion: what the offset
adds on the way up it takes away on the way down, and the words taken come
near the target.

The running sum is split: Spark sorts all documents into ranges, each range
numbers its own rows, and a table of rows per range supplies where each range
begins. No source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size by weight. No target exceeds ``max_copies`` times its
    source's size; what is left over is shared among the others by weight. The
    common share per unit of weight is the highest one found when the sources
    are filled up in order of the share at which they are full. There is one
    row per source here, so these windows are small.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    filled = Window.orderBy("full_at", "weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    most = max_copies * F.col("source_size")
    room = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(filled), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("full_at", most / F.col("weight"))
            .withColumn("share", room / open_weight)
            .withColumn("share", F.max("share").over(everything))
            .select("source", "source_size",
                    F.least(most.cast("double"), F.col("weight") * F.col("share")).alias("target")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for each row of ``docs(doc_id, text, source)``.

    ``size`` counts words, ``copies`` says how often the mix takes the document
    and ``taken`` is their product. The same input gives the same mix. A null
    text has no words, a null source is a source of its own, repeated rows
    count as often as they occur, and a source without words has target zero.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    chance = F.xxhash64(F.lit(seed), "doc_id")
    falling = F.pmod(chance, F.lit(2)) == 1
    order = [falling, F.when(falling, -F.col("size")).otherwise(F.col("size")), chance, "doc_id"]
    lined_up = stored(sizes.repartitionByRange("source", *order).withColumn("range", F.spark_partition_id()), "ranges")
    starts = (lined_up.groupBy("source", "range").count()
              .withColumn("start", F.sum("count").over(Window.partitionBy("source").orderBy("range")) - F.col("count")))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "r.source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    ranges = (starts.alias("r").join(source_targets(sizes, weights, max_copies).alias("t"),
                                     F.col("r.source").eqNullSafe(F.col("t.source")))
              .select("r.source", "range", "start", "source_size", "target", offset.alias("offset"))
              .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    numbered = lined_up.withColumn("place", F.row_number().over(Window.partitionBy("source", "range").orderBy(*order)))
    up_to = lambda place: F.floor(F.col("expected") * place + F.col("offset"))
    place = F.col("start") + F.col("place")
    return (numbered.alias("d").join(ranges.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))
                                     & (F.col("d.range") == F.col("r.range")))
            .withColumn("copies", up_to(place) - up_to(place - 1))
            .select("doc_id", "d.source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all columns.

    Rows that share an id (or have none) are taken equally often.
    """
    copies = (mix(docs, weights, max_copies, seed).where("copies > 0")
              .groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")))
    rows = docs.select("doc_id", F.struct("*").alias("row")).alias("d")
    taken = rows.join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(table(spark, root, "documents"))
