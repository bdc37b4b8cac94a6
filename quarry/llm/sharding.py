"""Uniform shuffle of a corpus into shards of exactly equal row counts.

The rows are dealt into parts by a hash. A communication matrix says how many
rows go from each part to each shard: its rows are drawn without replacement
from the places left in the shards, so the counts are distributed as in a
perfect shuffle and the column sums are exact. Each part puts its rows in
random order and hands them out by those counts. After the exchange the rows
of each shard are put in random order again, which gives every row its slot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import table

PARTS = 1024
CELLS = 1024


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without replacement, are good.

    Inverts the distribution outwards from its mode over twelve standard
    deviations; populations may be of any size.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = 32 + int(12 * (draws * (good / total) * (bad / total)) ** 0.5)
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rise = np.cumprod((good - up) / (up + 1) * (draws - up) / (bad - draws + up + 1))
    fall = np.cumprod(down / (good - down + 1) * (bad - draws + down) / (draws - down + 1))
    chance = np.cumsum(np.concatenate([fall[::-1], [1.0], rise]))
    return mode - len(fall) + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Rows sent from each part (of ``rows[i]`` rows) to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sent = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        for s in range(shards):
            sent[i, s] = draw_hypergeometric(rng, room[s], sum(room[s + 1:]), n)
            n -= int(sent[i, s])
            room[s] -= int(sent[i, s])
    return sent


def shuffle_to_shards(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 length plus one (a null text is empty). Row
    counts of shards differ by one at most and slots count from 0 without
    gaps. The same rows and seed give the same result on any cluster. Repeated
    rows get a slot each. The driver sees one count per part only.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    own = ["doc_id", "text_crc32", "size"]
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), *own), F.lit(PARTS)).cast("int")), "rows")
    held = dict(rows.groupBy("part").count().collect())
    sent = communication_matrix([held.get(p, 0) for p in range(PARTS)], shards, seed)
    ends = docs.sparkSession.createDataFrame([(p, row) for p, row in enumerate(np.cumsum(sent, axis=1).tolist())],
                                             "part int, ends array<long>")
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.lit("local"), *own), *own))
    again = F.xxhash64(F.lit(seed), F.lit("again"), *own)
    dealt = stored(rows.withColumn("place", place).join(ends, "part")
                   .select(*own, F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard"),
                           F.pmod(again, F.lit(CELLS)).cast("int").alias("cell")), "dealt")
    starts = (dealt.groupBy("shard", "cell").count()
              .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")).drop("count"))
    return (dealt.withColumn("place", F.row_number().over(Window.partitionBy("shard", "cell").orderBy(again, *own)))
            .join(starts, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document under the law of equal row counts."""
    return (shuffle_to_shards(table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
