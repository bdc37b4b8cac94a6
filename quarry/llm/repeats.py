"""Passages of a fixed length that occur more than once in a corpus.

A passage is a window of consecutive units (words or bytes). Shuffling every
window would move many times the corpus, so windows are first put together:

1. Each window picks a seed, the short unit sequence inside it whose hash is
   smallest. Equal windows pick equal seeds, and neighbouring windows mostly
   share theirs. The windows around one seed form a path.
2. Paths whose seed occurs once are unique and leave.
3. Paths that are equal as a whole are repeated as a whole.
4. Only where different paths share a seed, single windows are compared.

Everything is exact up to collisions of 128 bits of hash. A seed, path or
window that very many documents share is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.llm.stored import stored

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PLACE_BITS = np.uint64(24)
CHUNK = 1 << 17  # units hashed at once; their arrays fit into a core's cache

Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any stretch of a sequence of units, from running sums."""

    def __init__(self, units: np.ndarray):
        powers = np.full(len(units) + 1, BASE)
        powers[0] = 1
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return scramble((self.sums[start + size] - self.sums[start]) * self.back[start])

    def all(self, size: int) -> np.ndarray:
        return scramble((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.back) - size])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def paths(units: np.ndarray, ends: np.ndarray, window: int, seed: int, names: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Seed hash, path hash, text number, first window and number of windows of every path.

    With ``names``, units are small numbers, and ``names`` has the 64-bit number that stands for each.
    """
    found = []
    for at in range(0, max(0, len(units) - window + 1), CHUNK):
        part = units[at:at + CHUNK + window - 1]
        hashes = Hashes(part if names is None else names[part])
        seeds = hashes.all(seed)
        marked = (seeds >> PLACE_BITS << PLACE_BITS) | np.arange(len(seeds), dtype=np.uint64)
        place = (_lowest(marked, window - seed + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(len(place)) + at
        text = np.searchsorted(ends, start, side="right") - 1
        inside = start + window <= ends[text + 1]
        start, text, place = start[inside], text[inside], place[inside]
        if not len(start):
            continue
        first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])])
        count = np.diff(np.r_[first, len(start)])
        path = hashes.of(start[first] - at, count + window - 1) ^ scramble(count.astype(np.uint64))
        found.append((seeds[place[first]], path, text[first], start[first] - ends[text[first]], count))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def text_key() -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64("doc_id", "text")


def order_id() -> Column:
    """The document's id; rows without one come last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def repeated_spans(docs: DataFrame, units: Units, window: int, seed: int, earlier_only: bool) -> DataFrame:
    """Where windows of ``docs(doc_id, text)`` are repeated: ``(_key, id, spans)``, one row per text that has any.

    ``spans`` lists ``(at, n)``: n windows from unit ``at`` on. A window counts
    if its units also start anywhere else, or with ``earlier_only`` if they
    start in a document with a smaller id; rows without an id come last.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seeds, path, text, at, n = paths(*units(part.column("text")), window, seed)
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [_signed(seeds), _signed(path), part.column("_key").take(text), part.column("id").take(text),
                 pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], ["seed", "path", "_key", "id", "at", "n"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=CHUNK):
            values, ends = units(part.column("text"))
            hashes, todo = Hashes(values), part.column("todo")
            text = np.repeat(np.arange(part.num_rows), todo.value_lengths().to_numpy())
            seeds, at, n = (todo.flatten().field(i).to_numpy() for i in range(3))
            each = np.repeat(np.arange(len(n)), n)
            start = at[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            owner = pa.array(text[each])
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds[each]), _signed(hashes.of(start + ends[text[each]], window)), part.column("_key").take(owner),
                 part.column("id").take(owner), pa.array(start.astype(np.int32)), todo.flatten().field(3).take(pa.array(each))],
                ["seed", "path", "_key", "id", "at", "wanted"])

    def repeated(own: str | Column) -> Column:
        return F.col("least") < own if earlier_only else F.col("count") > 1

    def tallies(rows: DataFrame) -> DataFrame:
        return rows.groupBy("seed", "path").agg(F.count("*").alias("count"), F.min("order").alias("least"))

    texts = docs.select(text_key().alias("_key"), order_id().alias("id"), "text")
    order = F.col("id") if earlier_only else F.xxhash64("_key", "at")
    found = texts.mapInArrow(find, "seed long, path long, _key long, id long, at int, n int")
    again = found.groupBy("seed").count().where("count > 1").select("seed")
    shared = stored(found.join(again, "seed", "left_semi").withColumn("order", order), "paths")
    classes = tallies(shared)
    forks = classes.groupBy("seed").count().where("count > 1").select("seed", F.lit(True).alias("forks"))
    judged = stored(shared.join(classes.join(forks, "seed", "left"), ["seed", "path"])
                    .select("seed", "_key", "id", "at", "n", repeated(F.col("order")).alias("whole"),
                            (F.col("forks") & (F.col("order") == F.col("least"))).alias("shown"))
                    .where("whole or shown"), "judged")
    # An unrepeated path is the first of its kind and so is shown; its windows may recur in other paths.
    todo = (judged.where("shown").groupBy("_key", "id")
            .agg(F.collect_list(F.struct("seed", "at", "n", (~F.col("whole")).alias("wanted"))).alias("todo")))
    windows = stored(texts.join(todo.hint("shuffle_hash"), ["_key", "id"])
                     .mapInArrow(expand, "seed long, path long, _key long, id long, at int, wanted boolean")
                     .withColumn("order", F.col("id") if earlier_only else F.lit(0)), "windows")
    single = (windows.where("wanted").join(tallies(windows).where("count > 1"), ["seed", "path"])
              .where(repeated(F.col("order"))).select("_key", "id", "at", F.lit(1).alias("n")))
    return (judged.where("whole").select("_key", "id", "at", "n").union(single)
            .groupBy("_key", "id").agg(F.collect_set(F.struct("at", "n")).alias("spans")))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with its spans as a last column, null where nothing is repeated."""
    name = "spans" + "_" * sum(c.startswith("spans") for c in docs.columns)
    rows = docs.select(text_key().alias("_key"), order_id().alias("id"), F.struct("*").alias("row"))
    return rows.join(spans.hint("shuffle_hash"), ["_key", "id"], "left").select("row.*", F.col("spans").alias(name))


def covered(spans: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of ``size`` units lie in a repeated window."""
    steps = np.zeros(size + 1, np.int64)
    if spans:
        at, n = (np.array([s[k] for s in spans]) for k in ("at", "n"))
        np.add.at(steps, at, 1)
        np.add.at(steps, at + n + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0
