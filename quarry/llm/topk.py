"""Exact search for the highest inner products by distributed histogram selection.

Every query is scored against every vector, block by block. The score of the
k-th hit is found without sorting or moving scores: each pass counts scores in
4096 buckets per query, adds the counts up over all blocks and narrows the
range to the bucket that holds the k-th score. Once the exact score is known, a
last pass keeps what lies above it and, of the vectors that tie with it, those
with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.session import table

BUCKET_BITS = 12
BLOCK_BYTES = 8 << 20
QUERY_ROWS = 64
BLOCK = "size int, ids binary, numbers binary"


def whole_numbers(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``(vec_id, v)`` with every component x as ``floor(scale * x)``.

    Leaves out vectors that are null or hold a null, NaN or infinite component, and rows without an id.
    """
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long"), v.alias("embedding"), sound.alias("sound"))
            .where("vec_id is not null and sound")
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("v")))


def _packed(extra: list[str]):
    """Pack rows with vectors of one length into blocks of bytes; ``extra`` names more columns of longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                step = max(1, BLOCK_BYTES // (8 * max(1, int(size))))
                for at in range(0, rows.num_rows, step):
                    part = rows.slice(at, step)
                    columns = [part.column(c).to_numpy() for c in ["vec_id", *extra]]
                    numbers = part.column("v").flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (columns[0], numbers, *columns[1:]))],
                        ["size", "ids", "numbers", *extra])

    return run


def _scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where no sum can exceed 53 bits."""
    most = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    if most < 2 ** 53:
        return (q.astype(float) @ c.astype(float).T).astype(np.int64)
    return q @ c.T


def _blocks(row: dict) -> Iterator[tuple]:
    """Score one pair of blocks, a few queries at a time: query positions, ids, other ids, scores, mask of other rows."""
    ids, others = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["other_ids"], np.int64)
    q = np.frombuffer(row["numbers"], np.int64).reshape(len(ids), row["size"])
    c = np.frombuffer(row["other_numbers"], np.int64).reshape(len(others), row["size"])
    for at in range(0, len(ids), QUERY_ROWS):
        part = slice(at, at + QUERY_ROWS)
        yield part, ids[part], others, _scores(q[part], c), ids[part, None] != others


def _count(shift: int, bound: int):
    """Scores per bucket for each query, from the top until enough are counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            high, need, out = np.frombuffer(row["high"], np.int64), np.frombuffer(row["need"], np.int64), []
            for part, ids, _, scores, other in _blocks(row):
                bucket = (scores + bound) >> shift
                other &= (bucket >> BUCKET_BITS) == high[part, None]
                bucket &= (1 << BUCKET_BITS) - 1
                for i, (vec_id, k) in enumerate(zip(ids, need[part])):
                    counts = np.bincount(bucket[i][other[i]], minlength=1)
                    full = np.flatnonzero(counts)[::-1]
                    full = full[:int(np.searchsorted(np.cumsum(counts[full]), k)) + 1]
                    out.append((np.full(len(full), vec_id), full, counts[full]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["vec_id", "bucket", "n"])

    return run


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hits above each query's k-th score, and the smallest ids among those that equal it."""
    for row in (r for b in batches for r in b.to_pylist()):
        kth, need, out = np.frombuffer(row["high"], np.int64), np.frombuffer(row["need"], np.int64), []
        for part, ids, others, scores, other in _blocks(row):
            for i, (vec_id, low, k) in enumerate(zip(ids, kth[part], need[part])):
                above = np.flatnonzero(other[i] & (scores[i] > low))
                ties = np.flatnonzero(other[i] & (scores[i] == low))
                at = np.concatenate([above, ties[np.argsort(others[ties], kind="stable")[:k]]])
                out.append((np.full(len(at), vec_id), others[at], scores[i][at]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows of ``vectors``, ties to the smaller id.

    Both tables hold ``(vec_id, v)`` with whole numbers. A query isn't compared
    with rows of its own id nor with vectors of another length. Rows that repeat
    an id count separately as candidates; of queries that repeat an id, one is
    used. With fewer than ``k`` candidates, all are returned. Scores must fit a long.
    """
    spark = vectors.sparkSession
    widest = vectors.agg(F.max(F.size("v")), F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v"))))).first()
    bound = (widest[0] or 0) * (widest[1] or 0) ** 2
    blocks = stored(vectors.mapInArrow(_packed([]), BLOCK), "vectors")
    groups = max(1, blocks.count())
    others = blocks.select("size", F.col("ids").alias("other_ids"), F.col("numbers").alias("other_numbers"),
                           F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"))
    queries = stored(queries.dropDuplicates(["vec_id"]), "queries")

    def pairs(state: DataFrame) -> DataFrame:
        packed = queries.join(state, "vec_id").mapInArrow(_packed(["high", "need"]), BLOCK + ", high binary, need binary")
        return packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(others, ["size", "group"])

    state = queries.select("vec_id", F.lit(0).cast("long").alias("high"), F.lit(k).cast("long").alias("need"))
    for level in reversed(range(-(-(2 * bound).bit_length() // BUCKET_BITS) or 1)):
        counts = (pairs(state).mapInArrow(_count(level * BUCKET_BITS, bound), "vec_id long, bucket long, n long")
                  .groupBy("vec_id", "bucket").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("vec_id").orderBy(F.desc("bucket"))) - F.col("n")
        found = (counts.withColumn("above", above).join(state, "vec_id").where("above < need")
                 .groupBy("vec_id").agg(F.min(F.struct("bucket", "above", "high", "need")).alias("x")))
        state = stored(found.select("vec_id", (F.shiftleft("x.high", BUCKET_BITS) + F.col("x.bucket")).alias("high"),
                                    (F.col("x.need") - F.col("x.above")).alias("need")), "kth")
    hits = pairs(state.withColumn("high", F.col("high") - bound)).mapInArrow(_select, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches of each vector whose id is divisible by ``every``, among all other vectors."""
    vectors = stored(whole_numbers(table(spark, root, "embeddings")), "numbers")
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
