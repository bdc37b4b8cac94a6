"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
hashes of the text's word shingles. Documents whose fingerprints differ in few
bits are near-duplicates.

The links are found with an index of shared bit patterns. Its upper nodes are
built by Spark: two fingerprints within ``max_bits`` differences agree in at
least two of ``max_bits + 2`` blocks of bits, so every pair of blocks gives
nodes (a mask and the bits under it) in which close fingerprints meet. A node
with many members is divided by further blocks of its free bits until each
part is small, so no task holds an unbounded node. Inside a node the
fingerprints are sorted by their rank in Gray order, which brings similar ones
together. Neighbours are factored into groups with a shared pattern, and the
groups into larger ones; a search adds up the differences on its way down and
leaves out a whole group once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices, whole_groups, words
from quarry.llm.components import components
from quarry.llm.repeats import text_key
from quarry.llm.stored import stored
from quarry.session import table

HASH_SEED = 42
LEAF_ROWS = 4096
SMALL_ROWS = 32
FANOUT = 16
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and how many each text has."""
    found, ends = words(texts, lower=True)
    sizes = np.diff(ends)
    counts = np.where(sizes >= shingle, sizes - shingle + 1, np.minimum(sizes, 1))
    n = max(0, len(found) - shingle + 1)
    joined = pc.binary_join_element_wise(*(found.slice(i, n) for i in range(shingle)), " ")
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = owner[:n] == owner[len(found) - n:]
    hashes = np.zeros(int(counts.sum()), np.uint64)
    at = np.repeat(counts, counts) > 0
    short = np.repeat(sizes < shingle, counts)
    digest = xxhash.xxh64_intdigest
    at[short] = False
    hashes[at] = np.fromiter((digest(s, HASH_SEED) for s in joined.filter(pa.array(inside)).to_pylist()),
                             np.uint64, int(inside.sum()))
    hashes[short] = [digest(" ".join(found.slice(ends[i], sizes[i]).to_pylist()), HASH_SEED)
                     for i in np.flatnonzero((sizes < shingle) & (sizes > 0))]
    return hashes, counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per text from the hashes of its shingles.

    Eight bits are counted at once, one in each byte of a 64-bit word, over
    blocks of at most 255 hashes so that no byte overflows.
    """
    out = np.zeros(len(counts), np.uint64)
    blocks = -(-counts // 255)
    if not blocks.sum():
        return out
    owner = np.repeat(np.arange(len(counts)), blocks)
    first_block = np.cumsum(blocks) - blocks
    first_hash = np.cumsum(counts) - counts
    starts = first_hash[owner] + 255 * (np.arange(len(owner)) - first_block[owner])
    full = counts > 0
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & LANES, starts).view(np.uint8).reshape(-1, 8)
        sums = np.add.reduceat(lanes.astype(np.int64), first_block[full], axis=0)
        for lane in range(8):
            out[full] |= (2 * sums[:, lane] > counts[full]).astype(np.uint64) << np.uint64(8 * lane + k)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(_key, doc_id, fp)`` for each row of ``docs(doc_id, text)``; ``fp`` holds the 64 bits as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            fp = majority_bits(*shingle_hashes(part.column("text"), shingle))
            yield pa.RecordBatch.from_arrays([part.column("_key"), part.column("doc_id"), pa.array(fp.view(np.int64))],
                                             ["_key", "doc_id", "fp"])

    return (docs.select(text_key().alias("_key"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "_key long, doc_id long, fp long"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _blocks(mask: int, parts: int) -> list[int]:
    """Divide the bits of ``mask`` into ``parts`` masks of near equal size."""
    bits = [b for b in range(64) if mask >> b & 1]
    return [sum(1 << b for b in bits[len(bits) * i // parts:len(bits) * (i + 1) // parts]) for i in range(parts)]


def _gray_rank(fp: F.Column) -> F.Column:
    """Position of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _node_links(codes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the close ones of distinct ``codes`` in Gray order, as positions.

    Searches from each code that has been reached and drops what it finds from
    later searches, so there are fewer links than codes.
    """
    starts = np.arange(0, len(codes), FANOUT)
    ones, zeros = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    fixed, pattern = ~(ones ^ zeros), ones
    upper = np.arange(0, len(starts), FANOUT)
    top_ones, top_zeros = np.bitwise_and.reduceat(ones, upper), np.bitwise_or.reduceat(zeros, upper)
    top_fixed, top_pattern = ~(top_ones ^ top_zeros), top_ones
    parent = np.arange(len(starts)) // FANOUT
    own = fixed & ~top_fixed[parent]
    left = np.ones(len(codes), bool)
    for seed in range(len(codes)):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:
            at = reached.pop()
            code = codes[at]
            above = np.bitwise_count((code ^ top_pattern) & top_fixed).astype(np.int64)
            groups = np.flatnonzero(above[parent] + np.bitwise_count((code ^ pattern) & own) <= max_bits)
            members = (groups[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            members = members[members < len(codes)]
            members = members[left[members]]
            found = members[np.bitwise_count(codes[members] ^ code) <= max_bits]
            left[found] = False
            reached.extend(found.tolist())
            yield from ((at, int(x)) for x in found)


def _search(max_bits: int):
    """Links inside each node of a partition sorted by node and Gray rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, ["mask", "pattern"]):
            codes = part["fp"].to_numpy().view(np.uint64)
            mask, pattern = part["mask"].to_numpy(), part["pattern"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
            sizes = np.diff(np.r_[starts, len(codes)])
            node, large = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes > SMALL_ROWS, sizes)
            a, b = [], []
            for step in range(1, min(SMALL_ROWS, int(sizes.max()))):
                near = (node[step:] == node[:-step]) & ~large[step:]
                near &= np.bitwise_count(codes[step:] ^ codes[:-step]) <= max_bits
                at = np.flatnonzero(near)
                a.append(codes[at])
                b.append(codes[at + step])
            for i in np.flatnonzero(sizes > SMALL_ROWS):
                own = codes[starts[i]:starts[i] + sizes[i]]
                pairs = np.array(list(_node_links(own, max_bits)), np.int64).reshape(-1, 2)
                a.append(own[pairs[:, 0]])
                b.append(own[pairs[:, 1]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return run


def close_links(codes: DataFrame, max_bits: int = 3, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``codes(fp)`` within ``max_bits`` differing bits.

    Chains of links join exactly the fingerprints that chains of close pairs
    join; not every close pair is listed.
    """
    blocks = _blocks((1 << 64) - 1, max_bits + 2)
    masks = [a | b for a, b in combinations(blocks, 2)]
    nodes = codes.select("fp", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = []
    while True:
        nodes = nodes.withColumn("pattern", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = nodes.groupBy("mask", "pattern").count()
        wide = sizes.where(F.col("count") > leaf_rows).drop("count")
        free = {m: ((1 << 64) - 1) & ~m for m in masks}
        last = all(1 << m.bit_count() <= leaf_rows for m in free.values()) or wide.isEmpty()
        leaves = nodes if last else nodes.join(wide, ["mask", "pattern"], "left_anti")
        found.append(leaves.repartition("mask", "pattern")
                     .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("fp")))
                     .mapInArrow(_search(max_bits), "a long, b long"))
        if last:
            break
        parts = {m: [m | x for x in _blocks(free[m], max_bits + 1)] for m in masks}
        below = codes.sparkSession.createDataFrame([(_signed(m), _signed(x)) for m, xs in parts.items() for x in xs],
                                                   "mask long, part long")
        nodes = stored(nodes.join(wide, ["mask", "pattern"], "left_semi").join(below, "mask")
                       .select("fp", F.col("part").alias("mask")).distinct(), "nodes")
        masks = sorted({x for xs in parts.values() for x in xs})
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _members(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(_key, doc_id, fp, root, component_id)`` per row; ``root`` tells groups apart even if their ids don't."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = components(close_links(codes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(codes.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root")),
                    "rooted")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id that is reachable over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, white space)
    have fingerprint zero and link like any other. A row without an id takes
    part; its component's id is null if no member has one. Repeated rows are
    returned as often as they occur, other columns are ignored, and an empty
    table gives an empty result.
    """
    return _members(docs, shingle, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, with all its columns.

    Every group keeps exactly one row, also where groups share an id. A row
    without an id stays only if its whole group has none.
    """
    chosen = (_members(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("root").agg(F.min("_key").alias("_key"), (F.count("*") > 1).alias("_repeated")))
    rows = docs.select(text_key().alias("_key"), F.struct("*").alias("row"))
    kept = rows.join(chosen, "_key")
    return (kept.where("not _repeated").select("row.*")
            .union(kept.where("_repeated").select("row.*").dropDuplicates(["doc_id", "text"])))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"))
