"""Removal of long byte strings that an earlier document already holds.

Moving every string of a corpus would take many times its size. So strings are
put together and compared in three steps, each of which sends only hashes:

1. Every string picks a seed, the short string inside it whose hash is
   smallest. Equal strings pick equal seeds, and neighbouring strings mostly
   share theirs. The strings around one seed form a path. Paths whose seed
   occurs once are unique and leave.
2. Paths that are equal as a whole are repeated as a whole.
3. Only where different paths share a seed, single strings are compared.

Documents are stored in pieces of a few megabytes. A piece sends each hash once,
however often it occurs there, and gets back how often it occurs in all pieces
and whether an earlier document has it. These answers come in the order of the
hashes, so neither texts nor positions are ever shuffled. No suffixes are
ranked: sorting rank pairs for all positions would shuffle many times the text.
Results are exact up to collisions of 80 bits of hash.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import expand, slices, squeeze
from quarry.llm.repeats import CHUNK, Hashes, paths, scramble
from quarry.llm.stored import stored
from quarry.session import new_output_dir, table

LENGTH = 50
SEED_BYTES = 20
PIECE_BYTES = 8 << 20
SEGMENT_BYTES = 16 << 20
STRINGS = 1 << 20  # strings of a piece that are compared one by one are held in blocks of about so many
SEED_MASK = np.uint64((1 << 64) - (1 << 24))  # 40 bits tell seeds apart well enough to find those that may recur
NAMES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25))


class Kinds:
    """The distinct hashes among ``keys`` in rising order, how often each occurs, and the first document that has it.

    ``checks`` holds 16 more bits of each hash; ``of`` tells which kind every key is.
    """

    def __init__(self, keys: np.ndarray, order: np.ndarray, checks: np.ndarray):
        by = np.argsort(keys, kind="stable")
        rising = keys[by]
        first = np.flatnonzero(np.diff(rising, prepend=~rising[:1]))
        self.keys, self.counts = rising[first], np.diff(first, append=len(by))
        self.least = np.minimum.reduceat(order[by], first) if len(by) else order
        self.checks = (checks[by][first] & np.uint64(0xFFFF))
        self.of = np.empty(len(by), np.int64)
        self.of[by] = np.repeat(np.arange(len(first)), self.counts)


def compared(keys: np.ndarray, checks: np.ndarray, counts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each kind of each piece: twice its count in all pieces, plus one if an earlier document has it."""
    by = np.argsort(keys, kind="stable")
    new_key, new_check = np.diff(keys[by]) != 0, np.diff(checks[by]) != 0
    if np.any(~new_key & new_check):
        by = np.lexsort((checks, keys))
        new_key, new_check = np.diff(keys[by]) != 0, np.diff(checks[by]) != 0
    first = np.flatnonzero(np.r_[True, new_key | new_check])
    each = np.diff(first, append=len(by))
    total, lowest = np.add.reduceat(counts[by], first, dtype=np.int64), np.minimum.reduceat(least[by], first)
    answers = np.empty(len(by), np.int64)
    answers[by] = 2 * np.repeat(total, each) + (np.repeat(lowest, each) < least[by])
    return answers


class Piece:
    """Some documents, their paths, and what is known about these from the answers in ``folder``."""

    def __init__(self, number: int, docs: pa.RecordBatch, length: int, folder: str):
        self.number, self.length, self.folder = number, length, folder
        self.ids = docs.column("doc_id")
        self.data = b"".join(t.encode() for t in docs.column("text").to_pylist() if t)
        sizes = pc.fill_null(pc.binary_length(docs.column("text")), 0).to_numpy(zero_copy_only=False)
        self.ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        self.units = np.frombuffer(self.data, np.uint8)
        self.order = pc.fill_null(self.ids, (1 << 63) - 1).to_numpy(zero_copy_only=False)
        self.seeds, self.path, self.text, at, self.n = paths(self.units, self.ends, length, min(SEED_BYTES, length), NAMES)
        self.start = at + self.ends[self.text]

    def answers(self, step: str, kinds: Kinds, block: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs in the corpus, and whether an earlier document has it."""
        if not len(kinds.of):
            return np.zeros(0, np.int64), np.zeros(0, bool)
        system, path = pa.fs.FileSystem.from_uri(f"{self.folder}/{step}/{self.number}-{block}")
        with system.open_input_stream(path) as file:
            found = expand(file.read(), len(kinds.keys)).view(np.int64)
        return (found >> 1)[kinds.of], (found & 1).astype(bool)[kinds.of]

    @cached_property
    def seed_kinds(self) -> Kinds:
        none = np.zeros(len(self.seeds), np.int64)
        # Seeds are the smallest hashes of their strings; without another hash nearly half of them would meet in one segment.
        return Kinds(scramble(self.seeds) & SEED_MASK, none, none.view(np.uint64))

    @cached_property
    def again(self) -> tuple[np.ndarray, np.ndarray]:
        """The paths whose seed recurs, and how often it occurs."""
        times, _ = self.answers("seeds", self.seed_kinds)
        again = np.flatnonzero(times > 1)
        return again, times[again]

    @cached_property
    def path_kinds(self) -> Kinds:
        again, _ = self.again
        return Kinds(self.path[again], self.order[self.text[again]], self.seeds[again])

    @cached_property
    def judged(self) -> tuple[np.ndarray, np.ndarray]:
        """The paths that an earlier document has as a whole, and those that may share single strings with other paths."""
        (again, seed_times), kinds = self.again, self.path_kinds
        times, earlier = self.answers("paths", kinds)
        earlier |= kinds.least[kinds.of] < self.order[self.text[again]]
        return again[earlier], again[~earlier & (times != seed_times)]

    def strings(self) -> Iterator[tuple[np.ndarray, np.ndarray, Kinds]]:
        """The strings to be compared one by one, in blocks: where they start, the order of their documents, and their kinds."""
        _, forks = self.judged
        block = np.cumsum(self.n[forks]) // STRINGS
        for part in np.split(forks, np.flatnonzero(np.diff(block)) + 1):
            n = self.n[part]
            place = np.repeat(self.start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            cuts = np.searchsorted(place, np.arange(0, len(self.units) + CHUNK, CHUNK))
            hashes = [Hashes(NAMES[self.units[i * CHUNK:(i + 1) * CHUNK + self.length]]).of(place[a:b] - i * CHUNK, self.length)
                      for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            order = np.repeat(self.order[self.text[part]], n)
            yield place, order, Kinds(np.concatenate([np.zeros(0, np.uint64), *hashes]), order, np.repeat(self.seeds[part], n))

    def removed(self) -> np.ndarray:
        """Which bytes a string of an earlier document covers."""
        whole, _ = self.judged
        steps = np.zeros(len(self.units) + 1, np.int32)

        def cover(start: np.ndarray, n: np.ndarray | int) -> None:
            np.add.at(steps, start, 1)
            np.add.at(steps, start + n + self.length - 1, -1)

        cover(self.start[whole], self.n[whole])
        for block, (place, order, kinds) in enumerate(self.strings()):
            _, earlier = self.answers("strings", kinds, block)
            cover(place[earlier | (kinds.least[kinds.of] < order)], 1)
        return np.cumsum(steps[:-1], dtype=np.int32) > 0


def in_pieces(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` stored as ``(piece, size, docs)``, with a number, the bytes of text and the compressed rows of each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(slices(batches, limit=PIECE_BYTES)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            size = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
            yield pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + i]), pa.array([size], pa.int64()),
                                              pa.array([sink.getvalue().to_pybytes()])], ["piece", "size", "docs"])

    return stored(docs.mapInArrow(run, "piece long, size long, docs binary"), "pieces", "uncompressed")


def compare(pieces: DataFrame, open_piece: Callable, kinds: Callable[[Piece], Iterable[Kinds]], segments: int, folder: str) -> None:
    """Compare the hashes that ``kinds`` finds in each piece with those of all pieces.

    ``kinds`` gives them in one or more blocks. For each block a file of answers is written into ``folder``. A segment takes a range
    of the hashes, so a block's answers from all segments follow each other in the order of its hashes.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in open_piece(batches):
            for block, found in enumerate(kinds(piece)):
                segment = ((found.keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(segment, np.arange(segments + 1))
                rows = [(i, piece.number, block, b - a, squeeze(np.diff(found.keys[a:b], prepend=np.uint64(0))),
                         *(squeeze(x[a:b]) for x in (found.checks, found.counts, found.least)))
                        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["segment", "piece", "block", "n", "keys", "checks", "counts", "least"])

    def meet(records: pa.Table) -> pa.Table:
        n = records["n"].to_pylist()
        keys, checks, counts, least = (np.concatenate([f(expand(x, size)) for x, size in zip(records[c].to_pylist(), n)])
                                       for c, f in (("keys", np.cumsum), ("checks", np.uint16), ("counts", np.uint32), ("least", np.int64)))
        answers = np.split(compared(keys, checks, counts, least), np.cumsum(n)[:-1])
        return pa.table({"piece": records["piece"], "block": records["block"], "segment": records["segment"], "n": records["n"],
                         "answers": pa.array([squeeze(x) for x in answers], pa.binary())})

    def keep(records: pa.Table) -> pa.Table:
        records = records.sort_by("segment")
        system, path = pa.fs.FileSystem.from_uri(f"{folder}/{records['piece'][0]}-{records['block'][0]}")
        system.create_dir(os.path.dirname(path))
        draft = f"{path}.{TaskContext.get().taskAttemptId()}"
        with system.open_output_stream(draft) as out:
            out.write(squeeze(np.concatenate([expand(x, n) for x, n in zip(records["answers"].to_pylist(), records["n"].to_pylist())])))
        system.move(draft, path)
        return records.select(["piece"]).slice(0, 1)

    (pieces.mapInArrow(send, "segment long, piece long, block long, n long, keys binary, checks binary, counts binary, least binary")
     .groupBy("segment").applyInArrow(meet, "piece long, block long, segment long, n long, answers binary")
     .groupBy("piece", "block").applyInArrow(keep, "piece long").write.format("noop").mode("overwrite").save())


def substring_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts in a document with a smaller id. Null texts are empty. Rows without
    an id count as last, and rows that share an id don't affect each other.
    """
    folder = new_output_dir(docs.sparkSession, "answers")
    folder = folder if "://" in folder else f"file://{folder}"

    def open_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for number, data in zip(batch.column("piece"), batch.column("docs")):
                yield Piece(number.as_py(), pa.ipc.open_stream(data.as_buffer()).read_next_batch(), length, folder)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in open_piece(batches):
            gone, data, out = piece.removed(), np.frombuffer(piece.data, np.uint8), []
            for a, b in zip(piece.ends[:-1].tolist(), piece.ends[1:].tolist()):
                kept = data[a:b][~gone[a:b]].tobytes()
                out.append((b - a, b - a - len(kept), int((np.diff(gone[a:b].astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([piece.ids, *map(pa.array, zip(*out))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    pieces = in_pieces(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    segments = (pieces.agg(F.sum("size")).first()[0] or 0) // SEGMENT_BYTES + 1
    pieces = pieces.select("piece", "docs")
    for step, kinds in (("seeds", lambda p: [p.seed_kinds]), ("paths", lambda p: [p.path_kinds]), ("strings", lambda p: (kinds for *_, kinds in p.strings()))):
        compare(pieces, open_piece, kinds, segments, f"{folder}/{step}")
    return pieces.mapInArrow(digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the byte strings of earlier ones."""
    return substring_digests(table(spark, root, "documents"))
