"""Scoring texts with an n-gram language model kept in a compressed trie.

The trie has a level of words, one of word pairs, and one for each longer
n-gram up to the model's order. Each level is a rising sequence of numbers in
Elias-Fano form: the lower bits of every number are stored as they are, the
upper bits in unary as the gaps of a bit string. On the word level the numbers
are word hashes, and a word's place is its id. On the levels below, a number is
the place of the context, on the level above, followed by the id of the word
after it; the unary part thereby leads from a context to its successors, among
which the word is searched. Spark counts the levels in segments of bounded size
and writes them to the shared folder. Scoring tasks map the segments into memory,
so only the pages that they touch are loaded. Texts are split into words twice,
to count the words and to replace them by their ids; all later steps read the
stored ids.

The probability of a word after a context is the n-gram's share of the
context's occurrences, to which a few made-up ones are added. Those are followed
by words as the context without its first word is. All n-grams are kept, also
those that occur once. Counts are stored in a byte each; the few larger ones
follow in a list of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import expand, slices, squeeze, words
from quarry.llm.stored import stored
from quarry.session import new_output_dir, table

END = np.uint64(0)
ADD = 0.1
PRIOR = 10.0
ORDER = 3
TEXT_BYTES = 8 << 20
COUNT_BYTES = 4 << 20
SCORE_BYTES = 2 << 20
SEGMENT_TOKENS = 4 << 20


class RisingNumbers:
    """Distinct 64-bit numbers in rising order, in Elias-Fano form, with a count for each.

    Lower bits that need three bytes are divided into ``low`` and ``third``. ``small`` has the counts up to 254, and 255 for
    larger ones, whose places and counts are in ``large_at`` and ``large``.
    """

    PARTS = ("low", "third", "upper", "before", "small", "large_at", "large")

    def __init__(self, first: int, low_bits: int, count: int, *parts: np.ndarray):
        self.first, self.low_bits, self.count = first, low_bits, count
        self.low, self.third, self.upper, self.before, self.small, self.large_at, self.large = parts

    @classmethod
    def build(cls, numbers: np.ndarray, values: np.ndarray) -> RisingNumbers:
        first = int(numbers[0])
        above = numbers - np.uint64(first)
        low_bits = max(0, (int(above[-1]) // len(above)).bit_length() - 1)
        low = above & np.uint64((1 << low_bits) - 1)
        three = 16 < low_bits <= 24
        kind = np.uint16 if three else next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(k).itemsize * 8 >= low_bits)
        places = (above >> np.uint64(low_bits)) + np.arange(len(above), dtype=np.uint64)
        upper = np.zeros(int(places[-1]) // 64 + 2, np.uint64)
        np.bitwise_or.at(upper, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
        zeros = np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))
        large = np.flatnonzero(values > 254)
        return cls(first, low_bits, len(above), low.astype(kind), (low[:len(low) * three] >> np.uint64(16)).astype(np.uint8), upper,
                   np.r_[0, zeros], np.minimum(values, 255).astype(np.uint8), large, values[large].astype(np.int64))

    def _low(self, at: np.ndarray) -> np.ndarray:
        """The lower bits of the numbers at these places."""
        return self.low[at] | (self.third[at].astype(np.uint32) << np.uint32(16)) if len(self.third) else self.low[at]

    def values(self, at: np.ndarray) -> np.ndarray:
        """The counts at these places."""
        found = self.small[at].astype(np.int64)
        large = np.flatnonzero(found == 255)
        found[large] = self.large[np.searchsorted(self.large_at, at[large])]
        return found

    def _start(self, group: np.ndarray) -> np.ndarray:
        """How many numbers have upper bits below ``group``: the ones before that many zeros."""
        word = np.searchsorted(self.before, group, side="left") - 1
        word = np.maximum(word, 0)
        left = (group - self.before[word]).astype(np.int64)
        bits, place = ~self.upper[word], np.zeros(len(group), np.uint64)
        for size in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count((bits >> place) & np.uint64((1 << size) - 1)).astype(np.int64)
            skip = inside < left
            left -= inside * skip
            place += np.uint64(size) * skip.astype(np.uint64)
        return np.where(group > 0, word * 64 + place.astype(np.int64) + 1 - group, 0)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        out = np.full(len(numbers), -1)
        above = numbers - np.uint64(self.first)
        group = (above >> np.uint64(self.low_bits))
        inside = np.flatnonzero((numbers >= np.uint64(self.first)) & (group <= np.uint64(int(self.before[-1]) - 1)))
        group, wanted = group[inside].astype(np.int64), above[inside] & np.uint64((1 << self.low_bits) - 1)
        at, stop = self._start(group), np.minimum(self._start(group + 1), self.count)
        end = stop.copy()
        left = np.flatnonzero(at < end)
        while len(left):
            low, high = at[left], end[left]
            middle = (low + high) // 2
            less = self._low(middle) < wanted[left]
            at[left], end[left] = np.where(less, middle + 1, low), np.where(less, high, middle)
            left = left[at[left] < end[left]]
        hit = (at < stop) & (self._low(np.minimum(at, self.count - 1)) == wanted)
        out[inside[hit]] = at[hit]
        return out

    def save(self, uri: str) -> None:
        """Write one file, complete or not at all."""
        arrays = [getattr(self, name) for name in self.PARTS]
        row = pa.record_batch([pa.array([a.tobytes()], pa.large_binary()) for a in arrays], list(self.PARTS))
        kinds = {f"kind{i}": a.dtype.str for i, a in enumerate(arrays)}
        schema = row.schema.with_metadata({k: str(v) for k, v in ({"first": self.first, "low_bits": self.low_bits, "count": self.count} | kinds).items()})
        system, path = pa.fs.FileSystem.from_uri(uri)
        system.create_dir(os.path.dirname(path))
        draft = f"{path}.{TaskContext.get().taskAttemptId()}"
        with system.open_output_stream(draft) as out, pa.ipc.new_file(out, schema) as writer:
            writer.write_batch(row.replace_schema_metadata(schema.metadata))
        system.move(draft, path)

    @classmethod
    def load(cls, uri: str) -> RisingNumbers:
        system, path = pa.fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(system, pa.fs.LocalFileSystem) else system.open_input_file(path)
        reader = pa.ipc.open_file(source)
        about, row = {k.decode(): v.decode() for k, v in reader.schema.metadata.items()}, reader.get_batch(0)
        arrays = [np.frombuffer(row.column(i)[0].as_buffer(), about[f"kind{i}"]) for i in range(len(cls.PARTS))]
        return cls(int(about["first"]), int(about["low_bits"]), int(about["count"]), *arrays)


class Level:
    """The segments of one level.

    A segment is mapped only while numbers are looked up in it, so a task never
    holds a whole level. Numbers are dealt to segments by a hash of their upper bits, which leave out
    ``shift`` lower ones, so neighbours mostly stay together.
    """

    def __init__(self, shift: int, uris: list[str], counts: list[int]):
        self.shift, self.uris, self.start = shift, uris, np.cumsum([0, *counts])

    def _by_segment(self, segments: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        order, cuts = grouped(segments, len(self.uris))
        return ((i, order[cuts[i]:cuts[i + 1]]) for i in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.start) > 0)).tolist())

    def values(self, places: np.ndarray) -> np.ndarray:
        """The value at each place of the whole level, 0 for place -1."""
        out = np.zeros(len(places), np.int64)
        for i, part in self._by_segment(np.searchsorted(self.start, places, side="right") - 1):
            out[part] = RisingNumbers.load(self.uris[i]).values(places[part] - self.start[i])
        return out

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the whole level (-1 if absent) and value (0 if absent) of each number."""
        numbers, which = np.unique(numbers, return_inverse=True)  # rising numbers read the segments from front to back
        place, value = np.full(len(numbers), -1), np.zeros(len(numbers), np.int64)
        for i, part in self._by_segment(segment_of(numbers, self.shift, len(self.uris))):
            segment = RisingNumbers.load(self.uris[i])
            at = segment.find(numbers[part])
            known = at >= 0
            value[part[known]] = segment.values(at[known])
            place[part[known]] = at[known] + self.start[i]
        return place[which], value[which]


def grouped(segments: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of their segment, and where each segment's begin and end; those of segment -1 come last, in none."""
    order = np.argsort(np.where(segments < 0, count, segments).astype(np.min_scalar_type(count)), kind="stable")
    return order, np.r_[0, np.cumsum(np.bincount(segments[segments >= 0], minlength=count))]


def segment_of(numbers: np.ndarray, shift: int, segments: int) -> np.ndarray:
    """The segment that holds each number."""
    mixed = (numbers >> np.uint64(shift)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(segments)).astype(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, the word number of each token, and where texts begin and end; each text closes with an end token."""
    found, ends = words(texts, lower=True)
    found = found.dictionary_encode()
    names = np.fromiter((xxhash.xxh64_intdigest(w) or 1 for w in found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    sizes = np.diff(ends) + 1
    stops = np.cumsum(sizes)
    all_ = np.zeros(int(sizes.sum()), np.int64)
    is_word = np.ones(len(all_), bool)
    is_word[stops - 1] = False
    all_[is_word] = found.indices.to_numpy().astype(np.int64) + 1
    return np.r_[END, names], all_, np.r_[0, stops]


def segment_count(tokens: int) -> int:
    """In how many segments a level is counted; as each record stands for a token at least, this bounds them."""
    return tokens // SEGMENT_TOKENS + 1


def _write_level(texts: DataFrame, numbers: Callable, shift: int, segments: int, folder: str) -> tuple[Level, int]:
    """Count the numbers that ``numbers`` finds in each batch and write them as a level; also returns their total.

    Each batch sends one record of distinct numbers and counts to every segment.
    A segment adds up its records, sorts them and writes one file; the driver
    gets one line about it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in numbers(batches):
            number, n = np.unique(found, return_counts=True)
            order, cuts = grouped(segment_of(number, shift, segments), segments)
            rows = [(i, len(at), squeeze(np.diff(number[at], prepend=np.uint64(0))), squeeze(n[at]))
                    for i in range(segments) if len(at := order[cuts[i]:cuts[i + 1]])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["segment", "size", "gaps", "n"])

    def add_up(records: pa.Table) -> pa.Table:
        sizes = records["size"].to_pylist()
        number = np.concatenate([np.cumsum(expand(x, size)) for x, size in zip(records["gaps"].to_pylist(), sizes)])
        n = np.concatenate([expand(x, size).astype(np.uint32) for x, size in zip(records["n"].to_pylist(), sizes)])
        order = np.argsort(number)
        number, n = number[order], n[order]
        first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        n = np.add.reduceat(n, first, dtype=np.int64)
        segment = records["segment"][0].as_py()
        RisingNumbers.build(number[first], n).save(f"{folder}/{segment}")
        return pa.table({"segment": [segment], "count": [len(n)], "total": [int(n.sum())]})

    made = (texts.mapInArrow(count, "segment long, size long, gaps binary, n binary")
            .groupBy("segment").applyInArrow(add_up, "segment long, count long, total long").collect())
    counts = {r["segment"]: r["count"] for r in made}
    return Level(shift, [f"{folder}/{i}" for i in range(segments)], [counts.get(i, 0) for i in range(segments)]), sum(r["total"] for r in made)


class WordIds:
    """Word ids of texts as bytes, in the narrowest width that holds ``unknown``, which stands for words without an id."""

    def __init__(self, unknown: int):
        self.unknown, self.kind = unknown, np.uint32 if unknown < 1 << 32 else np.uint64

    def write(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = np.where(ids < 0, self.unknown, ids).astype(self.kind)
        return pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The id of every token (-1 if it has none), and where texts begin and end."""
        ids = np.frombuffer(b"".join(texts.to_pylist()), self.kind).astype(np.int64)
        ids[ids == self.unknown] = -1
        return ids, np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // np.dtype(self.kind).itemsize]


def _descend(levels: list[Level], id_bits: int, own: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
    """Follow every token down the trie, from its word id.

    Returns the count of each token's word, for each level below the words the
    counts of every token's context and n-gram (0 if absent), and the known numbers for the level that would come next. An
    end stands before each text's first word, and nothing before that.
    """
    counts = levels[0].values(own)
    place, n = own, counts
    start, found = (own[-1], counts[-1]), []
    for level in [*levels[1:], None]:
        context, times = np.r_[0, place[:-1]], np.r_[0, n[:-1]]
        context[ends[:-1]], times[ends[:-1]] = start
        known = np.flatnonzero((context >= 0) & (own >= 0))
        number = (context[known].astype(np.uint64) << np.uint64(id_bits)) | own[known].astype(np.uint64)
        if level:
            place, n = np.full(len(own), -1), np.zeros(len(own), np.int64)
            place[known], n[known] = level.find(number)
            found.append((np.where(context >= 0, times, 0), n))
            start = (-1, 0)
    return counts, found, number


def score_texts(docs: DataFrame, add: float = ADD, prior: float = PRIOR, order: int = ORDER) -> DataFrame:
    """Score each row of ``docs(doc_id, text)`` with a model of nine tenths of them.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``. Rows whose id has a checksum divisible by ten are held out.
    ``base_score`` uses single words with ``add`` added to each count;
    ``score`` adds what up to ``order - 1`` words before tell. A null text is
    empty and consists of its end. Rows without an id are learned from; repeated
    rows count as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "trie")
    folder = folder if "://" in folder else f"file://{folder}"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out"))

    def word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for part in slices(batches, limit=TEXT_BYTES):
            names, all_, _ = tokens(part.column("text"))
            yield names[all_]

    most = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 2 + 1)).first()[0]
    words_level, total = _write_level(docs.where("not held_out"), word_hashes, 0, segment_count(int(most or 0)), f"{folder}/1")
    levels, distinct = [words_level], int(words_level.start[-1])
    id_bits, ids = max(1, distinct.bit_length()), WordIds(distinct)

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=TEXT_BYTES):
            names, all_, ends = tokens(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), ids.write(words_level.find(names)[0][all_], ends)],
                                             ["doc_id", "held_out", "words"])

    def next_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for part in slices(batches, "words", COUNT_BYTES):
            yield _descend(levels, id_bits, *ids.read(part.column("words")))[2]

    docs = stored(docs.mapInArrow(number_words, "doc_id long, held_out boolean, words binary"), "word-ids", "zstd")
    segments = segment_count(total)
    for size in range(2, order + 1):
        if int(levels[-1].start[-1]) >> (64 - id_bits):
            raise ValueError("more n-grams than fit into a number with a word id")
        # A context's successors are divided among as many segments as there may be, in case it is very frequent.
        shift = max(0, id_bits - segments.bit_length())
        levels.append(_write_level(docs.where("not held_out"), next_numbers, shift, segments, f"{folder}/{size}")[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "words", SCORE_BYTES):
            own, ends = ids.read(part.column("words"))
            counts, found, _ = _descend(levels, id_bits, own, ends)
            single = (counts + add) / (total + add * (distinct + 1))
            mixed = single
            for times, n in found:
                mixed = (n + prior * mixed) / (times + prior)
            sums = (np.add.reduceat(x, ends[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(single), np.log10(mixed)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(ends)), *map(pa.array, sums)],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return (docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document."""
    return score_texts(table(spark, root, "documents"))
