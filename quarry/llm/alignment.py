"""Alignment of the tokens that two tokenizers cut from the same text.

One tokenizer is byte-level BPE, the other SentencePiece BPE with byte
fallback. Both report where each token lies in the text, in characters. These
spans are coarse: tokens inside one character share its span or have none. The
bytes that such tokens stand for say where they end.

Tokens never run from the end of a word into the space after it. A slice of
texts is therefore cut there, and each distinct stretch is encoded and aligned
once, however often it occurs. Links are added up per slice, then over the
corpus by Spark, and the sums return to their slices to be added up by document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import slices
from quarry.llm.stored import stored
from quarry.session import table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 8 << 20
BLOCK_BYTES = 1 << 16
MARK = "▁"
SPACE = ord(" ")
ALIGNED = ("slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "stretches array<int>, sizes array<int>, links array<int>, pairs array<long>, counts array<long>")
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Ids of a text's tokens, and the byte of the text at which each one ends."""

    def __init__(self, texts: list[bytes], encode: Callable[[str], tuple[list[int], list[tuple[int, int]]]]):
        self.texts = pa.array(texts, pa.binary())
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.encode = encode

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """None if the tokens' bytes differ from those of ``text``."""
        ids, spans = self.encode(text)
        ids = np.array(ids, np.int64)
        raw = text.encode()
        if (self.texts.take(pa.array(ids)).buffers()[2] or b"") != raw:
            return None
        size = self.sizes[ids]
        start, stop = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T
        first = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        at = np.append(first, len(raw))
        sure = (stop > start) & (stop <= np.append(start[1:], stop[-1:]))
        # Bytes count on from the last token whose end the span tells.
        last = np.maximum.accumulate(np.where(sure, np.arange(len(ids)), -1))
        so_far = np.cumsum(size)
        known = np.where(last >= 0, at[stop[last]] - so_far[last], 0)
        return ids, known + so_far


def encoders(byte_file: str, piece_file: str) -> tuple[Encoder, Encoder]:
    """Encoders for texts that begin with a space."""
    byte = Tokenizer.from_file(byte_file)
    byte.encode_special_tokens = True
    of = byte_level()
    names = byte.get_vocab(with_added_tokens=True)
    texts = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        texts[i] = bytes(of[c] for c in name) if all(c in of for c in name) else name.encode()

    def byte_tokens(text):
        found = byte.encode(text, add_special_tokens=False)
        return found.ids, found.offsets

    piece = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    pieces = [piece.id_to_piece(i) for i in range(piece.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("pieces that run on into the next word are not supported")
    decoded = [bytes([int(p[3:5], 16)]) if piece.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]

    def piece_tokens(text):
        found = piece.encode(text[1:], return_type="offset_mapping", num_threads=1)  # it puts the space back
        return found["ids"], [(a + 1, b + 1) for a, b in found["offsets"]]

    return Encoder(texts, byte_tokens), Encoder(decoded, piece_tokens)


def stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text cut before the spaces that follow a word, and the first stretch of each text (with the end).

    The space at the cut belongs to neither stretch; a text begins as if after such a space. A character
    that may be white space outside ASCII doesn't count as a word's end, and the last character of a text
    is never cut off.
    """
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    raw = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    back = lambda n: np.concatenate([np.zeros(n, np.uint8), raw[:max(len(raw) - n, 0)]])[:len(raw)]
    one, two, three = back(1), back(2), back(3)
    after_word = (one > SPACE) & (one < 0x7F) | (one >= 0x80) & ((two >= 0xC3) & (two < 0xE0) | (two >= 0x80) & (two < 0xC0)
                                                              & ((three >= 0xE4) | (three >= 0x80) & (three < 0xC0)))
    first = np.zeros(len(raw) + 1, bool)
    first[ends] = True
    cuts = np.flatnonzero((raw == SPACE) & after_word & ~first[:-1] & ~first[1:])
    starts = np.sort(np.concatenate([cuts + 1, ends[:-1]]), kind="stable")
    stops = np.sort(np.concatenate([cuts, ends[1:]]), kind="stable")
    bounds = np.append(np.stack([starts, stops], axis=1).reshape(-1), len(raw))
    with_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    first_of = np.searchsorted(cuts, ends[:-1]) + np.arange(len(texts))
    return with_gaps.take(pa.array(np.arange(0, 2 * len(starts), 2))), np.append(first_of, len(starts))


def ends_in_word(text: bytes) -> bool:
    """Whether the last character is surely no white space."""
    return bool(text) and not text.decode()[-1].isspace() and text[-1] > SPACE


class Aligned:
    """For each distinct stretch: whether both encodings return it, its tokens, groups and links."""

    def __init__(self, distinct: list[bytes], byte: Encoder, piece: Encoder):
        n = len(distinct)
        self.good = np.zeros(n, bool)
        self.n_a, self.n_b, self.n_groups, self.n_links = (np.zeros(n, np.int64) for _ in range(4))
        self.names = [""] * n
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        block: list[int] = []
        size = 0
        for i, text in enumerate(distinct):
            if MARK.encode() in text:
                continue
            if not ends_in_word(text):
                parts += self.align([i], distinct, byte, piece)
                continue
            block.append(i)
            size += len(text) + 1
            if size >= BLOCK_BYTES:
                parts += self.align(block, distinct, byte, piece)
                block, size = [], 0
        parts += self.align(block, distinct, byte, piece)
        owners, pairs = (np.concatenate(x) for x in zip(*parts))
        self.pairs = pairs[np.argsort(owners, kind="stable")]

    def align(self, block: list[int], distinct: list[bytes], byte: Encoder, piece: Encoder) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode stretches as one text, each after a space; return the stretch and the id pair of each link."""
        if not block:
            return []
        text = "".join(" " + distinct[i].decode() for i in block)
        a, b = byte(text), piece(text)
        if a is None or b is None:
            return [p for i in block for p in self.align([i], distinct, byte, piece)] if len(block) > 1 else []
        (a_ids, a_ends), (b_ids, b_ends) = a, b
        of = np.array(block)
        last = np.cumsum([len(distinct[i]) + 1 for i in block])
        owner = lambda ends: np.searchsorted(last, ends, side="left")
        every = np.union1d(a_ends, b_ends)
        a_of, b_of = np.searchsorted(a_ends, every), np.searchsorted(b_ends, every)
        common = np.intersect1d(a_ends, b_ends)
        count = lambda ends: np.bincount(owner(ends), minlength=len(block))
        self.good[of] = True
        self.n_a[of], self.n_b[of] = count(a_ends), count(b_ends)
        self.n_groups[of], self.n_links[of] = count(common), count(every)
        joined = pc.binary_join_element_wise(_joined(a_ids, a_ends, common, ","), _joined(b_ids, b_ends, common, ","), "|")
        for i, name in zip(block, _lists(joined, np.cumsum(count(common)), ";").to_pylist()):
            self.names[i] = name
        return [(of[owner(every)], b_ids[b_of] << 32 | a_ids[a_of])]


def _lists(items: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """Runs of ``items`` that stop at ``ends``, joined by ``mark``."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, items.cast(pa.string())), mark)


def _joined(ids: np.ndarray, ends: np.ndarray, common: np.ndarray, mark: str) -> pa.Array:
    return _lists(pa.array(ids).cast(pa.string()), np.searchsorted(ends, common, side="right"), mark)


def _align_slices(byte_file: str, piece_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([(n, pa.list_(pa.int32()) if t == "array<int>" else pa.list_(pa.int64()) if t == "array<long>" else
                         pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in ALIGNED.split(", "))])

    def run(batches):
        byte, piece = encoders(byte_file, piece_file)
        for k, batch in enumerate(_filled(batches)):
            name = TaskContext.get().partitionId() << 32 | k
            texts = pc.fill_null(batch.column("text"), "")
            parts, first = stretches(texts)
            coded = parts.dictionary_encode()
            index = coded.indices.to_numpy().astype(np.int32)
            found = Aligned(coded.dictionary.to_pylist(), byte, piece)
            good = np.logical_and.reduceat(found.good[index], first[:-1]) & (pc.binary_length(texts).to_numpy() > 0)
            total = lambda values: np.where(good, np.add.reduceat(values[index], first[:-1]), 0)
            rows = np.repeat(good, np.diff(first))
            digests = [hashlib.sha256(";".join([found.names[i] for i in index[a:b].tolist()]).encode()).hexdigest() if ok else ""
                       for ok, a, b in zip(good.tolist(), first[:-1].tolist(), first[1:].tolist())]
            n = len(texts)
            kept = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.diff(first) * good)]), pa.int32()), pa.array(index[rows]))
            none = lambda kind: pa.nulls(n, kind)
            yield pa.record_batch([pa.array(np.full(n, name)), batch.column("doc_id"), *(pa.array(total(v)) for v in (
                found.n_a, found.n_b, found.n_groups, found.n_links)), pa.array(digests, pa.string()), kept,
                none(pa.list_(pa.int32())), none(pa.list_(pa.int32())), none(pa.list_(pa.int64())), none(pa.list_(pa.int64()))], schema=schema)
            times = np.bincount(index[rows], minlength=len(coded.dictionary))
            pairs, links = np.unique(found.pairs, return_inverse=True)
            counts = np.bincount(links, weights=np.repeat(times, found.n_links), minlength=len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_pylist([{"slice": name, "sizes": found.n_links.astype(np.int32), "links": links.astype(np.int32), "pairs": pairs, "counts": counts}], schema=schema)

    return run


def _filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``SLICE_BYTES`` of text, put together from smaller batches."""
    held, size = [], 0
    for batch in slices(batches, limit=SLICE_BYTES):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
        if size >= SLICE_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _score_slice(docs: pa.Table, links: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links. Both tables hold one slice."""
    own = docs.filter(pc.is_valid(docs["sizes"]))
    docs = docs.filter(pc.is_null(docs["sizes"]))
    sizes, which = (own[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("sizes", "links"))
    order = np.argsort(links["pair"].to_numpy())
    ends = np.concatenate([[0], np.cumsum(sizes)])

    def per_doc(column):
        summed = np.concatenate([[0], np.cumsum(links[column].to_numpy()[order].astype(np.int64)[which])])
        stretch = summed[ends[1:]] - summed[ends[:-1]]
        lists = docs["stretches"].combine_chunks()
        run = np.concatenate([[0], np.cumsum(stretch[lists.flatten().to_numpy(zero_copy_only=False)])])
        stops = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        return pa.array(np.diff(run[np.concatenate([[0], stops]).astype(np.int64)]).astype(np.int64))

    plain = {c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(plain | {"n_best": per_doc("best"), "count_sum": per_doc("total"), "groups_sha256": docs["groups_sha256"]})


def align(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Align every text of ``docs(doc_id, text)``: ``(documents, links)``.

    ``links(a, b, total, best)`` has each pair of ids whose tokens overlap, how
    often they do in the whole corpus, and whether no other ``a`` overlaps ``b``
    more often. ``documents`` has a row per input row: tokens of each kind,
    groups between common ends, links, how many of them are ``best``, and the
    sum of their totals. ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2,b3``.

    Texts are read as if after a space. Null or empty texts, and texts that an
    encoding doesn't give back byte for byte, have no tokens; their counts are 0
    and their digest is empty. Repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(rows.mapInArrow(_align_slices(byte_file, piece_file), ALIGNED), "aligned")
    per_slice = found.where("pairs is not null").select("slice", F.inline(F.arrays_zip("pairs", "counts"))).toDF("slice", "pair", "n")
    b = F.shiftright("pair", 32)  # the second half of a pair's number
    totals = stored(per_slice.groupBy("pair").agg(F.sum("n").alias("total")), "links")
    most = totals.groupBy(b.alias("b")).agg(F.max("total").alias("most"))
    links = (totals.withColumn("b", b).join(most, "b")
             .select("pair", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("a"), "b", "total", (F.col("total") == F.col("most")).alias("best")))
    back = per_slice.join(links, "pair").select("slice", "pair", "total", "best")
    scored = found.drop("pairs", "counts").groupBy("slice").cogroup(back.groupBy("slice")).applyInArrow(_score_slice, SCORED)
    return scored, links.select("a", "b", "total", "best").where("total > 0")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of every document; the tokenizers come from the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(table(spark, root, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))[0]
