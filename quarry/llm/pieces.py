"""SentencePiece encoding and decoding with a suffix array.

The distinct words of a batch are joined into one text, whose positions are
sorted by what follows them. A binary search then finds every piece of the
vocabulary at once: its occurrences are one range of that order. The
occurrences are edges from a start to an end; they are sorted by position and
relaxed. For byte-pair models this means that a word starts as single
characters and the best edge that spans two neighbouring segments joins them,
until none is left. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import table

MARK = "▁"
INDEX_CHARS = 1 << 19
LONG_WORD = 256
NONE = np.iinfo(np.int64).max
MODEL_FILE = "piece_bpe_32k.model"


class Vocabulary:
    """The pieces of a byte-pair model with byte fallback, ready for searching."""

    def __init__(self, model: bytes):
        self.model = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        pieces = [sp.id_to_piece(i) for i in plain]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces that run on into the next word are not supported")
        self.ids = np.array(plain)
        self.sizes = np.array([len(p) for p in pieces])
        self.longest = int(self.sizes.max())
        self.chars = np.zeros((len(pieces), self.longest), np.int64)
        for row, p in zip(self.chars, pieces):
            row[:len(p)] = [ord(c) + 1 for c in p]
        self.order = np.unique([-sp.get_score(i) for i in plain], return_inverse=True)[1]
        self.bytes = np.zeros(256, np.int64)
        for i in ids:
            if sp.is_byte(i):
                self.bytes[int(sp.id_to_piece(i)[3:5], 16)] = i
        texts = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else
                 b"" if sp.is_control(i) else sp.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        # The second half has the pieces as they read at the start of a text, without the mark put before it.
        self.texts = pa.array(texts + [x.removeprefix(b" ") for x in texts], pa.binary())


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` sorted by the ``depth`` characters that follow.

    As many characters as fit into one number are compared first; after that
    the compared length doubles with each pass.
    """
    seen = np.zeros(int(text.max()) + 1, np.int64)
    seen[text] = 1
    rank = np.cumsum(seen)[text]
    bits = int(rank.max()).bit_length()
    size, key = 63 // bits, np.zeros(len(text), np.int64)
    for i in range(size):
        key <<= bits
        key[:len(text) - i] |= rank[i:]
    while size < depth:
        rank = np.unique(key, return_inverse=True)[1] + 1
        key = rank * (len(rank) + 2)
        key[:-size] += rank[size:]
        size *= 2
    return np.argsort(key)


def occurrences(text: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of every piece, as position in ``text`` and number of the piece."""
    depth, sizes = vocabulary.longest, vocabulary.sizes
    order = suffix_order(text, depth)
    padded = np.concatenate([text, np.zeros(depth, text.dtype)])
    inside = np.arange(depth) < sizes[:, None]
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
        while (low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(text) - 1)]
            differs = (padded[at[:, None] + np.arange(depth)] - vocabulary.chars) * inside
            first = differs[np.arange(len(sizes)), (differs != 0).argmax(axis=1)]
            right = ((first <= 0) if upper else (first < 0)) & (low < high)
            high = np.where(right | (low >= high), high, middle)
            low = np.where(right, middle + 1, low)
        bounds.append(low)
    counts = bounds[1] - bounds[0]
    piece = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[0][piece]
    return order[at], piece


def _join_long(start: int, stop: int, edge: np.ndarray, order: np.ndarray, after: np.ndarray) -> None:
    """Join the segments of one long word with a queue of edges."""
    before = np.arange(start - 1, stop)
    depth = edge.shape[1]
    queue: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if a >= start and after[a] < stop and after[after[a]] - a < depth:
            piece = edge[a, after[after[a]] - a]
            if piece >= 0:
                heapq.heappush(queue, (int(order[piece]), a, int(after[after[a]])))

    for a in range(start, stop):
        offer(a)
    while queue:
        _, a, end = heapq.heappop(queue)
        if after[a] < 0 or after[a] >= stop or after[after[a]] != end:
            continue
        gone = after[a]
        after[a], after[gone] = end, -1
        if end < stop:
            before[end - start] = a
        offer(int(a))
        offer(int(before[a - start]))


def _join_short(at: np.ndarray, word: np.ndarray, ends: np.ndarray, edge: np.ndarray, order: np.ndarray,
                after: np.ndarray) -> None:
    """Join the segments of many words at once, the best edge of every word in each pass.

    ``at`` holds where the segments of unfinished words start.
    """
    own = word[at]

    def best_edges(i: np.ndarray) -> np.ndarray:
        """How good the edge over segments i and i + 1 is, with its place, so that the left one wins a tie."""
        last = len(at) - 1
        middle, then = np.minimum(i + 1, last), np.minimum(i + 2, last)
        spans = (i < last) & (own[middle] == own[i])
        end = np.where((i + 1 < last) & (own[then] == own[i]), at[then], ends[own[i]])
        size = end - at[i]
        found = edge[at[i], np.where(spans & (size < edge.shape[1]), size, 0)]
        return np.where(found >= 0, (order[found] << 32) + at[i], NONE)

    key = best_edges(np.arange(len(at)))
    while len(at):
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        counts = np.diff(np.r_[starts, len(at)])
        best = np.minimum.reduceat(key, starts)
        left = np.flatnonzero((key == np.repeat(best, counts)) & (key < NONE))
        after[at[left]] = after[at[left + 1]]
        after[at[left + 1]] = -1
        stay = np.repeat(best < NONE, counts)
        stay[left + 1] = False
        moved = (np.cumsum(stay) - 1)[left]
        at, own, key = at[stay], own[stay], key[stay]
        changed = np.concatenate([moved, moved[moved > 0] - 1])
        key[changed] = best_edges(changed)


def segment(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in order, and how many each word has."""
    sizes = np.array([len(w) for w in words])
    text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    at, piece = occurrences(text, vocabulary)
    inside = at + vocabulary.sizes[piece] <= ends[word[at]]
    edge = np.full((len(text), vocabulary.longest + 1), -1, np.int32)
    by_position = np.flatnonzero(inside)[np.argsort(at[inside])]
    edge[at[by_position], vocabulary.sizes[piece[by_position]]] = piece[by_position]
    after = np.arange(1, len(text) + 1)
    for w in np.flatnonzero(sizes > LONG_WORD):
        _join_long(int(ends[w] - sizes[w]), int(ends[w]), edge, vocabulary.order, after)
    _join_short(np.flatnonzero((sizes <= LONG_WORD)[word]), word, ends, edge, vocabulary.order, after)
    begin = np.flatnonzero(after >= 0)
    found = edge[begin, after[begin] - begin]
    ids = np.where(found >= 0, vocabulary.ids[found], -1)
    rare = np.flatnonzero(ids < 0)
    if len(rare):
        spelled = [vocabulary.bytes[list(chr(c).encode())] for c in text[begin[rare]] - 1]
        lengths = np.ones(len(ids), np.int64)
        lengths[rare] = [len(x) for x in spelled]
        missing = np.repeat(ids < 0, lengths)
        begin, ids = np.repeat(begin, lengths), np.repeat(ids, lengths)
        ids[missing] = np.concatenate(spelled)
    return ids, np.bincount(word[begin], minlength=len(words))


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Piece ids of each text as a list; null and empty texts have none."""
    plain = pa.array(vocabulary.model.normalize(pc.fill_null(texts, "").to_pylist()), pa.string())
    lists = pc.split_pattern(plain, MARK)
    parts = lists.flatten().dictionary_encode()
    codes, offsets = parts.indices.to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    first = np.zeros(len(codes), bool)
    first[offsets[:-1]] = True
    empty = pc.equal(parts.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    last = np.r_[owner[1:] != owner[:-1], True] if len(owner) else np.zeros(0, bool)
    # Marks pile up before a word or at a text's end; the part before the first mark has none.
    ends = np.flatnonzero((~empty | last) & ~(first & empty))
    marks = np.cumsum(~first)
    marks = np.diff(np.r_[0, marks[ends]])
    keys, which = np.unique(marks * max(1, len(parts.dictionary)) + codes[ends], return_inverse=True)
    names = parts.dictionary.take(pa.array(keys % max(1, len(parts.dictionary)))).to_pylist()
    words = [MARK * int(k) + n for k, n in zip(keys // max(1, len(parts.dictionary)), names)]
    cuts = np.cumsum([len(w) for w in words]) // INDEX_CHARS
    ids, counts, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(words):
        stop = int(np.searchsorted(cuts, cuts[at], side="right"))
        for out, x in zip((ids, counts), segment(words[at:stop], vocabulary)):
            out.append(x)
        at = stop
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    begin, each = np.cumsum(counts) - counts, counts[which]
    spread = np.repeat(begin[which] - (np.cumsum(each) - each), each) + np.arange(int(each.sum()))
    per_text = np.bincount(owner[ends], weights=each, minlength=len(texts)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(per_text)].astype(np.int32)), pa.array(ids[spread].astype(np.int32)))


def decode(lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of piece ids."""
    ids, offsets = lists.flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
    ids[offsets[:-1][np.diff(offsets) > 0]] += len(vocabulary.texts) // 2
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), vocabulary.texts.take(pa.array(ids))), b"")


def tokenize(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, n_tokens, tokens, exact)``.

    ``exact`` says whether decoding the tokens gives the text back; the only
    texts for which it doesn't are those that hold the word mark itself. A null
    text counts as empty and has no tokens. Repeated rows are encoded as often
    as they occur. The model file (under a megabyte) is sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for part in slices(batches):
            texts = part.column("text")
            tokens = encode(texts, vocabulary)
            exact = pc.equal(decode(tokens, vocabulary), pc.fill_null(texts, "").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens.value_lengths(), tokens, exact],
                                             ["doc_id", "n_tokens", "tokens", "exact"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_tokens int, tokens array<int>, exact boolean"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document; the model defaults to the one in the folder that TOKENIZER_DIR names."""
    return tokenize(table(spark, root, "documents"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
