"""Removal of long word passages that occur more than once.

The windows of a corpus are the edges of a de Bruijn graph: each leads from
its first words to its last ones, and equal windows are one edge. Inside each
document, neighbouring edges around the same lowest seed hash are put together
into a path. Spark joins compare the hashes of paths as a whole; where paths
fork, those of single edges. The places where paths came from tell which words
of which document a repeated stretch covers; the words there aren't compared
again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices, words
from quarry.llm.repeats import covered, repeated_spans, with_spans
from quarry.session import table

WINDOW = 35
SEED_WORDS = 8
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of each text, and where each text's words begin and end."""
    found, ends = words(texts)
    found = found.dictionary_encode()
    numbers = np.fromiter((xxhash.xxh64_intdigest(w) for w in found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    return numbers[found.indices.to_numpy()], ends


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def passage_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    A word is removed if a window of ``window`` words that covers it also
    starts anywhere else, in the same text or another. The digest is that of
    the words kept, joined by one space. Null texts have no words; a repeated
    row is a repetition of all its windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = []
            for text, spans in zip(part.column("text").to_pylist(), part.columns[-1].to_pylist()):
                found = (text or "").encode().split()
                gone = covered(spans, len(found), window) if spans else None
                kept = found if gone is None else [w for w, g in zip(found, gone.tolist()) if not g]
                out.append((len(found), len(found) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*out))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = _plain(docs)
    return (with_spans(docs, repeated_spans(docs, word_units, window, SEED_WORDS, False))
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string"))


def without_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns and the layout of what is kept stay.

    ``n_chars``, if there is one, is counted anew.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            for i, spans in enumerate(part.columns[-1].to_pylist()):
                if spans:
                    text = texts[i].encode()
                    found = list(WORD_AND_SPACE.finditer(text))
                    gone = covered(spans, len(found), window).tolist()
                    texts[i] = (text[:found[0].start()] + b"".join(m[0] for m, g in zip(found, gone) if not g)).decode()
            columns = part.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-1])

    spans = repeated_spans(_plain(docs), word_units, window, SEED_WORDS, False)
    cut = with_spans(docs, spans).mapInArrow(run, docs.schema)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return passage_digests(table(spark, root, "documents"))
