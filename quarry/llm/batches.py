"""Helpers for functions that receive a partition as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, all lowest bytes first."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def expand(data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``squeeze`` was given, unsigned."""
    found = np.frombuffer(pa.decompress(data, 8 * count, "zstd"), np.uint8)
    return np.ascontiguousarray(found.reshape(8, -1).T).view(np.uint64).ravel()


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words begin and end.

    Words are the longest runs without ASCII white space; a null text has none.
    ``lower`` turns A-Z into a-z first. Text ``i`` has words ``ends[i]`` to ``ends[i + 1]``.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    found = lists.flatten()
    full = pc.not_equal(found, "")
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return found.filter(full), before[offsets - offsets[0]]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no run of equal keys is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = {k: batch.column(k)[-1] for k in keys}
        same = np.ones(batch.num_rows, bool)
        for k in keys:
            same &= pc.equal(batch.column(k), last[k]).to_numpy(zero_copy_only=False)
        first = batch.num_rows - int(same.sum())
        if first == 0 and held and any(held[-1].column(k)[-1] != last[k] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        elif first:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)
