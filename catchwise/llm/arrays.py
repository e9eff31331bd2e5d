"""Whole Arrow text columns as numpy arrays: words, lines, hashes and cached word codes.

Python tasks work on slices of a batch that hold a few megabytes of text, never on single rows,
so memory stays bounded however long the texts are, except for one text longer than a slice.
A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Bytes 0x20 and 0x09 to 0x0D separate words; every other byte belongs to one.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUE = np.random.Generator(np.random.PCG64(20160101)).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """The bytes of a text column end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        column = pc.fill_null(column.cast(pa.large_string()), "")
        n = len(column)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = LOWER[self.data]
        self._running = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of `member` bytes inside each text, and each text's first run."""
        inside = member[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return start, end, np.searchsorted(start, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(WORD_BYTE)

    def pieces(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like spans, for texts cut whole before every position that `cut` marks."""
        mark = np.zeros(len(self.data) + 1, bool)
        mark[:-1] = cut
        mark[self.bounds] = True
        start = np.flatnonzero(mark[:-1])
        return start, np.append(start[1:], len(self.data)), np.searchsorted(start, self.bounds)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each data[start:end]; it depends on those bytes alone."""
        if self._running is None:
            self._running = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * _power(len(self.data)), out=self._running[1:])
        return mix((self._running[end] - self._running[start]) * _power(len(self.data) + 1, True)[start])


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every run of `size` neighbouring words that lies inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:n] == text[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = mix(total + hashes[at + k] + np.uint64(k + 1))
    return total, at


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them; faster than a stable sort."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def ragged(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """values[start[i]:start[i] + length[i]] for every i, end to end."""
    begins = np.cumsum(length) - length
    return values[np.arange(int(length.sum())) + np.repeat(start - begins, length)]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds at most `limit` bytes of text, or a single row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(size):
            upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto


class Codes:
    """Token ids of words or chunks, each encoded once and then kept, up to `most` of them.

    `encode` takes a list of byte strings and returns a list of their ids, each below 65,536.
    """

    def __init__(self, encode: Callable[[list[bytes]], list], most: int = 300_000):
        self.encode, self.most, self.known = encode, most, {}

    def of(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks as (values, start, length), with one start and length for each chunk."""
        hashes = texts.hashes(start, end)
        order = np.argsort(hashes)
        new = np.ones(len(order), bool)
        np.not_equal(hashes[order[1:]], hashes[order[:-1]], out=new[1:])
        sample, which = order[new], np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        data = texts.data.tobytes()
        chunks = [data[a:b] for a, b in zip(start[sample].tolist(), end[sample].tolist())]
        known = self.known
        missing = [c for c in chunks if c not in known]
        if missing:
            if len(known) + len(missing) > self.most:
                known = self.known = {c: known[c] for c in chunks if c in known}
            ids = self.encode(missing)
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(missing))) * 2
            flat = np.fromiter(chain.from_iterable(ids), np.uint16, int(ends[-1]) // 2).tobytes()
            known.update(zip(missing, map(flat.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        coded = [known[c] for c in chunks]
        length = np.fromiter(map(len, coded), np.int64, len(coded)) // 2
        return np.frombuffer(b"".join(coded), np.uint16), (np.cumsum(length) - length)[which], length[which]
