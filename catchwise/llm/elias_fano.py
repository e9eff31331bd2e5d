"""Elias-Fano coding of sorted numbers, and an n-gram trie whose levels are coded that way.

A level lives in a temporary file that is mapped into memory, so its pages may leave memory again,
and that vanishes with the task.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Numbers decoded at a time, and between two remembered positions.
STEP = 1 << 14


def mapped(values: np.ndarray) -> np.ndarray:
    """The same array, kept in a memory-mapped temporary file without a name."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """Sorted 64-bit numbers: low bytes as they are, the rest as gaps in unary."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        spread = int(values[-1]) // self.n if self.n else 0
        self.low_bytes = (spread.bit_length() + 7) // 8
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :self.low_bytes]
        high = values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros(self.n, np.uint64)
        ones = high.astype(np.int64) + np.arange(self.n)
        bits = np.zeros(int(ones[-1]) + 1 if self.n else 0, bool)
        bits[ones] = True
        self.low, self.high, self.known = mapped(np.ascontiguousarray(low)), mapped(np.packbits(bits)), ones[::STEP].copy()

    def part(self, step: int) -> np.ndarray:
        """Numbers step * STEP up to (step + 1) * STEP."""
        a, b = step * STEP, min(self.n, (step + 1) * STEP)
        first = int(self.known[step]) // 8
        last = int(self.known[step + 1]) // 8 + 1 if step + 1 < len(self.known) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[first:last])) + 8 * first
        ones = ones[np.searchsorted(ones, self.known[step]):][:b - a]
        whole = np.zeros((b - a, 8), np.uint8)
        whole[:, :self.low_bytes] = self.low[a:b]
        high = (ones - np.arange(a, b)).astype(np.uint64)
        return whole.view("<u8").ravel() | (high << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.uint64(0))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at sorted places."""
        out = np.zeros(len(places), np.int64)
        bounds = np.searchsorted(places, np.arange(len(self.known) + 1) * STEP)
        for step in np.flatnonzero(np.diff(bounds)):
            a, b = bounds[step], bounds[step + 1]
            out[a:b] = self.part(step)[places[a:b] - step * STEP]
        return out

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1; wanted numbers must be sorted."""
        found = np.full(len(wanted), -1, np.int64)
        heads = np.array([self.part(s)[0] for s in range(len(self.known))], np.uint64)
        bounds = np.searchsorted(wanted, heads)
        for step, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(wanted)])):
            if a < b:
                values = self.part(step)
                at = np.minimum(np.searchsorted(values, wanted[a:b]), len(values) - 1)
                found[a:b] = np.where(values[at] == wanted[a:b], at + step * STEP, -1)
        return found


class TrieLevel:
    """Contexts, and below each its successors with their codes.

    Each context points to where its successors begin.  These pointers rise, so they are coded like the
    contexts.  A successor is known by 32 bits that mean something only below its context, and is searched
    only there.
    """

    def __init__(self, contexts: np.ndarray, owner: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.searchsorted(owner, np.arange(len(contexts) + 1)).astype(np.uint64))
        self.successors, self.codes = mapped(successors), mapped(codes)

    def lookup(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Codes of the successors asked for, 0 where one was never seen; contexts are sorted and
        distinct, and sizes tells how many successors belong to each."""
        number = self.contexts.find(contexts)
        begin, end = np.repeat(self.pointers.at(number), sizes), np.repeat(self.pointers.at(number + 1), sizes)
        last, open_ = end.copy(), np.flatnonzero(begin < end)
        while len(open_):
            low, high = begin[open_], end[open_]
            middle = (low + high) // 2
            less = self.successors[middle] < successors[open_]
            begin[open_], end[open_] = np.where(less, middle + 1, low), np.where(less, high, middle)
            open_ = open_[begin[open_] < end[open_]]
        out = np.zeros(len(successors), np.uint16)
        inside = np.flatnonzero(begin < last)
        inside = inside[self.successors[begin[inside]] == successors[inside]]
        out[inside] = self.codes[begin[inside]]
        return out


#: The largest code, and steps of the base-10 logarithm between two neighbouring codes.
TOP = 65535
LOG_STEP = 14 / (TOP - 1)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Codes 1 to TOP on a logarithmic scale down to 1e-14, less than one in any corpus, rounded down so that sums stay below 1."""
    return (TOP - np.clip(np.ceil(-np.log10(np.maximum(probabilities, 1e-300)) / LOG_STEP - 1e-9), 0, TOP - 1)).astype(np.uint16)


def probability(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == 0, 0.0, 10.0 ** ((codes.astype(np.float64) - TOP) * LOG_STEP))
