"""Elias-Fano lists: sorted integers in little more than their information content."""

from __future__ import annotations

import mmap

import numpy as np

BLOCK = 4096  # entries between two directory marks


class MonotoneList:
    """A sorted list of unsigned 64-bit integers that answers successor searches.

    The low bytes of each value stand side by side. The high part is a bit
    string in which entry i sets bit high(i) + i. A directory holds the value
    and bit position of every BLOCK-th entry, so that a search decodes only
    the blocks it falls into. All parts live in one anonymous memory map.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        width = (int(values[-1]) // max(1, self.size)).bit_length() if self.size else 0
        self.low_bytes = min(7, -(-width // 8))
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        places = high + np.arange(self.size)
        bits = np.zeros(int(places[-1]) + 1 if self.size else 0, np.uint8)
        bits[places] = 1
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        parts = [values[::BLOCK].astype("<u8"), places[::BLOCK].astype("<i8"), np.ascontiguousarray(low), np.packbits(bits)]
        self.map = mmap.mmap(-1, max(1, sum(p.nbytes for p in parts)))
        views, at = [], 0
        for part in parts:
            self.map[at : at + part.nbytes] = part.tobytes()
            views.append(np.frombuffer(self.map, part.dtype, part.size, at))
            at += part.nbytes
        self.firsts, self.marks, self.low, self.high = views
        self.low = self.low.reshape(self.size, self.low_bytes)

    def block(self, number: int) -> np.ndarray:
        """The values of one block."""
        start, stop = number * BLOCK, min(self.size, (number + 1) * BLOCK)
        first = int(self.marks[number])
        last = int(self.marks[number + 1]) if number + 1 < len(self.marks) else 8 * len(self.high)
        bits = np.unpackbits(self.high[first // 8 : -(-last // 8)])[first % 8 :]
        high = np.flatnonzero(bits)[: stop - start] + first - np.arange(start, stop)
        whole = np.zeros((stop - start, 8), np.uint8)
        whole[:, : self.low_bytes] = self.low[start:stop]
        return whole.view("<u8").ravel() + (high.astype(np.uint64) << np.uint64(8 * self.low_bytes))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted value (sorted); -1 where its successor is another value."""
        found = np.full(len(wanted), -1, np.int64)
        if not self.size:
            return found
        ends = np.append(np.searchsorted(wanted, self.firsts), len(wanted))
        for number in np.flatnonzero(np.diff(ends)).tolist():
            values, own = self.block(number), wanted[ends[number] : ends[number + 1]]
            at = np.searchsorted(values, own)
            hit = values[np.minimum(at, len(values) - 1)] == own
            found[ends[number] : ends[number + 1]] = np.where(hit, at + number * BLOCK, -1)
        return found
