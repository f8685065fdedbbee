"""Compact sorted numbers that can be searched in place, in memory-mapped files."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np


# A one in each byte of a 64-bit number, and the top bit of each byte.
EACH_BYTE, TOP_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
# Place of the n-th one (from 0) in each byte value; 0 where there are fewer.
ONE_IN_BYTE = np.array([([i for i in range(8) if value >> i & 1] + [0] * 8)[:8] for value in range(256)], np.uint8).ravel()


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays into one new file at once; a task that runs twice leaves one whole copy.

    The file begins with the length of a table that has each array's name,
    type, place and size; all arrays begin at multiples of eight bytes.
    """
    table, at = {}, 0
    for name, values in arrays.items():
        table[name] = [values.dtype.str, at, len(values)]
        at += -(-values.nbytes // 8) * 8
    head = json.dumps(table).encode()
    head += b" " * (-len(head) % 8)
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as out:
        out.write(len(head).to_bytes(8, "little") + head)
        for values in arrays.values():
            out.write(values.tobytes() + bytes(-values.nbytes % 8))
    os.replace(own, path)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """All arrays of a file, mapped into memory by a single mapping."""
    data = np.memmap(path, np.uint8, "r")
    start = 8 + int.from_bytes(data[:8].tobytes(), "little")
    table = json.loads(data[8:start].tobytes())
    return {name: np.frombuffer(data, np.dtype(kind), n, start + at) for name, (kind, at, n) in table.items()}


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits, lowest first, as 64-bit words with one spare word at the end."""
    data = np.packbits(bits, bitorder="little")
    return np.concatenate((data, np.zeros(-len(data) % 8 + 8, np.uint8))).view(np.uint64)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Elias-Fano arrays of ascending numbers.

    The low bits of each number are packed one after another.  The high bits
    are written in unary: a one for each number, a zero whenever the high part
    goes up.  ``ones`` counts the ones before each word of that.
    """
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // max(n, 1)).bit_length() - 1)
    high = (values >> np.uint64(width)).astype(np.int64)
    upper = np.zeros(n + (top >> width) + 1, np.uint8)
    upper[high + np.arange(n)] = 1
    lower = np.empty((n, width), np.uint8)
    for bit in range(width):
        lower[:, bit] = values >> np.uint64(bit) & np.uint64(1)
    packed = _words(upper)
    ones = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]))
    return {f"{name}_low": _words(lower.ravel()), f"{name}_high": packed, f"{name}_ones": ones.astype(np.uint32),
            f"{name}_size": np.array([n, width, top >> width])}


class Ascending:
    """Reads and searches encoded numbers, many positions at a time."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.high, self.ones = (arrays[f"{name}_{x}"] for x in ("low", "high", "ones"))
        self.n, self.width, self.top = map(int, arrays[f"{name}_size"])

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Positions of the rank-th ones or zeros (from 0) of the high part."""
        before = self.ones if bit else np.arange(len(self.ones), dtype=np.int64) * 64 - self.ones
        word = np.searchsorted(before, rank, side="right") - 1
        left = rank - before[word].astype(np.int64)
        bits = self.high[word] if bit else ~self.high[word]
        # Each byte holds the ones up to its end; bytes with too few of them are skipped.
        upto = np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * EACH_BYTE
        skipped = np.bitwise_count(((left.astype(np.uint64) * EACH_BYTE | TOP_BITS) - upto) & TOP_BITS)
        shift = skipped.astype(np.uint64) << np.uint64(3)
        left -= ((upto << np.uint64(8)) >> shift & np.uint64(255)).astype(np.int64)
        return word * 64 + skipped * np.int64(8) + ONE_IN_BYTE[(bits >> shift & np.uint64(255)).astype(np.int64) * 8 + left]

    def _lower(self, at: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(at), np.uint64)
        word, shift = at * self.width >> 6, (at * self.width & 63).astype(np.uint64)
        spill = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, 1)), np.uint64(0))
        return (self.low[word] >> shift | spill) & np.uint64((1 << self.width) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._select(at, 1) - at).astype(np.uint64) << np.uint64(self.width) | self._lower(at)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted number, -1 where it is absent.

        The high part leads to a short stretch, which is halved until its
        low part is the wanted one or nothing is left.
        """
        high = (wanted >> np.uint64(self.width)).astype(np.int64)
        found = np.full(len(wanted), -1, np.int64)
        inside = np.flatnonzero(high <= self.top) if self.n else np.empty(0, np.int64)
        high, low = high[inside], wanted[inside] & np.uint64((1 << self.width) - 1)
        # The stretch lies between the zero before it and the next one, mostly within 64 bits.
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) + 1, 0)
        word, shift = begin >> 6, (begin & 63).astype(np.uint64)
        zeros = ~self.high[word] >> shift
        length = np.bitwise_count((zeros & (~zeros + np.uint64(1))) - np.uint64(1)).astype(np.int64)
        start = begin - high
        end = start + length
        crossing = np.flatnonzero(zeros == 0)
        end[crossing] = self._select(high[crossing], 0) - high[crossing]
        open_ = np.flatnonzero(start < end)
        while open_.size:
            left, right, sought = start[open_], end[open_], low[open_]
            middle = (left + right) // 2
            value = self._lower(middle)
            hit, below = value == sought, value < sought
            found[inside[open_[hit]]] = middle[hit]
            left, right = np.where(below, middle + 1, left), np.where(below, right, middle)
            start[open_], end[open_] = left, right
            open_ = open_[~hit & (left < right)]
        return found
