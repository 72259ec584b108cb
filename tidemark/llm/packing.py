"""Whole numbers in few bytes: packed columns, and Elias-Fano sequences that are searched without unpacking them."""

from __future__ import annotations

import struct
import tempfile

import numpy as np
import zstandard

_HEAD = struct.Struct("<QBQ")
_ONE = np.uint64(1)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of non-negative whole numbers as one string of bytes; high bytes that are mostly zero cost almost nothing."""
    out = []
    for column in columns:
        column = np.ascontiguousarray(column, dtype="<u8")
        width = -(-int(column.max(initial=0)).bit_length() // 8)
        planes = column.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        body = zstandard.compress(planes, 1)
        out += [_HEAD.pack(len(column), width, len(body)), body]
    return b"".join(out)


def unpack(raw: bytes) -> list[np.ndarray]:
    """The columns that ``pack`` was given, as unsigned 64-bit numbers."""
    at, columns = 0, []
    while at < len(raw):
        count, width, size = _HEAD.unpack_from(raw, at)
        at += _HEAD.size
        column = np.zeros((count, 8), dtype=np.uint8)
        column[:, :width] = np.frombuffer(zstandard.decompress(raw[at:at + size]), dtype=np.uint8).reshape(width, count).T
        columns.append(column.view("<u8").ravel())
        at += size
    return columns


class LevelFile:
    """Arrays kept in an unnamed file and read through memory mapping; the file goes with the object."""

    def __init__(self):
        self._file = tempfile.TemporaryFile()

    def keep(self, values: np.ndarray) -> np.ndarray:
        """Write an array and return the mapped copy."""
        if not values.size:
            return values
        self._file.seek(0, 2)
        start = self._file.tell()
        self._file.write(np.ascontiguousarray(values).data)
        self._file.flush()
        return np.memmap(self._file, dtype=values.dtype, mode="r", offset=start, shape=values.shape)


class EliasFano:
    """A sequence of numbers that never falls, in about two bits a number and the logarithm of the mean gap.

    The low bits of every number stand side by side. The high bits are one bit string, in which a one stands for each number and a
    zero for each step of the high part.
    """

    def __init__(self, values: np.ndarray, file: LevelFile):
        values = np.ascontiguousarray(values, dtype=np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = min(56, max(0, (top // max(self.size, 1)).bit_length() - 1))
        bits = (values[:, None] >> np.arange(self.width, dtype=np.uint64) & _ONE).astype(np.uint8)
        self._low = file.keep(np.append(np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, dtype=np.uint8)))
        marks = np.zeros(-(-(self.size + (top >> self.width) + 2) // 64) * 64, dtype=np.uint8)
        marks[(values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.size)] = 1
        words = np.packbits(marks, bitorder="little").view("<u8")
        self._words = file.keep(words)
        self._ones = file.keep(np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def _place(self, numbers: np.ndarray, ones: bool) -> np.ndarray:
        """Where in the high bits the one, or the zero, of each given number stands."""
        before = self._ones if ones else np.arange(len(self._ones)) * 64 - self._ones
        word = np.searchsorted(before, numbers, side="right") - 1
        word = np.minimum(word, len(self._words) - 1)
        rest, bits = numbers - before[word], self._words[word] if ones else ~self._words[word]
        place = np.zeros(len(numbers), dtype=np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits >> place & np.uint64((1 << step) - 1)).astype(np.int64)
            later = count <= rest
            rest = rest - np.where(later, count, 0)
            place += np.where(later, np.uint64(step), np.uint64(0))
        return word * 64 + place.astype(np.int64)

    def _low_of(self, at: np.ndarray) -> np.ndarray:
        first = at * self.width
        loaded = np.ndarray(len(self._low) - 7, dtype="<u8", buffer=self._low, strides=(1,))[first >> 3]
        return loaded >> (first & 7).astype(np.uint64) & np.uint64((1 << self.width) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = self._place(at, True) - at
        return (high.astype(np.uint64) << np.uint64(self.width)) | self._low_of(at)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number not below each value, and whether it equals the value."""
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.width)).astype(np.int64)
        last = len(self._ones) * 64 - 64 - self.size - 1
        inside = np.minimum(high, last)
        low = np.where(inside > 0, self._place(np.maximum(inside - 1, 0), False) - inside + 1, 0)
        end = np.minimum(self._place(inside, False) - inside, self.size)
        low = np.where(high > last, end, low)
        wanted = values & np.uint64((1 << self.width) - 1)
        high_end, open_ = end.copy(), np.flatnonzero(low < end)
        # Numbers with the same high part stand in order of their low bits.
        while len(open_):
            middle = (low[open_] + high_end[open_]) >> 1
            below = self._low_of(middle) < wanted[open_]
            low[open_[below]] = middle[below] + 1
            high_end[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < high_end[open_]]
        equal = low < end
        equal[equal] = self._low_of(low[equal]) == wanted[equal]
        return low, equal
