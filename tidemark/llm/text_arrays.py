"""Array views of many texts at once: bytes, words and hashes of any span, without a Python loop per character.

A block holds the UTF-8 bytes of consecutive texts, a line feed after each. Blocks stay near a byte budget, so a
task's memory depends on the budget and on its longest text, not on how many texts it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)

#: White space between words: space and the control characters from tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_powers: dict[str, np.ndarray] = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = np.full(max(n, BLOCK_BYTES + 4096), _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        factor[0] = 1
        _powers[kind] = np.cumprod(factor)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


@dataclass
class Block:
    """Texts ``first`` to ``first + len(starts)`` of a batch; text i is ``data[starts[i]:ends[i]]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def prefix_hash(self) -> np.ndarray:
        """Prefix sums from which ``span_hash`` reads the hash of any span."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.data] * _power("up", len(self.data)), out=out[1:])
        return out

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every run of non-separators, and the first word of each text (one more at the end)."""
        inside = np.empty(len(self.data) + 1, dtype=np.int8)
        inside[0] = 0
        np.logical_not(SEPARATOR[self.data], out=inside[1:].view(bool))
        edge = np.diff(inside)
        begin = np.flatnonzero(edge == 1)
        # Every text is followed by a line feed, so every word ends inside the block.
        end = np.flatnonzero(edge == -1)
        return begin, end, np.searchsorted(begin, np.append(self.starts, len(self.data)))

    def owner(self) -> np.ndarray:
        """For every byte, the text it belongs to."""
        return np.repeat(np.arange(len(self.starts)), self.ends - self.starts + 1)


def span_hash(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    raw = (prefix[end] - prefix[begin]) * _power("down", len(prefix))[begin]
    return mix(raw + (end - begin).astype(np.uint64))


def blocks(texts: pd.Series | list, budget: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """Cut a batch of texts (null: empty) into blocks of about ``budget`` bytes and ``most`` texts; a longer text has its own."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and (size + len(raw) > budget or len(held) == most):
            yield _block(first, held)
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _block(first, held)


def _block(first: int, held: list[bytes]) -> Block:
    data = np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8)
    lengths = np.fromiter(map(len, held), dtype=np.int64, count=len(held))
    ends = np.cumsum(lengths + 1) - 1
    return Block(first, data, ends - lengths, ends)


def per_text(block: Block, flags: np.ndarray) -> np.ndarray:
    """Sum of a value per byte over each text of the block."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[block.ends] - total[block.starts]
