"""Hashes of words and word runs, computed over whole batches of texts with numpy.

Words are maximal runs of bytes other than ASCII white space. A word's hash depends only on
its bytes, so it is the same in every task. 64 bits keep two different words of one text apart.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = x + np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
_BYTES[_SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: list[tuple[np.ndarray, np.ndarray]] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables[0][0]) < n:
        size = max(n, _BLOCK + 4096)
        _tables[:] = [(_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))]
    return _tables[0]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and the number of the text that holds it."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        block = data[at:end]
        space = _SPACE[block]
        first = ~space
        first[1:] &= space[:-1]
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = _power_tables(len(block))
            sums = np.add.reduceat(_BYTES[block] * up[: len(block)], begin)
            hashes.append(mix(sums * down[begin]))
            starts.append(begin + at)
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(starts), side="right")


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)
