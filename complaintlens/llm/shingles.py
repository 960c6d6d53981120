"""Hashes of word shingles, made for many texts at once.

Words are what white space (blank, tab to carriage return) separates, with A-Z in lower
case.  A text's shingles are its runs of ``SIZE`` words; a text with fewer words has one,
the whole.  Equal shingles have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SIZE = 5
#: Bytes of text hashed together; bounds memory, except that a text is never cut.
TOGETHER = 1 << 20

_random = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[~_IS_WORD] = 0
_PLACE = _random.integers(1, 1 << 63, SIZE, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; long ones are made anew and not kept."""
    if "up" not in _powers or len(_powers["up"]) < length:
        size = max(length, TOGETHER + (1 << 16))
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 4 * TOGETHER:
            return made[0], made[1]
        _powers["up"], _powers["down"] = made
    return _powers["up"], _powers["down"]


def _together(texts: list[str]) -> Iterator[np.ndarray]:
    data = np.frombuffer("\n".join(texts).encode() + b"\n", dtype=np.uint8)
    up, down = _power(len(data))
    word = _IS_WORD[data]
    edge = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)])])
    words = mix((total[ends] - total[starts]) * down[starts])
    runs = np.zeros(max(0, len(words) - SIZE + 1), dtype=np.uint64)
    for k in range(SIZE):
        runs += words[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    lengths = np.array([len(t) if t.isascii() else len(t.encode()) for t in texts]) + 1
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SIZE:
            yield runs[a : b - SIZE + 1]
        elif b > a:
            yield mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield runs[:0]


def shingles(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its shingles in order; none for null or blank texts."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or "")
        size += len(waiting[-1])
        if size >= TOGETHER // 2:
            yield from _together(waiting)
            waiting, size = [], 0
    if waiting:
        yield from _together(waiting)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the ``width`` shingles from each of ``starts`` on."""
    up, down = _power(len(hashes))
    both = []
    for values in (hashes, mix(hashes + _BASE)):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(hashes)])])
        both.append(mix((total[starts + width] - total[starts]) * down[starts]))
    return both[0], both[1]
