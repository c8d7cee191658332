"""Hashes of the words and word runs of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

MIXER = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well mixed bits
BYTES_AT_ONCE = 1 << 19
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = np.random.default_rng(97).integers(1, 2**64, size=256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit numbers with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(31))) * MIXER
    return (values ^ (values >> np.uint64(29))) * MIXER


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    size = 1
    while size < count:
        step = np.uint64(pow(base, size, 2**64))
        out[size : 2 * size] = out[: min(size, count - size)] * step
        size *= 2
    return out


BASE = 0xD1342543DE82EF95
_TABLES: dict[str, np.ndarray] = {}


def tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    if not _TABLES or len(_TABLES["up"]) < count:
        size = max(count, BYTES_AT_ONCE)
        _TABLES["up"], _TABLES["down"] = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
    return _TABLES["up"], _TABLES["down"]


def lots(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lots of about ``BYTES_AT_ONCE``; null is empty."""
    lot: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if lot and size + len(data) > BYTES_AT_ONCE:
            yield lot
            lot, size = [], 0
        lot.append(data)
        size += len(data)
    if lot:
        yield lot


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order. Letter case A-Z doesn't count."""
    for lot in lots(texts):
        data = np.frombuffer(b" " + b" ".join(lot) + b" ", dtype=np.uint8)
        up, down = tables(len(data))
        sums = np.cumsum(BYTE_CODES[data] * up[: len(data)])
        edges = np.flatnonzero(np.diff(BLANK[data]))
        before, last = edges[::2], edges[1::2]
        hashes = mixed((sums[last] - sums[before]) * down[before])
        ends = np.cumsum([len(x) + 1 for x in lot])
        yield from np.split(hashes, np.searchsorted(before, ends[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[: len(words) - size + 1]
    for i in range(1, size):
        runs = runs * MIXER + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(runs + np.uint64(size)))
