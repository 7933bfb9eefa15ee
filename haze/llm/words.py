"""Words and word sequences of text batches as numpy arrays of 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20)
_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
#: The same for bytes of A to Z as for their lower-case letters.
_CODE_LOWER = _CODE.copy()
_CODE_LOWER[65:91] = _CODE[97:123]
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, 1 << 18)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each bit of a 64-bit value over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: byte positions in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of ``texts`` (null: none); ``lower`` makes A-Z equal to a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    n = int(offsets[-1] - offsets[0])
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = _SPACE[data]
    opens = np.ones(n + 1, bool)
    opens[1:] = np.append(space, True)[:-1]
    opens[offsets] = True
    closes = np.append(space[1:], True)
    closes[offsets[offsets > 0] - 1] = True
    start = np.flatnonzero(opens[:n] & ~space)
    end = np.flatnonzero(closes & ~space) + 1
    up, down = _power_table(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_CODE_LOWER if lower else _CODE)[data] * up[:n], out=sums[1:])
    return Words(data, start, end, mix((sums[end] - sums[start]) * down[start]), np.searchsorted(start, offsets))


def sequence_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, in order, and the texts' bounds.

    A text of fewer words gives its whole sequence as one run, an empty one none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(words.first[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    total = np.zeros(len(at), np.uint64)
    short = np.repeat(count, runs) if (count < size).any() else None
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for j in range(size):
        part = padded[at + j] * _PLACE[j]
        total += part if short is None else np.where(short > j, part, np.uint64(0))
    return mix(total), bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted, without repeats, and the new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1:
            hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
