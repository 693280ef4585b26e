"""64-bit names of words and word sequences, computed over whole slices of text at once.

Equal sequences get equal names everywhere, so tasks agree on names without
exchanging a dictionary.  A word's name is a polynomial over its bytes, taken
as the difference of two running sums; longer sequences are named pair by
pair from shorter ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two neighbouring sequences taken together."""
    return mixed(left * np.uint64(BASE) + right)


def word_names(texts: list[str | None], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words in order, and the number of words of each text.

    Words are what lies between ASCII white space; ``fold_case`` lowers A-Z.
    """
    raw = [(text or "").encode() for text in texts]
    flat = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    space = _SPACE[flat]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers(1 << int(len(flat)).bit_length())
    sums = np.cumsum((_FOLDED if fold_case else _VALUES)[flat] * up[: len(flat)])
    names = mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])
    bounds = np.cumsum([1, *[len(r) + 1 for r in raw]])
    return names, np.diff(np.searchsorted(starts, bounds))


def runs(names: np.ndarray, words: int) -> np.ndarray:
    """Names of all sequences of ``words`` neighbouring words, built by doubling."""
    whole, done, size, part = None, 0, 1, names
    while True:
        if words & size:
            whole = part if whole is None else pair(whole[: len(names) - done - size + 1], part[done:])
            done += size
        if done == words:
            return whole
        part = pair(part[: len(part) - size], part[size:]) if len(part) > size else part[:0]
        size *= 2
