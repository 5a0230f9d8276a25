"""Pseudorandom permutations of index ranges, computed index by index."""

from __future__ import annotations

import numpy as np

ROUNDS = 4


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers (the finaliser of SplitMix64)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` sends ``index`` (or what it sends there).

    A small Feistel cipher permutes the next power of four; an index that it
    sends outside the range is sent on until it falls inside. Nothing is
    stored, so ranges of any length are permuted by any number of tasks.
    """
    index, size, key = (np.array(x, np.uint64) for x in np.broadcast_arrays(index, size, key))
    if (index >= size).any():
        raise ValueError("an index lies outside its range")
    bits = np.ones_like(size)
    while (small := (np.uint64(1) << (bits * np.uint64(2))) < size).any():
        bits[small] += np.uint64(1)
    todo = np.arange(len(index))
    while len(todo):
        x, b, k = index[todo], bits[todo], key[todo]
        mask = (np.uint64(1) << b) - np.uint64(1)
        left, right = x >> b, x & mask
        for r in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (scramble(left ^ scramble(k + np.uint64(r))) & mask), left
            else:
                left, right = right, left ^ (scramble(right ^ scramble(k + np.uint64(r))) & mask)
        index[todo] = left << b | right
        todo = todo[index[todo] >= size[todo]]
    return index.astype(np.int64)
