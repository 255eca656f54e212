"""Random draws that any task can repeat: exact counts without replacement, and permutations."""

from __future__ import annotations

import numpy as np

from weekpanel.llm.text import mix

_TRIES = 1 << 18


def hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good items among ``taken`` drawn without replacement, for populations of any size.

    Takes each item by a coin of its own and repeats until the number taken is right; given that
    number, all selections are equally likely.
    """
    if not bad or not taken:
        return taken
    if not good or taken == good + bad:
        return good
    p = taken / (good + bad)
    tries = min(_TRIES, 16 + int(4 * np.sqrt((good + bad) * p * (1 - p))))
    while True:
        chosen = rng.binomial(good, p, tries)
        right = np.flatnonzero(chosen + rng.binomial(bad, p, tries) == taken)
        if len(right):
            return int(chosen[right[0]])


def deal(rng: np.random.Generator, room: np.ndarray, taken: int) -> np.ndarray:
    """Deals ``taken`` items to groups with so much ``room``, as if drawn from all free places."""
    if len(room) == 1:
        return np.array([taken])
    half = len(room) // 2
    left = hypergeometric(rng, int(room[:half].sum()), int(room[half:].sum()), taken)
    return np.concatenate([deal(rng, room[:half], left), deal(rng, room[half:], taken - left)])


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of ``index`` in a pseudorandom permutation of range(n): a four-round Feistel cipher,
    repeated for values that fall outside."""
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            with np.errstate(over="ignore"):
                left, right = right, left ^ (mix(right + np.uint64((key * 4 + turn) % 2**40 << 20)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)
