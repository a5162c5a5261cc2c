"""Suffix arrays by induced sorting, and the longest common prefixes in text order."""

from __future__ import annotations

from itertools import accumulate

import numpy as np


def suffix_array(text: list[int], letters: int) -> list[int]:
    """Starts of the suffixes of text in sorted order.

    text holds numbers below `letters` and ends with the only 0. Suffixes are
    classified as smaller or larger than their right neighbour. The leftmost
    smaller ones are sorted, recursively if their substrings repeat, and the
    order of all others is induced from them in two linear passes.
    """
    n = len(text)
    values = np.array(text)
    # A suffix is smaller than the next one if the next different letter is larger.
    change = np.flatnonzero(values[1:] != values[:-1])
    run_end = change[np.minimum(np.searchsorted(change, np.arange(n - 1)), len(change) - 1)] if n > 1 else np.zeros(0, int)
    smaller = np.append(values[run_end] < values[run_end + 1], True) if n > 1 else np.ones(1, bool)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = list(accumulate(np.bincount(values, minlength=letters).tolist()))
    starts = [0, *ends[:-1]]
    is_smaller = smaller.tolist()

    def induce(order: list[int]) -> list[int]:
        found = [0] * n  # 0 also means empty: the suffix at 0 has nothing before it to induce
        free = ends.copy()
        for i in reversed(order):
            free[text[i]] -= 1
            found[free[text[i]]] = i
        free = starts.copy()
        for i in found:  # grows while it is read: larger suffixes come after the ones that induce them
            if i and not is_smaller[i - 1]:
                letter = text[i - 1]
                found[free[letter]] = i - 1
                free[letter] += 1
        free = ends.copy()
        for at in range(n - 1, -1, -1):
            i = found[at]
            if i and is_smaller[i - 1]:
                letter = text[i - 1]
                free[letter] -= 1
                found[free[letter]] = i - 1
        return found

    if len(leftmost) == 0:
        return induce([n - 1])
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = np.array(induce(leftmost.tolist()))
    order = order[is_leftmost[order]]
    following = np.append(leftmost[1:], n - 1)  # each substring reaches to the next leftmost smaller suffix
    place = np.empty(n, np.int64)
    place[leftmost] = np.arange(len(leftmost))
    names, name, last = [0] * len(leftmost), 0, None
    for i in order.tolist():
        at = int(place[i])
        substring = text[i : int(following[at]) + 1]
        name += substring != last
        names[at], last = name - 1, substring
    if name < len(leftmost):
        ranked = np.array(suffix_array(names, name))
    else:
        ranked = np.argsort(names)
    return induce(leftmost[ranked].tolist())


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """For each position, how long its suffix agrees with the one sorted just before it."""
    before = [0] * len(text)
    for earlier, later in zip(order, order[1:]):
        before[later] = earlier
    out, length, first = [0] * len(text), 0, order[0]
    for i, j in enumerate(before):
        if i == first:
            length = 0
            continue
        while text[i + length] == text[j + length]:
            length += 1
        out[i] = length
        if length:
            length -= 1
    return out
