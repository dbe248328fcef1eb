"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int], letters: int) -> list[int]:
    """Starts of the suffixes of ``text`` in order, in linear time.  Letters are 1 to ``letters`` - 1.

    A suffix is smaller (S) or larger (L) than the one after it.  The substrings between
    leftmost S positions are sorted by induction and named by rank; if two are equal, the
    string of names is sorted the same way.  Their order then induces that of all suffixes.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    smaller = bytearray(n + 1)
    smaller[n] = 1
    for i in range(n - 2, -1, -1):
        a, b = text[i], text[i + 1]
        if a < b or (a == b and smaller[i + 1]):
            smaller[i] = 1
    sizes = [0] * letters
    for a in text:
        sizes[a] += 1
    heads, tails, total = [0] * letters, [0] * letters, 0
    for a, size in enumerate(sizes):
        heads[a] = total
        total += size
        tails[a] = total
    leftmost = [i for i in range(1, n) if smaller[i] and not smaller[i - 1]]

    def induce(ordered: list[int]) -> list[int]:
        """All suffixes from the leftmost S ones, which are given in order."""
        found = [-1] * n
        at = tails.copy()
        for i in reversed(ordered):
            at[text[i]] -= 1
            found[at[text[i]]] = i
        at = heads.copy()
        a = text[n - 1]  # the last suffix is an L one, and the smallest of its letter
        found[at[a]] = n - 1
        at[a] += 1
        for i in found:
            if i > 0 and not smaller[i - 1]:
                a = text[i - 1]
                found[at[a]] = i - 1
                at[a] += 1
        at = tails.copy()
        for j in range(n - 1, -1, -1):
            i = found[j]
            if i > 0 and smaller[i - 1]:
                a = text[i - 1]
                at[a] -= 1
                found[at[a]] = i - 1
        return found

    if not leftmost:
        return induce(leftmost)
    ends = dict(zip(leftmost, [*(i + 1 for i in leftmost[1:]), n], strict=True))
    names, name, before = {}, 0, None
    for i in induce(leftmost):
        if i in ends:
            part = text[i : ends[i]]
            if part != before or ends[i] == n:
                name += 1
                before = part if ends[i] < n else None
            names[i] = name
    if name < len(leftmost):
        order = [leftmost[i] for i in suffix_array([names[i] for i in leftmost], name + 1)]
    else:
        order = sorted(leftmost, key=names.__getitem__)
    return induce(order)


def common_prefixes(text: Sequence[int], order: list[int]) -> list[int]:
    """For each suffix, in text order, how many letters it shares with the one before it in ``order``."""
    n = len(text)
    before = [-1] * n
    for a, b in zip(order, order[1:], strict=False):
        before[b] = a
    shared, size = [0] * n, 0
    for i, j in enumerate(before):
        if j < 0:
            size = 0
            continue
        most = n - max(i, j)
        while size < most and text[i + size] == text[j + size]:
            size += 1
        shared[i] = size
        size -= size > 0
    return shared
