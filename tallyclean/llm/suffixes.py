"""Suffix arrays in linear time by Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(codes: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``codes`` in ascending order; a suffix precedes those that it begins.

    Suffixes are first grouped by their first code.  Groups are then visited from the
    highest to the lowest.  Each suffix of a group points to the nearest one before it in a
    lower group, whose Lyndon prefix thereby grows by that of the group; suffixes that
    grow alike leave their group together for a new one right above it.  In the end a
    group holds the suffixes with one Lyndon prefix, and their order follows from that of the
    suffixes after those prefixes.  The codes are never renamed and no smaller string is sorted.
    """
    n = len(codes)
    order = sorted(range(n), key=codes.__getitem__)
    place = [0] * n
    group = [0] * n + [-1]  # where the group of a suffix begins in the order; the last entry stands before the text
    size = [0] * (n + 1)
    begin = 0
    for k, i in enumerate(order):
        if codes[i] != codes[order[begin]]:
            begin = k
        place[i], group[i] = k, begin
        size[begin] += 1

    before = [-1] * n + [-1]  # the nearest suffix to the left in a lower group
    top = n - 1
    while top >= 0:
        start = group[order[top]]
        members = order[start : top + 1]
        top = start - 1
        for i in members:
            j = i - 1
            while group[j] > start:
                j = before[j]
            before[i] = j
        for i in members:
            j = before[i]
            if group[j] == start:  # pass over the suffixes of the same group, and let all on the way know
                while group[j] == start:
                    j = before[j]
                while before[i] != j:
                    before[i], i = j, before[i]
        times: dict[int, int] = {}
        for i in members:
            j = before[i]
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        alike: dict[int, list[int]] = {}
        for j, t in times.items():
            alike.setdefault(t, []).append(j)
        for t in sorted(alike, reverse=True):
            for j in alike[t]:  # to the end of what is left of its group
                of = group[j]
                size[of] -= 1
                last, at = of + size[of], place[j]
                other = order[last]
                order[at], order[last], place[other], place[j] = other, j, at, last
            moved = [(j, group[j] + size[group[j]]) for j in alike[t]]
            for _, new in moved:
                size[new] = 0
            for j, new in moved:
                group[j] = new
                size[new] += 1

    found, free, done = [0] * n, list(range(n + 1)), [False] * n + [True]
    for k in range(-1, n):
        j = found[k] - 1 if k >= 0 else n - 1
        while not done[j]:
            found[free[group[j]]] = j
            free[group[j]] += 1
            done[j] = True
            j = before[j]
    return found


def common_lengths(codes: Sequence[int], suffixes: Sequence[int]) -> list[int]:
    """How many codes each suffix shares with the one before it in ``suffixes``; 0 for the first."""
    rank = [0] * len(codes)
    for k, i in enumerate(suffixes):
        rank[i] = k
    shared, n = [0] * len(codes), 0
    for i, k in enumerate(rank):
        if not k:
            n = 0
            continue
        j = suffixes[k - 1]
        while max(i, j) + n < len(codes) and codes[i + n] == codes[j + n]:
            n += 1
        shared[k] = n
        n = max(n - 1, 0)
    return shared
