"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in sorted order; the empty suffix comes first.

    Suffixes are grouped by their longest Lyndon prefix. Groups are taken from
    the highest down: each member points to the nearest suffix before it in a
    lower group, whose prefix then grows by the member's. Such suffixes move up
    into a group of their own, the higher the more members they collect. In the
    end the sorted suffixes are read off from the lowest: a suffix sends those it
    ends the prefix of to the next free places of their groups.
    """
    n = len(text) + 1
    t = [c + 1 for c in text]
    t.append(0)
    counts = [0] * (max(t) + 1)
    for c in t:
        counts[c] += 1
    first = [0, *accumulate(counts)]
    group = [first[c] for c in t]  # a group is known by its first place
    last = [0] * n
    for c, k in enumerate(counts):
        if k:
            last[first[c]] = first[c] + k - 1
    order = sorted(range(n), key=t.__getitem__)
    place = [0] * n
    for k, i in enumerate(order):
        place[i] = k
    before = [-1] * n
    top = n - 1
    while top >= 0:
        g = group[order[top]]
        reached: dict[int, int] = {}
        for i in sorted(order[g:top + 1]):
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        top = g - 1
        by_count = defaultdict(list)
        for j, k in reached.items():
            by_count[k].append(j)
        for k in sorted(by_count, reverse=True):
            ends: dict[int, int] = {}
            for j in by_count[k]:
                h = group[j]
                e = last[h]
                ends.setdefault(h, e)
                other, at = order[e], place[j]
                order[at], order[e] = other, j
                place[other], place[j] = at, e
                last[h] = e - 1
            starts = {h: last[h] + 1 for h in ends}
            for j in by_count[k]:
                group[j] = starts[group[j]]
            for h, e in ends.items():
                last[starts[h]] = e
    free = list(range(n))  # by group: the next free place
    out = [n - 1] * n
    done = [False] * n
    done[n - 1] = True
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not done[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            done[j] = True
            j = before[j]
    return out
