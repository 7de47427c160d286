"""Suffix arrays in linear time by grouping suffixes (after Baier).

Every suffix starts with a longest Lyndon word.  The first phase groups suffixes
by it: groups are taken in descending order, and each of their suffixes
lengthens the word of the previous smaller suffix, which moves up within its own
group.  The second phase walks the finished order from its start and emits, into
the next free place of their groups, the suffixes that end where the current one
begins.  No text is renamed and nothing recurses.
"""

from __future__ import annotations

from collections.abc import Sequence


def _initial_groups(text: Sequence[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Suffixes in order of their first symbol; each one's group (its first place); group sizes."""
    order = sorted(range(len(text)), key=text.__getitem__)
    group, sizes, first, last = [0] * len(text), {}, 0, None
    for place, suffix in enumerate(order):
        if text[suffix] != last:
            first, last = place, text[suffix]
            sizes[first] = 0
        sizes[first] += 1
        group[suffix] = first
    return order, group, sizes


def group_suffixes(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """For each suffix its group's first place in the suffix array, and the previous smaller suffix (or -1)."""
    order, group, sizes = _initial_groups(text)
    place = [0] * len(text)
    for at, suffix in enumerate(order):
        place[suffix] = at
    previous = [-1] * len(text)
    end = len(text)
    while end:
        first = group[order[end - 1]]
        lengthened: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = previous[before]
            previous[suffix] = before
            if before >= 0:
                lengthened[before] = lengthened.get(before, 0) + 1
        by_group: dict[int, list[tuple[int, int]]] = {}
        for suffix, times in lengthened.items():
            by_group.setdefault(group[suffix], []).append((times, suffix))
        for own, moving in by_group.items():
            moving.sort(reverse=True)
            top = own + sizes[own]
            sizes[own] -= len(moving)
            at = 0
            while at < len(moving):
                times, upper = moving[at][0], top
                while at < len(moving) and moving[at][0] == times:
                    suffix = moving[at][1]
                    top -= 1
                    other, free = order[top], place[suffix]
                    order[top], order[free] = suffix, other
                    place[suffix], place[other] = top, free
                    at += 1
                for k in range(top, upper):
                    group[order[k]] = top
                sizes[top] = upper - top
        end = first
    return group, previous


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order.  The last symbol must be smaller than all others."""
    if not text:
        return []
    group, previous = group_suffixes(text)
    free = list(range(len(text)))
    waiting = bytearray(b"\x01") * len(text)
    out = [0] * len(text)
    out[0] = len(text) - 1
    waiting[-1] = 0
    for at in range(len(text)):
        suffix = out[at] - 1
        while suffix >= 0 and waiting[suffix]:
            waiting[suffix] = 0
            first = group[suffix]
            out[free[first]] = suffix
            free[first] += 1
            suffix = previous[suffix]
    return out
