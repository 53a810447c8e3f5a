"""Suffix sorting in linear time by groups of equal Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Each suffix's group and the previous suffix in a lower group (-1: none).

    A group is named by its first place in the suffix array. Groups start as
    suffixes with the same first character and are processed from the highest to
    the lowest. The suffixes that a group's previous-smaller pointers lead to
    have that group's prefix right behind their own; they leave their group for
    a new one just above it, the higher the more often they are pointed to. At
    the end the suffixes of a group share their longest Lyndon prefix.
    """
    size = len(text)
    group, previous = [0] * size + [-1], [-1] * size
    members: list[list[int]] = [[]] * size
    sizes, start_of_end = [0] * size, [0] * (size + 1)
    by_character = defaultdict(list)
    for at, character in enumerate(text):
        by_character[character].append(at)
    place = 0
    for character in sorted(by_character):
        members[place] = found = by_character[character]
        sizes[place] = len(found)
        for at in found:
            group[at] = place
        start_of_end[place + len(found)] = place
        place += len(found)

    end = size
    while end:
        now = start_of_end[end]
        end = now
        found = members[now]
        if len(found) > 1:
            found = [at for at in found if group[at] == now]
            found.sort()
        pointed = []
        for at in found:
            before = at - 1
            while group[before] >= now:
                before = previous[before]
            previous[at] = before
            if before >= 0:
                pointed.append(before)
        groups = {group[at] for at in pointed}
        if len(groups) < 2 and len(set(pointed)) == len(pointed):
            moves = [(old, pointed) for old in groups]
        else:
            moving = defaultdict(list)
            for at, times in Counter(pointed).items():
                moving[times, group[at]].append(at)
            moves = [(old, moving[times, old]) for times, old in sorted(moving, reverse=True)]
        for old, moved in moves:
            count = len(moved)
            if count < sizes[old]:
                new = old + sizes[old] - count
                start_of_end[new + count], start_of_end[new] = new, old
                sizes[old], sizes[new], members[new] = new - old, count, moved
                for at in moved:
                    group[at] = new
    return group, previous


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order of the suffixes.

    Suffixes of one group are ordered by what follows their Lyndon prefix, which
    is a smaller suffix. So each suffix that is emitted, in ascending order, puts
    those whose prefix ends at its start next in their groups.
    """
    group, previous = _lyndon_groups(text)
    size = len(text)
    order, free = [0] * size, list(range(size))
    emitted = -1
    start = size
    while True:
        at = start - 1
        while (own := group[at]) >= 0:
            order[free[own]] = at
            free[own] += 1
            group[at] = -1
            at = previous[at]
        emitted += 1
        if emitted == size:
            return order
        start = order[emitted]
