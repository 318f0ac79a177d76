"""Repeated substrings of a set of strings: a Burrows-Wheeler transform and its threshold-bounded interval expansion."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start of every suffix in order; the strings' ends, at `ends`, sort first and by place, and are all different."""
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    bits = int(rank.max()).bit_length()
    step = 63 // bits
    padded = np.concatenate((rank, np.zeros(step, dtype=np.int64)))
    keys = np.zeros(len(text), dtype=np.int64)
    for k in range(step):
        keys = (keys << bits) | padded[k : k + len(text)]
    order = np.argsort(keys)
    slots = np.arange(len(text))
    keys = keys[order]
    rank = np.zeros(len(text) + 1, dtype=np.int64)
    members = order
    while True:
        fresh = np.ones(len(members), dtype=bool)
        fresh[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(fresh)
        sizes = np.diff(first, append=len(members))
        rank[members] = np.repeat(slots[first], sizes)
        open_ = np.repeat(sizes > 1, sizes)  # only suffixes that are not told apart yet are sorted on
        if not open_.any():
            return order
        members, slots = members[open_], slots[open_]
        keys = (rank[members] << 32) | rank[np.minimum(members + step, len(text))]
        new = np.argsort(keys)
        members, keys = members[new], keys[new]
        order[slots] = members
        step *= 2


def common_prefix_borders(text: np.ndarray, ends: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix shares fewer than `least` bytes with the one before it in `order`.

    Intervals of suffixes that begin alike are extended backwards over the transform, breadth first. Those of
    length n + 1 whose end is not a border yet make it one with a common prefix of n, so that these values come
    in increasing order and the expansion stops when all below `least` are known.
    """
    n, strings = len(text), len(ends)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    before = text.astype(np.int64)[order - 1]  # the transform; strings' starts have no byte before them
    starts_string = np.zeros(n, dtype=bool)
    starts_string[place[np.concatenate(([0], ends[:-1] + 1))]] = True
    before[starts_string] = 256
    back = place[order - 1]
    by_byte = np.argsort(before.astype(np.uint16), kind="stable")
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous, following = np.full(n, -1, dtype=np.int64), np.full(n, n, dtype=np.int64)
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    border = np.zeros(n + 1, dtype=bool)
    border[: strings + 1] = border[n] = True
    low, high = np.array([0]), np.array([n])  # intervals of several suffixes
    single = np.zeros(0, dtype=np.int64)  # intervals of one
    for length in range(least):
        if length == 1:  # every string's end is an interval of its own
            single = np.concatenate((single, np.arange(strings)))
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(owner)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        usable = before[rows] < 256
        rows, owner = rows[usable], owner[usable]
        first, last = previous[rows] < low[owner], following[rows] >= high[owner]
        one, two = rows[first], rows[last]
        one = one[np.argsort(owner[first] * 256 + before[one])]
        two = two[np.argsort(owner[last] * 256 + before[two])]
        low, high = back[one], back[two] + 1
        new = ~border[high] | ((high == n) & (length == 0))
        low, high = low[new], high[new]
        single = back[single[~starts_string[single]]]
        single = single[~border[single + 1]]
        border[high] = border[single + 1] = True
        alone = high - low == 1
        single = np.concatenate((single, low[alone]))
        low, high = low[~alone], high[~alone]
        if not len(low) and not len(single) and length:
            break
    return border[:n]


def earliest_windows(strings: list[bytes], keys: np.ndarray, least: int) -> np.ndarray:
    """For each window of `least` bytes, string by string, whether the same bytes have a smaller key elsewhere.

    A window's key is its string's key plus its place in the string; every string has at least one window.
    """
    lengths = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = starts + lengths
    order = suffix_order(text, ends)
    groups = np.flatnonzero(common_prefix_borders(text, ends, order, least))
    owner = np.repeat(np.arange(len(strings)), lengths + 1)
    inside = np.arange(len(text)) - starts[owner]
    window = inside <= lengths[owner] - least
    values = np.where(window, keys[owner] + inside, np.iinfo(np.int64).max)
    smallest = np.minimum.reduceat(values[order], groups)
    earliest = np.empty(len(text), dtype=np.int64)
    earliest[order] = np.repeat(smallest, np.diff(groups, append=len(text)))
    return (values > earliest)[window]
