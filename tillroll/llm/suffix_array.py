"""Suffix arrays of many short texts at once, by linear grouping.

The first phase sorts the suffixes into groups by their Lyndon prefix: it takes the groups in
descending order, points each suffix to the closest suffix before it in a lower group, and
lifts what is pointed to into new groups. The second phase emits the final order in one
ascending sweep along the same pointers, without renaming and without recursion. Both phases
take the same step in all texts at once, so that a step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def suffix_arrays(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Suffix order of each text, as positions in ``symbols``, text after text.

    ``symbols`` holds the texts in a row; each ends with a symbol that is smaller than all
    others in it.
    """
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    ends = np.cumsum(lengths)
    offsets = ends - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    key = text * (int(symbols.max()) + 1) + symbols
    at = np.argsort(key, kind="stable")
    place = np.empty(n, np.int64)
    place[at] = np.arange(n)
    heads = np.flatnonzero(np.diff(key[at], prepend=-1))
    size = np.zeros(n, np.int64)
    size[heads] = np.diff(np.append(heads, n))
    group = np.repeat(heads, size[heads])[place]
    before = np.arange(n) - 1
    before[offsets] = -1
    prev = np.full(n, -1)
    lifted = np.zeros(n, bool)
    cursor = ends - 1
    open_ = np.arange(len(lengths))
    while len(open_):
        top = cursor[open_]
        low = group[at[top]]
        members, own = at[spread(low, top - low + 1)], np.repeat(low, top - low + 1)
        cursor[open_] = low - 1
        open_ = open_[low > offsets[open_]]
        # Closest earlier suffix in a lower group; higher groups already know theirs.
        found = before[members]
        wait = np.flatnonzero((found >= 0) & (group[found] >= own))
        while len(wait):
            here = found[wait]
            found[wait] = np.where(group[here] > own[wait], prev[here], before[here])
            wait = wait[(found[wait] >= 0) & (group[found[wait]] >= own[wait])]
        prev[members] = found
        lift, times = np.unique(found[found >= 0], return_counts=True)
        if not len(lift):
            continue
        # Those pointed to move to the top of their group, the ones pointed to more often higher.
        order = np.lexsort((times, group[lift]))
        lift, times = lift[order], times[order]
        home = group[lift]
        first = np.flatnonzero(np.diff(home, prepend=-1))
        moved = np.diff(np.append(first, len(lift)))
        floor = home[first] + size[home[first]] - moved
        target = spread(floor, moved)
        lifted[lift] = True
        old = place[lift]
        gaps = old[old < np.repeat(floor, moved)]
        staying = at[target]
        staying = staying[~lifted[staying]]
        at[gaps], place[staying] = staying, gaps
        at[target], place[lift] = lift, target
        lifted[lift] = False
        size[home[first]] -= moved
        heads = np.flatnonzero((np.diff(home, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
        counts = np.diff(np.append(heads, len(lift)))
        size[target[heads]] = counts
        group[lift] = np.repeat(target[heads], counts)
    order = np.full(n, -1)
    order[offsets] = ends - 1
    done = np.zeros(n, bool)
    done[ends - 1] = True
    free = np.arange(n)
    for step in range(int(lengths.max())):
        here = before[order[offsets[lengths > step] + step]]
        while len(here):
            here = here[here >= 0]
            here = here[~done[here]]
            spot = free[group[here]]
            order[spot] = here
            free[group[here]] += 1
            done[here] = True
            here = prev[here]
    return order
