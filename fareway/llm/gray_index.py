"""A hierarchical index over bit codes in Gray order.

Codes sorted by Gray rank differ little from their neighbours.  Runs of
neighbours form a node that keeps the bits its members share (mask and
pattern); runs of nodes form the nodes above.  Two nodes differ at least in the
shared bits in which their patterns differ, so a pair of whole groups is passed
over as soon as these exceed the allowed distance, and at most in these and the
bits that either does not share, so a pair of groups can also be linked whole.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Forest:
    """Union-find over positions, with whole arrays of links at a time."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.label[self.label]
                if np.array_equal(up, self.label):
                    break
                self.label = up


def _levels(codes: np.ndarray, cells: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Nodes from the codes up to one root for each cell.

    Each level has `mask`, `pattern`, `cell`, the positions `first` to `last`
    that it covers, and `child` and `children` on the level below.
    """
    places = np.arange(len(codes))
    full = np.full(len(codes), ~np.uint64(0))
    levels = [{"mask": full, "pattern": codes, "cell": cells, "first": places, "last": places + 1}]
    while True:
        below = levels[-1]
        cell = below["cell"]
        begins = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        if len(begins) == len(cell):
            return levels
        sizes = np.diff(np.r_[begins, len(cell)])
        within = np.arange(len(cell)) - np.repeat(begins, sizes)
        child = np.flatnonzero(within % FAN_OUT == 0)
        children = np.diff(np.r_[child, len(cell)])
        both = np.bitwise_and.reduceat(below["pattern"], child)
        either = np.bitwise_or.reduceat(below["pattern"], child)
        mask = np.bitwise_and.reduceat(below["mask"], child) & ~(both ^ either)
        levels.append(
            {
                "mask": mask,
                "pattern": both & mask,
                "cell": cell[child],
                "first": below["first"][child],
                "last": below["last"][child + children - 1],
                "child": child,
                "children": children,
            }
        )


def link_near(codes: np.ndarray, cells: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the first position connected with it inside its cell.

    `codes` (unsigned 64-bit) are sorted by `cells`, then by Gray rank.  Codes
    of a cell are linked if they differ in at most `max_bits` bits.
    """
    forest = Forest(len(codes))
    if not len(codes):
        return forest.label
    levels = _levels(codes, cells)
    roots = np.arange(len(levels[-1]["mask"]))
    todo = [(len(levels) - 1, roots[at : at + PAIRS_AT_ONCE], roots[at : at + PAIRS_AT_ONCE]) for at in range(0, len(roots), PAIRS_AT_ONCE)]
    steps = np.arange(FAN_OUT)
    while todo:
        depth, a, b = todo.pop()
        level = levels[depth]
        shared = level["mask"][a] & level["mask"][b]
        least = np.bitwise_count((level["pattern"][a] ^ level["pattern"][b]) & shared)
        most = least + np.bitwise_count(~shared)
        whole = most <= max_bits
        if whole.any():
            for side in (a[whole], b[whole]):
                first, size = level["first"][side], level["last"][side] - level["first"][side]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                forest.link(np.repeat(first, size), np.repeat(first, size) + offset)
            forest.link(level["first"][a[whole]], level["first"][b[whole]])
        if depth == 0:
            continue
        go_on = (least <= max_bits) & ~whole
        a, b = a[go_on], b[go_on]
        if not len(a):
            continue
        i = level["child"][a][:, None, None] + steps[None, :, None]
        j = level["child"][b][:, None, None] + steps[None, None, :]
        there = (steps[None, :, None] < level["children"][a][:, None, None]) & (steps[None, None, :] < level["children"][b][:, None, None]) & (i <= j)
        i, j = np.broadcast_to(i, there.shape)[there], np.broadcast_to(j, there.shape)[there]
        todo += [(depth - 1, i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]) for at in range(0, len(i), PAIRS_AT_ONCE)]
    return forest.label
