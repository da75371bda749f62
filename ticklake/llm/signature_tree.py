"""Signature trees: find the linked sets in one block without comparing every pair.

Sets are leaves; each node above holds the OR of its sets' bitmaps and the range of their
sizes. Two nodes are walked together. A pair of nodes is left when even the largest
overlap that bitmaps and sizes allow is too small, or when all their sets are linked
already, since one more link would not change the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
#: Bits of all leaves together, at most. Shorter bitmaps rule out fewer pairs but lose none.
TREE_BITS = 2**30


@dataclass
class Node:
    first: int
    last: int
    bits: np.ndarray
    least: int
    most: int
    #: Most elements of a set that share a bit with another element of it.
    doubled: int
    children: list[Node]


class SignatureTrees:
    def __init__(self, sets: list[np.ndarray], percent: int):
        # Sets of like size that start with the same small hashes are likely alike.
        self.order = sorted(range(len(sets)), key=lambda i: (len(sets[i]).bit_length(), sets[i][0], len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        self.percent = percent
        self.labels = np.arange(len(sets))
        wanted = (4 * max(map(len, sets), default=1)).bit_length()
        self.width = 1 << max(6, min(wanted, (TREE_BITS // max(1, len(sets))).bit_length() - 1))

    def tree(self, first: int, last: int) -> Node:
        """The tree over sets ``first`` to ``last`` of the sorted order."""
        level = []
        for i in range(first, last):
            bits = np.zeros(self.width, dtype=bool)
            bits[self.sets[i] & np.uint64(self.width - 1)] = True
            n = len(self.sets[i])
            level.append(Node(i, i + 1, np.packbits(bits).view(np.uint64), n, n, n - int(bits.sum()), []))
        while len(level) > 1:
            groups = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
            level = [
                Node(g[0].first, g[-1].last, np.bitwise_or.reduce([c.bits for c in g]), min(c.least for c in g), max(c.most for c in g), max(c.doubled for c in g), g)
                for g in groups
            ]
        return level[0]

    def _may_link(self, a: Node, b: Node) -> bool:
        if 100 * min(a.most, b.most) < self.percent * max(a.least, b.least):
            return False
        if self.labels[a.first] == self.labels[b.first]:
            both = np.concatenate([self.labels[a.first : a.last], self.labels[b.first : b.last]])
            if (both == both[0]).all():
                return False
        overlap = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.doubled, b.doubled)
        return (100 + self.percent) * overlap >= self.percent * (a.least + b.least)

    def _compare(self, i: int, j: int) -> None:
        a, b = self.sets[i], self.sets[j]
        both = np.sort(np.concatenate([a, b]))
        overlap = int((both[1:] == both[:-1]).sum())
        if 100 * overlap >= self.percent * (len(a) + len(b) - overlap):
            low, high = sorted((self.labels[i], self.labels[j]))
            self.labels[self.labels == high] = low

    def across(self, a: Node, b: Node) -> None:
        """Link the sets of ``a`` with those of ``b``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if not self._may_link(a, b):
                continue
            if not a.children and not b.children:
                self._compare(a.first, b.first)
            elif a.last - a.first >= b.last - b.first:
                todo += [(c, b) for c in a.children]
            else:
                todo += [(a, c) for c in b.children]

    def within(self, node: Node) -> None:
        """Link the sets of ``node`` with each other."""
        for i, child in enumerate(node.children):
            self.within(child)
            for other in node.children[:i]:
                self.across(other, child)


def linked(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> np.ndarray:
    """A label for each set; linked sets share it, directly or through others. With
    ``sides`` (booleans) only links between the two sides are searched."""
    trees = SignatureTrees(sets, percent)
    if sides is None or sides.all() or not sides.any():
        trees.within(trees.tree(0, len(sets)))
    else:
        trees.order = sorted(trees.order, key=lambda i: bool(sides[i]))
        trees.sets = [sets[i] for i in trees.order]
        middle = int((~sides).sum())
        trees.across(trees.tree(0, middle), trees.tree(middle, len(sets)))
    out = np.empty(len(sets), dtype=np.int64)
    out[trees.order] = trees.labels
    return out
