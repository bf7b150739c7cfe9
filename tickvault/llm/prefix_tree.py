"""A radix tree over sorted shingle sets that answers Jaccard searches and merges what it links."""

from __future__ import annotations

import numpy as np


class Node:
    """Sets that begin alike: ``label`` continues the path, ``ends`` are sets that stop here."""

    __slots__ = ("children", "depth", "ends", "label", "longest", "one", "shortest")

    def __init__(self, label: np.ndarray, depth: int):
        self.label, self.depth = label, depth  # depth: keys on the path, the label included
        self.children: dict[int, Node] = {}
        self.ends: list[int] = []
        self.one: int | None = None  # a set here, if all sets here are known to be linked
        self.shortest, self.longest = 1 << 62, 0


class PrefixTree:
    """Links added sets whose Jaccard similarity is at least ``percent`` / 100.

    A search walks the tree with the overlap so far, shared by all sets below a node, and leaves a
    subtree when its sizes and the keys left on either side can't reach the overlap needed, or when
    everything in it is linked with the searching set already.
    """

    def __init__(self, percent: int):
        self.percent, self.root, self.parent = percent, Node(np.zeros(0, np.uint64), 0), []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def add(self, keys: np.ndarray) -> None:
        """Search for the set, link it with all it matches, and store it; sets come in order of size."""
        me = len(self.parent)
        self.parent.append(me)
        if self.root.longest:
            self._search(keys, me)
        self._insert(keys, me)

    def _linked(self, node: Node, me: int) -> bool:
        return node.one is not None and self.find(node.one) == self.find(me)

    def _search(self, keys: np.ndarray, me: int) -> None:
        size, percent = len(keys), self.percent
        visited, waiting = [], [(self.root, 0)]
        while waiting and not self._linked(self.root, me):
            node, shared = waiting.pop()  # shared: keys in common with the node's path
            if self._linked(node, me):
                continue
            visited.append(node)
            for other in node.ends[:1]:
                if 100 * shared >= percent * (size + node.depth - shared):
                    self.parent[self.find(other)] = self.find(me)
            for child in node.children.values():
                if 100 * child.longest < percent * size or self._linked(child, me):
                    continue
                at = np.searchsorted(keys, child.label)
                left = size - int(at[-1])  # own keys from the path's last key on
                at[at == size] = size - 1
                common = shared + int(np.count_nonzero(keys[at] == child.label))
                most = common + min(left, child.longest - child.depth)
                if (100 + percent) * most >= percent * (size + child.shortest):
                    waiting.append((child, common))
        for node in reversed(visited):  # children before parents
            if node.one is None:
                below = [c.one for c in node.children.values()] + node.ends
                if None not in below and len({self.find(x) for x in below}) == 1:
                    node.one = below[0]

    def _insert(self, keys: np.ndarray, me: int) -> None:
        node, size, depth = self.root, len(keys), 0
        while True:
            if node.longest and not self._linked(node, me):
                node.one = None
            elif not node.longest:
                node.one = me
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            if depth == size:
                node.ends.append(me)
                return
            child = node.children.get(int(keys[depth]))
            if child is None:
                child = node.children[int(keys[depth])] = Node(keys[depth:], size)
            else:
                n = min(len(child.label), size - depth)
                differ = np.flatnonzero(child.label[:n] != keys[depth:depth + n])
                n = int(differ[0]) if len(differ) else n
                if n < len(child.label):  # split the label where the sets part
                    top = node.children[int(keys[depth])] = Node(child.label[:n], depth + n)
                    child.label = child.label[n:]
                    top.children[int(child.label[0])] = child
                    top.one, top.shortest, top.longest = child.one, child.shortest, child.longest
                    child = top
            node, depth = child, child.depth
