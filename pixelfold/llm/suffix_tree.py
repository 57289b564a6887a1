"""Suffix trees of integer sequences (Ukkonen, 1995) and constant-time longest common extensions.

A tree is walked once along its Euler tour. Of the tour only what later queries need is kept: the suffixes in
the order in which their leaves come up, and between neighbouring leaves the least depth that the tour
reaches, which is that of their lowest common ancestor. The depth for any two suffixes is the least value
between their leaves, read from a table of minima over ranges of 1, 2, 4, ... leaves.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """``codes`` are integers from 1 on; 0 is the end mark that closes the sequence."""

    def __init__(self, codes: list[int]):
        self.codes = [*codes, 0]
        self.base = max(self.codes) + 1
        self._build()
        self.order, depths = self._tour(reverse=False)
        self.rank = ranks(self.order)
        self.minima = [np.array(depths[1:], np.int32)]
        while (half := 1 << len(self.minima) - 1) < len(self.minima[-1]):
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _build(self) -> None:
        """Adds the sequence from left to right. ``edges`` leads from a node and the first code of an edge to
        the node below; an edge holds ``codes[begin[node]:end[node]]``, leaves to the end."""
        codes, base, n = self.codes, self.base, len(self.codes)
        edges: dict[int, int] = {}
        begin, end, link = [0], [0], [0]
        node = edge = length = open_suffixes = 0
        for i, code in enumerate(codes):
            open_suffixes += 1
            waiting = 0  # the inner node made last, which still needs its suffix link
            while open_suffixes:
                if not length:
                    edge = i
                key = node * base + codes[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(begin)
                    begin.append(i)
                    end.append(n)
                    link.append(0)
                    if waiting:
                        link[waiting] = node
                    waiting = 0
                else:
                    size = end[below] - begin[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    start = begin[below]
                    if codes[start + length] == code:
                        if waiting:
                            link[waiting] = node
                        length += 1
                        break
                    split = len(begin)
                    edges[key] = split
                    edges[split * base + code] = split + 1
                    edges[split * base + codes[start + length]] = below
                    begin += [start, i]
                    end += [start + length, n]
                    link += [0, 0]
                    begin[below] = start + length
                    if waiting:
                        link[waiting] = split
                    waiting = split
                open_suffixes -= 1
                if not node and length:
                    length -= 1
                    edge = i - open_suffixes + 1
                elif node:
                    node = link[node]
        keys = np.fromiter(edges, np.int64, len(edges))
        by_key = np.argsort(keys)
        self.below = np.fromiter(edges.values(), np.int64, len(edges))[by_key].tolist()
        self.first = np.searchsorted(keys[by_key], np.arange(len(begin) + 1) * base).tolist()
        self.closes = [codes[b] == 0 for b in begin]
        self.size = (np.array(end) - np.array(begin)).tolist()

    def _tour(self, reverse: bool) -> tuple[list[int], list[int]]:
        """The suffixes' starts in sorted order, each with the length it shares with the one before. With
        ``reverse``, codes are compared the other way round; the end mark is the least either way."""
        first, below, size, n = self.first, self.below, self.size, len(self.codes)
        order, shared = [], []
        stack = [(0, 0, 0)]  # node, depth of its parent, depth shared with the leaf before it
        while stack:
            node, above, common = stack.pop()
            depth = above + size[node]
            a, b = first[node], first[node + 1]
            if a == b:
                order.append(n - depth)
                shared.append(common)
                continue
            children = below[a:b]
            if reverse:
                mark = self.closes[children[0]]
                children = children[:1] + children[:0:-1] if mark else children[::-1]
            stack += [(child, depth, depth) for child in children[:0:-1]]
            stack.append((children[0], depth, common))
        return order, shared

    def reverse_rank(self) -> np.ndarray:
        return ranks(self._tour(reverse=True)[0])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes the suffixes at ``a`` and at ``b``, never the same, have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return found


def ranks(order: list[int]) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank
