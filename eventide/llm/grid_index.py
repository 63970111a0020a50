"""A compressed quadtree over a grid of terms and documents, searched best-first.

A cell of the grid is a term's impact on a document's score.  Each level of the
tree halves the ranges of terms and of documents; a node keeps the highest
impact below it, and only nodes that hold a cell exist.  A query follows the
rows of its terms down the tree together: the highest impacts of its terms in a
range of documents add up to a bound for every document there, so ranges are
opened in the order of their bounds until none can reach the results.
"""

from __future__ import annotations

import numpy as np

# Ranges opened in one step.
STEP = 256


def interleave(terms: np.ndarray, documents: np.ndarray, levels: int) -> np.ndarray:
    """Position of cells in the order of the tree: a bit of the term, then one of the document."""
    key = np.zeros(len(terms), np.int64)
    for bit in range(levels):
        key |= (terms >> bit & 1) << (2 * bit + 1) | (documents >> bit & 1) << (2 * bit)
    return key


class GridIndex:
    """Index of the impacts (positive) of terms 0.. on documents 0..; each cell occurs once."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        top = max(int(terms.max(initial=0)), int(documents.max(initial=0)))
        self.levels = top.bit_length()
        key = interleave(terms.astype(np.int64), documents.astype(np.int64), self.levels)
        order = np.argsort(key)
        key, best = key[order], impacts[order].astype(np.int64)
        # From the cells up: each level's nodes, their highest impacts and their four children.
        bests, children = [best], [np.full((len(key), 4), -1, np.int32)]
        for _ in range(self.levels):
            parent = key >> 2
            first = np.flatnonzero(np.diff(parent, prepend=-1))
            below = np.full((len(first), 4), -1, np.int32)
            below[np.cumsum(np.diff(parent, prepend=-1) != 0) - 1, key & 3] = np.arange(len(key))
            best = np.maximum.reduceat(best, first) if len(first) else best
            key = parent[first]
            bests.append(best)
            children.append(below)
        # All levels in one table, the root first; node 0 stands for "no cell here".
        self.best = np.concatenate([[0], *reversed(bests)])
        base, tables = 1, [np.zeros((1, 4), np.int32)]
        for below in reversed(children):
            base += len(below)
            tables.append(np.where(below < 0, 0, below + base).astype(np.int32))
        self.children = np.concatenate(tables)

    def search(self, terms: np.ndarray, repeats: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The `most` documents with the highest sums of impacts, and these sums.

        Sums above 0 only, highest first, equal ones by ascending document.
        `terms` are distinct; each counts `repeats` times.
        """
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.best) < 2 or not len(terms):
            return found
        nodes = np.ones((1, len(terms)), np.int32)  # of each open range: its node in each term's row
        bounds, depths, ranges = self.best[nodes] @ repeats, np.zeros(1, np.int64), np.zeros(1, np.int64)
        needed = 1
        while len(bounds):
            order = np.argpartition(-bounds, STEP)[:STEP] if len(bounds) > STEP else slice(None)
            chosen = nodes[order], bounds[order], depths[order], ranges[order]
            rest = np.ones(len(bounds), bool)
            rest[order] = False
            whole = chosen[2] == self.levels
            if whole.any():
                documents = np.concatenate([found[0], chosen[3][whole]])
                scores = np.concatenate([found[1], chosen[1][whole]])
                best = np.lexsort((documents, -scores))[:most]
                found = documents[best], scores[best]
                if len(best) == most:
                    needed = int(found[1][-1])  # an equal sum can still win by its document
            opened, depth, at = (x[~whole] for x in (chosen[0], chosen[2], chosen[3]))
            half = terms >> (self.levels - 1 - depth)[:, None] & 1
            new = [self.children[opened, 2 * half + side] for side in (0, 1)]
            nodes = np.concatenate([nodes[rest], *new])
            bounds = np.concatenate([bounds[rest], *(self.best[x] @ repeats for x in new)])
            depths = np.concatenate([depths[rest], depth + 1, depth + 1])
            ranges = np.concatenate([ranges[rest], 2 * at, 2 * at + 1])
            keep = bounds >= needed
            nodes, bounds, depths, ranges = nodes[keep], bounds[keep], depths[keep], ranges[keep]
        return found
