"""BM25 inverted index over test items, searched by block-max WAND.

A passage is the query and test items are the documents. An item's score is
divided by the score that its own text would reach, so that one threshold suits
short and long items: 1 means that the passage has all of the item's terms.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

# Blocks that an index has at most; small indexes have one for each item.
BLOCKS = 256
K1, B = 1.2, 0.75


@dataclass
class Postings:
    """Items that hold a term, in order, with their score parts; the highest part per block and overall."""

    items: list[int] = field(default_factory=list)
    parts: list[float] = field(default_factory=list)
    block_max: dict[int, float] = field(default_factory=dict)
    highest: float = 0.0

    def close(self, block: int) -> None:
        for item, part in zip(self.items, self.parts):
            self.block_max[item // block] = max(part, self.block_max.get(item // block, 0.0))
        self.highest = max(self.parts)


class ItemIndex:
    """Postings by term number; ``terms`` maps a word to its number."""

    def __init__(self, items: list[list[str]]):
        self.size = len(items)
        self.block = max(1, -(-len(items) // BLOCKS))
        counts = [Counter(words) for words in items]
        holders = Counter(w for c in counts for w in c)
        mean = sum(map(len, items)) / max(1, len(items))
        rarity = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in holders.items()}
        self.terms = {w: i for i, w in enumerate(holders)}
        self.postings = [Postings() for _ in holders]
        for k, (words, c) in enumerate(zip(items, counts)):
            spread = K1 * (1 - B + B * len(words) / mean) if words else 1
            parts = {w: rarity[w] * n * (K1 + 1) / (n + spread) for w, n in c.items()}
            whole = sum(parts.values())
            for w, part in parts.items():
                self.postings[self.terms[w]].items.append(k)
                self.postings[self.terms[w]].parts.append(part / whole)
        for p in self.postings:
            p.close(self.block)

    def block_bounds(self) -> np.ndarray:
        """For each term and block of items, the highest score part: a passage's rows add up to a bound for each block."""
        out = np.zeros((len(self.postings), -(-self.size // self.block)), np.float32)
        for t, p in enumerate(self.postings):
            np.maximum.at(out[t], np.array(p.items) // self.block, np.array(p.parts, np.float32))
        return out

    def search(self, terms: set[int], least: float) -> list[tuple[int, float]]:
        """All items that score ``least`` or more for a passage with ``terms``, with their scores."""
        # A cursor is [item, place, postings]; cursors that are used up leave the list.
        cursors = [[self.postings[t].items[0], 0, self.postings[t]] for t in terms]
        out = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, -1
            for i, c in enumerate(cursors):
                bound += c[2].highest
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # Tighter: the highest parts of just the block that holds the item.
            block = item // self.block
            bound = sum(c[2].block_max.get(block, 0.0) for c in cursors[: pivot + 1])
            until = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
            if bound < least:
                target = max(item + 1, min(until, (block + 1) * self.block))
            else:
                score = 0.0
                for c in cursors[: pivot + 1]:
                    p = c[2]
                    at = bisect_left(p.items, item, c[1])
                    if at < len(p.items) and p.items[at] == item:
                        score += p.parts[at]
                if score >= least:
                    out.append((item, score))
                target = item + 1
            for c in cursors[: pivot + 1]:
                c[1] = bisect_left(c[2].items, target, c[1])
                c[0] = c[2].items[c[1]] if c[1] < len(c[2].items) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return out
