"""Metric trees over the parts of many vectors, and which codebook entry is nearest to each part.

Trees are grown from the middle out. Anchors far from each other first divide
the points, each taking those nearest to it. Large anchors are divided again,
downwards, and neighbouring ones are joined, upwards, to a single ball. Every
ball keeps the sum and count of its points.

A search hands a list of entries down the tree. A ball strikes those that are
farther than another one from all its points. Once a single entry is left, it
owns the ball, whose points need no look.
"""

from __future__ import annotations

import io
import math
from typing import NamedTuple

import numpy as np

# Points of a ball that isn't divided.
LEAF = 96


class Forest(NamedTuple):
    """One tree for each part position. Balls of all trees are numbered together; ``left`` is -1 where undivided."""

    values: np.ndarray  # vector x part x place in the part, whole numbers
    order: np.ndarray  # part x vector: a ball's points are neighbours here, from ``first`` to before ``last``
    roots: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self._asdict())
        return out.getvalue()

    @classmethod
    def from_bytes(cls, raw: bytes) -> "Forest":
        with np.load(io.BytesIO(raw), allow_pickle=False) as arrays:
            return cls(**{name: arrays[name] for name in cls._fields})


class _Ball(NamedTuple):
    sum: np.ndarray
    count: int
    radius: float
    members: np.ndarray | None
    children: tuple["_Ball", "_Ball"] | None

    @property
    def centre(self) -> np.ndarray:
        return self.sum / self.count


def grow_forest(values: np.ndarray) -> Forest:
    """Trees over ``values`` (vector x part x place), which holds one vector at least."""
    n, parts, width = values.shape
    order = np.zeros((parts, n), np.int32)
    rows: list[tuple] = []

    def lay(ball: _Ball, part: int, at: int) -> int:
        """Number a ball and those below it, and put its points in order from ``at`` on."""
        number = len(rows)
        rows.append(())
        left = right = -1
        if ball.children:
            left = lay(ball.children[0], part, at)
            right = lay(ball.children[1], part, at + ball.children[0].count)
        else:
            order[part, at : at + ball.count] = ball.members
        rows[number] = (part, at, at + ball.count, left, right, ball.radius, ball.sum)
        return number

    roots = [lay(_grow(values[:, p].astype(np.int64), np.arange(n)), p, 0) for p in range(parts)]
    part, first, last, left, right, radius, sums = (np.array(column) for column in zip(*rows))
    return Forest(values, order, np.array(roots), part, first, last, left, right, radius, sums.reshape(-1, width))


def _leaf(points: np.ndarray, members: np.ndarray) -> _Ball:
    own = points[members]
    total = own.sum(axis=0)
    radius = math.sqrt(((own - total / len(own)) ** 2).sum(axis=1).max())
    return _Ball(total, len(own), radius, members, None)


def _grow(points: np.ndarray, members: np.ndarray) -> _Ball:
    if len(members) <= LEAF:
        return _leaf(points, members)
    own = points[members]
    anchor = np.zeros(len(own), np.int64)
    distance = ((own - own[0]) ** 2).sum(axis=1)
    for k in range(1, math.isqrt(len(own))):
        # The point farthest from its anchor becomes the next one, and takes what is nearer to it.
        far = int(distance.argmax())
        if not distance[far]:
            break
        to_new = ((own - own[far]) ** 2).sum(axis=1)
        anchor[to_new < distance] = k
        distance = np.minimum(distance, to_new)
    by_anchor = np.argsort(anchor, kind="stable")
    groups = np.split(members[by_anchor], np.flatnonzero(np.diff(anchor[by_anchor])) + 1)
    if len(groups) == 1:
        return _leaf(points, members)
    return _join([_grow(points, g) for g in groups])


def _join(balls: list[_Ball]) -> _Ball:
    """Join two balls that fit in a small one, until a single ball is left."""
    centres = np.array([b.centre for b in balls])
    radii = np.array([b.radius for b in balls])

    def sizes(k: int) -> np.ndarray:
        return np.sqrt(((centres - centres[k]) ** 2).sum(axis=1)) + radii + radii[k]

    size = np.array([sizes(k) for k in range(len(balls))])
    np.fill_diagonal(size, np.inf)
    gone = np.zeros(len(balls), bool)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        one, two = balls[a], balls[b]
        total, count = one.sum + two.sum, one.count + two.count
        reach = [math.dist(ball.centre, total / count) + ball.radius for ball in (one, two)]
        balls[a] = _Ball(total, count, max(reach), None, (one, two))
        centres[a], radii[a], gone[b] = balls[a].centre, balls[a].radius, True
        fresh = np.where(gone, np.inf, sizes(a))
        fresh[a] = np.inf
        size[a], size[:, a], size[b], size[:, b] = fresh, fresh, np.inf, np.inf
        last = a
    return balls[last]


def _search(forest: Forest, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Balls that one entry owns, these entries, and (ball, entry of each point) for the undivided rest."""
    # Of equal entries the first is always taken.
    live = np.array([np.isin(np.arange(len(b)), np.unique(b, axis=0, return_index=True)[1]) for b in book])
    balls = forest.roots
    owned, owners, rest = [balls[:0]], [balls[:0]], []
    while len(balls):
        count = forest.last[balls] - forest.first[balls]
        entries = book[forest.part[balls]].astype(np.float64)
        away = ((forest.sums[balls] / count[:, None])[:, None] - entries) ** 2
        away = np.where(live, away.sum(axis=2), np.inf)
        best = away.argmin(axis=1)
        rows = np.arange(len(balls))
        apart = np.sqrt(((entries - entries[rows, best][:, None]) ** 2).sum(axis=2))
        nearest = away[rows, best][:, None]
        # How much nearer the best entry is to every point of the ball, at least; the margin covers rounding.
        lead = away - nearest - 2 * forest.radius[balls][:, None] * apart
        live = live & (lead <= 1e-9 * (1 + nearest + apart**2 + forest.radius[balls][:, None] ** 2))
        single = live.sum(axis=1) == 1
        owned.append(balls[single])
        owners.append(best[single])
        whole = ~single & (forest.left[balls] < 0)
        for ball, left in zip(balls[whole].tolist(), live[whole]):
            part, entries = forest.part[ball], np.flatnonzero(left)
            points = forest.values[forest.order[part, forest.first[ball] : forest.last[ball]], part].astype(np.int64)
            distance = ((points[:, None] - book[part, entries]) ** 2).sum(axis=2)
            rest.append((ball, entries[distance.argmin(axis=1)]))
        go_on = ~single & ~whole
        balls, live = np.concatenate([forest.left[balls[go_on]], forest.right[balls[go_on]]]), np.concatenate([live[go_on]] * 2)
    return np.concatenate(owned), np.concatenate(owners), rest


def entry_totals(forest: Forest, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts (part x entry) and sums (part x entry x place) of the points nearest to each entry, the first of equals."""
    counts, sums = np.zeros(book.shape[:2], np.int64), np.zeros(book.shape, np.int64)
    balls, entries, rest = _search(forest, book)
    np.add.at(counts, (forest.part[balls], entries), forest.last[balls] - forest.first[balls])
    np.add.at(sums, (forest.part[balls], entries), forest.sums[balls])
    for ball, chosen in rest:
        part = forest.part[ball]
        points = forest.values[forest.order[part, forest.first[ball] : forest.last[ball]], part]
        np.add.at(counts[part], chosen, 1)
        np.add.at(sums[part], chosen, points)
    return counts, sums


def nearest_entries(forest: Forest, book: np.ndarray) -> np.ndarray:
    """The nearest entry to every part (vector x part), the first of equals."""
    out = np.zeros(forest.values.shape[:2], np.int64)
    balls, entries, rest = _search(forest, book)
    for ball, chosen in [*zip(balls.tolist(), entries.tolist()), *rest]:
        part = forest.part[ball]
        out[forest.order[part, forest.first[ball] : forest.last[ball]], part] = chosen
    return out
