"""Sampled suffixes: content-defined anchors that any two equal windows of bytes share."""

from __future__ import annotations

import numpy as np

from billwise.llm.shingles import prefix_hashes, span_hashes

_PLACE_BITS = 24


def anchored_runs(x: np.ndarray, texts: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows of ``window`` bytes that have the same anchor.

    A window's anchor is the place of its lowest-hashed ``gram`` bytes, the
    first of equals. It depends on the window's bytes alone, so equal windows
    have it at the same distance. ``texts`` holds where each text begins in
    ``x``, and the length of ``x``; no window crosses a text's end.

    Per run: ``first`` and ``last`` window start, ``key`` (hash of the anchor's
    bytes) and ``content`` (hash of all bytes the run covers, and the anchor's
    place in them).
    """
    n = len(x) - window + 1
    if n <= 0:
        return {k: np.zeros(0, t) for k, t in (("first", int), ("last", int), ("key", np.uint64), ("content", np.uint64))}
    hashes = prefix_hashes(x)
    at = np.arange(len(x) - gram + 1)
    grams = span_hashes(hashes, at, at + gram)
    ranked = grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | at.astype(np.uint64)
    anchor = (sliding_min(ranked, window - gram + 1) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    whole = np.ones(n, bool)
    for end in texts[1:]:
        whole[max(0, end - window + 1) : min(n, end)] = False
    change = np.ones(n, bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    first, last = first[whole[first]], last[whole[first]]
    place = anchor[first]
    content = span_hashes(hashes, first, last + window) + (place - first).astype(np.uint64)
    return {"first": first, "last": last, "key": grams[place], "content": content}


def sliding_min(v: np.ndarray, width: int) -> np.ndarray:
    """Lowest value in each stretch of ``width`` values: running minima from both ends of blocks meet in it."""
    n = len(v) - width + 1
    blocks = -(-len(v) // width)
    padded = np.full(blocks * width, np.iinfo(v.dtype).max, v.dtype)
    padded[: len(v)] = v
    padded = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])
