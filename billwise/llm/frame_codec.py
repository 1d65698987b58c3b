"""Patched frame-of-reference coding of token ids in blocks.

A block of 1024 ids stores its minimum and the differences to it in the fewest
bits that hold a chosen percentile of them. Larger differences are exceptions,
kept in a list of position and full difference. Bits are laid out in 32 lanes,
so that a block is coded with whole-array operations.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 1024
LANES = 32
PERCENTILE = 0.95
_HEAD = struct.Struct("<IBH")  # minimum, width in bits, exceptions


def encode_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> list[bytes]:
    """Coded blocks of ``ids`` (unsigned 32-bit); the last block is filled up with its last id."""
    if not len(ids):
        return []
    n_blocks = -(-len(ids) // BLOCK)
    rows = np.concatenate([ids, np.full(n_blocks * BLOCK - len(ids), ids[-1], ids.dtype)]).astype(np.uint32)
    rows = rows.reshape(n_blocks, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    rank = int(BLOCK * percentile) - 1
    at_rank = np.partition(rest, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(at_rank.astype(np.float64) + 1)).astype(int)
    out: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        part = rest[which]
        packed = _pack(part, width)
        over = part >> np.uint32(width) if width < 32 else np.zeros_like(part)
        for k, block in enumerate(which.tolist()):
            where = np.flatnonzero(over[k])
            out[block] = (
                _HEAD.pack(int(low[block]), width, len(where))
                + packed[k].tobytes()
                + where.astype("<u2").tobytes()
                + part[k][where].astype("<u4").tobytes()
            )
    return out


def decode_blocks(raw: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The first ``n_ids`` ids of the blocks that begin at ``starts`` in ``raw``."""
    heads = [_HEAD.unpack_from(raw, s) for s in starts.tolist()]
    out = np.empty((len(heads), BLOCK), np.uint32)
    widths = np.array([h[1] for h in heads], int)
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width).tolist()
        size = width * LANES
        packed = np.stack([np.frombuffer(raw, "<u4", size, int(starts[b]) + _HEAD.size) for b in which])
        out[which] = _unpack(packed.reshape(len(which), width, LANES), width)
    for b, (low, width, n_over) in enumerate(heads):
        if n_over:
            at = int(starts[b]) + _HEAD.size + 4 * width * LANES
            where = np.frombuffer(raw, "<u2", n_over, at)
            out[b, where] = np.frombuffer(raw, "<u4", n_over, at + 2 * n_over)
        out[b] += np.uint32(low)
    return out.reshape(-1)[:n_ids]


def _pack(rest: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value; value j of a lane begins at the lane's bit j * width."""
    values = rest.reshape(-1, BLOCK // LANES, LANES)
    if width < 32:
        values = values & np.uint32((1 << width) - 1)
    words = np.zeros((len(values), width, LANES), np.uint32)
    for j in range(BLOCK // LANES if width else 0):
        word, bit = divmod(j * width, 32)
        words[:, word] |= values[:, j] << np.uint32(bit)
        if bit + width > 32:
            words[:, word + 1] |= values[:, j] >> np.uint32(32 - bit)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(words), BLOCK // LANES, LANES), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for j in range(BLOCK // LANES if width else 0):
        word, bit = divmod(j * width, 32)
        values[:, j] = words[:, word] >> np.uint32(bit)
        if bit + width > 32:
            values[:, j] |= words[:, word + 1] << np.uint32(32 - bit)
        values[:, j] &= mask
    return values.reshape(-1, BLOCK)
