"""SuperMinHash signatures of many sets at once.

Each element ranks all components of the signature by a random permutation of
its own, revealed one step at a time. In step j an element offers the value
j + r, with r in [0, 1), to one component, and every component keeps its lowest
offer. Later steps only offer higher values, so a set is finished as soon as
the whole part of its highest component is reached. Since one element's offers
go to different components, estimates vary less than with independent hashes.
"""

from __future__ import annotations

import numpy as np

from billwise.llm.shingles import mix

_STEP = 0xD1342543DE82EF95
_LOW = np.uint64(0xFFFFFFFF)


def signatures(owner: np.ndarray, hashes: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures (sets x size) of sets whose distinct elements are ``hashes``, each in the set ``owner``.

    ``size`` is 256 at most. The signature of an empty set holds the highest
    value throughout.
    """
    best = np.full(sets * size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for j in range(size):
        if not len(hashes):
            break
        r = mix(hashes + np.uint64((j + 1) * _STEP % 2**64))
        # A random place from j on, swapped with place j of the element's permutation.
        k = j + ((r >> np.uint64(40)) * np.uint64(size - j) >> np.uint64(24)).astype(np.int64)
        rows = np.arange(len(hashes))
        if order is None:
            component = k
        else:
            component = order[rows, k].astype(np.int64)
            order[rows, k] = order[:, j]
        np.minimum.at(best, owner * size + component, np.uint64(j << 32) | (r & _LOW))
        open_sets = best.reshape(sets, size).max(axis=1) >= np.uint64((j + 1) << 32)
        rest = open_sets[owner]
        if order is None:
            # Permutations are written out only for sets that go on after the first step.
            order = np.tile(np.arange(size, dtype=np.uint8), (int(rest.sum()), 1))
            order[np.arange(len(order)), k[rest]] = 0
        elif not rest.all():
            order = order[rest]
        if not rest.all():
            owner, hashes = owner[rest], hashes[rest]
    return best.reshape(sets, size)


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` components; bands at different places never share a hash by design."""
    n, size = signature.shape
    bands = signature.reshape(n, size // rows, rows)
    out = np.broadcast_to(np.arange(size // rows, dtype=np.uint64) + np.uint64(1), bands.shape[:2]) * np.uint64(_STEP)
    for r in range(rows):
        out = mix(out + bands[:, :, r])
    return out
