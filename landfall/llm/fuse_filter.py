"""Static binary-fuse filters: about nine bits per key, no false negatives.

Each key owns three slots in three neighbouring segments of a byte table; the slots of
a member XOR to its fingerprint. Construction peels keys that are alone in a slot, a
whole frontier at a time, and then fills the table in reverse order.
"""

from __future__ import annotations

import numpy as np

from landfall._shipping import ship_with_tasks

ship_with_tasks(__name__)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return x ^ (x >> np.uint64(33))


def _slots(hashes: np.ndarray, segments: int, width: int) -> np.ndarray:
    """The three slots of each key: one in each of three neighbouring segments."""
    first = ((hashes >> np.uint64(40)) * np.uint64(segments) >> np.uint64(24)).astype(np.int64)
    mask = np.uint64(width - 1)
    within = [(hashes >> np.uint64(shift) & mask).astype(np.int64) for shift in (0, 13, 26)]
    return np.stack([(first + i) * width + within[i] for i in range(3)], axis=1)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter over unsigned 64-bit keys (repeats allowed), as bytes."""
    keys = np.unique(np.asarray(keys, dtype=np.uint64))
    n = len(keys)
    width = 1 << int(np.clip(np.log2(n + 1) / 1.75 + 2.25, 2, 13))
    factor = 1.125 if n > 100_000 else 1.3 if n > 1_000 else 2.0
    for seed in range(1, 200):
        segments = max(1, int(np.ceil(n * factor / width)))
        hashes = _mixed(keys, seed)
        slots = _slots(hashes, segments, width)
        size = (segments + 2) * width
        alone = np.bincount(slots.ravel(), minlength=size)
        # XOR of the key numbers in a slot names the key once it is alone there.
        owner = np.zeros(size, dtype=np.int64)
        np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(n), 3))
        frontier = np.flatnonzero(alone == 1)
        order, left = [], n
        while len(frontier):
            peeled, at = np.unique(owner[frontier], return_index=True)
            order.append((peeled, frontier[at]))
            left -= len(peeled)
            touched = slots[peeled].ravel()
            np.subtract.at(alone, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(peeled, 3))
            touched = np.unique(touched)
            frontier = touched[alone[touched] == 1]
        if not left:
            break
        factor *= 1.03
    else:
        raise ValueError("no filter found")
    table = np.zeros(size, dtype=np.uint8)
    prints = _fingerprints(hashes)
    for peeled, at in reversed(order):
        own = table[slots[peeled]]
        table[at] = prints[peeled] ^ own[:, 0] ^ own[:, 1] ^ own[:, 2]
    return np.array([seed, segments, width], dtype="<u4").tobytes() + table.tobytes()


def may_hold(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be a member: always true for members, for others once in 256."""
    seed, segments, width = (int(x) for x in np.frombuffer(filter_bytes, dtype="<u4", count=3))
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=12)
    hashes = _mixed(np.asarray(keys, dtype=np.uint64), seed)
    own = table[_slots(hashes, segments, width)]
    return (own[:, 0] ^ own[:, 1] ^ own[:, 2]) == _fingerprints(hashes)
