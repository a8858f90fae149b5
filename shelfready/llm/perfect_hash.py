"""A minimal perfect hash over a fixed set of byte strings, built with hash-and-displace."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfready.llm.arrays import hash_strings, mix64


class PerfectHash:
    """Maps n keys to n slots without collisions, so a lookup takes one probe and one comparison.

    Keys are hashed into buckets. A bucket with multiple keys stores a seed that rehashes them to
    free slots. A singleton bucket stores a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.BinaryArray):
        hashes = hash_strings(keys)
        if not 0 < len(np.unique(hashes)) == len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._keys = keys
        self._seeds = np.zeros(len(keys), np.int32)
        self._key_in_slot = np.full(len(keys), -1, np.int32)

        buckets = self._bucket(hashes)
        bucket_order = np.argsort(buckets, kind="stable")
        bucket_sizes = np.bincount(buckets)[buckets[bucket_order]]
        for size in range(bucket_sizes.max(), 1, -1):
            self._place(bucket_order[bucket_sizes == size].reshape(-1, size), hashes)
        singleton_keys = bucket_order[bucket_sizes == 1]
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._seeds[buckets[singleton_keys]] = ~free_slots
        self._key_in_slot[free_slots] = singleton_keys

    def slots(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each string. Unknown strings map to an arbitrary key's slot."""
        hashes = hash_strings(strings)
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._bucket(mix64(hashes + seeds.astype(np.uint64)))
        )

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the key index of each string, or -1 if it is not a key."""
        candidates = self._key_in_slot[self.slots(strings)]
        return np.where(pc.equal(self._keys.take(candidates), strings), candidates, -1)

    def _place(self, pending: np.ndarray, hashes: np.ndarray) -> None:
        """Find seeds for same-size buckets (rows of key indices), testing all at once per seed."""
        for seed in count():
            if not len(pending):
                return
            slots = self._bucket(mix64(hashes[pending] + seed))
            collision_free = np.bincount(slots.ravel())[slots] == 1
            can_place = (collision_free & (self._key_in_slot[slots] < 0)).all(axis=1)
            self._key_in_slot[slots[can_place]] = pending[can_place]
            self._seeds[self._bucket(hashes[pending[can_place, 0]])] = seed
            pending = pending[~can_place]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._keys)).astype(np.int64)
