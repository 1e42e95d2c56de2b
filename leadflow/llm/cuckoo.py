"""A cuckoo filter over 64-bit hashes that inserts, deletes and looks up whole arrays at once."""

from __future__ import annotations

import numpy as np

from leadflow.llm.wordhash import mix

SLOTS = 4
_MAX_ROUNDS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints. A key that was inserted is always found; about one
    in 8,000 other keys is found too. Grows when it is full. Each key may be inserted once."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @staticmethod
    def for_keys(n: int) -> CuckooFilter:
        """An empty filter with room for about n keys."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / SLOTS / 0.8))))
        return CuckooFilter(np.zeros((buckets, SLOTS), np.uint16))

    @staticmethod
    def from_bytes(data: bytes) -> CuckooFilter:
        return CuckooFilter(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = ((keys >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return fingerprints, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(fingerprints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._places(keys)
        wanted = fingerprints[:, None]
        return ((self.table[buckets] == wanted) | (self.table[self._other(buckets, fingerprints)] == wanted)).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys, one per bucket and round, moving stored fingerprints to their other bucket where
        both are full. Returns False if they don't fit; the filter must then be rebuilt larger."""
        fingerprints, buckets = self._places(keys)
        for turn in range(_MAX_ROUNDS):
            if not len(buckets):
                return True
            _, now = np.unique(buckets, return_index=True)
            bucket, mark = buckets[now], fingerprints[now]
            free = self.table[bucket] == 0
            slot = np.where(free.any(1), free.argmax(1), turn % SLOTS)
            moved = self.table[bucket, slot]
            self.table[bucket, slot] = mark
            later = np.ones(len(buckets), bool)
            later[now] = False
            out = moved != 0
            buckets = np.concatenate([buckets[later], self._other(bucket[out], moved[out])])
            fingerprints = np.concatenate([fingerprints[later], moved[out]])
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before. Equal fingerprints share both buckets, so either copy may go."""
        fingerprints, buckets = self._places(keys)
        for use_other in (False, True):
            place = self._other(buckets, fingerprints) if use_other else buckets
            waiting, missed = np.arange(len(place)), [np.zeros(0, np.int64)]
            while len(waiting):  # one key per bucket at a time
                _, now = np.unique(place[waiting], return_index=True)
                at = waiting[now]
                match = self.table[place[at]] == fingerprints[at][:, None]
                hit = match.any(1)
                self.table[place[at[hit]], match[hit].argmax(1)] = 0
                missed.append(at[~hit])
                waiting = np.delete(waiting, now)
            rest = np.concatenate(missed)
            fingerprints, buckets = fingerprints[rest], buckets[rest]
