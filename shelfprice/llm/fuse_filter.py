"""A static binary fuse filter: about nine bits a key, no false negatives, one false positive in 256.

Each key has three slots in neighbouring segments, and the filter answers yes
when the bytes in them combine to the key's own byte. The keys are fixed when
the filter is built, which suits immutable snapshots.
"""

from __future__ import annotations

import math

import numpy as np

from shelfprice.llm.text import mix

_SEEDS = 100


class FuseFilter:
    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots per key, and the key's own byte."""
        hashed = mix(keys + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64))
        span = np.uint64(length - 2 * segment)
        first = ((hashed >> np.uint64(32)) * span) >> np.uint64(32)
        mask, step = np.uint64(segment - 1), np.uint64(segment)
        second = (first + step) ^ ((hashed >> np.uint64(14)) & mask)
        third = (first + step + step) ^ (hashed & mask)
        own = (mix(hashed) & np.uint64(255)).astype(np.uint8)
        return np.stack((first, second, third), axis=1).astype(np.int64), own

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """A filter over distinct or repeated 64-bit keys."""
        keys = np.unique(keys)
        count = max(len(keys), 2)
        segment = min(2 ** int(math.log(count) / math.log(3.33) + 2.25), 1 << 18)
        spare = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(count))
        length = (max(1, math.ceil(count * spare / segment) - 2) + 2) * segment
        for seed in range(_SEEDS):
            places, own = cls._places(keys, seed, segment, length)
            if (rounds := cls._peel(places, length)) is not None:
                slots = np.zeros(length, np.uint8)
                for key, slot in reversed(rounds):
                    # The slot itself is still zero, so all three can be combined.
                    slots[slot] = own[key] ^ np.bitwise_xor.reduce(slots[places[key]], axis=1)
                return cls(seed, segment, slots)
        raise ValueError("no seed gives a filter for these keys")

    @staticmethod
    def _peel(places: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Takes out, round by round, the keys that have a slot of their own; None if some never get one."""
        flat = places.ravel()
        held = np.bincount(flat, minlength=length)
        names = np.bincount(flat, weights=np.repeat(np.arange(len(places)), 3), minlength=length).astype(np.int64)
        rounds, left = [], len(places)
        look = np.flatnonzero(held == 1)
        while len(look):
            key, at = np.unique(names[look], return_index=True)
            rounds.append((key, look[at]))
            left -= len(key)
            touched = places[key].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(names, touched, np.repeat(key, 3))
            touched = np.unique(touched)
            look = touched[held[touched] == 1]
        return rounds if left == 0 else None

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, own = self._places(keys, self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[places], axis=1) == own
