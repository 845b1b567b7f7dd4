"""Log-frequency Bloom filter (Talbot and Osborne, 2007), which stores approximate counts without their keys.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that one.
A lookup probes successive levels until the first miss. It never underestimates the level, and each level
of overestimation requires an additional false positive.
"""

from __future__ import annotations

import numpy as np

from lateboard.llm.shards import assign_hash_range
from lateboard.llm.text import GOLDEN_GAMMA, RaggedArray, mix64

# Each level's lower bound (growing by a factor of 1.5) and its representative count.
_LEVEL_LOWER_BOUNDS = np.unique(np.append(0, np.ceil(1.5 ** np.arange(108))))
DEQUANTISED_COUNTS = np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1))

# Each entry sets five bits in one 64-bit word, so a probe is a single read. This size gives about 1% false positives.
_BITS_PER_ENTRY = 12
# Six hash bits select one bit of a word. This lookup table maps twelve hash bits to the mask of both selected bits.
_TWO_BIT_MASKS = np.bitwise_or.outer(
    *[np.uint64(1) << np.arange(64, dtype=np.uint64)] * 2
).ravel()


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right") - 1


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter shard sized for the given counts, as an array of 64-bit words."""
    levels = quantise(counts)
    words = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    while len(keys):
        keys = keys + GOLDEN_GAMMA
        hashes = mix64(keys)
        np.bitwise_or.at(
            words, assign_hash_range(hashes, len(words)), _compute_bit_masks(hashes)
        )
        keys = keys[levels > 1]
        levels = levels[levels > 1] - 1
    return words


def probe_levels(shards: RaggedArray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in a filter sharded into equal-width key ranges."""
    shard_ids = assign_hash_range(keys, len(shards.sizes))
    offsets = shards.bounds[shard_ids]
    n_words = shards.sizes[shard_ids]
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for level in range(1, len(DEQUANTISED_COUNTS)):
        keys = keys + GOLDEN_GAMMA
        hashes = mix64(keys)
        masks = _compute_bit_masks(hashes)
        hits = np.flatnonzero(
            shards.values[offsets[active] + assign_hash_range(hashes, n_words[active])]
            & masks
            == masks
        )
        keys, active = keys[hits], active[hits]
        if not len(active):
            break
        levels[active] = level
    return levels


class LevelCache:
    """Cache of :func:`probe_levels` results for frequent keys, which require the most probes.

    The cache is direct-mapped: each key maps to one slot, and collisions keep the key with the highest level.
    """

    def __init__(self, shards: RaggedArray, n_slots: int = 1 << 19) -> None:
        self._shards = shards
        self._keys = np.zeros(n_slots, np.uint64)
        self._levels = np.full(
            n_slots, probe_levels(shards, self._keys[:1])[0], np.uint8
        )

    def levels_of(self, keys: np.ndarray) -> np.ndarray:
        slots = assign_hash_range(keys, len(self._keys))
        levels = self._levels[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        new_keys, inverse_indices = np.unique(keys[misses], return_inverse=True)
        new_levels = probe_levels(self._shards, new_keys)
        levels[misses] = new_levels[inverse_indices]
        self._remember(new_keys, new_levels)
        return levels

    def _remember(self, keys: np.ndarray, levels: np.ndarray) -> None:
        slots = assign_hash_range(keys, len(self._keys))
        candidates = np.flatnonzero(levels > self._levels[slots])
        self._keys[slots[candidates]] = keys[candidates]
        # Several keys may collide on one slot, so only write the level of the key that was stored.
        inserted = candidates[self._keys[slots[candidates]] == keys[candidates]]
        self._levels[slots[inserted]] = levels[inserted]


def _compute_bit_masks(entry_hashes: np.ndarray) -> np.ndarray:
    signed = entry_hashes.view(np.int64)
    return (
        _TWO_BIT_MASKS[signed & 0xFFF]
        | _TWO_BIT_MASKS[signed >> 12 & 0xFFF]
        | np.uint64(1) << (entry_hashes >> 24 & 63)
    )
