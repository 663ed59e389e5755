"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).

Counts are quantized to levels on a geometric scale. A key at level n is inserted n times, as
(key, 1) to (key, n), and queried by probing successive levels until one misses. Errors are
one-sided: a count may be overestimated but never underestimated.
"""

import math
from fractions import Fraction

import numpy as np

from blockreach.llm.arrays import hash_to_range, mix64

# The counts that the filter can represent: 0, 1, 2, 3, 4, 6, 8, 12, 18, 26 and so on.
COUNT_THRESHOLDS = np.array(
    sorted({0} | {math.ceil(Fraction(3, 2) ** power) for power in range(100)}), np.int64
)

# With all bits of an entry in one 64-bit block, these settings give a false positive rate of about 1%.
_BITS_PER_ENTRY, _HASHES = 12, 5

# Precompute an odd multiplier for each level and the possible bit masks for an entry.
_RANDOM = mix64(np.arange(1, 1 + (1 << 15), dtype=np.uint64))
_MULTIPLIERS = _RANDOM[: len(COUNT_THRESHOLDS)] | 1
_FIRST_INVERSE = pow(int(_MULTIPLIERS[1]), -1, 1 << 64)
_BIT_PATTERNS = np.bitwise_or.reduce(
    [np.uint64(1) << ((_RANDOM >> (6 * i)) & 63) for i in range(_HASHES)]
)

# An entry's block and mask do not depend on this many low bits of its hash. The remaining bits fit in six bytes.
_UNUSED_BITS, _USED_BYTES = 17, 6


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Round each count down to the nearest value in ``COUNT_THRESHOLDS``."""
    return COUNT_THRESHOLDS[np.searchsorted(COUNT_THRESHOLDS, counts, "right") - 1]


def _get_blocks_and_masks(
    keys: np.ndarray, level: int, filter_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask of each (key, level) entry. Keys must already be hashed."""
    hashes = keys * _MULTIPLIERS[level]
    pattern_indices = (hashes >> _UNUSED_BITS).view(np.int64) & (len(_BIT_PATTERNS) - 1)
    return hash_to_range(hashes, filter_sizes), _BIT_PATTERNS[pattern_indices]


def pack_singletons(keys: np.ndarray, pack_size: int) -> list[bytes]:
    """Encode the hash bits a filter needs for keys with count 1, in packs that compress to about half the keys' size.

    Sorted hashes are delta-encoded and byte-shuffled so that the high bytes form runs of zeros.
    """
    hashes = np.sort((keys * _MULTIPLIERS[1]) >> _UNUSED_BITS)
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[::pack_size] = hashes[::pack_size]
    byte_planes = deltas.view(np.uint8).reshape(-1, 8).T[:_USED_BYTES]
    return [
        byte_planes[:, start : start + pack_size].tobytes()
        for start in range(0, len(keys), pack_size)
    ]


def unpack_singles(pack: bytes) -> np.ndarray:
    """Decode a pack into keys that set the same filter bits as the originals when inserted with count 1."""
    deltas = np.zeros((len(pack) // _USED_BYTES, 8), np.uint8)
    deltas[:, :_USED_BYTES] = np.frombuffer(pack, np.uint8).reshape(_USED_BYTES, -1).T
    return (np.cumsum(deltas.view(np.uint64)) << _UNUSED_BITS) * _FIRST_INVERSE


def build(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter and return its blocks. Counts are rounded up to the nearest threshold."""
    levels = np.searchsorted(COUNT_THRESHOLDS, counts)
    blocks = np.zeros(math.ceil(levels.sum() * _BITS_PER_ENTRY / 64) + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(blocks, *_get_blocks_and_masks(keys, level, len(blocks)))
    return blocks


def read(
    blocks: np.ndarray, bounds: np.ndarray, filter_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from its filter, where filter ``i`` is ``blocks[bounds[i]:bounds[i + 1]]``."""
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    offsets = bounds[filter_ids]
    sizes = np.diff(bounds).astype(np.uint64)[filter_ids]
    for level in range(1, len(COUNT_THRESHOLDS)):
        block_indices, masks = _get_blocks_and_masks(keys, level, sizes)
        if not len(
            hits := np.flatnonzero((blocks[offsets + block_indices] & masks) == masks)
        ):
            break
        active = active[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        sizes = sizes[hits]
        levels[active] = level
    return COUNT_THRESHOLDS[levels]
