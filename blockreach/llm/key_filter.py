"""A Bloom filter of hashed keys, memory-mapped on executors to drop non-matching probe keys before a shuffle.

The filter has no false negatives. Its size is capped, so the false positive rate rises with very many keys.
All variants of a key share a block, so one lookup can rule out all of them.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blockreach.filesystem import is_mounted
from blockreach.llm import arrays
from blockreach.llm.exchange import bucket_count, shuffle_records
from blockreach.llm.mapped_files import PART_SCHEMA, map_file, share_parts, write_part
from blockreach.scratch import new_folder, get_checkpoint_folder, temporary_folder

_KEYS_PER_BLOCK = 3
_MAX_BLOCKS = 1 << 27
_KEYS_PER_BUCKET = 2_000_000

# Capacity of the largest filter; beyond this the false positive rate rises.
MAX_FILTER_KEYS = _KEYS_PER_BLOCK * _MAX_BLOCKS

# Number of low-order bits in which the variants of a key differ.
_VARIANT_BITS = 20

# Precomputed bit masks for a 64-bit block. Each key sets one for itself and one shared by all its variants.
_PATTERN_BITS = 12
_RANDOM = arrays.mix64(np.arange(1, 1 + (1 << _PATTERN_BITS), dtype=np.uint64))
_BIT_PATTERNS = np.bitwise_or.reduce(
    [np.uint64(1) << ((_RANDOM >> (6 * i)) & 63) for i in range(4)]
)


def derive_key_variants(keys: np.ndarray, variant_ids: np.ndarray) -> np.ndarray:
    """Return the variant of each key identified by ``variant_ids``."""
    return keys ^ (
        (variant_ids.view(np.uint64) * arrays.GOLDEN) >> (64 - _VARIANT_BITS)
    )


def _bit_masks(keys: np.ndarray, any_variant: bool) -> np.ndarray:
    shift = _VARIANT_BITS if any_variant else _VARIANT_BITS - _PATTERN_BITS
    pattern_idx = (keys >> shift).view(np.int64)
    pattern_idx &= len(_BIT_PATTERNS) - 1
    return _BIT_PATTERNS.take(pattern_idx, mode="wrap")


def blocks_might_contain(
    blocks: np.ndarray, keys: np.ndarray, any_variant: bool = False
) -> np.ndarray:
    """Like ``KeyFilter.may_hold``, but use blocks prefetched by ``blocks_of`` for the keys or any of their variants."""
    masks = _bit_masks(keys, any_variant)
    masks |= blocks
    return masks == blocks


@contextmanager
def shared_filter(
    rows: DataFrame,
    keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    expected: float,
) -> Iterator[str]:
    """Build a filter of about ``expected`` keys from non-empty ``rows`` and yield its URI, valid within the context."""
    spark = rows.sparkSession
    num_shards = bucket_count(spark, expected, _KEYS_PER_BUCKET)
    blocks_per_shard = math.ceil(
        min(expected / _KEYS_PER_BLOCK + 1, _MAX_BLOCKS) / num_shards
    )

    def partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Emit a dummy key at the midpoint of each shard's range, so empty shards still write their part of the file.
        shard_ids = np.arange(num_shards, dtype=np.uint64)
        yield (2 * shard_ids + 1) * ((1 << 63) // num_shards), shard_ids
        for keys in filter(len, keys_of(batches)):
            yield keys, arrays.hash_to_range(
                keys, num_shards * blocks_per_shard
            ) // blocks_per_shard

    def write_shard(
        parts_folder: str, key_batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(blocks_per_shard, np.uint64)
        for keys in map(np.sort, key_batches):
            block_idx = arrays.hash_to_range(keys, num_shards * blocks_per_shard)
            run_starts = arrays.run_bounds(block_idx)[:-1]
            shard_ids, block_idx = np.divmod(block_idx[run_starts], blocks_per_shard)
            blocks[block_idx] |= np.bitwise_or.reduceat(
                _bit_masks(keys, True) | _bit_masks(keys, False), run_starts
            )
        yield write_part(parts_folder, int(shard_ids[0]), blocks.tobytes())

    shuffle_options = {
        "dtype": np.dtype("<u8"),
        "expected": expected,
        "per_bucket": _KEYS_PER_BUCKET,
    }
    # Executors that start later fetch every file distributed so far, so distributed files must not be deleted.
    mounted = is_mounted(get_checkpoint_folder(spark))
    with (
        temporary_folder(spark, "key-filter")
        if mounted
        else nullcontext(new_folder(spark, "key-filter"))
    ) as folder:
        with temporary_folder(spark, "parts") as parts_folder:
            uri = share_parts(
                shuffle_records(
                    rows,
                    partition_keys,
                    partial(write_shard, parts_folder),
                    PART_SCHEMA,
                    **shuffle_options,
                ),
                folder,
            )
        yield uri


class KeyFilter:
    """A memory-mapped view of the Bloom filter at a URI, for use within a task."""

    def __init__(self, uri: str) -> None:
        self._blocks = map_file(uri)

    def may_hold(self, keys: np.ndarray, any_variant: bool = False) -> np.ndarray:
        """Return a mask of the keys the filter might contain. With ``any_variant``, any variant of a key matches."""
        return blocks_might_contain(self.blocks_of(keys), keys, any_variant)

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        """Fetch the block for each key. This is the slow part of a lookup."""
        return self._blocks.take(
            arrays.hash_to_range(keys, len(self._blocks)), mode="wrap"
        )
